"""Benchmark items are found exactly where a plain edit-distance table finds them."""

import random

import pytest

from lotwise.llm.decontamination import CHARS_PER_EDIT, find_benchmark_items, least_distance, plain


def table_distance(item, text):
    """Least edits between ``item`` and any part of ``text``, one table row after the other."""
    row = [0] * (len(text) + 1)
    for i, c in enumerate(item, 1):
        new = [i]
        for j, t in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (c != t)))
        row = new
    return min(row)


def changed(draw, text, edits):
    """``text`` with made-up typing errors."""
    for _ in range(edits):
        k = draw.randrange(len(text))
        text = text[:k] + draw.choice(["", "x", text[k] + "q"]) + text[k + 1 :]
    return text


def test_distance_matches_the_table():
    draw = random.Random(2)
    for _ in range(400):
        item, text = ("".join(draw.choice("abc") for _ in range(draw.randrange(low, 90))) for low in (1, 0))
        assert least_distance(item, text)[0] == table_distance(item, text)


@pytest.mark.parametrize("block_chars", [4_000_000, 600])
def test_finds_every_item_within_its_budget(spark, documents, block_chars):
    draw = random.Random(5)
    words = lambda n: " ".join("".join(draw.choice("aeinrst") for _ in range(draw.randrange(2, 8))) for _ in range(n))
    items = [(k, words(draw.randrange(3, 40)).capitalize() + ".") for k in range(20)] + [(20, None), (21, "..."), (0, "Second text of item 0")]
    rows = []
    for k in range(150):
        _, item = items[draw.randrange(20)]
        inside = changed(draw, item, draw.choice([0, 1, 3, 6, 12]))
        rows.append((k, f"{words(12)} {inside.upper() if k % 3 else inside}\n{words(9)}"))
    rows += [(150, None), (151, ""), (152, items[3][1]), (152, items[3][1]), (153, words(30_000) + items[4][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_items(documents(rows), benchmark, block_chars).collect()
    want = []
    for doc_id, text in rows[:-1]:
        for item_id, item in items:
            p = plain(item or "")
            if p and text and (edits := table_distance(p, plain(text))) <= len(p) // CHARS_PER_EDIT:
                want.append((doc_id, item_id, edits))
    assert sorted((r.doc_id, r.item_id, r.edits) for r in got if r.doc_id != 153) == sorted(want)
    assert (153, 4, 0) in [(r.doc_id, r.item_id, r.edits) for r in got]


def test_empty_tables(spark, documents):
    none = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_items(documents([(1, "text")]), none).collect() == []
    assert find_benchmark_items(documents([]), spark.createDataFrame([(1, "text")], none.schema)).collect() == []

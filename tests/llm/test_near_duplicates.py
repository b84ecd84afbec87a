"""Near-duplicate groups agree with a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from lotwise.llm.near_duplicates import links_within, near_duplicate_groups


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < width:
        return {tuple(words)} if words else set()
    return {tuple(words[k : k + width]) for k in range(len(words) - width + 1)}


def all_pairs(rows, width, percent):
    """Components by comparing every document with every other."""
    sets = [shingles(t, width) for _, t in rows]
    label = [i for i, _ in rows]
    for a in range(len(rows)):
        for b in range(a):
            n = len(sets[a] & sets[b])
            if n and 100 * n >= percent * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = [low if x == high else x for x in label]
    return {i: (len(s), x) for (i, _), s, x in zip(rows, sets, label, strict=True)}


def copies(seed, groups=12, each=9):
    """Made-up texts: groups of copies with none to many words changed, and odd ones."""
    draw = random.Random(seed)
    word = lambda: "".join(draw.choice("abcdeé") for _ in range(4))
    texts = []
    for _ in range(groups):
        base = [word() for _ in range(draw.choice([3, 6, 40, 150]))]
        for _ in range(each):
            own = list(base)
            for _ in range(draw.randrange(0, 1 + len(base) // 12)):
                own[draw.randrange(len(own))] = word()
            texts.append(" ".join(own))
    texts += ["", None, " \n\t ", "one", "ONE", "One two", "a\x0bb c d", "long " * 30_000]
    draw.shuffle(texts)
    return list(enumerate(texts, start=10))


@pytest.mark.parametrize("width,part", [(4, 4_000_000), (5, 400)])
def test_matches_all_pairs(documents, width, part):
    rows = copies(width)
    got = near_duplicate_groups(documents(rows), width=width, part_shingles=part).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == all_pairs(rows, width, 80)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_no_documents_and_rows_without_id(documents):
    assert near_duplicate_groups(documents([])).collect() == []
    rows = [(None, "a b c d e f"), (7, "a b c d e f"), (None, None), (7, "a b c d e f")]
    got = near_duplicate_groups(documents(rows)).collect()
    assert sorted((r.doc_id or -1, r.component_id, r.kept) for r in got if r.n_shingles) == [(-1, 7, False), (7, 7, True), (7, 7, True)]


def test_links_connect_a_group_without_listing_its_pairs():
    base = np.arange(200, dtype=np.uint64)
    sets = [np.sort(np.append(base[k:], np.uint64(1000 + k))) for k in range(30)]
    assert len(links_within(list(range(30)), sets, 80)) == 29

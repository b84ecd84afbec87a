"""Quality scores: separable examples are told apart on held-out documents; odd texts have a score."""

import random
import zlib

import numpy as np
import pyarrow as pa

from lotwise.llm.quality import STATISTICS, keep_quality, rising_steps, score_quality, text_statistics

LABELS = "doc_id long, quality int, toxic int"


def examples(n=600):
    """Made-up documents: sentences (label 1), and shouting or stuttering (label 0)."""
    draw = random.Random(3)
    rows = []
    for k in range(n):
        words = ["".join(draw.choice("aeinrst") for _ in range(draw.randrange(2, 9))) for _ in range(draw.randrange(20, 90))]
        kind = draw.randrange(4)
        text = " ".join(words).capitalize() + "."
        rows.append((k, text.upper().replace(" ", "!! ") if kind == 0 else " ".join([words[0]] * 50) if kind == 1 else text, int(kind > 1)))
    return rows


def test_held_out_documents_are_told_apart(spark, documents):
    rows = examples()
    docs = documents([(k, t) for k, t, _ in rows])
    labels = spark.createDataFrame([(k, y, 0) for k, _, y in rows], LABELS)
    got = {r.doc_id: r for r in score_quality(docs, labels).collect()}
    assert len(got) == len(rows)
    held = [k for k, _, _ in rows if zlib.crc32(str(k).encode()) % 5 == 0]
    assert {k for k, r in got.items() if r.held_out} == set(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for r in got.values())
    assert np.mean([got[k].predicted == rows[k][2] for k in held]) > 0.97
    assert {r.doc_id for r in keep_quality(docs, labels).collect()} == {k for k, r in got.items() if r.predicted}


def test_odd_texts_and_missing_labels(spark, documents):
    docs = documents([(1, None), (1, None), (2, ""), (None, " \n"), (3, "word"), (4, "x" * 500_000)])
    none = spark.createDataFrame([], LABELS)
    got = score_quality(docs, none).collect()
    assert [r.score for r in got] == [0.5] * 6
    assert keep_quality(docs, none).count() == 6
    some = spark.createDataFrame([(k, k % 2, 0) for k in range(5)] + [(9, None, 0), (None, 1, 0)], LABELS)
    scores = {r.doc_id: r.score for r in score_quality(docs, some).collect() if r.doc_id != 3 and r.doc_id != 4}
    assert len(set(scores.values())) == 1
    assert score_quality(documents([]), some).collect() == []


def test_statistics_do_not_depend_on_the_other_texts():
    texts = ["One two two.", None, "", "ÄÖ | x", " a\nb ", "END"]
    together = text_statistics(pa.array(texts, pa.string()))
    assert together.shape == (6, len(STATISTICS))
    for k, t in enumerate(texts):
        assert np.allclose(text_statistics(pa.array([t], pa.string()))[0], together[k])


def test_rising_steps_pool_falling_means():
    at, n, total = rising_steps(np.arange(4.0), np.ones(4), np.array([0.0, 1.0, 0.0, 1.0]))
    assert at.tolist() == [0.0, 1.5, 3.0] and n.tolist() == [1, 2, 1] and total.tolist() == [0, 1, 1]

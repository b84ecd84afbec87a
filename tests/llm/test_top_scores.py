"""Top scores equal a full comparison, with ties, copies and odd vectors."""

import math
import random

import pytest

from lotwise.llm.top_scores import integer_vectors, top_scores


@pytest.mark.parametrize("seed,blocks", [(1, (1024, 4096)), (2, (3, 20))])
def test_matches_full_comparison(spark, seed, blocks):
    draw = random.Random(seed)
    rows = [(k, [draw.choice([-0.5, 0.25, 0.1, 1.0]) * draw.random() for _ in range(7)], 0) for k in range(300)]
    rows += [(k, [0.5] * 7, 0) for k in range(300, 340)] + [(k, [draw.choice([0.0, 0.25]) for _ in range(7)], 0) for k in range(340, 420)]
    odd = [(420, None, 0), (430, [None] * 7, 0), (440, [math.nan] * 7, 0), (450, [math.inf] + [0.0] * 6, 0), (None, [0.1] * 7, 0), (460, [0.5, 0.5], 0), rows[5], rows[5]]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int")
    vectors = integer_vectors(table)
    got = top_scores(vectors, vectors.where("vec_id % 10 = 0"), 5, *blocks).collect()
    whole = {r.vec_id: r.vector for r in vectors.collect()}
    assert set(whole) == {*range(420), 460}
    want = []
    for q in (q for q in whole if q % 10 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q and len(v) == len(whole[q]))
        want += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:5], 1)]
    assert sorted((r.query_id, r.rank, r.vec_id, r.score) for r in got) == sorted(want)


def test_no_vectors(spark):
    vectors = integer_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>"))
    assert top_scores(vectors, vectors).collect() == []

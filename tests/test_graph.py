"""Connected components of chains, stars and scattered pairs."""

import random

from lotwise.operators import graph
from lotwise.operators.graph import connected_components


def components(edges):
    """Smallest node reached from each node, by repeated merging."""
    label = {n: n for e in edges for n in e}

    def top(n):
        while label[n] != n:
            n = label[n]
        return n

    for a, b in edges:
        low, high = sorted((top(a), top(b)))
        label[high] = low
    return {n: top(n) for n in label}


def test_long_chains_take_few_rounds(spark, monkeypatch):
    cuts = []
    monkeypatch.setattr(graph, "materialize", lambda df, real=graph.materialize: cuts.append(df) or real(df))
    draw = random.Random(3)
    chain = [(k, k + 1) for k in range(5000)]
    star = [(6000, k) for k in range(6001, 6300)]
    scattered = [(draw.randrange(7000, 7400), draw.randrange(7000, 7400)) for _ in range(250)]
    edges = [e for e in chain + star + scattered if e[0] != e[1]]
    draw.shuffle(edges)
    found = connected_components(spark.createDataFrame([*edges, (9, 9)], "src long, dst long")).collect()
    assert {r.node: r.component for r in found} == components(edges)
    assert len(cuts) < 2 + 3 * 20


def test_no_edges(spark):
    assert connected_components(spark.createDataFrame([], "src long, dst long")).collect() == []

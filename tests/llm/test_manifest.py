"""Merkle manifests equal those of a plain recursion over the whole dataset."""

from __future__ import annotations

import hashlib
import zlib

import pytest
from pyspark.sql import functions as F

from lotwise.llm import manifest
from lotwise.llm.jobs import document_proofs
from lotwise.llm.manifest import document_leaves, prove

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return sha(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of ``nodes`` and, for each, the digests before and after it on every level."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, k in zip(paths, at, strict=True):
            run = k - k % 3
            path.append(("".join(nodes[run:k]), "".join(nodes[k + 1 : run + 3])))
        nodes = [sha(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
        at = [k // 3 for k in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict[tuple, tuple]:
    """Leaf, subroot, root and proof digest of every row."""
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {}
    for name in names:
        groups[name].sort(key=lambda r: (r[0] is not None, r[0] or 0, leaf(r)))
        subtrees[name] = tree([leaf(r) for r in groups[name]])
    root, above = tree([subtrees[name][0] for name in names])
    found = []
    for name, outer in zip(names, above, strict=True):
        for row, path in zip(groups[name], subtrees[name][1], strict=True):
            proof = sha(*(a + b for a, b in path + outer))
            found.append((row[0], leaf(row), subtrees[name][0], root, proof))
    return found


def key(row: tuple) -> tuple:
    return tuple(str(x) for x in row)


@pytest.mark.parametrize("levels", [1, 2, 6])
def test_proofs_equal_a_plain_recursion(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    monkeypatch.setattr(manifest, "SUPERBLOCK", 3**levels)
    sizes = {None: 4, "": 1, "a": 41, "é": 3, "z": 2, "b": 10}
    rows = [(10 * k, s, "en" if k % 3 else None, k, f"line {k}\nnext" * (k % 4)) for s, n in sizes.items() for k in range(n)]
    rows += [(7, "b", None, None, None), (7, "b", None, None, None), (None, "b", "x", 1, "no id"), (10, "b", "en", 1, "same id, other text")]
    documents = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    documents = documents.withColumns({"tree": F.lit(1), "place": F.lit("x"), "digest": F.lit(None).cast("string")})
    changed = F.when(F.col("doc_id") % 20 == 0, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = prove(document_leaves(documents, changed)).collect()
    got = [(r.doc_id, r.digest, r.subroot, r.root, sha(*(a + b for a, b in zip(r.before, r.after, strict=True)))) for r in proofs]
    assert sorted(got, key=key) == sorted(expected(rows), key=key)
    for r in proofs:
        assert (r.folded == r.root) == (r.found == r.digest)
    assert any(r.found != r.digest for r in proofs)


def test_one_record_and_none(spark):
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    one = prove(document_leaves(spark.createDataFrame([(1, "a", "en", 1, "x")], schema), F.col("text"))).first()
    assert one.digest == one.subroot == one.root == one.folded
    assert one.before == one.after == []
    assert prove(document_leaves(spark.createDataFrame([], schema), F.col("text"))).count() == 0


def test_damaged_documents_are_found(spark, odd_dir):
    documents = spark.read.parquet(f"{odd_dir}/documents.parquet").select(FIELDS)
    rows = [tuple(None if v is None else v for v in r) for r in documents.collect()]
    found = document_proofs(spark, odd_dir).collect()
    assert sorted([tuple(r)[:5] for r in found], key=key) == sorted(expected(rows), key=key)
    damaged = {leaf(r) for r in rows if r[4] and "\n" in r[4] and zlib.crc32(str(r[0]).encode()) % 2 == 0}
    assert {r.leaf for r in found if not r.verified} == damaged

"""The corpus pipeline acts on planted copies, leaks, junk and personal values, and survives odd tables."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from lotwise.llm import id_filter


def made_up(draw, n):
    return " ".join("".join(draw.choice("aeinrst") for _ in range(draw.randrange(2, 9))) for _ in range(n)).capitalize() + "."


def test_stages_take_effect(spark, documents, tmp_path):
    draw = random.Random(9)
    item = made_up(draw, 30)
    clean = [(k, made_up(draw, 60)) for k in range(300)]
    junk = [(k, " ".join([made_up(draw, 1)] * 70)) for k in range(300, 360)]
    planted = [(400, clean[3][1]), (401, clean[4][1] + " more"), (402, made_up(draw, 20) + item + made_up(draw, 9)), (403, made_up(draw, 40) + " x.12@a.org"), (403, None), (None, made_up(draw, 50)), (5, clean[5][1])]
    # Columns with the names that stages might use themselves keep their values.
    own = {name: F.col("doc_id") * 2 for name in ("row", "_row", "ROW_", "_new", "changed", "n_replaced")}
    documents(clean + junk + planted).withColumns(own).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, int(k < 300), 0) for k in range(360)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = before = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == before.columns
    left = docs.collect()
    assert all(r[name] == (None if r.doc_id is None else 2 * r.doc_id) for r in left for name in own)
    ids = [r.doc_id for r in left if r.text]
    assert sorted(i for i in ids if i is not None) == [*range(300), 403] and ids.count(None) == 1
    assert "x.12@a.org" not in " ".join(r.text for r in left if r.text)
    batches = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in batches.collect()} == set(ids)


def test_copies_and_benchmark_items_are_dropped_row_by_row(spark, documents, tmp_path):
    draw = random.Random(4)
    item = made_up(draw, 30)
    holds = made_up(draw, 20) + item
    texts = [made_up(draw, 60) for _ in range(6)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(1, texts[0]), (2, texts[0]), (2, texts[1]), (3, holds), (3, texts[2]), (None, texts[0]), (None, holds + " more"), (None, texts[3])]
    rows += [(5, texts[4]), (4, texts[4]), (None, texts[5]), (None, texts[5]), (6, None), (6, None), (6, " "), (7, None)]
    docs = documents(rows)
    for stage in (corpus_pipeline.keep_one_of_each_group, corpus_pipeline.drop_benchmark_items):
        docs = stage(spark, docs, str(tmp_path))
    left = [(1, texts[0]), (2, texts[1]), (3, texts[2]), (None, texts[3]), (4, texts[4]), (None, texts[5]), (6, None), (6, " "), (7, None)]
    assert sorted(map(str, left)) == sorted(str((r.doc_id, r.text)) for r in docs.collect())


def test_documents_with_ids_of_their_own_are_not_stored_again(documents, tmp_path):
    rows, row = corpus_pipeline.with_rows(documents([(4, "a"), (2, "b")]))
    assert row == "row"
    assert sorted((r.doc_id, r.row) for r in rows.collect()) == [(2, 2), (4, 4)]
    rows, row = corpus_pipeline.with_rows(documents([(4, "a"), (4, "b"), (None, "c")]))
    assert len({r[row] for r in rows.collect()}) == 3


def test_dropping_ids_is_exact_when_the_bitmap_is_full(documents, monkeypatch):
    monkeypatch.setattr(id_filter, "FILTER_BITS", 15)
    docs = documents([(k, str(k)) for k in range(40_000)] + [(None, "kept"), (1, "again")])
    rejected = docs.where("doc_id % 2 = 1").select("doc_id")
    left = id_filter.without_ids(docs, rejected)
    assert left.count() == 20_001 and left.where("doc_id % 2 = 1").count() == 0

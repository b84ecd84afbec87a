"""From raw documents to training batches, in five stages.

Low-quality documents go, one document of each near-duplicate group stays,
documents that hold benchmark items go, personal values get pseudonyms, and
what is left forms training batches of like length.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame; all but
the last keep the columns of ``documents``.  Stages handle null and empty
texts, repeated rows and empty tables as the operators they call say.  Copies
and benchmark items are looked for row by row, so documents may lack a
``doc_id`` or share one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.decontamination import find_benchmark_items
from lotwise.llm.id_filter import without_ids
from lotwise.llm.jobs import PIECE_MODEL, pseudonym_key, table, tokenizer_file
from lotwise.llm.length_buckets import bucket_batches
from lotwise.llm.near_duplicates import near_duplicate_groups
from lotwise.llm.pseudonyms import replace_personal_values
from lotwise.llm.quality import keep_quality
from lotwise.llm.storage import stored, unused_name


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score passes."""
    return keep_quality(docs, table(spark, sf_dir, "labels"))


def with_rows(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` with an id of its own for each row, and the name of that column.

    ``doc_id`` serves where all rows have different ones.  Otherwise rows are
    numbered and stored, so that the numbers stay the same.
    """
    row = unused_name(docs, "row")
    if dict(docs.dtypes)["doc_id"] in ("int", "bigint") and docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").isEmpty():
        return docs.withColumn(row, F.col("doc_id").cast("long")), row
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "rows"), row


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the lowest ``doc_id`` in each near-duplicate group; of equal rows without words, one."""
    rows, row = with_rows(docs)
    texts = rows.select(F.col(row).alias("row"), "doc_id", "text")
    groups = near_duplicate_groups(texts.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id")
    words = F.coalesce(F.col("text").rlike(r"[^ \t-\r]"), F.lit(False))
    named = texts.select("row", "doc_id", words.alias("words"), F.when(~words, F.col("text")).alias("blank")).join(groups, "row")
    group = F.when(F.col("words"), F.col("component_id")).otherwise(F.col("doc_id")).alias("group")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first")
    kept = named.groupBy("words", "blank", group).agg(first).select("first.row")
    dropped = texts.select("row").join(kept, "row", "left_anti").withColumnRenamed("row", row)
    return without_ids(rows, dropped, row).select(docs.columns)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    rows, row = with_rows(docs)
    found = find_benchmark_items(rows.select(F.col(row).alias("doc_id"), "text"), table(spark, sf_dir, "benchmark"))
    return without_ids(rows, found.select(F.col("doc_id").alias(row)), row).select(docs.columns)


def hide_personal_values(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with pseudonyms for personal values and ``n_chars`` counted again."""
    changed = replace_personal_values(docs, pseudonym_key(spark), unused_name(docs, "n_replaced")).select(docs.columns)
    return changed.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def form_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of all documents, in length buckets and token-budget batches."""
    return bucket_batches(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_items),
    ("personal_values", hide_personal_values),
    ("batches", form_batches),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each reads what the one before it has written."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs

"""Jobs over the tables of a data folder, one for each operator of this package."""

from __future__ import annotations

import os
import secrets
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.llm.alignment import align, with_link_counts
from lotwise.llm.decontamination import find_benchmark_items
from lotwise.llm.hidden_markov import score_texts
from lotwise.llm.length_buckets import bucket_batches
from lotwise.llm.manifest import document_leaves, prove
from lotwise.llm.near_duplicates import near_duplicate_groups
from lotwise.llm.packing import pack_documents
from lotwise.llm.pseudonyms import replace_personal_values
from lotwise.llm.quality import score_quality
from lotwise.llm.slot_sharding import edit_slot_map, place_in_shards, save_slot_map, sized
from lotwise.llm.storage import stored
from lotwise.llm.token_counts import count_tokens
from lotwise.llm.top_scores import integer_vectors, top_scores
from lotwise.session import new_location
from lotwise.sources.tables import table_path

OVER_LIMIT = 4096
KEY_SETTING = "spark.lotwise.pseudonym.key"
SHARDS = 16
RANKS, RANKS_END = "byte_bpe_50k.tiktoken", 50256
PIECE_MODEL = "piece_bpe_32k.model"
BYTE_LEVEL = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable ``TOKENIZER_DIR`` names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key(spark: SparkSession) -> bytes:
    """The secret in ``spark.lotwise.pseudonym.key``; if unset, one is drawn that lasts as long as the session."""
    if not spark.conf.get(KEY_SETTING, ""):
        warnings.warn(f"{KEY_SETTING} is not set: pseudonyms of this session will not match those of others", stacklevel=2)
        spark.conf.set(KEY_SETTING, secrets.token_hex(32))
    return spark.conf.get(KEY_SETTING).encode()


def length_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training sequences of all documents in length buckets and token-budget batches."""
    return bucket_batches(table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL))


def document_pseudonyms(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with personal numbers, dates and addresses replaced by pseudonyms."""
    return replace_personal_values(table(spark, data_dir, "documents"), pseudonym_key(spark))


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document, by sets of four-word shingles."""
    return near_duplicate_groups(table(spark, data_dir, "documents"), width=4, percent=80)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact token counts of all documents, and which ones pass the limit of a training sequence."""
    counted = count_tokens(table(spark, data_dir, "documents"), tokenizer_file(PIECE_MODEL))
    return counted.withColumn("over_limit", counted.n_tokens > OVER_LIMIT)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, and the items they hold."""
    return find_benchmark_items(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """A quality score for every document, learnt from the labelled ones."""
    return score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def packed_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed token sequences of fixed length."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_file(RANKS), end_id=RANKS_END)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, by way of a stored slot map."""
    records = stored(sized(table(spark, data_dir, "documents")), "sized")
    slot_map = save_slot_map(edit_slot_map(records, SHARDS), new_location(spark, "slot-maps"))
    return place_in_shards(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.col("version").alias("map_version"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth one."""
    vectors = integer_vectors(table(spark, data_dir, "embeddings"))
    return top_scores(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document by a hidden Markov model learnt from nine tenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return score_texts(table(spark, data_dir, "documents"), held_out)


def document_proofs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in a Merkle manifest by source, and whether its copy without line breaks is found out.

    The copies stand for a damaged store: about half of all documents, chosen
    by their ids, lose the line breaks in their texts.
    """
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text_now = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    proofs = prove(document_leaves(table(spark, data_dir, "documents"), text_now))
    siblings = F.array_join(F.zip_with("before", "after", lambda a, b: F.concat(a, b)), "")
    return proofs.select(
        "doc_id", F.col("digest").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        F.col("folded").alias("folded_root"), (F.col("folded") == F.col("root")).alias("verified"),
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how common their links are in all documents."""
    aligned = align(table(spark, data_dir, "documents"), tokenizer_file(BYTE_LEVEL), tokenizer_file(PIECE_MODEL))
    groups = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(stored(aligned.withColumn("groups_sha256", groups).drop("groups"), "aligned"))

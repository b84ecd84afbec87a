"""Streaming 60-minute thinning of the rate feed, per currency pair.

Quotes can land after later-fetched ones, and the 60-minute rule is
defined in ``fetched_at`` order, so a late quote can change which later
quotes are kept.  The state per pair is the pair's distinct quotes
(fetch time, id, rate -- a rate feed, small next to the ledger), and each
micro-batch re-thins the pairs it touched and emits their full kept set.
Readers take, per pair, the set from the latest batch that touched it, so
the sink's content always equals thinning the whole feed seen so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType, StructField, StructType

from lotwise.functions.exprs import MICROS_PER_MINUTE
from lotwise.operators.rates import TTL_MINUTES, parse_rate_quotes
from lotwise.streaming.common import batch_writer

KEPT_SCHEMA = StructType(
    [
        StructField("pair", StringType()),
        StructField("id", LongType()),
        StructField("us", LongType()),
        StructField("rate", DoubleType()),
    ]
)

_STATE = StructType(
    [
        StructField("us", ArrayType(LongType())),
        StructField("ids", ArrayType(LongType())),
        StructField("rates", ArrayType(DoubleType())),
    ]
)


def _thin(ttl_micros: int):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        seen = {}
        if state.exists:
            us, ids, rates = state.get
            seen = {i: (t, r) for t, i, r in zip(us, ids, rates)}
        for pdf in batches:
            for t, i, r in zip(pdf["us"].tolist(), pdf["id"].tolist(), pdf["rate"].tolist()):
                seen.setdefault(i, (t, r))
        ordered = sorted((t, i, r) for i, (t, r) in seen.items())
        kept, last = [], None
        for t, i, r in ordered:
            if last is None or t - last >= ttl_micros:
                kept.append((t, i, r))
                last = t
        state.update(([t for t, _, _ in ordered], [i for _, i, _ in ordered], [r for _, _, r in ordered]))
        yield pd.DataFrame(
            {
                "pair": [key[0]] * len(kept),
                "id": pd.array([i for _, i, _ in kept], dtype="Int64"),
                "us": pd.array([t for t, _, _ in kept], dtype="Int64"),
                "rate": [r for _, _, r in kept],
            }
        )

    return fn


def thinning_stream(payloads: DataFrame, sink: str, checkpoint: str, ttl_minutes: int = TTL_MINUTES):
    """Parse payloads as they land and keep each pair's thinned quote set current."""
    quotes = parse_rate_quotes(payloads).select("pair", "id", F.unix_micros("fetched_at").alias("us"), "rate")
    kept = quotes.groupBy("pair").applyInPandasWithState(
        _thin(ttl_minutes * MICROS_PER_MINUTE), KEPT_SCHEMA, _STATE, "append", GroupStateTimeout.NoTimeout
    )
    writer = batch_writer({"kept": sink}, lambda df, _id: {"kept": df})
    return kept.writeStream.foreachBatch(writer).option("checkpointLocation", checkpoint)


def current_kept(written: DataFrame) -> DataFrame:
    """Per pair, the kept set from the latest batch that touched the pair."""
    latest = written.groupBy(F.col("pair").alias("_p")).agg(F.max("batch").alias("_b"))
    return written.join(latest, (F.col("pair") == F.col("_p")) & (F.col("batch") == F.col("_b"))).select(
        "pair", "id", F.timestamp_micros("us").alias("fetched_at"), "rate"
    )

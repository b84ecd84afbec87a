"""Exchange rates: quotes from landed provider responses and their use.

The rate provider's responses land as raw payloads.  A usable quote is a
successful response (status 200) whose JSON object holds, under
``rates.<currency>``, a JSON number above 0; the currency is the part of the
pair after '/'.  A 60-minute cache decides which quotes a reader would have
seen: a quote is kept only when 60 minutes have passed since the last kept
one, and each kept quote restarts the clock.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampType

from lotwise.functions.exprs import MICROS_PER_DAY, MICROS_PER_MINUTE, minutes_between, utc_date
from lotwise.operators.folds import Fold, sorted_fold
from lotwise.operators.validate import distinct_records
from lotwise.session import materialize

TTL_MINUTES = 60
SPAN_MICROS = 30 * MICROS_PER_DAY
FIRST_MICROS = -(1 << 62)  # before any timestamp

# Variant types that hold a JSON number.
_NUMERIC_VARIANT = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

QUOTE_SCHEMA = StructType(
    [
        StructField("pair", StringType()),
        StructField("id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("rate", DoubleType()),
    ]
)


def parse_rate_quotes(payloads: DataFrame) -> DataFrame:
    """``id, pair, fetched_at, rate`` for every usable response, repeats once."""
    distinct = distinct_records(payloads, "id").filter(F.col("status") == 200)
    doc = F.try_parse_json("payload")
    rates = F.try_variant_get(doc, "$.rates", "map<string,variant>")
    quote = F.element_at(rates, F.substring_index("pair", "/", -1))
    numeric = F.schema_of_variant(quote).rlike(_NUMERIC_VARIANT)
    value = F.try_variant_get(quote, "$", "double")
    parsed = distinct.select(
        "id", "pair", "fetched_at", F.when(numeric, value).alias("rate")
    )
    return parsed.filter(F.col("rate") > 0)


def latest_rate(quotes: DataFrame) -> DataFrame:
    """Per pair the quote with the greatest ``fetched_at``, ties by greatest id.

    A grouped ``max_by`` with partial aggregation: each map task keeps one
    candidate per pair, so a pair holding most quotes costs nothing extra.
    """
    best = quotes.groupBy("pair").agg(
        F.max_by(F.struct("id", "fetched_at", "rate"), F.struct("fetched_at", "id")).alias("q")
    )
    return best.select("pair", "q.id", "q.fetched_at", "q.rate")


def _span_steps(ttl: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """Where the last kept quote of one pair's span of time falls, for every time at which its first may be kept."""

    def steps(span: pd.DataFrame) -> pd.DataFrame:
        times = np.unique(span["_us"].to_numpy())
        # The clock of an earlier span stops within the first ``ttl`` of this one.
        first = np.arange(min(len(times), np.searchsorted(times, span["_span"].iloc[0] + ttl) + 1))
        following = np.searchsorted(times, times + ttl)
        last = first
        while (goes_on := following[last] < len(times)).any():
            last = np.where(goes_on, following[last], last)
        ends = np.append(last[1:] != last[:-1], True)
        return pd.DataFrame({"pair": span["pair"].iloc[0], "_span": span["_span"].iloc[0], "_until": times[first][ends], "_last": times[last][ends]})

    return steps


def _chain_spans(ttl: int) -> Fold:
    """From the steps of a pair's spans in order, the time from which each span may keep a quote."""

    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pair = settled = None
        start = FIRST_MICROS
        for batch in batches:
            found = []
            for own, span, until, last in batch[["pair", "_span", "_until", "_last"]].itertuples(index=False, name=None):
                if own != pair:
                    pair, settled, start = own, None, FIRST_MICROS
                if span != settled and until >= start:
                    found.append((own, span, start))
                    settled, start = span, last + ttl
            yield pd.DataFrame(found, columns=["pair", "_span", "_from"])

    return chain


def _keep_within_spans(ttl: int) -> Fold:
    def keep(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, start = None, 0
        for batch in batches:
            kept = []
            for pair, span, at, begins in batch[["pair", "_span", "_us", "_from"]].itertuples(index=False, name=None):
                if (pair, span) != current:
                    current, start = (pair, span), begins
                kept.append(at >= start)
                if kept[-1]:
                    start = at + ttl
            yield batch.loc[pd.Series(kept, index=batch.index, dtype=bool), QUOTE_SCHEMA.names]

    return keep


def thin_quotes(quotes: DataFrame, ttl_minutes: int = TTL_MINUTES) -> DataFrame:
    """Quotes a ``ttl_minutes`` cache would have kept, per pair.

    Each kept quote restarts the clock, so the quotes of a month depend on the
    last one kept before.  Every span of 30 days of a pair is therefore worked
    out in parallel for all times at which that clock may stop; a short pass
    over these results finds the time that holds, and the spans then keep
    their quotes in parallel too.  No task holds a whole pair.
    """
    ttl = ttl_minutes * MICROS_PER_MINUTE
    at = F.unix_micros("fetched_at")
    span = at - F.pmod(at, F.lit(SPAN_MICROS))
    rows = materialize(quotes.select("pair", "id", "fetched_at", "rate", at.alias("_us"), span.alias("_span")))
    steps = rows.select("pair", "_span", "_us").groupBy("pair", "_span").applyInPandas(_span_steps(ttl), "pair string, _span long, _until long, _last long")
    starts = sorted_fold(steps, ["pair"], ["_span", "_until"], _chain_spans(ttl), "pair string, _span long, _from long")
    return sorted_fold(rows.join(starts, ["pair", "_span"]), ["pair", "_span"], ["_us", "id"], _keep_within_spans(ttl), QUOTE_SCHEMA)


def previous_in_order(df: DataFrame, group: str, chunk: str, order: list[str], cols: list[str]) -> DataFrame:
    """Attach the previous row's ``cols`` (as ``prev_<col>``) within ``group``.

    A plain ``lag`` over ``partitionBy(group)`` would put a whole group --
    a currency pair holding nearly every quote -- into one task.  Here the
    group is split into ordered chunks (for example days): ``lag`` runs
    within each (group, chunk), and the first row of a chunk takes the last
    row of the nearest earlier chunk from a small per-chunk summary.
    ``chunk`` must be non-decreasing along ``order``.
    """
    w = Window.partitionBy(group, chunk).orderBy(*order)
    inner = df.select(
        "*",
        *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols],
        (F.row_number().over(w) == 1).alias("_first"),
    )
    last_of_chunk = df.groupBy(group, chunk).agg(
        F.max_by(F.struct(*cols), F.struct(*order)).alias("_last")
    )
    wc = Window.partitionBy(group).orderBy(chunk)
    carry = last_of_chunk.select(
        F.col(group).alias("_g"), F.col(chunk).alias("_c"), F.lag("_last").over(wc).alias("_carry")
    )
    joined = inner.join(carry, (F.col(group) == F.col("_g")) & (F.col(chunk) == F.col("_c")), "left")
    return joined.select(
        *df.columns,
        *[
            F.when(F.col("_first"), F.col(f"_carry.{c}")).otherwise(F.col(f"prev_{c}")).alias(f"prev_{c}")
            for c in cols
        ],
    )


def rate_gaps(quotes: DataFrame, ttl_minutes: int = TTL_MINUTES) -> DataFrame:
    """Consecutive quotes of a pair at least ``ttl_minutes`` apart."""
    q = quotes.withColumn("_day", utc_date("fetched_at"))
    prev = previous_in_order(q, "pair", "_day", ["fetched_at", "id"], ["fetched_at"])
    gap = minutes_between("fetched_at", "prev_fetched_at")
    return prev.filter(gap >= ttl_minutes).select(
        "pair",
        F.col("prev_fetched_at").alias("gap_start"),
        F.col("fetched_at").alias("gap_end"),
        gap.alias("gap_minutes"),
    )


def daily_quantiles(quotes: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of the rate per pair and UTC day.

    ``percentile_approx`` keeps a bounded sketch per group and returns values
    that occur in the group; with ``accuracy`` 10,000 the rank error is at
    most 0.01% of the group size.
    """
    pct = F.percentile_approx("rate", [0.05, 0.5, 0.95], accuracy)
    agg = quotes.groupBy("pair", utc_date("fetched_at").alias("day")).agg(
        F.count(F.lit(1)).alias("quotes"),
        pct.alias("_p"),
        F.min("rate").alias("min_rate"),
        F.max("rate").alias("max_rate"),
    )
    return agg.select(
        "pair",
        "day",
        "quotes",
        F.col("_p")[0].alias("p05"),
        F.col("_p")[1].alias("p50"),
        F.col("_p")[2].alias("p95"),
        "min_rate",
        "max_rate",
    )


def quote_validity(kept: DataFrame) -> DataFrame:
    """Each kept quote with the time the next kept one replaced it.

    Kept quotes are at least 60 minutes apart, so a pair has at most 24 a
    day: the per-pair window runs over a table bounded by the time span,
    not by the data volume.
    """
    w = Window.partitionBy("pair").orderBy("fetched_at", "id")
    return kept.select("pair", "id", "fetched_at", "rate", F.lead("fetched_at").over(w).alias("valid_until"))


def rate_as_of(rows: DataFrame, ts_col: str, kept: DataFrame) -> DataFrame:
    """Attach to each row the latest kept quote (of one pair) at or before ``ts_col``.

    As-of join without a window over the fact side: each quote is valid
    from its ``fetched_at`` until the next one (the last one until the
    rows' last day); validity intervals are cut into UTC days and
    equi-joined to the rows on the day, and the range predicate picks the
    one quote in force, so the work spreads by day.  Adds ``quote_id,
    quote_rate, quote_fetched_at, quote_age_minutes``.
    """
    last_day = rows.agg(F.max(utc_date(ts_col))).first()[0]
    valid = quote_validity(kept)
    until_day = F.coalesce(utc_date("valid_until"), F.lit(last_day).cast("date"), utc_date("fetched_at"))
    days = valid.select(
        F.col("id").alias("_qid"),
        F.col("fetched_at").alias("_qts"),
        F.col("rate").alias("_qrate"),
        F.col("valid_until").alias("_quntil"),
        F.explode(F.sequence(utc_date("fetched_at"), F.greatest(utc_date("fetched_at"), until_day))).alias("_qday"),
    )
    ts = F.col(ts_col)
    in_force = (
        (F.col("_day") == F.col("_qday"))
        & (F.col("_qts") <= ts)
        & (F.col("_quntil").isNull() | (ts < F.col("_quntil")))
    )
    matched = rows.withColumn("_day", utc_date(ts_col)).join(days, in_force, "left")
    return matched.select(
        *rows.columns,
        F.col("_qid").alias("quote_id"),
        F.col("_qrate").alias("quote_rate"),
        F.col("_qts").alias("quote_fetched_at"),
        minutes_between(ts, F.col("_qts")).alias("quote_age_minutes"),
    )

"""Jobs over the exchange-rate feed (``rate_payloads``) and lot records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotwise.operators import rates as R
from lotwise.operators.validate import distinct_records
from lotwise.sources.tables import read_table, write_table

LOT_PAIR = "AUD/PHP"


def _quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.parse_rate_quotes(read_table(spark, data_dir, "rate_payloads"))


def parse_rate_quotes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The quote log: successful, numeric, positive quotes, repeats once."""
    out = _quotes(spark, data_dir)
    if out_dir:
        write_table(out, out_dir, "rate_quotes")
    return out


def latest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current rate per pair: the most recently fetched quote."""
    return R.latest_rate(_quotes(spark, data_dir))


def thin_rate_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quotes a 60-minute cache would have kept, per pair."""
    return R.thin_quotes(_quotes(spark, data_dir))


def rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stretches of 60 minutes or more without a usable quote, per pair."""
    return R.rate_gaps(_quotes(spark, data_dir))


def daily_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile of the rate per pair and UTC day."""
    return R.daily_quantiles(_quotes(spark, data_dir))


def fill_lot_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate for each lot add record: its own, else the cached quote at arrival.

    ``source`` is 'explicit' for a stated rate, 'cache' for a quote under 60
    minutes old at arrival, 'fallback' for an older one, null when no quote
    preceded the record.
    """
    adds = distinct_records(read_table(spark, data_dir, "lot_changes")).filter(F.col("op") == "add")
    kept = R.thin_quotes(_quotes(spark, data_dir).filter(F.col("pair") == LOT_PAIR))
    looked = R.rate_as_of(adds.select("seq", "lot_id", "exchange_rate", "received_at"), "received_at", kept)
    explicit = F.col("exchange_rate").isNotNull() & (F.col("exchange_rate") != 0)
    source = (
        F.when(explicit, F.lit("explicit"))
        .when(F.col("quote_id").isNull(), F.lit(None).cast("string"))
        .when(F.col("quote_age_minutes") < R.TTL_MINUTES, F.lit("cache"))
        .otherwise(F.lit("fallback"))
    )
    return looked.select(
        "seq",
        "lot_id",
        F.when(explicit, F.col("exchange_rate")).otherwise(F.col("quote_rate")).alias("rate"),
        source.alias("source"),
        F.when(explicit, F.lit(None).cast("long")).otherwise(F.col("quote_id")).alias("quote_id"),
    )

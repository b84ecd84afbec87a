"""Judge web captures by the block lists that held when they were fetched.

List changes are dated: an entry is added, perhaps removed, added again.
Each change therefore holds from its own date until the next change of the
same entry.  A capture meets the changes of its host, of all parent domains
and of its exact address that were in force at its fetch time.

Only built-in functions are used.  Intervals are divided by calendar month and
joined on entry and month, so a busy host spreads over its months and a long
history is not read again for every capture.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def url_host(url: Column) -> Column:
    """Host of an absolute address: lower case, without user, port or last dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@\s]+?)\.?(?::\d*)?(?:[/?#\s]|$)", 1)
    return F.nullif(host, F.lit(""))


def url_address(url: Column) -> Column:
    """Host and path in lower case, without scheme, query, fragment and last slash."""
    path = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://[^/?#]*(/[^?#\s]*)", 1)
    return F.concat(url_host(url), F.regexp_replace(path, "/+$", ""))


def entries_for(url: Column) -> Column:
    """All entries that could cover an address: its host, each parent domain of two labels or more, and itself."""
    labels = F.split(url_host(url), r"\.")
    size = F.size(labels)
    domains = F.transform(F.sequence(F.lit(1), F.greatest(F.lit(1), size - 1)), lambda k: F.array_join(F.slice(labels, k, size), "."))
    return F.array_distinct(F.array_append(domains, url_address(url)))


def validity_intervals(changes: DataFrame) -> DataFrame:
    """``entry, category, blocked, valid_from, valid_to`` from dated changes (``entry, category, action, changed_at``).

    ``action`` is ``add`` or ``remove``.  A change holds until the next one of
    the same entry and category, the last one for good (null ``valid_to``).
    Of changes at the same time, a removal counts.  Changes without entry or
    time are ignored; a null category is one of its own.
    """
    entry = F.lower(F.trim("entry"))
    known = changes.where("changed_at is not null and action in ('add', 'remove')").where(F.length(entry) > 0)
    once = known.groupBy(entry.alias("entry"), "category", "changed_at").agg((F.max("action") == "add").alias("blocked"))
    following = F.lead("changed_at").over(Window.partitionBy("entry", "category").orderBy("changed_at"))
    return once.select("entry", "category", "blocked", F.col("changed_at").alias("valid_from"), following.alias("valid_to"))


def judge_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """``page_id, host, fetched_at, blocked, entries, categories`` for every capture (``page_id, url, fetched_at``).

    ``entries`` and ``categories`` are the distinct entries that blocked the
    capture at ``fetched_at`` and their categories, in order.  A capture
    without host or fetch time is not blocked.  Repeated captures have a row
    each, with equal verdicts; other columns are ignored.
    """
    month = lambda t: F.year(t) * 12 + F.month(t)
    seen = captures.select("page_id", F.col("url").cast("string").alias("url"), F.col("fetched_at").cast("timestamp").alias("fetched_at"))
    last = F.lit(seen.agg(F.max("fetched_at")).first()[0]).cast("timestamp")
    held = validity_intervals(changes).where(F.col("blocked") & (F.col("valid_from") <= last))
    until = F.least(F.coalesce("valid_to", last), last)
    monthly = held.withColumn("month", F.explode(F.sequence(month("valid_from"), month(until)))).drop("blocked")
    asked = seen.where(url_host(F.col("url")).isNotNull() & F.col("fetched_at").isNotNull()).select(
        "page_id", "url", "fetched_at", month("fetched_at").alias("month"), F.explode(entries_for(F.col("url"))).alias("entry")
    )
    met = asked.join(monthly, ["entry", "month"]).where("valid_from <= fetched_at and (valid_to is null or fetched_at < valid_to)")
    found = met.groupBy("page_id", "url", "fetched_at").agg(
        F.array_sort(F.collect_set("entry")).alias("entries"), F.array_sort(F.collect_set("category")).alias("categories")
    )
    found = found.withColumnsRenamed({"page_id": "found_id", "url": "found_url", "fetched_at": "found_at"})
    same = F.col("page_id").eqNullSafe(F.col("found_id")) & (F.col("url") == F.col("found_url")) & (F.col("fetched_at") == F.col("found_at"))
    none = F.array().cast("array<string>")
    return seen.join(found, same, "left").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        "fetched_at",
        F.col("entries").isNotNull().alias("blocked"),
        F.coalesce("entries", none).alias("entries"),
        F.coalesce("categories", none).alias("categories"),
    )

"""Column expressions shared by the operators.

Each function returns a ``Column``; nothing here runs Python per row, so
every expression stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the ledger's text rules define it: ASCII controls
# (tab, line feed, vertical tab, form feed, carriage return), every Unicode
# space, line and paragraph separator, and the byte-order mark.
WHITE = r"[\s\p{Z}\x{FEFF}]"

# Numeric prefixes used when reading spreadsheet cells: a float is an
# optional sign, digits with an optional fraction (or a leading-dot
# fraction) and an optional exponent; an integer is an optional sign and
# digits.
FLOAT_PREFIX = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
INT_PREFIX = r"^[+-]?[0-9]+"

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: str | Column) -> Column:
    """Trim leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(col(c), f"^{WHITE}+|{WHITE}+$", "")


def is_blank(c: str | Column) -> Column:
    """True for null or text that is empty after trimming."""
    return col(c).isNull() | (utrim(c) == "")


def empty_to_null(c: str | Column) -> Column:
    """Null for null or empty text, the text itself otherwise."""
    return F.when(col(c) != "", col(c))


def falsy_number(c: str | Column) -> Column:
    """Required-number test: null and zero both count as missing."""
    return col(c).isNull() | (col(c) == 0)


def falsy_text(c: str | Column) -> Column:
    """Required-text test: null and the empty string count as missing."""
    return col(c).isNull() | (col(c) == "")


def strict_date(c: str | Column) -> Column:
    """Parse text that is exactly a real calendar date written YYYY-MM-DD.

    Padded text, other layouts and impossible dates (2024-02-30) give null.
    """
    text = col(c)
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    return F.when(
        text.rlike(ISO_DATE) & (F.date_format(parsed, "yyyy-MM-dd") == text), parsed
    )


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(col(ts)) / F.lit(float(MICROS_PER_DAY))).cast("int")
    )


def minutes_between(later: str | Column, earlier: str | Column) -> Column:
    """Difference of two timestamps in minutes, as a double."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(float(MICROS_PER_MINUTE))


def landed_cost(
    unit_price_aud: str | Column = "unit_price_aud",
    exchange_rate: str | Column = "exchange_rate",
    shipping_aud: str | Column = "shipping_aud",
    customs_php: str | Column | None = "customs_php",
    quantity: str | Column = "quantity",
) -> Column:
    """Landed cost of one unit in pesos.

    ``unit_price_aud * rate + shipping_aud * rate / quantity + customs_php /
    quantity``, evaluated left to right in doubles: the unit price is per
    unit in AUD, shipping is per lot in AUD and customs per lot in PHP.
    A zero quantity gives null instead of an error.
    """
    u, r, s, q = col(unit_price_aud), col(exchange_rate), col(shipping_aud), col(quantity)
    cost = u * r + F.try_divide(s * r, q.cast("double"))
    if customs_php is not None:
        cost = cost + F.try_divide(col(customs_php), q.cast("double"))
    return cost


def margin_pct(profit: str | Column, revenue: str | Column) -> Column:
    """``profit / revenue * 100`` when revenue is positive, else 0."""
    p, r = col(profit), col(revenue)
    return F.when(r > 0, p / r * F.lit(100.0)).otherwise(F.lit(0.0))


def stock_status(stock: str | Column, threshold: int = 5) -> Column:
    """'out_of_stock' at 0, 'low' below the threshold, otherwise 'in_stock'."""
    s = col(stock)
    return (
        F.when(s == 0, F.lit("out_of_stock"))
        .when(s < threshold, F.lit("low"))
        .otherwise(F.lit("in_stock"))
    )


def lot_status(remaining: str | Column, quantity: str | Column) -> Column:
    """'Depleted' with nothing left, 'Partial' below the bought quantity, else 'Full'."""
    r, q = col(remaining), col(quantity)
    return F.when(r == 0, F.lit("Depleted")).when(r < q, F.lit("Partial")).otherwise(F.lit("Full"))


def float_prefix(c: str | Column) -> Column:
    """Read the longest leading float of a text cell; null when there is none."""
    text = F.regexp_extract(col(c), FLOAT_PREFIX, 0)
    return F.when(text != "", text.try_cast("double"))


def int_prefix(c: str | Column) -> Column:
    """Read the leading integer of a text cell; null when there is none."""
    text = F.regexp_extract(col(c), INT_PREFIX, 0)
    return F.when(text != "", text.try_cast("long"))


def float_leftover(c: str | Column) -> Column:
    """True when a non-empty cell holds more than its float prefix."""
    text = col(c)
    return (text != "") & (F.length(F.regexp_extract(text, FLOAT_PREFIX, 0)) < F.length(text))


def int_leftover(c: str | Column) -> Column:
    """True when a non-empty cell holds more than its integer prefix."""
    text = col(c)
    return (text != "") & (F.length(F.regexp_extract(text, INT_PREFIX, 0)) < F.length(text))


def sku_base(name: str | Column) -> Column:
    """SKU stem of a product name.

    Upper-case with full Unicode rules, keep only A-Z, 0-9 and white space,
    trim, turn each white-space run into '-', keep 20 characters.
    """
    kept = F.regexp_replace(F.upper(col(name)), r"[^A-Z0-9\s\p{Z}\x{FEFF}]", "")
    dashed = F.regexp_replace(utrim(kept), f"{WHITE}+", "-")
    return F.substring(dashed, 1, 20)

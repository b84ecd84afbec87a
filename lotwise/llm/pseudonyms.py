"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Every value found is checked (card check digits, byte ranges, calendar days)
and replaced by another valid value of the same kind.  The replacement is a
keyed permutation of all values of that kind: a Feistel network over the two
halves of the value.  So equal values get equal pseudonyms in every document,
different values stay different, and only the holder of the key can go back.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections.abc import Callable, Iterator
from datetime import date

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwise.llm.storage import limit_batches, unused_name

ROUNDS = 10
LONG = 192
"""Characters up to which the halves of a value are permuted as one number each."""
_FIRST_DAY, _DAYS = date(1900, 1, 1).toordinal(), 270 * 271
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)

_EMAIL = r"(?P<email>[A-Za-z0-9][A-Za-z0-9._%+-]*@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,})"
PERSONAL = re.compile(
    # Inside a run of characters, an email would have been found from the start of the run.
    r"(?<![A-Za-z0-9])(?<![A-Za-z0-9][._%+-])"
    + _EMAIL
    + r"""
    | (?P<secret>\bAKIA[A-Z0-9]{16}\b | (?<![A-Za-z0-9])(?i:password|passwd|secret|token|api_key)\s*[=:]\s*["']?[^\s"']{8,})
    | (?<![\w.+-])(?:
        (?P<address>\d{1,3}(?:\.\d{1,3}){3})(?!\.?\d)
      | (?P<day>\d{4}-\d\d-\d\d | \d\d?/\d\d?/\d{4} | \d\d?\.\d\d?\.\d{4})(?![\w-])
      | (?P<social>\d{3}-\d\d-\d{4})(?![\w-])
      | (?P<phone>(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\)[ ]?|\d{3}[ .-])\d{3}[ .-]?\d{4} | \+\d{1,3}(?:[ .-]\d)?(?:[ .-]?\d{2,4}){2,5}
          | (?:\(0\d\d?\)[ ]?|0\d\d?[ -])\d{4}[ -]?\d{4} | 04\d\d[ .-]?\d{3}[ .-]?\d{3})(?!\w)
      | (?P<card>\d(?:[ -]?\d){12,18})(?!\w)
    )""",
    re.VERBOSE,
)
_NEXT_EMAIL = re.compile(r"(?:[._%+-]*+)" + _EMAIL)
_DIGITS = re.compile(r"\d+")
_CARDS = [
    re.compile(rf"(?:{layout})(?!\w)")
    for layout in (
        r"\d{13,19}",
        r"6\d{3}(?:[ -]\d{4}){3}[ -]\d{3}",
        r"\d{4}(?:[ -]\d{4}){2}[ -]\d{1,4}",
        r"\d{4}[ -]\d{6}[ -]\d{4,5}",
        r"\d{4}(?:[ -]\d{3}){3}",
    )
]
"""How cards are written.  They come before any other grouping, since an expiry date or a code may follow."""

_COUNTRY = re.compile(r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})")
"""Country calling codes: one digit for zones 1 and 7, the two-digit codes, and three digits for all others."""

MAY_HOLD = r"[0-9@]|AKIA|(?i:password|passwd|secret|token|api_key)"
"""What every text with a match of :data:`PERSONAL` contains, for a quick test before the search."""


def permute(key: bytes, kind: str, left: int, right: int, lefts: int, rights: int) -> tuple[int, int]:
    """A keyed permutation of the pairs with ``left < lefts`` and ``right < rights``."""
    for k in range(0, ROUNDS, 2):
        left = (left + _draw(key, kind, k, right, rights)) % lefts
        right = (right + _draw(key, kind, k + 1, left, lefts)) % rights
    return left, right


def _draw(key: bytes, kind: str, k: int, value: int, values: int) -> int:
    said = f"{kind}:{k}:{value}:{values}".encode()
    size = 32 if max(value, values) < 1 << 128 else 64
    return int.from_bytes(hashlib.blake2b(said, key=hashlib.sha256(key).digest(), digest_size=size).digest(), "big")


def permute_characters(key: bytes, kind: str, text: str, alphabets: tuple[str, ...] = _ALPHABETS) -> str:
    """Permute the letters and digits of ``text``; each stays in its alphabet."""
    places = [(k, a) for k, c in enumerate(text) for a in alphabets if c in a]
    if len(places) > LONG:
        return _permute_long(key, kind, text, places)
    sides = []
    for side in (places[: len(places) // 2], places[len(places) // 2 :]):
        value, values = 0, 1
        for k, a in side:
            value, values = value * len(a) + a.index(text[k]), values * len(a)
        sides.append((side, value, values))
    (_, left, lefts), (_, right, rights) = sides
    out = list(text)
    for (side, _, _), value in zip(sides, permute(key, kind, left, right, lefts, rights), strict=True):
        for k, a in reversed(side):
            value, at = divmod(value, len(a))
            out[k] = a[at]
    return "".join(out)


def _permute_long(key: bytes, kind: str, text: str, places: list[tuple[int, str]]) -> str:
    """The same network with a draw for each character, as numbers of any length would take too long."""
    out, half = list(text), len(places) // 2
    sides = places[:half], places[half:]
    for k in range(ROUNDS):
        side, other = sides[k % 2], sides[1 - k % 2]
        said = f"{kind}:{k}:{''.join(out[at] for at, _ in other)}".encode()
        seed = hashlib.blake2b(said, key=hashlib.sha256(key).digest()).digest()
        draws = memoryview(hashlib.shake_256(seed).digest(4 * len(side))).cast("I")
        for (at, a), draw in zip(side, draws, strict=True):
            out[at] = a[(a.index(out[at]) + draw) % len(a)]
    return "".join(out)


def _permute_alike(key: bytes, kind: str, text: str, trait: Callable[[str], object]) -> str:
    """A permutation of the texts that share a trait: others on the way are passed over."""
    wanted, new = bool(trait(text)), permute_characters(key, kind, text)
    while bool(trait(new)) != wanted:
        new = permute_characters(key, kind, new)
    return new


def _check_digit(digits: str) -> str:
    """The last digit that makes a card number valid (Luhn)."""
    twice = (int(c) * 2 for c in digits[::-2])
    total = sum(x - 9 if x > 9 else x for x in twice) + sum(int(c) for c in digits[-2::-2])
    return str(-total % 10)


def _in_shape(shape: str, digits: str) -> str:
    """``shape`` with its digits replaced in order."""
    new = iter(digits)
    return re.sub(r"\d", lambda _: next(new), shape)


def _card(key: bytes, found: str) -> str | None:
    digits = re.sub(r"\D", "", found)
    if _check_digit(digits[:-1]) != digits[-1]:
        return None
    new = permute_characters(key, "card", digits[:-1])
    return _in_shape(found, new + _check_digit(new))


def _phone(key: bytes, found: str) -> str | None:
    """The number within its country is permuted, so it is linked however it is written.

    The country code stays, and so does the 0 that stands for it in national notation.
    """
    digits = re.sub(r"\D", "", found)
    if not 8 <= len(digits) <= 15:
        return None
    code = _COUNTRY.match(found)
    start = max(len(code[0]) - 1 if code else digits[0] == "0", len(digits) - 10)
    own = digits[start:]
    return _in_shape(found, digits[:start] + _permute_alike(key, "phone", own, lambda number: number[0] == "0"))


def _social(key: bytes, found: str) -> str:
    """Numbers that can be issued stay so; the others, such as taxpayer numbers, are permuted among themselves."""
    return _permute_alike(key, "social", found, re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}").fullmatch)


def _address(key: bytes, found: str) -> str | None:
    parts = [int(x) for x in found.split(".")]
    if max(parts) > 255:
        return None
    left, right = permute(key, "address", parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], 1 << 16, 1 << 16)
    return ".".join(map(str, (*divmod(left, 256), *divmod(right, 256))))


def _day_shape(day: date) -> tuple[bool, bool, bool]:
    """What decides how many digits a day takes, and whether its day can be mistaken for a month."""
    return day.month > 9, day.day > 9, day.day > 12


def _day(key: bytes, found: str) -> str | None:
    """Valid days from 1900 to 2102 are permuted among those of the same shape, so a day is linked in all notations."""
    mark = re.search(r"\D", found)[0]
    written = found.split(mark)
    numbers = [int(x) for x in written]
    year_first = mark == "-"
    # With slashes, the month comes first unless only the other order is a day.
    orders = [(0, 1, 2)] if year_first else [(2, 1, 0)] if mark == "." else [(2, 0, 1), (2, 1, 0)]
    for order in orders:
        try:
            number = date(*(numbers[k] for k in order)).toordinal() - _FIRST_DAY
        except ValueError:
            continue
        if not 0 <= number < _DAYS:
            return None
        shape, new = _day_shape(date.fromordinal(_FIRST_DAY + number)), None
        # Days of another shape are passed over; the walk stays a permutation.
        while new is None or _day_shape(new) != shape:
            left, right = permute(key, "day", *divmod(number, 271), 270, 271)
            number = left * 271 + right
            new = date.fromordinal(_FIRST_DAY + number)
        parts = {k: f"{part:0{len(written[k])}}" for k, part in zip(order, (new.year, new.month, new.day), strict=True)}
        return mark.join(parts[k] for k in range(3))
    return None


def _email(key: bytes, found: str) -> str:
    name, domain = found.rsplit("@", 1)
    return f"{permute_characters(key, 'email', name)}@{domain}"


def _secret(key: bytes, found: str) -> str:
    start = 4 if found.startswith("AKIA") else re.match(r"\w+\s*[=:]\s*[\"']?", found).end()
    value = found[start:]
    alphabets = (string.digits + "abcdef",) if re.fullmatch("[0-9a-f]+", value) else _ALPHABETS
    return found[:start] + permute_characters(key, "secret", value, alphabets)


_KINDS = {
    "email": _email,
    "secret": _secret,
    "address": _address,
    "day": _day,
    "social": _social,
    "card": _card,
    "phone": _phone,
}


def _readings(match: re.Match, whole: bool) -> Iterator[str]:
    """The values that may begin where ``match`` does: its last digits can belong to another number.

    Cards in an unusual grouping are read only if ``whole`` is set.
    """
    kind = match.lastgroup
    found = match[kind]
    if kind == "card":
        yield from (card[0] for layout in _CARDS if (card := layout.match(match.string, match.start())))
    if kind != "card" or whole:
        yield found
    while kind == "phone" and (shorter := re.match(r"(.+)[ .-]", found)):
        found = shorter[1]
        yield found


def pseudonymise(text: str, key: bytes) -> tuple[str, int]:
    """``text`` with every valid personal value replaced, and how many were."""
    parts, copied, at, refused, replaced = [], 0, 0, 0, 0
    # An email may follow the last match without a gap.
    while match := (at and _NEXT_EMAIL.match(text, at)) or PERSONAL.search(text, at):
        start = match.start(match.lastgroup)
        for found in _readings(match, start >= refused):
            new = _KINDS[match.lastgroup](key, found)
            if new is not None:
                at = start + len(found)
                parts += text[copied:start], new
                copied, replaced = at, replaced + 1
                break
        else:
            at = match.end()
            if match.lastgroup == "card":
                # Another number may begin at the next group of digits.
                refused = max(refused, at)
                at = _DIGITS.match(text, start).end()
    return "".join([*parts, text[copied:]]), replaced


def replace_personal_values(documents: DataFrame, key: bytes, count_as: str = "n_replaced") -> DataFrame:
    """``documents`` with pseudonyms in ``text``, and the count of them in a last column ``count_as``.

    Emails keep their domain; cards stay valid; days stay days from 1900 to
    2102 and keep one-digit parts; phone numbers keep their country code; social
    security numbers stay ones that can be issued; keys and passwords keep
    their length and kinds of characters.  Numbers that fail their check stay.
    Null texts stay null with a count of 0.  Other columns are untouched,
    except that one named ``count_as`` is overwritten.
    """

    @F.pandas_udf("text string, n int")
    def replace(texts: pd.Series) -> pd.DataFrame:
        found = [(None, 0) if t is None else pseudonymise(t, key) for t in texts]
        return pd.DataFrame(found, columns=["text", "n"])

    limit_batches(documents.sparkSession)
    columns, new = [c for c in documents.columns if c != count_as], unused_name(documents, "changed")
    # Texts that cannot hold a value do not leave the JVM.
    changed = documents.select(*columns, replace(F.when(F.col("text").rlike(MAY_HOLD), F.col("text"))).alias(new))
    return changed.select(
        *(F.coalesce(f"{new}.text", "text").alias("text") if c == "text" else F.col(f"`{c}`") for c in columns),
        F.col(f"{new}.n").alias(count_as),
    )

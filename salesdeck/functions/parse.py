"""Parsers for the two free-text fields of the order export: price and line time.

Both are plain column expressions, so they run inside whole-stage code generation
on the executors; no row ever visits a Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdeck.functions.text import WHITE_SPACE, strip_white_space

PRICE_TYPE = T.DecimalType(14, 4)

# Currency sign and thousands separator as the shop systems write them.
PRICE_NOISE = "฿,"

# Most prices are this short and plain, and need no stripping.
WHOLE_NUMBER = r"^[0-9]{1,10}\z"

# Optional sign, digits, optional point and digits, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

_WS = WHITE_SPACE
# Day-first prefix: dd/MM/yyyy HH:mm, anything may follow (seconds are dropped).
DAY_FIRST_PREFIX = rf"^([0-9]{{2}})/([0-9]{{2}})/([0-9]{{4}}){_WS}+([0-9]{{2}}):([0-9]{{2}})"
# yyyy-MM-dd with an optional HH:mm or HH:mm:ss after a space or 'T'.
ISO_FORM = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})(?:[ T]([0-9]{2}):([0-9]{2})(?::([0-9]{2}))?)?$"
# M/d/yyyy or d/M/yyyy with an optional H:mm[:ss].
SLASH_FORM = (
    rf"^([0-9]{{1,2}})/([0-9]{{1,2}})/([0-9]{{4}})"
    rf"(?:{_WS}+([0-9]{{1,2}}):([0-9]{{2}})(?::([0-9]{{2}}))?)?$"
)
# English month name or abbreviation, day, year: 'May 3 2025'.
MONTH_NAME_FORM = rf"^([A-Za-z]+){_WS}+([0-9]{{1,2}}){_WS}+([0-9]{{4}})$"

# English month names, January to December, and their three-letter abbreviations.
MONTH_NAMES = [
    "january", "february", "march", "april", "may", "june",
    "july", "august", "september", "october", "november", "december",
]
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]


def price_number(c: Column) -> Column:
    """Exported price text as an exact decimal(14,4); unusable text becomes 0.

    White space is stripped, then the currency sign and thousands commas removed,
    then white space stripped again. Only a plain decimal number is accepted, so
    'nan', 'inf', '1_000' and '$5' give 0 like empty or missing text does.
    """
    text = strip_white_space(F.translate(strip_white_space(c), PRICE_NOISE, ""))
    parsed = F.when(text.rlike(PLAIN_NUMBER), text.try_cast(PRICE_TYPE))
    other = F.coalesce(parsed, F.lit(0).cast(PRICE_TYPE))
    return F.when(c.rlike(WHOLE_NUMBER), c.try_cast("long").cast(PRICE_TYPE)).otherwise(other)


def _group(text: Column, pattern: str, idx: int) -> Column:
    return F.regexp_extract(text, pattern, idx).try_cast("int")


def _timestamp(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    zero = F.lit(0)
    return F.try_make_timestamp_ntz(
        y, mo, d, F.coalesce(h, zero), F.coalesce(mi, zero), F.coalesce(s, zero)
    )


def parse_timestamp(c: Column, stripped: bool = False) -> Column:
    """Exported line time text as a zone-less timestamp, or null when unusable.

    The ISO form ``yyyy-MM-dd[( |T)HH:mm[:ss]]`` is the most frequent one and comes first.
    A text starting with ``dd/MM/yyyy HH:mm`` is read day-first with seconds 0 and is
    never retried, so an impossible date is null. Otherwise the forms are tried in
    turn: month-first ``M/d/yyyy [H:mm[:ss]]``, day-first ``d/M/yyyy [H:mm[:ss]]`` and
    ``Mon d yyyy`` at midnight.

    The two common forms are rewritten to ISO text and cast, which validates the
    calendar without any exception; the rare forms extract their fields by regex.
    Branches of the ``CASE`` are evaluated only for the rows that reach them.
    Pass ``stripped`` when ``c`` is already free of surrounding white space.
    """
    t = c if stripped else strip_white_space(c)

    def g(pattern: str, idx: int) -> Column:
        return _group(t, pattern, idx)

    day_first = F.regexp_replace(t, DAY_FIRST_PREFIX + "(?s:.*)$", "$3-$2-$1 $4:$5:00").try_cast(T.TimestampNTZType())
    iso = t.try_cast(T.TimestampNTZType())
    first, second, year = g(SLASH_FORM, 1), g(SLASH_FORM, 2), g(SLASH_FORM, 3)
    h, mi, s = g(SLASH_FORM, 4), g(SLASH_FORM, 5), g(SLASH_FORM, 6)
    # A higher-order function keeps this projection out of whole-stage code generation. That would make one
    # method of all parsers, too long for the JVM to compile, so that every row ran interpreted.
    readings = F.array(_timestamp(year, first, second, h, mi, s), _timestamp(year, second, first, h, mi, s))
    slash = F.get(F.filter(readings, lambda reading: reading.isNotNull()), F.lit(0))
    name = F.lower(F.regexp_extract(t, MONTH_NAME_FORM, 1))
    month_no = F.greatest(
        F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), name),
        F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), name),
    ).cast("int")
    named = _timestamp(
        g(MONTH_NAME_FORM, 3), F.when(month_no > 0, month_no), g(MONTH_NAME_FORM, 2),
        F.lit(0), F.lit(0), F.lit(0),
    )
    return (
        F.when(t.rlike(ISO_FORM), iso)
        .when(t.rlike(DAY_FIRST_PREFIX), day_first)
        .when(t.rlike(SLASH_FORM), slash)
        .when(t.rlike(MONTH_NAME_FORM), named)
    )

"""Parsing of vendor text into typed bar values.

The vendor writes every value as text. Prices are read as the nearest double
and rounded to cents on that exact binary value with exact ties going to the
even cent, which is how the collector rounded them (2.675 -> 2.67,
0.125 -> 0.12, 0.375 -> 0.38). Volumes are truncated toward zero.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The same without an exponent and with digits before the point: group 1 is its whole part.
PLAIN_NUMBER_PATTERN = r"^([+-]?[0-9]+)(\.[0-9]*)?\z"

# A calendar date, optionally followed by a time of day that is dropped.
DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?\z"

# Prices must stay below this many cents (1e10 won) to fit DECIMAL(12,2).
MAX_CENTS = 1e12

# Veltkamp splitting constant 2**27 + 1, used to recover the rounding error of x * 100.
_SPLITTER = 134217729.0


def clean(text: Column) -> Column:
    """Trim spaces around a value."""
    return F.trim(text)


def is_missing(text: Column) -> Column:
    """Empty text and NaN in any case are missing values, not errors."""
    return text.isNull() | (text == "") | (F.lower(text) == "nan")


def to_double(text: Column) -> Column:
    """The nearest double of a decimal number, or NULL when not one."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def _cents(x: Column) -> Column:
    """A double rounded on its exact binary value to whole cents, exact ties to the even cent.

    ``p = x * 100`` may be rounded. Dekker's product error ``e`` says on which
    side of ``p`` the exact product lies, which only matters when ``p`` is a
    tie: then the exact value is not, and the nearer cent is ``p +- 1/2``.
    """
    p, c = x * F.lit(100.0), x * F.lit(_SPLITTER)
    hi = c - (c - x)
    e = (hi * F.lit(100.0) - p) + (x - hi) * F.lit(100.0)
    tie = F.abs(p - F.rint(p)) == F.lit(0.5)
    return F.when(tie & (e != 0), p + F.signum(e) * F.lit(0.5)).otherwise(F.rint(p))


def _price(cents: Column) -> Column:
    """Whole cents as DECIMAL(12,2), or NULL when too many."""
    price = cents.cast("bigint").cast("decimal(12,0)") * F.lit(Decimal("0.01"))
    return F.when(F.abs(cents) < F.lit(MAX_CENTS), price.cast("decimal(12,2)"))


def with_prices(df: DataFrame, columns: Sequence[tuple[str, str, str]]) -> DataFrame:
    """For each ``text, out, invalid``: add DECIMAL(12,2) column ``out`` parsed from trimmed text
    column ``text``, and boolean ``invalid``: present but not a finite number below 1e10.

    The prices are parsed as an array, so the generated code holds the steps once and
    not once per price: the JVM never compiles methods as long as those would be.
    """
    numbers = F.transform(F.array(*[text for text, _, _ in columns]), to_double)
    numbers = F.transform(numbers, lambda x: F.when(F.abs(x) < F.lit(1e15), _cents(x)))
    df = df.withColumn("_prices", F.transform(numbers, _price))
    df = df.withColumns({out: F.col("_prices")[k] for k, (_, out, _) in enumerate(columns)}).drop("_prices")
    return df.withColumns({invalid: F.col(out).isNull() & ~is_missing(F.col(text)) for text, out, invalid in columns})


def _whole_part(number: Column) -> Column:
    """A decimal number in text without what follows its point, as BIGINT; NULL outside that range.

    The text is cut before it is converted, as a conversion of all its digits could round up. An exponent moves the point first.
    """
    sign, digits = F.regexp_extract(number, "^[+-]", 0), F.regexp_extract(number, "^[+-]?([0-9]*)", 1)
    fraction, exponent = F.regexp_extract(number, r"\.([0-9]*)", 1), F.regexp_extract(number, "[eE](.*)", 1).try_cast("double")
    # No text is longer than the least shift that leaves nothing, so wilder exponents give the same result.
    shift = F.greatest(F.least(exponent, F.length(number) + 20), -F.length(number)).cast("int")
    moved = F.rpad(F.concat(digits, fraction), F.greatest(F.length(digits) + shift, F.lit(0)), F.lit("0"))
    whole = F.when(F.contains(F.lower(number), F.lit("e")), moved).otherwise(digits)
    return F.when(F.translate(whole, "0", "") == "", F.lit(0)).otherwise(F.concat(sign, whole).try_cast("bigint"))


def with_volume(df, text: str, out: str, invalid: str):
    """Add BIGINT column ``out``, the number in ``text`` truncated toward zero, and ``invalid``."""
    t = F.col(text)
    plain = F.regexp_extract(t, PLAIN_NUMBER_PATTERN, 1).try_cast("bigint")
    df = df.withColumn(out, F.coalesce(plain, F.when(t.rlike(NUMBER_PATTERN), _whole_part(t))))
    return df.withColumn(invalid, F.col(out).isNull() & ~is_missing(t))


def parse_date(text: Column) -> Column:
    """``YYYY-MM-DD`` naming a real day, optionally with `` HH:MM:SS``; else NULL."""
    return F.when(text.rlike(DATE_PATTERN), F.substring(text, 1, 10).try_cast("date"))

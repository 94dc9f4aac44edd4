"""Token and number conversions shared by every feature set."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Characters U+0000..U+0020, which are ignored around numeric text.
_EDGE_CHARS = "".join(chr(i) for i in range(0x21))

# A plain decimal number: optional sign, digits with at most one point and at
# least one digit, optional exponent.  Anything else (NaN, Infinity, hex,
# thousands separators, units) is rejected.
_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

_INF = float("inf")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize_token(c: Column | str) -> Column:
    """Null becomes ''; every U+0020 space is removed; the rest is lower-cased."""
    return F.lower(F.replace(F.coalesce(_col(c).cast("string"), F.lit("")), F.lit(" "), F.lit("")))


def finite_double(c: Column | str) -> Column:
    """The value when it is a finite double, else null (NaN and infinities fail)."""
    v = _col(c).cast("double")
    return F.when(F.abs(v) < F.lit(_INF), v)


def parse_numeric(c: Column | str) -> Column:
    """Parse numeric text into a finite double; null for anything that is not a
    plain decimal number once surrounding control characters and spaces go.

    One CASE over a trimmed text: nesting the pattern test and the finite
    check evaluated the trim and the cast several times per row (measured
    twice as slow)."""
    text = F.btrim(_col(c).cast("string"), F.lit(_EDGE_CHARS))
    value = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL) & (F.abs(value) < F.lit(_INF)), value)


def zip_prefix(c: Column | str) -> Column:
    """First three characters of a zip code read as a number; null when the code
    is shorter than three characters or the prefix does not parse."""
    z = _col(c).cast("string")
    return F.when(F.length(z) >= 3, parse_numeric(F.substring(z, 1, 3)))


def term_months(c: Column | str) -> Column:
    """Number of months in a term such as ' 36 months' (text before the first
    lower-case 'months', or the whole text)."""
    return parse_numeric(F.substring_index(_col(c).cast("string"), "months", 1))


def to_feature_double(c: Column | str, dtype: DataType) -> Column:
    """A numeric feature as a finite double, whatever type the column arrived in:
    text is parsed strictly, numbers must be finite."""
    if isinstance(dtype, StringType):
        return parse_numeric(c)
    if isinstance(dtype, NumericType):
        return finite_double(c)
    return parse_numeric(_col(c).cast("string"))

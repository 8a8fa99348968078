"""Column expressions for reading delimited text lines.

All helpers return ``pyspark.sql.Column`` objects built from Spark built-ins,
so they run inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits, optional fraction, optional exponent.
NUMBER = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
NUMBER_PATTERN = f"^{NUMBER}$"
# An integer: optional sign and digits only.
INTEGER = r"[+-]?[0-9]+"
INTEGER_PATTERN = f"^{INTEGER}$"
# The characters that Java's \s matches, stripped by trim_ws.
WHITESPACE = " \t\n\x0b\f\r"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip leading and trailing white space (spaces, tabs, newlines)."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def strip_trailing(c, chars: str) -> Column:
    """Remove any run of ``chars`` at the end (SQL ``rtrim(trimStr, str)``,
    whose first argument is the character set)."""
    return F.call_function("rtrim", F.lit(chars), _col(c))


def drop_trailing_commas(c) -> Column:
    return strip_trailing(c, ",")


def clean_csv_line(c) -> Column:
    """Trim white space, then drop trailing commas."""
    return drop_trailing_commas(trim_ws(c))


def split_fields(c, sep: str = ",") -> Column:
    """Split on a literal separator, keeping empty fields (limit -1)."""
    return F.split(_col(c), sep, -1)


def is_number(c) -> Column:
    return _col(c).rlike(NUMBER_PATTERN)


def is_integer(c) -> Column:
    return _col(c).rlike(INTEGER_PATTERN)


def all_numbers(arr) -> Column:
    """True when every element of a string array is a decimal number."""
    return F.forall(_col(arr), lambda x: x.rlike(NUMBER_PATTERN))


def numbers_in(arr, start: int, stop: int) -> Column:
    """True when elements ``start..stop-1`` (0-based) are all numbers."""
    return F.forall(F.slice(_col(arr), start + 1, stop - start), lambda x: x.rlike(NUMBER_PATTERN))


def numeric_fields_pattern(count: int, head: str = NUMBER, rest_any: bool = False) -> str:
    """A whole-line pattern: ``head``, then ``count - 1`` comma-separated
    numbers, then (with ``rest_any``) any further fields."""
    tail = r"(,.*)?" if rest_any else ""
    return f"^{head}(,{NUMBER}){{{count - 1}}}{tail}$"


def fields_as_doubles(arr, start: int, count: int) -> Column:
    """Elements ``start .. start+count-1`` cast to double, unrolled so the
    casts are code-generated."""
    return F.array(*[F.get(_col(arr), i).try_cast("double") for i in range(start, start + count)])


def to_doubles(arr) -> Column:
    return F.transform(_col(arr), lambda x: x.try_cast("double"))


def is_whole_in_range(value: Column, low: int, high: int) -> Column:
    """A whole number ``low <= v < high``; ``4.0`` counts as whole."""
    return (value == F.floor(value)) & (value >= low) & (value < high)

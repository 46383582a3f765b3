"""Expressions for cleaning text and codes, plus unit and percentage helpers shared by reports."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, col, lit, try_divide, when

M2_PER_HECTARE = 10_000

# Unicode space separators. They include the no-break space, but not the tab.
SPACES = "".join(
    map(chr, (0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000))
)

_DECIMAL_NUMBER = r"\A\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\s*+\z"


def null_if(value: Column, sentinel: object) -> Column:
    """Replace the sentinel value with null."""
    return when(value != sentinel, value)


def trimmed_or_null(text: Column) -> Column:
    """Trim leading and trailing spaces; null if the result is empty."""
    return null_if(btrim(text, lit(SPACES)), "")


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; null for anything else, even castable text like NaN."""
    return when(text.rlike(_DECIMAL_NUMBER), text.try_cast("double"))


def decode_codes(code: Column, labels: Mapping[int, str], default: str) -> Column:
    """Map codes to labels, using ``default`` for unknown or null codes."""
    cases = (when(code == value, label) for value, label in labels.items())
    return coalesce(*cases, lit(default))


def sum_columns(columns: Iterable[str]) -> Column:
    """Sum columns row-wise; null if any of them is null."""
    return reduce(add, map(col, columns))


def sum_if(condition: Column, weight: Column | int) -> Column:
    """Sum ``weight`` over the rows where ``condition`` is true, giving a weighted count."""
    return F.sum(when(condition, weight).otherwise(0))


def percent(part: Column, total: Column, digits: int) -> Column:
    """Return a percentage rounded half away from zero; null if ``total`` is null or 0."""
    return F.round(try_divide(100.0 * part, total), digits)


def in_millions(value: Column) -> Column:
    """Convert a value to millions, rounded to two decimal places."""
    return F.round(value / 1e6, 2)

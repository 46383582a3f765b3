"""Season, period and date expressions. A July-to-June season is identified by its start year."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    month,
    pmod,
    timestamp_add,
    when,
)

# Eras of the map legend: first year, last year and label.
ERAS = (
    (1900, 1949, "before 1950"),
    (1950, 1999, "1950–1999"),
    (2000, 2018, "2000–2018"),
    (2019, 2029, "2019 onward"),
)

# Maximum years since a fire for the 'recent' and 'middle' recency classes.
RECENT_YEARS = 5
MIDDLE_YEARS = 30

_FIRST_MONTH_OF_SEASON = 7

# Inclusive range of epoch milliseconds for the years 1 to 9999.
_EPOCH_MS_RANGE = (-62_135_596_800_000, 253_402_300_799_999)


def decode_season(year_code: Column) -> Column:
    """Extract a season code's start year (190203 -> 1902); plain years and nulls pass through."""
    first_year = call_function("div", year_code, lit(100))
    return when(year_code >= 10_000, first_year).otherwise(year_code).try_cast("int")


def season_of_date(text: Column) -> Column:
    """Return the season of a ``YYYY-MM-DD`` date, or null for any other string."""
    date = when(text.rlike(r"\A\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))
    return F.year(date) - (month(date) < _FIRST_MONTH_OF_SEASON).cast("int")


def from_epoch_ms(milliseconds: Column) -> Column:
    """Convert epoch milliseconds to a UTC ``timestamp_ntz``; null outside the years 1 to 9999."""
    rounded_ms = when(
        milliseconds.between(*_EPOCH_MS_RANGE), F.round(milliseconds).cast("long")
    )
    return timestamp_add(
        "MILLISECOND", rounded_ms, lit("1970-01-01").cast("timestamp_ntz")
    )


def year_bucket(year: Column, width: int) -> Column:
    """Round a year down to a multiple of ``width``, giving the start of its decade or period."""
    return year - pmod(year, lit(width))


def era_class(year: Column, eras: Sequence[tuple[int, int, str]] = ERAS) -> Column:
    """Return the label of the era containing the year (bounds inclusive); null if none does."""
    return coalesce(
        *(when(year.between(first, last), label) for first, last, label in eras)
    )


def recency_class(year: Column, as_of: Column | int) -> Column:
    """Classify a year as 'recent', 'middle' or 'old' relative to ``as_of``."""
    age = lit(as_of) - year
    recency = when(age <= RECENT_YEARS, "recent").when(age <= MIDDLE_YEARS, "middle")
    return recency.otherwise("old")


def season_label(season: Column) -> Column:
    """Format a season as a label (2019 -> '2019–20'); nulls pass through."""
    label = format_string("%d–%02d", season, pmod(season + 1, lit(100)))
    return when(season.isNotNull(), label)

"""Tests for season, string and numeric column expressions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from cinderband.functions import seasons, values

CASES = {
    "decode_season": (
        seasons.decode_season,
        "long",
        {190203: 1902, 199900: 1999, 2004: 2004, 10_000: 100, 2**62: None, None: None},
    ),
    "season_of_date": (
        seasons.season_of_date,
        "string",
        {"2020-06-30": 2019, "2020-07-01": 2020, "2021-02-29": None, "2020-7-1": None},
    ),
    "from_epoch_ms": (
        seasons.from_epoch_ms,
        "double",
        {
            -2.1e12: datetime(1903, 6, 16, 10, 40),
            1e300: None,
            float("nan"): None,
            None: None,
        },
    ),
    "year_bucket": (
        lambda year: seasons.year_bucket(year, 10),
        "int",
        {2026: 2020, 2020: 2020, -1: -10, None: None},
    ),
    "era_class": (
        seasons.era_class,
        "int",
        {
            1899: None,
            1949: "before 1950",
            2018: "2000–2018",
            2019: "2019 onward",
            2030: None,
        },
    ),
    "recency_class": (
        lambda year: seasons.recency_class(year, 2026),
        "int",
        {2021: "recent", 2020: "middle", 1996: "middle", 1995: "old"},
    ),
    "season_label": (
        seasons.season_label,
        "int",
        {2019: "2019–20", 1999: "1999–00", None: None},
    ),
    "trimmed_or_null": (
        values.trimmed_or_null,
        "string",
        {
            " a b\N{NO-BREAK SPACE}": "a b",
            "\N{EM SPACE}": None,
            "\ta ": "\ta",
            "": None,
        },
    ),
    "parse_decimal": (
        values.parse_decimal,
        "string",
        {
            " -33.5 ": -33.5,
            ".5": 0.5,
            "1e2": 100.0,
            "1d": None,
            "NaN": None,
            "0x1p3": None,
        },
    ),
    "decode_codes": (
        lambda code: values.decode_codes(code, {1: "one"}, "other"),
        "int",
        {1: "one", 3: "other", None: "other"},
    ),
    "percent": (
        lambda total: values.percent(lit(201), total, 2),
        "long",
        {20_000: 1.01, 0: None, None: None},
    ),
}


@pytest.mark.parametrize("name", CASES)
def test_expression(spark, name):
    expression, data_type, expected = CASES[name]
    input_df = spark.createDataFrame(
        [(value,) for value in expected], f"value {data_type}"
    )
    results = input_df.select(expression(col("value"))).collect()
    assert [row[0] for row in results] == list(expected.values())

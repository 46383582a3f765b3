"""Parse logged responses from the paginated fire service into typed rows.

The service can return an error object with HTTP 200 and sometimes truncates the body, so the status
code alone does not indicate success. Responses and features are parsed row by row, so parsing also
works on streaming DataFrames.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType, DoubleType, LongType, StringType

from cinderband.config import GDA94
from cinderband.functions import crs
from cinderband.operators.relational import latest_per_key, with_column_evaluated_once
from cinderband.sources.geojson import geometry_from_json
from cinderband.sources.schemas import SCHEMAS

# Maps each fire history column to its property name in the service response.
PROPERTIES = {
    "objectid": "OBJECTID",
    "firetype": "FireType",
    "firename": "FireName",
    "fireno": "FireNo",
    "fireyear": "FireYear",
    "firelabel": "Label",
    "startdate": "StartDate",
    "enddate": "EndDate",
    "intensity": "Intensity",
    "areaha": "AreaHa",
    "npwsbranch": "NPWSBranch",
    "npwsarea": "NPWSArea",
}

# Ordering columns for deduplication: the version of a fire that sorts last is the latest.
VERSION_ORDER = ("fetched_at", "request_id", "position")

REQUEST_COLUMNS = ("crawl_id", "request_id", "fetched_at", "outcome", "count")


def _get_variant_field(parent: Column | str, path: str) -> Column:
    return try_variant_get(parent, f"$.{path}", "variant")


def _cast_variant(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``. In numeric casts, strings become null and 3.0 equals 3."""
    if data_type == StringType():
        return value.try_cast(data_type)
    # Strings keep their quotes when serialized to JSON, so they fail the numeric cast.
    json_text = to_json(value)
    if data_type == DoubleType():
        return json_text.try_cast(data_type)
    return when(json_text.try_cast("double") % 1 == 0, value.try_cast(data_type))


def feature_key(feature: Column) -> Column:
    """Return the object ID of a parsed feature, or null if it has none."""
    return _cast_variant(
        _get_variant_field(feature, f"properties.{PROPERTIES['objectid']}"), LongType()
    )


def classify_responses(pages: DataFrame) -> DataFrame:
    """Replace ``response_body`` with its ``outcome`` and any parsed ``features`` or ``count``.

    The outcomes are no_response, http_error, broken_body, error_body, page, count and other.

    If a JSON object has duplicate keys, the last value is used. Spark reads the config that allows
    this at execution time, so this function enables it for the whole session.
    """
    pages.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", True)
    # The parser ignores content after the first value. Wrap the body in an array to detect it.
    wrapped = try_parse_json(concat(lit("["), "response_body", lit(",0]")))
    parsed = with_column_evaluated_once(
        pages, "wrapped", when(col("http_status") == 200, wrapped)
    )

    def extract(path: str, data_type: str = "variant") -> Column:
        return try_variant_get("wrapped", f"${path}", data_type)

    is_single_value = extract("[1]").isNotNull() & extract("[2]").isNull()
    is_object = is_single_value & col("response_body").rlike(r"\A\s*+\{")
    parsed = with_column_evaluated_once(
        parsed, "features", extract("[0].features", "array<variant>")
    )
    count = to_json(extract("[0].count")).try_cast("long")
    outcome = (
        when(isnull("http_status"), "no_response")
        .when(col("http_status") != 200, "http_error")
        .when(~coalesce(is_object, lit(False)), "broken_body")
        .when(extract("[0].error").isNotNull(), "error_body")
        .when(isnotnull("features"), "page")
        .when(count.isNotNull(), "count")
        .otherwise("other")
    )
    return with_column_evaluated_once(parsed, "outcome", outcome).select(
        *(name for name in pages.columns if name != "response_body"),
        "outcome",
        when(col("outcome") == "page", col("features")).alias("features"),
        when(col("outcome") == "count", count).alias("count"),
    )


def _feature_columns() -> list[Column]:
    """Return the typed property columns of ``feature`` and its unmodified geometry as ``geom``."""
    schema = SCHEMAS["fire_history"]
    properties = (
        _cast_variant(
            _get_variant_field("feature", f"properties.{name}"), schema[column].dataType
        ).alias(column)
        for column, name in PROPERTIES.items()
    )
    return [
        *properties,
        crs.alias_with_crs(
            geometry_from_json(_get_variant_field("feature", "geometry")), GDA94
        ),
    ]


def features_to_rows(responses: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Explode features into typed rows with their ``position`` in the page, dropping null keys."""
    features = responses.select(
        *passthrough_columns, posexplode("features").alias("position", "feature")
    )
    return features.select(
        *passthrough_columns, "position", *_feature_columns()
    ).filter(isnotnull("objectid"))


def parse_deliveries(pages: DataFrame) -> DataFrame:
    """Parse pages once into one row per feature with its ``REQUEST_COLUMNS``, keeping null keys.

    A response with no features produces a single row with a null position.
    """
    features = posexplode_outer("features").alias("position", "feature")
    exploded = classify_responses(pages).select(*REQUEST_COLUMNS, features)
    return exploded.select(*REQUEST_COLUMNS, "position", *_feature_columns())


def extract_feature_versions(pages: DataFrame) -> DataFrame:
    """Return every fetched version of each fire in the logged pages."""
    return features_to_rows(classify_responses(pages), "fetched_at", "request_id")


def get_latest_features(versions: DataFrame) -> DataFrame:
    """Return the latest version of each fire, regardless of arrival order or duplicates."""
    return latest_per_key(versions, ["objectid"], VERSION_ORDER)


def check_crawl_completeness(deliveries: DataFrame) -> DataFrame:
    """Summarize each crawl: request counts, completion status and fetched vs. advertised fires.

    ``deliveries`` must contain the ``parse_deliveries`` output for each request exactly once.
    """
    is_first_request_row = zeroifnull("position") == 0
    count_order = when(isnotnull("count"), struct("fetched_at", "request_id"))
    crawls = deliveries.groupBy("crawl_id").agg(
        count_if(is_first_request_row).alias("requests"),
        count_if(is_first_request_row & ~col("outcome").isin("page", "count")).alias(
            "failed"
        ),
        max_by("count", count_order).alias("advertised"),
        count_distinct("objectid").alias("fetched"),
        bool_or((col("outcome") == "page") & isnull("position")).alias("finished"),
    )
    return crawls.withColumn("count_matches", col("fetched") == col("advertised"))

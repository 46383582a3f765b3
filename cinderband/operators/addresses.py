"""Build one row per active address from the four string-typed address history tables."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit

from cinderband.config import PRECISE_GEOCODE_LEVEL
from cinderband.functions.values import null_if
from cinderband.operators.geometry import make_points, point_status, project_points
from cinderband.operators.relational import latest_per_key
from cinderband.storage.buckets import read_buckets, write_buckets
from cinderband.storage.scratch import scratch_path

ADDRESS_COLUMNS = (
    "address_pid",
    "geocoded_level",
    "confidence",
    "flat_number",
    "number_first",
    "street_locality_pid",
    "locality_pid",
    "postcode",
    "primary_secondary",
    "geocode_type",
    "lon",
    "lat",
    "mb_2021_code",
    "x",
    "y",
)


def normalize_nulls(raw_df: DataFrame) -> DataFrame:
    """Replace empty strings with null in every column, without trimming whitespace."""
    return raw_df.select(
        *(null_if(col(name), "").alias(name) for name in raw_df.columns)
    )


def filter_active_rows(raw_df: DataFrame) -> DataFrame:
    """Drop retired rows and replace empty strings with null."""
    date_retired = col("date_retired")
    return normalize_nulls(raw_df.filter(date_retired.isNull() | (date_retired == "")))


def filter_rows_as_of(raw_df: DataFrame, as_of_date: str) -> DataFrame:
    """Return rows active on a ``YYYY-MM-DD`` date, replacing empty strings with null."""
    date_retired = col("date_retired")
    is_active = (col("date_created") <= as_of_date) & (
        date_retired.isNull() | (date_retired > as_of_date)
    )
    return normalize_nulls(raw_df).filter(is_active)


def filter_precise_points(
    addresses: DataFrame, level: int = PRECISE_GEOCODE_LEVEL
) -> DataFrame:
    """Drop street and locality centroids, which put many addresses on one side of any boundary."""
    return addresses.filter(col("geocoded_level") == level)


def join_on_address(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Sort-merge join on ``address_pid``.

    Both tables scale with the number of addresses, so neither should be broadcast.
    """
    return left.join(right.hint("merge"), "address_pid", how)


def _rename_address_key(rows: DataFrame) -> DataFrame:
    return rows.withColumnRenamed("address_detail_pid", "address_pid")


def _is_unparseable(text: str, parsed: Column) -> Column:
    return isnotnull(text) & parsed.isNull()


def _get_latest_geocodes(geocodes: DataFrame) -> DataFrame:
    order_by = ("date_created", "address_default_geocode_pid")
    latest = latest_per_key(_rename_address_key(geocodes), ["address_pid"], order_by)
    has_parse_error = _is_unparseable("longitude", col("lon")) | _is_unparseable(
        "latitude", col("lat")
    )
    return make_points(latest, "longitude", "latitude").select(
        "address_pid",
        col("geocode_type_code").alias("geocode_type"),
        "lon",
        "lat",
        has_parse_error.alias("unreadable_point"),
    )


def _materialize_buckets(rows: DataFrame) -> DataFrame:
    path = scratch_path(rows.sparkSession, "buckets")
    write_buckets(rows, path, "address_pid", shuffle=False)
    return read_buckets(rows.sparkSession, path, rows.schema)


def geocode_addresses(
    detail: DataFrame, geocodes: DataFrame, bulky: bool = False
) -> DataFrame:
    """Inner-join active addresses to their latest active geocode, in degrees.

    If ``bulky`` is set, the detail table is staged as bucketed Parquet before the join, which uses
    far less disk than shuffling its wide rows.
    """
    level = col("level_geocoded_code").try_cast("int")
    confidence = col("confidence").try_cast("int")
    has_parse_error = _is_unparseable("level_geocoded_code", level) | _is_unparseable(
        "confidence", confidence
    )
    typed = _rename_address_key(filter_active_rows(detail)).select(
        "address_pid",
        level.alias("geocoded_level"),
        confidence.alias("confidence"),
        "flat_number",
        "number_first",
        "street_locality_pid",
        "locality_pid",
        "postcode",
        "primary_secondary",
        "date_created",
        has_parse_error.alias("unreadable_code"),
    )
    typed = _materialize_buckets(typed) if bulky else typed
    return join_on_address(typed, _get_latest_geocodes(filter_active_rows(geocodes)))


def link_blocks(links: DataFrame, register: DataFrame) -> DataFrame:
    """Look up each address's mesh block code using its latest active link to an active block.

    If the register is too large to broadcast, adaptive query execution handles skewed block keys.
    """
    blocks = filter_active_rows(register).select("mb_2021_pid", "mb_2021_code")
    linked = _rename_address_key(filter_active_rows(links)).join(blocks, "mb_2021_pid")
    order_by = ("date_created", "address_mesh_block_2021_pid")
    return latest_per_key(linked, ["address_pid"], order_by).select(
        "address_pid", "mb_2021_code"
    )


def assemble_addresses(
    detail: DataFrame,
    geocodes: DataFrame,
    links: DataFrame,
    register: DataFrame,
    bulky: bool = False,
) -> DataFrame:
    """Return one row per active geocoded address, with lon/lat and a nullable mesh block code.

    Each of the three large tables is partitioned by address once, and both joins reuse that
    partitioning.
    """
    geocoded = geocode_addresses(detail, geocodes, bulky)
    return join_on_address(geocoded, link_blocks(links, register), "left")


def assemble_addresses_as_of(
    history_tables: Sequence[DataFrame], as_of_date: str
) -> DataFrame:
    """Run ``assemble_addresses`` on a snapshot of the four tables at ``as_of_date``."""
    null_date = lit(None).cast("string")
    snapshots = (
        filter_rows_as_of(table, as_of_date).withColumn("date_retired", null_date)
        for table in history_tables
    )
    return assemble_addresses(*snapshots)


def locate_geocodes(geocodes: DataFrame) -> DataFrame:
    """Return each geocode's point status and, if valid, its projected coordinates in metres."""
    points = project_points(make_points(geocodes, "longitude", "latitude"))
    return points.select(
        col("address_default_geocode_pid").alias("geocode_pid"),
        col("address_detail_pid").alias("address_pid"),
        point_status().alias("status"),
        "x",
        "y",
    )


def address_release(
    detail: DataFrame, geocodes: DataFrame, as_of_date: str
) -> DataFrame:
    """Return a snapshot of ``address_pid``, ``lon`` and ``lat`` at ``as_of_date``."""
    active_addresses = _rename_address_key(
        filter_rows_as_of(detail, as_of_date)
    ).select("address_pid")
    points = _get_latest_geocodes(filter_rows_as_of(geocodes, as_of_date))
    return join_on_address(active_addresses, points).select("address_pid", "lon", "lat")

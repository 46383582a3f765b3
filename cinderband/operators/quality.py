"""Data quality reports and checks. Reports are informational; only validation checks fail a job."""

from collections.abc import Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    desc,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    upper,
    when,
)

from cinderband.errors import GeometryGateError
from cinderband.functions import st
from cinderband.functions.values import M2_PER_HECTARE, in_millions, percent
from cinderband.operators.addresses import filter_active_rows, filter_precise_points
from cinderband.operators.fires import SEASON
from cinderband.operators.geometry import measure_area
from cinderband.operators.relational import (
    percent_of_total,
    repartition_for_parallelism,
    union_parts,
)
from cinderband.storage.scratch import materialize

NO_MATCH = "(no match)"

# Keys take far more space in a hash table than on disk, so use several tasks per input split.
_TASKS_PER_SPLIT = 8


def _with_section(name: str, report: DataFrame) -> DataFrame:
    return report.select(lit(name).alias("section"), "*")


def _aggregate_to_rows(
    df: DataFrame, aggregates: Mapping[str, Column], name_col: str, value_col: str
) -> DataFrame:
    """Compute all aggregates in one pass and unpivot to one row each, replacing nulls with 0."""
    wide = df.agg(
        *(coalesce(expr, lit(0)).alias(name) for name, expr in aggregates.items())
    )
    return wide.unpivot([], list(aggregates), name_col, value_col)


def _fire_profile_dimensions() -> dict[str, Column]:
    """Return the grouping expression for each of the four raw fire profile dimensions."""
    validity_labels = create_map(lit(True), lit("valid"), lit(False), lit("invalid"))
    malformed = when(col("fireyear") < 10_000, "4-digit (malformed)")
    return {
        "validity": validity_labels[st.is_valid("geom")],
        "geometry_type": upper(st.counts("geom")["geom_type"]),
        "fire_type": col("firetype").cast("string"),
        "year_format": malformed.when(isnotnull("fireyear"), "6-digit financial year"),
    }


def profile_fires(raw_fires: DataFrame) -> DataFrame:
    """Profile the raw fire records in a single scan, returning one table with five sections.

    The sections count fires by validity (with percentages), geometry type, fire type (with
    published hectares), year format (with min and max year) and missing dates.
    """
    date_conditions = {
        "null_start": isnull("startdate"),
        "null_end": isnull("enddate"),
        "total": True,
    }

    def build_entry(
        section: str, item: Column | str, is_counted: Column | bool = True
    ) -> Column:
        fields = {"section": section, "item": item, "counts": is_counted}
        return struct(*(lit(value).alias(name) for name, value in fields.items()))

    def when_section(section: str, value: Column) -> Column:
        return when(col("section") == section, value)

    entries = [
        *starmap(build_entry, _fire_profile_dimensions().items()),
        *(build_entry("dates", *x) for x in date_conditions.items()),
    ]
    fire_entries = repartition_for_parallelism(raw_fires, "objectid").select(
        inline(array(*entries)), "areaha", "fireyear"
    )
    zero_fill_entries = inline(
        array(*(build_entry("dates", item, False) for item in date_conditions))
    )
    all_entries = union_parts(
        [
            fire_entries,
            raw_fires.sparkSession.range(1, numPartitions=1).select(zero_fill_entries),
        ]
    )
    fire_count = count_if("counts")
    hectares = F.sum("areaha")
    profile = all_entries.groupBy(
        "section", coalesce("item", lit("null")).alias("item")
    ).agg(
        fire_count.alias("n"),
        when_section("fire_type", hectares).alias("published_ha"),
        when_section("fire_type", in_millions(hectares)).alias("million_ha"),
        when_section("year_format", F.min("fireyear")).alias("min_year"),
        when_section("year_format", F.max("fireyear")).alias("max_year"),
    )
    pct = when_section(
        "validity", percent(col("n"), F.sum("n").over(Window.partitionBy("section")), 2)
    )
    return profile.select(*profile.columns[:3], pct.alias("pct"), *profile.columns[3:])


def require_no_lost_geometry(lost_count: int, label: str) -> None:
    """Raise ``GeometryGateError`` if any geometry was lost when projecting to metres."""
    if lost_count:
        raise GeometryGateError(
            f"{lost_count} {label} were lost in projection; check the axis order (longitude first)"
        )


def audit_geometry(footprints: DataFrame, strict: bool = False) -> DataFrame:
    """Return a one-row footprint audit. Only empty geometries fail it, raising if ``strict``."""
    audit = footprints.agg(
        count("*").alias("fires"),
        count_if(isnull("geom")).alias("missing"),
        count_if("was_repaired").alias("repaired"),
        count_if(st.is_empty("geom")).alias("empty"),
        count_if(~st.is_valid("geom")).alias("still_invalid"),
    ).withColumn("passed", col("empty") == 0)
    if strict:
        audit = materialize(audit)
        require_no_lost_geometry(audit.first()["empty"], "fires")
    return audit


def reconcile_areas(fires: DataFrame) -> DataFrame:
    """Compare computed and published hectares by repair status to verify that no area was lost."""
    computed_ha = F.sum("area_m2") / M2_PER_HECTARE
    published_ha = F.sum("area_ha_published")
    return (
        measure_area(fires)
        .groupBy("was_repaired")
        .agg(
            count("*").alias("n"),
            F.round(computed_ha, 1).alias("computed_ha"),
            F.round(published_ha, 1).alias("published_ha"),
            percent(computed_ha - published_ha, published_ha, 3).alias("pct_diff"),
        )
    )


def season_coverage(fires: DataFrame) -> DataFrame:
    """Return the first and last season, with counts of seasons in range with and without fires."""
    first_season = F.min(SEASON)
    last_season = F.max(SEASON)
    season_count = count_distinct(SEASON)
    return fires.agg(
        first_season.alias("first_season"),
        last_season.alias("last_season"),
        season_count.alias("seasons"),
        coalesce(
            last_season.cast("long") - first_season + 1 - season_count, lit(0)
        ).alias("missing_seasons"),
    )


def top_values(counts: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` items by ``n``, breaking ties by item with nulls last."""
    return counts.orderBy(desc("n"), asc_nulls_last("item")).limit(k)


def profile_addresses(addresses: DataFrame, top_types: int = 8) -> DataFrame:
    """Count addresses by geocode level, top geocode types, and missing block or coordinates."""
    group_counts = materialize(
        addresses.groupBy(
            "geocoded_level",
            "geocode_type",
            isnull("mb_2021_code").alias("no_block"),
            (isnull("lon") | isnull("lat")).alias("no_point"),
        ).count()
    )

    def count_by(column: str) -> DataFrame:
        item = col(column).cast("string").alias("item")
        return group_counts.groupBy(item).agg(F.sum("count").alias("n"))

    missing_counts = {
        flag: F.sum(when(col(flag), col("count"))) for flag in ("no_block", "no_point")
    }
    sections = {
        "level": count_by("geocoded_level"),
        "geocode_type": top_values(count_by("geocode_type"), top_types),
        "totals": _aggregate_to_rows(
            group_counts, {"addresses": F.sum("count")} | missing_counts, "item", "n"
        ),
    }
    pct = percent(col("n"), group_counts.agg(F.sum("count")).scalar(), 2)
    return union_parts(
        _with_section(*section) for section in sections.items()
    ).withColumn("pct", pct)


def check_key_coverage(addresses: DataFrame, blocks: DataFrame) -> DataFrame:
    """Count precisely geocoded addresses by land use, labelling unmatched blocks ``NO_MATCH``."""
    counts_by_block = filter_precise_points(addresses).groupBy("mb_2021_code").count()
    joined = counts_by_block.join(
        blocks.select("mb_2021_code", "mb_category"), "mb_2021_code", "left"
    )
    category = coalesce("mb_category", lit(NO_MATCH)).alias("mb_category")
    return percent_of_total(joined, [category], "addresses", F.sum("count"))


def check_key_integrity(
    address_details: DataFrame,
    geocodes: DataFrame,
    links: DataFrame,
    block_register: DataFrame,
) -> DataFrame:
    """Return one row per address and type of key violation, with the count of offending rows.

    Nearly every row is distinct, so rows are repartitioned before any in-memory aggregation, with
    a partition count that scales with the input. Partitioning on the row key as well avoids skew
    from addresses with many rows.
    """
    address_pid = col("address_detail_pid").alias("address_pid")

    def select_active_keys(
        df: DataFrame, row_key: str, *extra_columns: str
    ) -> DataFrame:
        active_rows = filter_active_rows(df).filter(isnotnull("address_detail_pid"))
        return active_rows.select(
            address_pid, col(row_key).alias("row_key"), *extra_columns
        )

    # A hash join holds only blocks in memory; a sort-merge join would sort all links of a hot key.
    active_blocks = filter_active_rows(block_register).select(
        "mb_2021_pid", lit(True).alias("sound")
    )
    active_links = select_active_keys(
        links, "address_mesh_block_2021_pid", "mb_2021_pid"
    )
    keys_by_source = {
        "live": filter_active_rows(address_details).select(address_pid),
        "geocodes": select_active_keys(geocodes, "address_default_geocode_pid"),
        "links": active_links.join(
            active_blocks.hint("shuffle_hash"), "mb_2021_pid", "left"
        ),
    }
    all_keys = union_parts(
        df.withColumn("kind", lit(source)) for source, df in keys_by_source.items()
    )
    n_splits = sum(
        df.rdd.getNumPartitions() for df in (address_details, geocodes, links)
    )
    repartitioned = all_keys.repartition(
        max(1, _TASKS_PER_SPLIT * n_splits), "address_pid", "row_key"
    )
    count_exprs = [
        count_if(col("kind") == source).alias(source) for source in keys_by_source
    ]
    counts_by_address = (
        repartitioned.distinct()
        .groupBy("address_pid")
        .agg(*count_exprs, count("sound").alias("sound"))
    )

    is_active = col("live") > 0
    n_geocodes = col("geocodes")
    n_links = col("links")
    n_dangling_links = n_links - col("sound")
    checks = {
        "no_geocode": when(is_active & (n_geocodes == 0), n_geocodes),
        "no_link": when(is_active & (n_links == 0), n_links),
        "many_geocodes": when(is_active & (n_geocodes > 1), n_geocodes),
        "many_links": when(is_active & (n_links > 1), n_links),
        "dead_block": when(is_active & (n_dangling_links > 0), n_dangling_links),
        "orphan_geocode": when(~is_active & (n_geocodes > 0), n_geocodes),
        "orphan_link": when(~is_active & (n_links > 0), n_links),
    }
    check_results = counts_by_address.withColumns(checks).unpivot(
        "address_pid", list(checks), "problem", "n"
    )
    return check_results.filter(col("n").isNotNull())


def control_totals(*tables: tuple[DataFrame, Mapping[str, Column]]) -> DataFrame:
    """Return one row per named aggregate of each table, as ``measure`` and ``total``."""
    return union_parts(
        _aggregate_to_rows(df, aggregates, "measure", "total")
        for df, aggregates in tables
    )

"""Incrementally update a stored study's home and population tables from a new address release."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    zeroifnull,
)
from pyspark.sql.types import StructType

from cinderband.config import INTERFACE_M
from cinderband.operators import addresses, exposure, population
from cinderband.operators.changes import compare_versions
from cinderband.operators.geometry import project_points
from cinderband.operators.lookup import LookupTable
from cinderband.plans.study import Study, open_study
from cinderband.sources.inputs import ADDRESS_INPUTS, Folder
from cinderband.sources.keyed_table import KeyedTable
from cinderband.sources.store import TableStore
from cinderband.storage.scratch import materialize, materialize_with_metric


class VersionedStudy:
    """A study's address, pair, exposure, home and zone tables, with one version per release.

    A release is complete once both the address and zone tables have committed its version. An
    interrupted release can safely be reapplied. Fires, blocks and census always come from ``study``.
    """

    def __init__(self, study: Study, folder: str, address_schema: StructType):
        def open_table(
            name: str, schema: StructType, *keys: str, bucketed: bool = False
        ) -> KeyedTable:
            path = f"{folder}/{name}"
            bucket_key = keys[0] if bucketed else None
            return KeyedTable(
                study.inputs.spark, path, schema, keys, bucket_key, dense=True
            )

        self._study = study
        self.addresses = open_table(
            "addresses", address_schema, "address_pid", bucketed=True
        )
        self.pairs = open_table(
            "pairs", StructType.fromDDL(exposure.PAIR_SCHEMA), *exposure.PAIR_KEY
        )
        exposure_df = self._exposure_of(self.addresses.read(), self.pairs.read())
        homes = exposure.enrich_homes(self.addresses.read(), study.blocks, exposure_df)
        self.exposure = open_table(
            "exposure", exposure_df.schema, "address_pid", bucketed=True
        )
        self.homes = open_table("homes", homes.schema, "address_pid")
        self.zones = open_table(
            "zones", self._zones_of(homes).schema, "sa1_code", "band_m"
        )

    def version(self) -> int:
        """Return the version of the latest complete release, or -1 if there is none."""
        return min(self.addresses.version(), self.zones.version())

    def apply(self, release: DataFrame) -> None:
        """Update all tables, rerunning the spatial join only for new and moved addresses."""
        if version := self.version() + 1:
            self._store_changes(release, version)
        else:
            self._store_first(release)

    def _store_first(self, release: DataFrame) -> None:
        """Run the initial full load, writing each table once from its stored upstream tables."""

        def initialise_table(table: KeyedTable, rows: DataFrame) -> DataFrame:
            table.merge(rows, None, 0)
            return table.read(0)

        addresses_df = initialise_table(self.addresses, release)
        pairs = initialise_table(
            self.pairs, exposure.find_pairs(addresses_df, self._study.wildfires)
        )
        exposure_df = initialise_table(
            self.exposure, self._exposure_of(addresses_df, pairs)
        )
        homes = initialise_table(
            self.homes,
            exposure.enrich_homes(addresses_df, self._study.blocks, exposure_df),
        )
        initialise_table(self.zones, self._zones_of(homes))

    def _store_changes(self, release: DataFrame, version: int) -> None:
        """Merge changed addresses, scanning each large table once for their previous rows."""
        old_addresses = self.addresses.read(version - 1)
        value_cols = release.drop("address_pid").columns
        diff = compare_versions(
            old_addresses, release.hint("merge"), "address_pid", value_cols
        )
        changes, change_count = materialize_with_metric(
            diff.filter("NOT old <=> new"), dense=True
        )
        if not change_count:
            return
        upserts = _select_new_values(changes)
        has_moved = ~_location_struct("old").eqNullSafe(_location_struct("new"))
        existing_keys = changes.filter(isnotnull("old")).select(
            "address_pid", has_moved.alias("moved")
        )
        change_lookup = LookupTable.build(existing_keys, ["address_pid"])

        old_pairs = materialize(
            change_lookup.join(self.pairs.read(version - 1)), dense=True
        )
        new_pairs = exposure.find_pairs(
            _select_new_values(changes.filter(has_moved)), self._study.wildfires
        )
        new_pairs = _replace_rows(
            self.pairs, old_pairs.filter("moved"), new_pairs, version
        )

        current_pairs = (
            old_pairs.filter("NOT moved").drop("moved").unionByName(new_pairs)
        )
        old_exposure_keys = old_pairs.select("address_pid").distinct()
        new_exposure = self._exposure_of(upserts, current_pairs)
        new_exposure = _replace_rows(
            self.exposure, old_exposure_keys, new_exposure, version
        )

        old_homes = change_lookup.join(
            self.homes.read(version - 1).select("address_pid", "sa1_code")
        )
        old_homes = materialize(old_homes, dense=True)
        new_homes = exposure.enrich_homes(upserts, self._study.blocks, new_exposure)
        new_homes = _replace_rows(self.homes, old_homes, new_homes, version)

        affected_zones = new_homes.select("sa1_code").union(
            old_homes.select("sa1_code")
        )
        affected_zones = materialize(affected_zones.distinct())
        old_zones = self.zones.read(version - 1).join(
            affected_zones, "sa1_code", "left_semi"
        )
        _replace_rows(
            self.zones,
            old_zones,
            self._zones_of(self.homes.read(version), affected_zones),
            version,
        )
        self.addresses.merge(upserts, changes.filter(isnull("new")), version)

    def _exposure_of(self, addresses_df: DataFrame, pairs: DataFrame) -> DataFrame:
        locations = addresses_df.select(*exposure.LOCATION_COLUMNS, "x", "y")
        return addresses.join_on_address(locations, exposure.summarise_pairs(pairs))

    def _zones_of(
        self, homes: DataFrame, zone_keys: DataFrame | None = None
    ) -> DataFrame:
        shares = population.compute_zone_shares(homes)
        if zone_keys is not None:
            shares = shares.join(zone_keys, "sa1_code")
        return population.apportion_census(shares, self._study.census)


def _select_new_values(changes: DataFrame) -> DataFrame:
    return changes.filter(isnotnull("new")).select("address_pid", "new.*")


def _location_struct(side: str) -> Column:
    return struct(*(f"{side}.{name}" for name in ("x", "y", "geocoded_level")))


def _replace_rows(
    table: KeyedTable, stale_rows: DataFrame, rows: DataFrame, version: int
) -> DataFrame:
    """Upsert ``rows``, delete unmatched ``stale_rows`` and return the materialized ``rows``."""
    rows = materialize(rows, dense=True)
    table.merge(
        rows,
        stale_rows.join(rows.hint("merge"), list(table.keys), "left_anti"),
        version,
    )
    return rows


def compare_zone_versions(stored: VersionedStudy, before: int, after: int) -> DataFrame:
    """Compare zone exposure in two versions, counting homes that entered or left the 100 m band."""

    def read_zone_counts(version: int, suffix: str) -> DataFrame:
        prefixes = {
            "homes": "homes",
            "homes_exposed": "exposed",
            "persons_exposed": "persons",
        }
        count_cols = (
            col(name).alias(f"{prefix}_{suffix}") for name, prefix in prefixes.items()
        )
        return population.filter_by_band(stored.zones.read(version)).select(
            "sa1_code", *count_cols
        )

    def read_exposed_homes(version: int, sign: int) -> DataFrame:
        is_exposed_home = col("is_residential") & (col("min_band_m") <= INTERFACE_M)
        homes = stored.homes.read(version).filter(is_exposed_home)
        return homes.select("sa1_code", "address_pid", lit(sign).alias("sign"))

    deltas = (
        read_exposed_homes(after, 1)
        .union(read_exposed_homes(before, -1))
        .groupBy("sa1_code", "address_pid")
        .sum()
    )
    change_counts = deltas.groupBy("sa1_code").agg(
        count_if(col("sum(sign)") > 0).alias("entered"),
        count_if(col("sum(sign)") < 0).alias("departed"),
    )
    zone_counts = read_zone_counts(before, "before").join(
        read_zone_counts(after, "after"), "sa1_code", "full"
    )
    return zone_counts.join(change_counts, "sa1_code", "left").select(
        "sa1_code",
        *(
            f"{prefix}_{suffix}"
            for prefix in ("homes", "exposed", "persons")
            for suffix in ("before", "after")
        ),
        *(zeroifnull(name).alias(name) for name in ("entered", "departed")),
    )


def carry_release_through_study(
    spark: SparkSession,
    folder: Folder,
    output: str | None = None,
    old_day: str = "2021-08-31",
    new_day: str = "2026-08-31",
) -> DataFrame:
    """Update a stored study from one address snapshot to another and return changes per zone."""
    study = open_study(spark, folder)
    history = study.inputs.read_all(*ADDRESS_INPUTS)
    old_snapshot, new_snapshot = (
        project_points(addresses.assemble_addresses_as_of(history, day))
        for day in (old_day, new_day)
    )
    versioned_study = VersionedStudy(
        study, TableStore(spark, output).path("releases"), old_snapshot.schema
    )
    if versioned_study.version() < 0:
        versioned_study.apply(old_snapshot)
    versioned_study.apply(new_snapshot)
    return compare_zone_versions(versioned_study, 0, versioned_study.version())

"""Export jobs for the study: three files for the web map and four layers for GIS tools."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    sort_array,
    struct,
    to_json,
    zeroifnull,
)

from cinderband.config import DISTANCE_BANDS_M, FARM_CATEGORY, MGA_ZONE_56
from cinderband.errors import SettingError
from cinderband.functions import crs, st
from cinderband.operators import dissolve, exposure, fires, geometry, population
from cinderband.operators.census import state_boundaries
from cinderband.operators.relational import dictionary_encode, union_parts
from cinderband.plans.stages import RunContext, run_study
from cinderband.plans.study import open_study
from cinderband.sources.geojson import (
    to_web_coordinates,
    collect_features,
    write_feature_collection,
)
from cinderband.sources.geoparquet import read_geoparquet, write_geoparquet
from cinderband.sources.inputs import Folder
from cinderband.sources.json_document import (
    JsonArray,
    merge_json_shards,
    write_json_document,
)
from cinderband.sources.store import TableStore
from cinderband.storage import files
from cinderband.storage.scratch import materialize

# Numeric fields of each web map point, in the order the page expects them.
POINT_COLUMNS = (
    "lon",
    "lat",
    "band_m",
    "sa2",
    "last_burnt",
    "fires_on_site",
    "farm",
    "first_exposed",
)

FIRE_LAYER_COLUMNS = (
    "fire_id",
    "fire_name",
    "season_start_year",
    "fire_type",
    "intensity",
    "area_ha_published",
    "npws_branch",
    "was_repaired",
    "geom",
)


def write_fire_periods(fires_by_period: DataFrame, path: str) -> DataFrame:
    """Write one simplified GeoJSON feature per period, in period order, and return those rows."""
    polygons = materialize(
        to_web_coordinates(dissolve.build_display_polygons(fires_by_period))
    )
    periods = dissolve.count_fires_per_period(fires_by_period)
    year_properties = {"from": "period_from", "to": "period_to"}
    write_feature_collection(periods, polygons, year_properties, path)
    return collect_features(periods, polygons, year_properties)


def write_home_points(homes: DataFrame, path: str) -> DataFrame:
    """Write exposed homes and farms as numeric JSON arrays, which are much smaller than GeoJSON."""
    unprojected = geometry.unproject_points(exposure.select_exposed_points(homes))
    encoded, sa2_dictionary = dictionary_encode(unprojected, "sa2_name", "sa2")
    points = encoded.select(
        "address_pid",
        # The inner round removes floating-point error from the projection round trip.
        *(F.round(F.round(name, 9), 5).alias(name) for name in ("lon", "lat")),
        col("within_m").alias("band_m"),
        "sa2",
        "sa2_name",
        zeroifnull("last_burnt_season").alias("last_burnt"),
        "fires_on_site",
        (col("mb_category") == FARM_CATEGORY).cast("int").alias("farm"),
        zeroifnull("first_exposed").alias("first_exposed"),
    )
    name_json = regexp_replace(to_json(array("sa2_name")), r"\A\[|\]\z", "")
    point_json = concat(lit("["), concat_ws(",", *POINT_COLUMNS), lit("]"))
    members = {
        "sa2": JsonArray(sa2_dictionary, ["sa2"], name_json),
        "cols": POINT_COLUMNS,
        "pts": JsonArray(points, ["address_pid"], point_json),
    }
    write_json_document(homes.sparkSession, path, members)
    return points


def build_summary_document(store: TableStore) -> DataFrame:
    """Build the map panel's one-row summary: total homes, decade series, bands and top regions."""
    homes, zones, blocks = map(store.read, ("homes", "zones", "blocks"))
    decades = fires.area_by_decade(store.read("fires")).filter(isnotnull("decade"))
    bands = population.compute_headline_totals(zones).withColumnsRenamed(
        {
            "farm_addresses": "farms",
            "persons_65_plus": "aged_65_plus",
            "persons_under_15": "under_15",
        }
    )
    top_sa2 = population.top_regions(zones, blocks).withColumnsRenamed(
        {"sa2_name": "sa2", "sa4_name": "sa4"}
    )
    gccsa_totals = population.region_rollup(zones, blocks, ["gccsa"])
    gccsa_totals = gccsa_totals.withColumnRenamed("region_name", "name")
    population_desc = [isnull("persons"), -col("persons"), isnull("name"), "name"]
    sections = {
        "nsw_homes": homes.agg(count_if("is_residential")).scalar(),
        "burnt_by_decade": _collect_sorted_array(
            decades, ["decade"], "decade", "million_ha"
        ),
        "first_exposed_by_decade": _collect_sorted_array(
            exposure.first_exposed_by_decade(homes), ["decade"], "decade", "homes"
        ),
        "bands": _collect_sorted_array(
            bands, ["within_m"], *bands.drop("sa1s_touched").columns
        ),
        "top_sa2": _collect_sorted_array(
            top_sa2, ["position"], *top_sa2.drop("position").columns
        ),
        "gccsa": _collect_sorted_array(
            gccsa_totals, population_desc, "name", "homes", "persons"
        ),
    }
    return store.spark.range(1, numPartitions=1).withColumns(sections).drop("id")


def _collect_sorted_array(
    report: DataFrame, order: Sequence[Column | str], *fields: str
) -> Column:
    """Return a scalar subquery that collects a small report into a sorted array of structs."""
    entries = collect_list(struct(*order, struct(*fields).alias("entry")))
    return report.agg(sort_array(entries)["entry"]).scalar()


def write_summary(store: TableStore, path: str) -> DataFrame:
    """Write the summary as one JSON object and read it back."""
    document = build_summary_document(store)
    files.safe_overwrite_writer(document, path).json(path, ignoreNullFields=False)
    return store.spark.read.schema(document.schema).json(path)


def _require_map_bands(run: RunContext) -> None:
    if not set(DISTANCE_BANDS_M) <= set(run.bands):
        raise SettingError(
            f"maps need the bands {DISTANCE_BANDS_M}, but the study has {run.bands}"
        )


def export_web(run: RunContext) -> DataFrame:
    """Overwrite the three ``web`` outputs from the stored tables and return the points written."""
    _require_map_bands(run)
    store = run.store
    fires_by_period = dissolve.assign_wildfire_periods(store.read("fires"))
    write_fire_periods(fires_by_period, store.path("web/fires.geojson"))
    write_summary(store, store.path("web/summary.json"))
    return write_home_points(store.read("homes"), store.path("web/homes.json"))


def write_single_files(store: TableStore, folder: str) -> None:
    """Merge the sharded web export into three single files, for maps small enough to load whole."""
    for name in ("fires.geojson", "homes.json"):
        merge_json_shards(store.spark, store.path(f"web/{name}"), f"{folder}/{name}")
    [summary_path] = files.matching(store.spark, store.path("web/summary.json/part-*"))
    files.write_text(
        store.spark,
        f"{folder}/summary.json",
        files.read_text(store.spark, summary_path),
    )


def write_layers(
    layers: Mapping[str, DataFrame], store: TableStore, name: str
) -> DataFrame:
    """Overwrite a dataset with a manifest and one GeoParquet folder per layer; return the manifest.

    Layers are written to a staging folder first, so a failure while computing them leaves the
    previous dataset intact, and layers from different runs are never mixed.
    """
    spark, path = store.spark, store.path(name)
    with files.temporary_folder(spark, store.folder) as staging:
        for layer, df in layers.items():
            write_geoparquet(df, f"{staging}/{layer}")
        entries = (
            _summarise_layer(read_geoparquet(spark, f"{staging}/{x}"), x)
            for x in layers
        )
        manifest = materialize(union_parts(entries))
        files.safe_overwrite_writer(manifest.repartition(1), path).json(path)
        for layer in layers:
            files.move(spark, f"{staging}/{layer}", f"{path}/{layer}")
    return manifest


def _summarise_layer(df: DataFrame, layer: str) -> DataFrame:
    return geometry.with_bounds(df).agg(
        lit(layer).alias("layer"),
        lit(crs.get_crs(df)).alias("epsg"),
        count("*").alias("features"),
        count_if(isnull("geom")).alias("null_geometries"),
        *geometry.bbox_bounds_aggregates(),
    )


def export_gis(run: RunContext) -> DataFrame:
    """Overwrite the four ``gis`` layers from the stored tables and return their manifest."""
    _require_map_bands(run)
    store = run.store
    boundaries = geometry.project(
        state_boundaries(run.inputs.read("zone_boundaries"), run.state)
    )
    footprints = store.read("fires")
    homes = exposure.select_exposed_points(store.read("homes"))
    layers = {
        "fires": fires.select_hazards(footprints, dated=True).select(
            *FIRE_LAYER_COLUMNS
        ),
        "burnt_5yr": dissolve.dissolve_by_period(
            dissolve.assign_wildfire_periods(footprints)
        ),
        "homes_100m": homes.select(
            "*", crs.alias_with_crs(st.point("x", "y"), MGA_ZONE_56)
        ).drop("x", "y"),
        "sa1_exposure": population.build_boundary_layer(
            boundaries, store.read("zones")
        ),
    }
    return write_layers(layers, store, "gis")


def web_fire_periods(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Export wildfires as one dissolved, simplified GeoJSON feature per five-year period."""
    fires_by_period = materialize(
        dissolve.assign_wildfire_periods(open_study(spark, folder).fires)
    )
    return write_fire_periods(
        fires_by_period, TableStore(spark, output).path("web/fires.geojson")
    )


def web_summary_document(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write the web map's summary document. Only missing or stale stages are run."""
    store = run_study(spark, folder, output, resume=True).store
    return write_summary(store, store.path("web/summary.json"))


def export_web_map(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write the web map and return its points. Only missing or stale stages are run."""
    return export_web(run_study(spark, folder, output, resume=True))


def export_gis_layers(
    spark: SparkSession, folder: Folder, output: str | None = None
) -> DataFrame:
    """Write the GIS dataset and return its manifest. Only missing or stale stages are run."""
    return export_gis(run_study(spark, folder, output, resume=True))

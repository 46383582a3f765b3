"""The study pipeline. Each stage overwrites its own tables, so it can be rerun independently."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, isnotnull, isnull

from cinderband.config import DISTANCE_BANDS_M, STUDY_STATE
from cinderband.errors import MissingInputError, SettingError
from cinderband.functions import st
from cinderband.operators import addresses, census, exposure, fires, population, quality
from cinderband.operators.geometry import project_points
from cinderband.operators.relational import repartition_for_parallelism
from cinderband.reporting import publish_report
from cinderband.sources.inputs import (
    ADDRESS_INPUTS,
    CENSUS_INPUTS,
    Folder,
    InputReader,
    Source,
)
from cinderband.sources.store import TableStore
from cinderband.storage.scratch import materialize

type Reports = dict[str, DataFrame]

_DENSE_TABLES = ("addresses", "pairs", "exposure", "homes")

# Downstream stages join these tables on the address key, so bucket them to avoid another shuffle.
_BUCKET_KEYS = {"addresses": "address_pid", "exposure": "address_pid"}

# Below this address input size, each task writes too little data per bucket to compress well.
_BULKY_TEXT_BYTES = 512 * 1024 * 1024


@dataclass(frozen=True)
class RunContext:
    """The input reader, table store and settings passed to each stage."""

    inputs: InputReader
    store: TableStore
    bands: Sequence[int] = DISTANCE_BANDS_M
    state: str = STUDY_STATE


def _write_table(run: RunContext, name: str, df: DataFrame) -> DataFrame:
    return run.store.replace(name, df, _BUCKET_KEYS.get(name), name in _DENSE_TABLES)


def _write_validated_table(
    run: RunContext, name: str, df: DataFrame, lost: Column
) -> None:
    """Write a table, counting rows with lost geometry in the same pass. Raise if there are any."""
    observation = Observation()
    _write_table(run, name, df.observe(observation, count_if(lost).alias("lost")))
    quality.require_no_lost_geometry(observation.get["lost"], name)


def _build_fires(run: RunContext) -> None:
    prepared = fires.prepare_hazards(
        repartition_for_parallelism(run.inputs.read("fire_history"), "objectid")
    )
    _write_validated_table(run, "fires", prepared, lost=st.is_empty("geom"))


def _report_fires(run: RunContext) -> Reports:
    fires_df = run.store.read("fires")
    return {
        "audit": quality.audit_geometry(fires_df),
        "area_check": quality.reconcile_areas(fires_df).sort("was_repaired"),
        "season_coverage": quality.season_coverage(fires_df),
        "area_by_decade": fires.area_by_decade(fires_df).sort("decade"),
    }


def _build_addresses(run: RunContext) -> None:
    *large_tables, register = run.inputs.read_all(*ADDRESS_INPUTS)
    if is_large_input := run.inputs.text_bytes("address_detail") > _BULKY_TEXT_BYTES:
        # Spark overestimates the register's size from the text files, which prevents a broadcast.
        register = materialize(register)
    assembled = addresses.assemble_addresses(*large_tables, register, is_large_input)
    projection_failed = isnotnull("lon") & isnotnull("lat") & isnull("x")
    _write_validated_table(
        run, "addresses", project_points(assembled), projection_failed
    )


def _report_addresses(run: RunContext) -> Reports:
    addresses_df = run.store.read("addresses")
    parse_error_counts = (
        count_if(c).alias(c) for c in ("unreadable_code", "unreadable_point")
    )
    return {
        "profile": quality.profile_addresses(addresses_df).sort("section", desc("n")),
        "unreadable_numbers": addresses_df.agg(*parse_error_counts),
    }


def _build_census(run: RunContext) -> None:
    mesh_blocks, counts, medians = run.inputs.read_all(*CENSUS_INPUTS)
    run.store.replace("blocks", census.region_hierarchy(mesh_blocks, run.state))
    run.store.replace("census", census.join_census(counts, medians))


def _report_census(run: RunContext) -> Reports:
    blocks = run.store.read("blocks")
    reports = {
        "loaded": quality.control_totals(
            (blocks, {"blocks": count("*")}),
            (
                run.store.read("census"),
                {"zones": count("*"), "persons": F.sum("persons")},
            ),
        )
    }
    if run.store.has("addresses"):
        coverage = quality.check_key_coverage(run.store.read("addresses"), blocks)
        reports["block_codes"] = coverage.sort(desc("addresses"))
    return reports


def _build_exposure(run: RunContext) -> None:
    addresses_df = run.store.read_buckets("addresses")
    wildfires = fires.select_wildfire_footprints(run.store.read("fires"))
    pairs = _write_table(
        run, "pairs", exposure.find_pairs(addresses_df, wildfires, run.bands)
    )
    locations = addresses_df.select(*exposure.LOCATION_COLUMNS, "x", "y")
    metrics = exposure.summarise_pairs(
        pairs, run.bands, exposure.last_exposures(run.bands)
    )
    _write_table(run, "exposure", addresses.join_on_address(locations, metrics))


def _report_exposure(run: RunContext) -> Reports:
    exposure_df = run.store.read("exposure")
    total_addresses = (
        addresses.filter_precise_points(run.store.read("addresses"))
        .agg(count("*"))
        .scalar()
    )
    return {
        "pairs": run.store.read("pairs").agg(count("*").alias("pairs")),
        "band_summary": exposure.summarise_bands(
            exposure_df, total_addresses, run.bands
        ),
        "repeat_burns": exposure.repeat_histogram(exposure_df),
    }


def _build_population(run: RunContext) -> None:
    read = run.store.read_buckets
    homes = exposure.enrich_homes(read("addresses"), read("blocks"), read("exposure"))
    shares = population.compute_zone_shares(
        _write_table(run, "homes", homes), run.bands
    )
    run.store.replace("zones", population.apportion_census(shares, read("census")))


def _report_population(run: RunContext) -> Reports:
    zones = run.store.read("zones")
    blocks = run.store.read("blocks")
    return {
        "headline": population.compute_headline_totals(zones).sort("within_m"),
        "age_profile": population.age_profile(zones, run.store.read("census")),
        "top_regions": population.top_regions(zones, blocks, k=12),
        "gccsa_totals": population.region_rollup(zones, blocks, ["gccsa"]).sort(
            desc("persons")
        ),
    }


@dataclass(frozen=True)
class Stage:
    """A pipeline stage: its output tables and the inputs, upstream stages and settings it needs."""

    build: Callable[[RunContext], None]
    report: Callable[[RunContext], Reports]
    tables: Sequence[str]
    inputs: Sequence[str] = ()
    after: Sequence[str] = ()
    settings: Sequence[str] = ()


STAGES = {
    "fires": Stage(_build_fires, _report_fires, ["fires"], ["fire_history"]),
    "addresses": Stage(
        _build_addresses, _report_addresses, ["addresses"], ADDRESS_INPUTS
    ),
    "census": Stage(
        _build_census,
        _report_census,
        ["blocks", "census"],
        CENSUS_INPUTS,
        settings=["state"],
    ),
    "exposure": Stage(
        _build_exposure,
        _report_exposure,
        ["pairs", "exposure"],
        after=["fires", "addresses"],
        settings=["bands"],
    ),
    "population": Stage(
        _build_population,
        _report_population,
        ["homes", "zones"],
        after=["addresses", "census", "exposure"],
        settings=["bands"],
    ),
}


def run_study(
    spark: SparkSession,
    inputs: Folder,
    output_folder: str | None = None,
    stages: Sequence[str] = tuple(STAGES),
    resume: bool = False,
    bands: Sequence[int] = DISTANCE_BANDS_M,
    sibling: RunContext | None = None,
) -> RunContext:
    """Run the given stages, writing their tables and reports to the returned context's ``store``.

    Omitted upstream stages must already have finished. ``resume`` skips stages that have finished
    since their input files, upstream stages and settings last changed. A failed geometry check
    leaves its stage unfinished, so no downstream stage joins to its table.

    ``sibling`` is a run in another folder. If it has finished a stage with the same input files,
    upstream stages and settings, that stage's tables are copied instead of recomputed.

    Independent stages run concurrently with each other and with the reports of earlier
    stages.
    """
    if unknown := [name for name in stages if name not in STAGES]:
        raise SettingError(f"unknown stages {unknown}; the stages are {list(STAGES)}")
    if min(bands) != 0:
        raise SettingError("bands must start at 0, the footprint itself")
    source = Source.of(inputs)
    if source.stored:
        return load_finished_run(spark, source, source.stored, stages)
    run = RunContext(
        InputReader(spark, source),
        TableStore(spark, output_folder),
        sorted(set(bands)),
        source.state,
    )
    selected = [name for name in STAGES if name in stages]
    run.inputs.require(
        *(input_name for name in selected for input_name in STAGES[name].inputs)
    )
    with ThreadPoolExecutor(len(STAGES)) as pool:
        report_futures = []
        for _, stage_group in groupby(selected, lambda name: STAGES[name].after):
            stage_group = list(stage_group)
            list(
                pool.map(
                    partial(_run_stage, run, resume=resume, sibling=sibling),
                    stage_group,
                )
            )
            report_futures += [
                pool.submit(_report_stage, run, name) for name in stage_group
            ]
        for future in report_futures:
            future.result()
    return run


def load_run(spark: SparkSession, inputs: Folder, output_folder: str) -> RunContext:
    """Load a previous run with its recorded settings, whether or not it finished."""
    store = TableStore(spark, output_folder)
    settings = {}
    for name in STAGES:
        settings |= store.read_note(name).get("basis", {}).get("settings", {})
    return RunContext(InputReader(spark, inputs), store, **settings)


def load_finished_run(
    spark: SparkSession,
    inputs: Folder,
    output_folder: str,
    stages: Sequence[str] = tuple(STAGES),
) -> RunContext:
    """Load a previous run without checking its inputs. Raise if any of ``stages`` is unfinished."""
    run = load_run(spark, inputs, output_folder)
    _require_finished(run, stages)
    return run


def read_finished_table(run: RunContext, table: str) -> DataFrame:
    """Read a stored table. Raise if it is missing, or if its stage is unfinished or stale."""
    df = run.store.read(table)
    _require_finished(
        run, [name for name, stage in STAGES.items() if table in stage.tables]
    )
    return df


def _stage_fingerprint(run: RunContext, name: str) -> dict:
    """Return the current upstream run IDs and settings that a stage depends on."""
    stage = STAGES[name]
    settings = {"bands": list(run.bands), "state": run.state}
    return {
        "stages": {
            upstream: run.store.read_note(upstream).get("id")
            for upstream in stage.after
        },
        "settings": {setting: settings[setting] for setting in stage.settings},
    }


def _is_finished(run: RunContext, name: str) -> bool:
    stage = STAGES[name]
    return (
        run.store.read_note(name).get("basis") == _stage_fingerprint(run, name)
        and all(map(run.store.has, stage.tables))
        and all(_is_finished(run, upstream) for upstream in stage.after)
    )


def _require_finished(run: RunContext, names: Sequence[str]) -> None:
    if unfinished := [name for name in names if not _is_finished(run, name)]:
        raise MissingInputError(
            f"first run these stages, with the same settings, into {run.store.folder}: "
            + ", ".join(unfinished)
        )


def _run_stage(
    run: RunContext, name: str, resume: bool, sibling: RunContext | None
) -> None:
    stage = STAGES[name]
    previous_metadata = run.store.read_note(name)
    _require_finished(run, stage.after)
    input_fingerprint = run.inputs.fingerprint(stage.inputs) if stage.inputs else None
    if (
        resume
        and previous_metadata.get("inputs") == input_fingerprint
        and _is_finished(run, name)
    ):
        return
    if previous_metadata:
        run.store.write_note(name, {})
    lineage = {"inputs": input_fingerprint, "basis": _stage_fingerprint(run, name)}
    sibling_metadata = (
        sibling.store.read_note(name) if sibling and _is_finished(sibling, name) else {}
    )
    if lineage == {key: sibling_metadata.get(key) for key in lineage}:
        for table in stage.tables:
            _write_table(run, table, sibling.store.read_buckets(table))
        # Keep the sibling's run ID so that its downstream stages can be reused too.
        run.store.write_note(name, sibling_metadata)
    else:
        stage.build(run)
        run.store.write_note(name, {"id": uuid4().hex, **lineage})


def _report_stage(run: RunContext, name: str) -> None:
    """Publish a stage's reports unless they are already up to date."""
    report_metadata = {"id": run.store.read_note(name)["id"]}
    if run.store.read_note(f"{name}_reports") == report_metadata:
        return
    reports = {
        f"{name}/{title}": report for title, report in STAGES[name].report(run).items()
    }
    with ThreadPoolExecutor(len(reports)) as pool:
        list(pool.map(partial(publish_report, run.store), reports, reports.values()))
    run.store.write_note(f"{name}_reports", report_metadata)

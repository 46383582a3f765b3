"""Tests that studies with the same inputs compute shared stages once and each store all tables."""

from unittest.mock import patch

from cinderband.operators import addresses, exposure
from cinderband.plans import stored
from cinderband.plans.stages import STAGES, load_finished_run, run_study
from cinderband.sources.inputs import Source
from tests.tables import assert_tables_equal
from tests.world import make_edge_case_tables, write_tables


def test_address_and_fire_joins_are_reused_across_states(
    spark, awkward_folder, tmp_path
):
    with (
        patch.object(
            addresses, "assemble_addresses", wraps=addresses.assemble_addresses
        ) as assemble_spy,
        patch.object(
            exposure, "find_pairs", wraps=exposure.find_pairs
        ) as find_pairs_spy,
    ):
        states = ["New South Wales", "Elsewhere"]
        stored.ask_stored_study(spark, awkward_folder, str(tmp_path), states)
    assert (assemble_spy.call_count, find_pairs_spy.call_count) == (1, 1)
    sibling_store = load_finished_run(
        spark, awkward_folder, str(tmp_path / "elsewhere")
    ).store
    standalone_store = run_study(spark, Source(awkward_folder, state="Elsewhere")).store
    for table in (table for stage in STAGES.values() for table in stage.tables):
        assert sibling_store.read(table).schema == standalone_store.read(table).schema
        assert_tables_equal(
            sibling_store.read(table).toArrow(), standalone_store.read(table).toArrow()
        )


def test_stage_is_not_reused_when_inputs_differ(spark, awkward_folder, tmp_path):
    sibling = run_study(spark, awkward_folder, stages=["fires"])
    single_fire_dir = write_tables(
        tmp_path, fire_history=make_edge_case_tables()["fire_history"][:1]
    )
    run = run_study(spark, single_fire_dir, stages=["fires"], sibling=sibling)
    assert run.store.read("fires").count() == 1

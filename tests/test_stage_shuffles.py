"""Tests that pipeline stages minimize shuffles of address data."""

from collections import Counter

from cinderband.plans import stages
from cinderband.sources.inputs import Source
from cinderband.sources.schemas import SCHEMAS
from cinderband.sources.store import TableStore
from tests.plans import count_shuffles_by_key
from tests.world import make_edge_case_tables


def count_address_shuffles(monkeypatch):
    """Return a dict that records each table's shuffle count on address_pid as it is written."""
    counts, original_replace = {}, TableStore.replace

    def replace_spy(store, name, df, *args):
        counts[name] = count_shuffles_by_key(df, "address_pid")
        return original_replace(store, name, df, *args)

    monkeypatch.setattr(TableStore, "replace", replace_spy)
    return counts


def test_downstream_stages_do_not_shuffle_stored_addresses(
    spark, awkward_folder, monkeypatch
):
    counts = count_address_shuffles(monkeypatch)
    stages.run_study(spark, awkward_folder)
    assert (counts["exposure"], counts["homes"]) == (1, 0)


def test_large_address_text_input_is_not_shuffled(
    spark, awkward_folder, tmp_path, monkeypatch
):
    columns = SCHEMAS["address_detail"].names
    detail_path = tmp_path / "detail.psv"
    rows = (
        [row.get(name) or "" for name in columns]
        for row in make_edge_case_tables()["address_detail"]
    )
    detail_path.write_text("\n".join(map("|".join, [columns, *rows])))
    source = Source(awkward_folder, {"address_detail": str(detail_path)})

    def run_address_stage():
        run = stages.run_study(spark, source, stages=["addresses"])
        return Counter(run.store.read("addresses").collect())

    counts = count_address_shuffles(monkeypatch)
    expected = run_address_stage()
    assert expected and counts["addresses"] == 3
    monkeypatch.setattr(stages, "_BULKY_TEXT_BYTES", 0)
    assert run_address_stage() == expected and counts["addresses"] == 2

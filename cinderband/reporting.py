"""Reports: small summary tables stored alongside a job's output and logged at INFO level."""

import json
import logging

from pyspark.sql import DataFrame

from cinderband.sources.store import TableStore
from cinderband.storage import files

log = logging.getLogger("cinderband.reports")


def publish_report(store: TableStore, name: str, report: DataFrame) -> None:
    """Collect and log a report, and overwrite ``reports/<name>.json`` with an array of its rows."""
    table = report.toArrow()
    files.write_text(
        store.spark, _report_path(store, name), json.dumps(table.to_pylist(), indent=1)
    )
    log.info(
        "%s\n%s",
        name,
        table.to_pandas(integer_object_nulls=True).to_string(index=False),
    )


def read_report(store: TableStore, name: str) -> list[dict]:
    """Return the rows of a stored report."""
    files.require(store.spark, [_report_path(store, name)])
    return json.loads(files.read_text(store.spark, _report_path(store, name)))


def _report_path(store: TableStore, name: str) -> str:
    return store.path(f"reports/{name}.json")

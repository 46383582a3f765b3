"""Read XLSX workbooks into a DataFrame. Each workbook is streamed row by row in a single task."""

import io
import re
import zipfile
from collections.abc import Iterator, Sequence
from itertools import batched
from posixpath import join, normpath
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StringType, StructField, StructType

from cinderband.sources.listing import read_binary_files
from cinderband.sources.schemas import require_columns

_BATCH_ROWS = 10_000

# XLSX escapes characters that XML cannot represent as _xHHHH_, e.g. _x000D_.
_ESCAPE_PATTERN = re.compile(r"_x([0-9A-Fa-f]{4})_")


def read_workbooks(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the first sheet of every workbook at or below a path.

    Columns are matched by header name, ignoring case and order. Missing cells become null.
    """
    names = schema.names

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file_path, content in zip(batch["path"], batch["content"], strict=True):
                for rows in batched(
                    _iter_records(file_path.as_py(), content.as_py(), names),
                    _BATCH_ROWS,
                ):
                    columns = [
                        pa.array(column, pa.string())
                        for column in zip(*rows, strict=True)
                    ]
                    yield pa.record_batch(columns, names)

    workbooks = read_binary_files(spark, path, ".xlsx", "workbook").select(
        "path", "content"
    )
    raw_df = workbooks.mapInArrow(
        read_partition, StructType([StructField(x, StringType()) for x in names])
    )
    return raw_df.select(
        *(col(x.name).try_cast(x.dataType).alias(x.name) for x in schema)
    )


def _iter_records(
    path: str, content: bytes, names: Sequence[str]
) -> Iterator[list[str | None]]:
    with zipfile.ZipFile(io.BytesIO(content)) as workbook:
        rows = _iter_rows(workbook)
        header = {title.lower(): column for column, title in next(rows, {}).items()}
        require_columns(path, header, names)
        column_numbers = [header[name.lower()] for name in names]
        for row in rows:
            yield [row.get(column) for column in column_numbers]


def _iter_rows(workbook: zipfile.ZipFile) -> Iterator[dict[int, str]]:
    """Yield each non-empty row as a mapping from column number to cell text."""
    shared_strings = []
    if "xl/sharedStrings.xml" in workbook.namelist():
        shared_strings = [
            _extract_text(item)
            for item in _iter_elements(workbook, "xl/sharedStrings.xml", "si")
        ]
    for row in _iter_elements(workbook, _first_sheet_path(workbook), "row"):
        cells, column = {}, 0
        for cell in row:
            column = _column_number(cell.get("r", "")) or column + 1
            if (value := _parse_cell_value(cell, shared_strings)) is not None:
                cells[column] = value
        if cells:
            yield cells


def _first_sheet_path(workbook: zipfile.ZipFile) -> str:
    sheet = ElementTree.fromstring(workbook.read("xl/workbook.xml")).find(".//{*}sheet")
    rel_id = next(value for name, value in sheet.items() if name.endswith("}id"))
    relationships = ElementTree.fromstring(workbook.read("xl/_rels/workbook.xml.rels"))
    target = next(rel.get("Target") for rel in relationships if rel.get("Id") == rel_id)
    return normpath(join("/xl", target)).lstrip("/")


def _iter_elements(
    workbook: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    with workbook.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_tag_name(element) == tag:
                yield element
                element.clear()


def _parse_cell_value(
    cell: ElementTree.Element, shared_strings: Sequence[str]
) -> str | None:
    for child in cell:
        if _local_tag_name(child) == "is":
            return _extract_text(child)
        if _local_tag_name(child) == "v" and cell.get("t") != "e":
            return (
                shared_strings[int(child.text)] if cell.get("t") == "s" else child.text
            )
    return None


def _extract_text(item: ElementTree.Element) -> str:
    """Concatenate and unescape a string's plain or rich text runs, skipping phonetic guides."""
    runs = (
        x
        for child in item
        if _local_tag_name(child) != "rPh"
        for x in child.iter()
        if _local_tag_name(x) == "t"
    )
    return _ESCAPE_PATTERN.sub(
        lambda match: chr(int(match[1], 16)), "".join(run.text or "" for run in runs)
    )


def _local_tag_name(element: ElementTree.Element) -> str:
    return element.tag.rpartition("}")[2]


def _column_number(cell_ref: str) -> int:
    number = 0
    for letter in cell_ref.rstrip("0123456789"):
        number = 26 * number + ord(letter) - ord("A") + 1
    return number

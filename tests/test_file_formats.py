"""Tests for readers (using small hand-built files) and writers (using independent readers)."""

import json
import struct
import zipfile

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StringType, StructType

from cinderband.config import GDA94, GDA2020, WGS84
from cinderband.errors import CoordinateSystemError, MissingInputError
from cinderband.functions import crs
from cinderband.session import using_settings
from cinderband.sources.delimited import read_csv_typed, read_psv
from cinderband.sources.geoparquet import read_geoparquet, write_geoparquet
from cinderband.sources.inputs import InputReader
from cinderband.sources.json_document import (
    JsonArray,
    merge_json_shards,
    write_json_document,
)
from cinderband.sources.parts import merge_parts, read_drifting_parts
from cinderband.sources.shapefiles import read_shapefiles
from cinderband.sources.workbooks import read_workbooks
from tests.shapes import box, make_shapes_df, to_wkb


@pytest.fixture
def folder(tmp_path):
    """Create a directory whose name needs escaping in a URI."""
    (tmp_path / "new files").mkdir()
    return tmp_path / "new files"


@pytest.mark.parametrize(
    "read",
    [
        lambda spark, path: read_psv(spark, path, ["a"]),
        lambda spark, path: read_csv_typed(spark, path, {}),
        lambda spark, path: read_workbooks(spark, path, StructType()),
        lambda spark, path: read_shapefiles(spark, path, []),
        read_geoparquet,
        read_drifting_parts,
    ],
)
def test_missing_input_error_includes_path(spark, folder, read):
    with pytest.raises(MissingInputError, match="nowhere"):
        read(spark, str(folder / "nowhere"))


def test_required_columns_must_exist_as_data_or_partition_columns(spark, folder):
    partition_dir = folder / "block_register.parquet" / "date_created=old"
    partition_dir.mkdir(parents=True)
    columns = {"MB_2021_PID": ["1"], "date_retired": [""], "mb_2021_code": ["007"]}
    pq.write_table(pa.table(columns), partition_dir / "a.parquet")
    pq.write_table(
        pa.table({"sa1_code_2021": ["1"]}), folder / "census_medians.parquet"
    )
    assert InputReader(spark, str(folder)).read("block_register").first() == (
        "1",
        "old",
        "",
        "007",
    )
    with pytest.raises(MissingInputError, match="median_age_persons"):
        InputReader(spark, str(folder)).read("census_medians")


def test_read_psv_preserves_raw_text(spark, folder):
    # The unescaped quotes and backslashes are synthetic test data.
    (folder / "a.psv").write_text(
        'NAME|EXTRA|CODE\n"open|x|0800\n\\|x|\n', encoding="utf-8-sig"
    )
    (folder / "b.psv").write_text(
        'NAME|EXTRA|CODE\r\n é ||NULL\r\n#1|x|""\r\n', encoding="utf-8"
    )
    rows = set(map(tuple, read_psv(spark, str(folder), ["code", "name"]).collect()))
    assert rows == {("0800", '"open'), (None, "\\"), ("NULL", " é "), ('""', "#1")}
    with pytest.raises(MissingInputError, match="postcode"):
        read_psv(spark, str(folder), ["postcode"])


def test_csv_types_are_inferred_except_for_key_column(spark, folder):
    (folder / "a.csv").write_text("Persons,ZONE,Share\n5,007,0.5\n,7,1\n")
    df = read_csv_typed(spark, str(folder), {"zone": StringType()})
    assert df.dtypes == [("persons", "int"), ("zone", "string"), ("share", "double")]
    assert list(map(tuple, df.collect())) == [(5, "007", 0.5), (None, "7", 1.0)]


def test_read_workbooks_preserves_column_alignment_and_cell_text(spark, folder):
    parts = {
        "xl/workbook.xml": '<w xmlns:r="urn:r"><sheets><sheet r:id="b"/></sheets></w>',
        "xl/_rels/workbook.xml.rels": (
            '<r><l Id="a" Target="x"/><l Id="b" Target="/xl/data.xml"/></r>'
        ),
        "xl/sharedStrings.xml": (
            "<sst><si><t>CODE</t></si>"
            "<si><r><t> O'</t></r><r><t>Né_x000D_</t></r><rPh><t>guide</t></rPh></si></sst>"
        ),
        "xl/data.xml": (
            '<sheet xmlns="urn:main"><row><c t="inlineStr"><is><t>Area</t></is></c>'
            '<c r="AB1" t="s"><v>0</v></c></row>'
            '<row><c r="AB2" t="s"><v>1</v></c></row><row/>'
            '<row><c r="A4"><v>1.5E-2</v></c><c r="AB4" t="str"><v>007</v></c></row></sheet>'
        ),
    }
    with zipfile.ZipFile(folder / "blocks.xlsx", "w") as workbook:
        for name, text in parts.items():
            workbook.writestr(name, text)
    df = read_workbooks(
        spark, str(folder), StructType.fromDDL("code string, area double")
    )
    assert list(map(tuple, df.collect())) == [(" O'Né\r", None), ("007", 0.015)]


def write_shapefile(base_path, records):
    shp_body = shx_body = dbf_body = b""
    for record_number, (dbf_record, rings) in enumerate(records, 1):
        shape = struct.pack("<i", 0)
        if rings:
            ring_offsets = np.cumsum([0, *map(len, rings)]).astype("<i4")
            shape = struct.pack("<i32xii", 5, len(rings), ring_offsets[-1])
            shape += ring_offsets[:-1].tobytes() + np.concatenate(rings).tobytes()
        shx_body += struct.pack(">ii", 50 + len(shp_body) // 2, len(shape) // 2)
        shp_body += struct.pack(">ii", record_number, len(shape) // 2) + shape
        dbf_body += dbf_record.encode().ljust(9)
    dbf_header = (
        struct.pack("<4xIHH20x11sc4xB15x", len(records), 65, 9, b"NAME", b"C", 8)
        + b"\r"
    )
    base_path.with_suffix(".shp").write_bytes(bytes(100) + shp_body)
    base_path.with_suffix(".shx").write_bytes(bytes(100) + shx_body)
    base_path.with_suffix(".dbf").write_bytes(dbf_header + dbf_body)
    base_path.with_suffix(".prj").write_text('GEOGCS["GCS_GDA2020",DATUM["GDA2020"]]')


@pytest.mark.parametrize("name", ["", "zones.shp"])
def test_shapefile_holes_are_assigned_to_enclosing_shells(spark, folder, name):
    outer_shell = box(0, 0, 9, 9)[::-1]
    outer_hole = box(1, 1, 8, 8)
    inner_shell = box(2, 2, 7, 7)[::-1]
    inner_hole = box(3, 3, 4, 4)
    records = [
        (" 007", [inner_hole, outer_shell, inner_shell, outer_hole]),
        ("*deleted", [outer_shell]),
        ("  é", None),
        (" ", [outer_shell]),
    ]
    write_shapefile(folder / "zones", records)
    zones_df = read_shapefiles(spark, str(folder / name), ["name"], records_per_split=3)
    nested_wkb = to_wkb([[outer_shell, outer_hole], [inner_shell, inner_hole]])
    assert dict(zones_df.collect()) == {
        "007": nested_wkb,
        "é": None,
        None: to_wkb([[outer_shell]]),
    }
    assert crs.get_crs(zones_df) == GDA2020


def test_shapefile_hole_outside_shell_stays_in_same_polygon(spark, folder):
    rings = [box(0, 0, 9, 9)[::-1], box(20, 0, 21, 1)]
    write_shapefile(folder / "zones", [(" stray", rings)])
    assert read_shapefiles(spark, str(folder), ["name"]).first().geom == to_wkb([rings])


def test_shapefile_with_unknown_crs_is_rejected(spark, folder):
    write_shapefile(folder / "zones", [])
    (folder / "zones.prj").write_text('GEOGCS["Made up"]')
    with pytest.raises(CoordinateSystemError, match="Made up"):
        read_shapefiles(spark, str(folder), ["name"])


def test_geoparquet_has_zstd_and_metadata_in_every_file(spark, folder):
    df = make_shapes_df(spark, [[[box(0, 0, 1, 1)]], None, []], GDA94).repartition(3)
    write_geoparquet(df, str(folder / "layer"))
    for footer in map(pq.read_metadata, (folder / "layer").glob("*.parquet")):
        assert (
            json.loads(footer.metadata[b"geo"])["columns"]["geom"]["crs"]["name"]
            == "GDA94"
        )
        assert (
            not footer.num_rows or footer.row_group(0).column(0).compression == "ZSTD"
        )
    round_trip_df = read_geoparquet(spark, str(folder / "layer"))
    assert sorted(round_trip_df.collect()) == sorted(df.collect())


def test_external_geoparquet_geometry_column_is_read_from_metadata(spark, folder):
    geo = {"primary_column": "outline", "columns": {"outline": {"encoding": "WKB"}}}
    table = pa.table({"outline": [to_wkb([[box(0, 0, 1, 1)]])]})
    pq.write_table(table, folder / "plain.parquet")
    pq.write_table(
        table.replace_schema_metadata({"geo": json.dumps(geo)}), folder / "geo.parquet"
    )
    assert crs.get_crs(read_geoparquet(spark, str(folder / "geo.parquet"))) == WGS84
    with pytest.raises(CoordinateSystemError):
        read_geoparquet(spark, str(folder / "plain.parquet"))


def test_merge_parts_with_schema_drift_widens_types_and_keeps_all_rows(
    spark, folder, tmp_path
):
    column_meta = {"crs": {"id": {"authority": "EPSG", "code": GDA94}}}
    geo = {
        "geo": json.dumps(
            {"primary_column": "geometry", "columns": {"geometry": column_meta}}
        )
    }
    levels = [
        pa.array([3], pa.int64()),
        pa.array([2.5]),
        pa.array([None], pa.float64()),
        pa.array([3]),
    ]
    for i, level in enumerate(levels):
        part = pa.table({"level": level, "geometry": [to_wkb([])]}, metadata=geo)
        pq.write_table(part, folder / f"{i}.parquet")
    merged_df = merge_parts(spark, str(folder), str(tmp_path / "merged"))
    assert [row.level for row in merged_df.sort("level").collect()] == [
        None,
        2.5,
        3.0,
        3.0,
    ]
    assert crs.get_crs(read_geoparquet(spark, str(tmp_path / "merged"))) == GDA94


@pytest.mark.parametrize("several", [True, False])
def test_json_shards_are_valid_and_merge_into_one_document(spark, folder, several):
    df = spark.range(300).repartition(4)
    json_col = col("id").cast("string")
    members = {
        "none": JsonArray(df.limit(0), ["id"], json_col),
        "title": "é",
        "numbers": JsonArray(df, ["id"], json_col),
        "hundreds": JsonArray(
            df, ["id"], json_col, expr("'[' || id DIV 100 || ',['"), "]]"
        ),
    }
    with using_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": not several}
    ):
        write_json_document(spark, str(folder / "out"), members)
    index = json.loads((folder / "out" / "index.json").read_text())
    shards = [
        json.loads((folder / "out" / x).read_text()) for x in index["shards"]["numbers"]
    ]
    assert (len(shards) > 1) == several and {shard["title"] for shard in shards} == {
        "é"
    }
    assert [number for shard in shards for number in shard["numbers"]] == list(
        range(300)
    )

    merge_json_shards(spark, str(folder / "out"), str(folder / "whole.json"))
    document = json.loads((folder / "whole.json").read_text())
    grouped = [
        (key, number) for key, numbers in document.pop("hundreds") for number in numbers
    ]
    assert grouped == [(number // 100, number) for number in range(300)]
    assert document == {"none": [], "title": "é", "numbers": list(range(300))}

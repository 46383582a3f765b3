"""Tests for per-site boilerplate line removal on handwritten pages."""

import pytest
from pyspark.sql.functions import (
    col,
    count,
    lit,
    spark_partition_id,
    try_parse_url,
    when,
)

from cinderband.llm.boilerplate import remove_boilerplate
from cinderband.llm.joins import GroupStats
from tests.llm.corpus import (
    collect_by_doc_id,
    sort_rows,
    get_executed_plan,
    collect_sorted_rows,
    with_clashing_columns,
)


def pages(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, source string, text string")


def test_removes_line_only_from_sites_where_it_is_frequent(spark, join_strategy):
    page_counts_by_site = {
        "a": (4, 10),
        "at_the_ratio": (3, 10),
        "too_few": (2, 2),
        None: (3, 3),
    }
    rows = [
        (site, f"own {i}\n\n menu\r" if i < menu_pages else f"own {i}\n")
        for site, (menu_pages, total_pages) in page_counts_by_site.items()
        for i in range(total_pages)
    ]
    cleaned_df = remove_boilerplate(
        pages(spark, [(i, *row) for i, row in enumerate(rows)]), ratio=0.3
    )
    expected = [
        text.removesuffix("\n menu\r") if site in ("a", None) else text
        for site, text in rows
    ]
    assert collect_by_doc_id(cleaned_df, "text") == expected


@pytest.mark.parametrize(("once", "left"), [(False, ""), (True, "story\nending")])
def test_heavily_duplicated_page_is_boilerplate_unless_copies_count_once(
    spark, once, left
):
    texts = (
        ["menu\nstory\nending"] * 30
        + [f"menu\n{i}" for i in range(4)]
        + ["ad\nx", "ad\ny"]
    )
    docs = pages(spark, [(i, "s", text) for i, text in enumerate([*texts, "ad\nz"])])
    cleaned_texts = collect_by_doc_id(
        remove_boilerplate(docs, ratio=0.3, copies_count_once=once), "text"
    )
    assert cleaned_texts[:34] == [left] * 30 + ["0", "1", "2", "3"]
    assert cleaned_texts[34:] == [body if once else f"ad\n{body}" for body in "xyz"]


@pytest.mark.parametrize("once", [False, True])
def test_handles_edge_case_rows(spark, once):
    long_text = "\n".join(map(str, range(200_000)))
    rows = [
        (1, "ad\nx\nad", "x", 3, 2),
        (1, "ad\nx\nad", "x", 3, 2),
        (1, "y\nad", "y", 2, 1),
        (None, "ad", "", 1, 1),
        (2, None, None, 0, 0),
        (3, "", "", 1, 0),
        (4, "echo\necho\necho", "echo\necho\necho", 3, 0),
        (5, f"ad\n{long_text}", long_text, 200_001, 1),
    ]
    docs = with_clashing_columns(pages(spark, [(row[0], "s", row[1]) for row in rows]))
    cleaned_df = remove_boilerplate(docs, copies_count_once=once)
    assert cleaned_df.columns == [*docs.columns, "n_lines", "n_lines_removed"]
    actual_df = cleaned_df.select("doc_id", "text", "n_lines", "n_lines_removed")
    assert collect_sorted_rows(actual_df) == sort_rows(
        (row[0], *row[2:]) for row in rows
    )
    assert not any(
        keyword in get_executed_plan(cleaned_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_accepts_url_host_as_site_key(spark):
    rows = [(i, f"https://{'aaab'[i]}.example.org/{i}", f"home\n{i}") for i in range(4)]
    cleaned_df = remove_boilerplate(
        pages(spark, rows), try_parse_url("source", lit("HOST"))
    )
    assert collect_by_doc_id(cleaned_df, "text") == ["0", "1", "2", "home\n3"]


def test_handles_empty_input(spark):
    assert remove_boilerplate(pages(spark, [])).collect() == []


def test_skewed_join_key_is_spread_across_partitions(spark, shuffled_joins):
    skewed_df = spark.range(9000).withColumn(
        "key", when(col("id") % 3 > 0, col("id")).otherwise(0)
    )
    counts_df = (
        skewed_df.groupBy("key").agg(count("*").alias("members")).where("key <> 1")
    )
    joined_df = (
        GroupStats.store(counts_df, ["key"])
        .attach(skewed_df)
        .withColumn("task", spark_partition_id())
    )
    actual = joined_df.toPandas()
    assert actual.members.fillna(0).value_counts().to_dict() == {
        1: 5999,
        3000: 3000,
        0: 1,
    }
    assert actual.task.value_counts().max() < 1.2 * 9000 / 8

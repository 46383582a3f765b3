"""Per-site line deduplication: lines found on many of a site's pages are removed as boilerplate.

Uses only built-in Spark expressions. Lines are shuffled as 64-bit hashes and pre-aggregated before
each shuffle; full texts are shuffled at most once, by page.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    inline,
    isnotnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from cinderband.llm.joins import GroupStats
from cinderband.storage.scratch import materialize

_WHITESPACE = " \t\r\f\v"


def remove_boilerplate(
    docs: DataFrame,
    site: Column | str = "source",
    ratio: float = 0.01,
    min_pages: int = 3,
    copies_count_once: bool = False,
) -> DataFrame:
    """Remove boilerplate lines from ``text``, and add ``n_lines`` and ``n_lines_removed``.

    A line is boilerplate if it appears on more than ``ratio`` of its site's pages and on at least
    ``min_pages``, which avoids over-filtering small sites. It is then removed from all pages of
    that site only. ``site`` may be an expression, such as ``try_parse_url(url, 'HOST')``.

    Lines are split on line feeds and trimmed for comparison. Blank lines are kept. Every row counts
    as a page, including duplicates and rows without an id, and every row is returned: null text
    stays null and has no lines, and an all-boilerplate page becomes empty. Rows with a null site
    are grouped as one site. A line repeated within a page counts once for that page.

    A page with enough duplicates is therefore all boilerplate, and every copy loses its text. With
    ``copies_count_once``, a site's rows with the same set of lines count as one page, which
    preserves the text so that document deduplication can keep one copy.

    Texts are never truncated, and empty input gives empty output. Other columns pass through,
    unless an added column of the same name replaces them.
    """
    page_key = struct("doc_id", xxhash64(site, "text").alias("hash"))
    pages_df = docs.select(xxhash64(site).alias("site"), page_key.alias("page"), "text")
    lines_df = pages_df.select(
        "site", "page", posexplode(_line_hashes()).alias("place", "line")
    )
    removals_df = (
        _frequent_lines(_line_sets(pages_df, copies_count_once), ratio, min_pages)
        .attach(lines_df.filter(isnotnull("line")))
        .filter("is_boilerplate")
        .groupBy("page")
        .agg(collect_set("place").alias("places"))
    )
    keyed_df = docs.select(struct("*").alias("row"), page_key.alias("page"))
    joined_df = keyed_df.join(removals_df.hint("shuffle_hash"), "page", "left").select(
        "row",
        split("row.text", "\n").alias("lines"),
        coalesce("places", array()).alias("places"),
    )
    keep_indices = array_except(sequence(lit(0), array_size("lines") - 1), "places")
    cleaned_row = (
        col("row")
        .withField(
            "text", array_join(transform(keep_indices, lambda i: get("lines", i)), "\n")
        )
        .withField("n_lines", zeroifnull(array_size("lines")))
        .withField("n_lines_removed", array_size("places"))
    )
    return joined_df.select(inline(array(cleaned_row)))


def _line_hashes() -> Column:
    """Hash each trimmed line of ``text``; blank lines map to null."""
    trimmed = transform(split("text", "\n"), lambda line: btrim(line, lit(_WHITESPACE)))
    return transform(trimmed, lambda line: when(line != "", xxhash64(line)))


def _line_sets(pages_df: DataFrame, copies_count_once: bool) -> DataFrame:
    """Return each counted page's distinct ``lines`` and the number of ``rows`` it represents."""
    line_sets_df = pages_df.select(
        "site", array_distinct(_line_hashes()).alias("lines")
    )
    if not copies_count_once:
        return line_sets_df.withColumn("rows", lit(1))
    lines = sort_array(array_compact("lines")).alias("lines")
    return materialize(
        line_sets_df.groupBy("site", lines).agg(count("*").alias("rows"))
    )


def _frequent_lines(
    line_sets_df: DataFrame, ratio: float, min_pages: int
) -> GroupStats:
    """Compute ``is_boilerplate``. Lines frequent only through duplicates are kept as hot keys."""
    site_aggs = count("*").alias("site_pages"), F.sum("rows").alias("members")
    site_stats = GroupStats.store(
        line_sets_df.groupBy("site").agg(*site_aggs), ["site"]
    )
    line_counts_df = (
        line_sets_df.select("site", "rows", explode("lines").alias("line"))
        .filter(isnotnull("line"))
        .groupBy("site", "line")
        .agg(count("*").alias("pages"), F.sum("rows").alias("rows"))
        .filter(col("rows") >= min_pages)
    )
    is_boilerplate = (col("pages") >= min_pages) & (
        col("pages") / col("site_pages") > ratio
    )
    is_hot_key = col("rows") / col("members") > ratio
    frequent_df = site_stats.attach(line_counts_df).filter(is_boilerplate | is_hot_key)
    stat_cols = col("rows").alias("members"), is_boilerplate.alias("is_boilerplate")
    return GroupStats.store(
        frequent_df.select("site", "line", *stat_cols), ["site", "line"]
    )

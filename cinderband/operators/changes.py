"""Detect changes between a stored table and a newer version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull, struct, when

from cinderband.functions import st


def compare_versions(
    old_df: DataFrame, new_df: DataFrame, key: str, value_columns: Sequence[str]
) -> DataFrame:
    """Full outer join on ``key``, returning ``old`` and ``new`` value structs (null if absent)."""
    old_values = old_df.select(key, struct(*value_columns).alias("old"))
    return old_values.join(
        new_df.select(key, struct(*value_columns).alias("new")), key, "full"
    )


def with_change_type(
    compared: DataFrame,
    added_label: str,
    removed_label: str,
    changed_label: str,
    unchanged_label: str,
) -> DataFrame:
    """Add each key's change type as ``outcome``. Field comparison is null-safe."""
    change_type = (
        when(isnull("old"), added_label)
        .when(isnull("new"), removed_label)
        .when(col("old") == col("new"), unchanged_label)
        .otherwise(changed_label)
    )
    return compared.withColumn("outcome", change_type)


def classify_revisions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Label each incoming fire with an ``outcome`` of inserted, updated or unchanged.

    Geometries are compared by type and coordinates, ignoring byte order.
    """
    attribute_columns = [
        name for name in stored.columns if name not in ("objectid", "geom")
    ]
    value_struct = struct(
        *attribute_columns, st.normalize_byte_order("geom").alias("geom")
    )
    old_values = stored.select("objectid", value_struct.alias("old"))
    compared = incoming.withColumn("new", value_struct).join(
        old_values, "objectid", "left"
    )
    classified = with_change_type(
        compared, "inserted", "deleted", "updated", "unchanged"
    )
    return classified.select(*stored.columns, "outcome")

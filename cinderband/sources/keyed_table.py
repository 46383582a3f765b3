"""A versioned Parquet table with one row per key, supporting appends, upserts and deletes.

Each change is a single Spark write to a new version folder and becomes visible only on commit.
Changes are therefore atomic, even if interrupted, and their cost scales with the size of the change
rather than the table. Earlier folders are never modified. Those before the latest snapshot are only
needed for time travel, and the table's owner may delete them.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, regexp_extract
from pyspark.sql.types import BooleanType, StructField, StructType

from cinderband.operators.relational import latest_per_key, union_parts
from cinderband.sources.geoparquet import write_table
from cinderband.storage import files
from cinderband.storage.buckets import read_buckets

_VERSION_FILE_PATTERN = r"(.*/(\d+)-(snapshot|append|changes))/[^/]+"


class _Version(NamedTuple):
    number: int
    kind: str
    path: str


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table. Versions are numbered from 0.

    Passing an explicit version makes a write idempotent: a retry overwrites the earlier attempt.
    If ``bucket_key`` is set, full-table writes are bucketed by that column.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    keys: Sequence[str]
    bucket_key: str | None = None
    dense: bool = False

    def version(self) -> int:
        """Return the latest committed version, or -1 if there is none."""
        return max((commit.number for commit in self._chain(None)), default=-1)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the table as of ``version`` (default: latest). Without merges, it's a plain scan."""
        commits = self._chain(version)
        base_commits = list(takewhile(lambda x: x.kind != "changes", commits))
        base = self._scan(base_commits, self.schema)
        if base_commits == commits:
            return base
        changes = self._latest_changes(commits[len(base_commits) :])
        upserts = changes.filter("_gone IS NOT TRUE").select(*self.schema.names)
        if not base_commits:
            return upserts
        unchanged = base.join(changes, list(self.keys), "left_anti")
        return unchanged.select(*self.schema.names).union(upserts)

    def replace(self, df: DataFrame, version: int | None = None) -> None:
        """Replace the table's contents by writing ``df`` as a snapshot."""
        self._write(df, version, "snapshot")

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append rows. Their keys must not already exist in the table."""
        self._write(df, version, "append")

    def merge(
        self,
        upserts: DataFrame,
        deletes: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Apply upserts and deletes. Each key may appear at most once across both inputs."""
        changes = upserts.select(*self.schema.names, lit(False).alias("_gone"))
        if deletes is not None:
            changes = union_parts(
                [changes, deletes.select(*self.keys, lit(True).alias("_gone"))]
            )
        self._write(changes, version, "changes", "_gone")

    def compact(self) -> None:
        """Rewrite the latest version as a snapshot, so reads no longer apply earlier merges.

        The version number is unchanged, so a stream that assigns its own versions can continue.
        """
        commits = self._chain(None)
        if commits and commits[-1].kind != "snapshot":
            self.replace(self.read(), commits[-1].number)

    def _scan(self, commits: list[_Version], schema: StructType) -> DataFrame:
        if self.bucket_key and len(commits) == 1:
            return read_buckets(self.spark, commits[0].path, schema)
        return self.spark.read.schema(schema).parquet(*(x.path for x in commits))

    def _latest_changes(self, commits: list[_Version]) -> DataFrame:
        change_schema = StructType([*self.schema, StructField("_gone", BooleanType())])
        changes = self._scan(commits, change_schema)
        if len(commits) == 1:
            return changes
        version = regexp_extract("_metadata.file_path", _VERSION_FILE_PATTERN, 2).cast(
            "long"
        )
        return latest_per_key(
            changes.withColumn("_version", version), self.keys, ["_version"]
        )

    def _write(
        self, df: DataFrame, version: int | None, kind: str, *extra_columns: str
    ) -> None:
        version = self.version() + 1 if version is None else version
        typed_columns = (
            col(x.name).cast(x.dataType).alias(x.name, metadata=x.metadata)
            for x in self.schema
        )
        path = f"{self.folder}/{version:08d}-{kind}"
        bucket_key = self.bucket_key if version == 0 or kind == "snapshot" else None
        write_table(
            df.select(*typed_columns, *extra_columns), path, bucket_key, self.dense
        )

    def _chain(self, max_version: int | None) -> list[_Version]:
        """List the commits up to ``max_version``, starting from the latest snapshot among them."""
        commits = []
        for marker in files.matching(self.spark, f"{self.folder}/*/_SUCCESS"):
            path, version, kind = re.fullmatch(_VERSION_FILE_PATTERN, marker).groups()
            commit = _Version(int(version), kind, path)
            if max_version is None or commit.number <= max_version:
                commits = [commit] if kind == "snapshot" else [*commits, commit]
        return commits

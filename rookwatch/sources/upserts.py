"""A keyed, merge-on-read Parquet table that supports upserts without a full rewrite."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rookwatch.plans.joins import Lookup
from rookwatch.plans.lineage import materialize
from rookwatch.session import unsorted_writes
from rookwatch.sources import files
from rookwatch.sources.parquet import SUCCESS_MARKER, overwrite_table

IS_NEW_COLUMN = "is_new"
_MAX_VERSIONS = 1 << 40


@dataclass(frozen=True)
class UpsertTable:
    """A versioned table with one directory per upsert, where reads return each key's latest row.

    A version is committed once its success marker exists, and writing it again overwrites it, so
    an interrupted upsert loses no data and replaying a micro-batch is idempotent. Readers that
    pass `before` get the snapshot preceding that version, whether or not an earlier attempt
    committed it. Only one writer may run at a time, and versions must be consecutive from 0.

    Directories are named `<first version>-<last version>`. Every `fold_every` directories of equal
    version span are compacted into one, so reads open few directories and old rows are rarely
    rewritten. Cleanup of the superseded directories is left to a retention policy.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    fold_every: int = 16

    @cached_property
    def columns(self) -> list[str]:
        """The column names in the declared schema."""
        return StructType.fromDDL(self.schema).names

    def next_version(self) -> int:
        """Return the last committed version plus one, or 0 for a new table."""
        return max((versions.stop for versions in self._live()), default=0)

    def upsert(self, df: DataFrame, version: int) -> None:
        """Upsert `df`, which must have at most one row per key. A true `removed` deletes the key.

        An optional non-null `is_new` column flags rows whose key is in no earlier version. These
        inserts go to a separate partition, so reads do not have to check them for updates.
        """
        is_removed = F.col("removed") if "removed" in df.columns else F.lit(False)
        metadata_columns = is_removed.alias("removed"), F.lit(version).cast(
            "bigint"
        ).alias("version")
        partition_columns = [IS_NEW_COLUMN] if IS_NEW_COLUMN in df.columns else []
        end = version + 1
        self._write(
            df.select(*self.columns, *metadata_columns, *partition_columns),
            range(version, end),
        )

        span = 1
        while end % (span * self.fold_every) == 0:
            span *= self.fold_every
        if span > 1:
            compaction_range = range(end - span, end)
            source_ranges = [
                versions
                for versions in self._live(before=version)
                if versions.start in compaction_range
            ]
            insert_paths, update_paths = self._split(
                [*source_ranges, range(version, end)]
            )
            combined = self._read(update_paths)
            if insert_paths:
                inserts = self._read(insert_paths).withColumn(
                    IS_NEW_COLUMN, F.lit(True)
                )
                combined = combined.withColumn(IS_NEW_COLUMN, F.lit(False)).unionByName(
                    inserts
                )
            self._write(self._newest(combined), compaction_range)

    def read(self, before: float = math.inf) -> DataFrame:
        """Read a full snapshot of the table."""
        return self.read_with_versions(before).drop("version")

    def read_with_versions(self, before: float = math.inf) -> DataFrame:
        """Read a full snapshot of the table, including the `version` that wrote each row."""
        active_ranges = self._live(before)
        # The oldest directory is usually by far the largest, so it is only filtered, never sorted.
        df = self._scan(active_ranges[:1])
        insert_paths, update_paths = self._split(active_ranges[1:])
        if insert_paths:
            df = df.unionByName(self._read(insert_paths))
        if update_paths:
            updates = self._read(update_paths)
            unchanged = df.join(updates.select(*self.key), list(self.key), "left_anti")
            df = unchanged.unionByName(self._newest(updates))
        return self._present(df, "version")

    def read_changes(self, version: int) -> DataFrame:
        """Read the rows inserted or updated in `version`."""
        return self._present(self._scan([range(version, version + 1)]))

    def read_matching(
        self, keys: DataFrame, before: float = math.inf, only: Column | None = None
    ) -> DataFrame:
        """Read the rows matching `keys`, whose single column is all or part of the table key.

        Only candidate matches are shuffled. The `only` predicate is pushed down to the scan, so it
        must be true for a key's latest row whenever it is true for an older one.
        """
        active_ranges = self._live(before)
        df = (
            self._scan(active_ranges)
            if only is None
            else self._scan(active_ranges).filter(only)
        )
        if active_ranges:
            key_lookup = Lookup(keys.distinct(), *keys.columns)
            df = key_lookup.prefilter(df, F.col(key_lookup.key))
            if not key_lookup.is_small:
                df = key_lookup.join(
                    materialize(df), "left_semi", spread_by=self.key[-1]
                )
            df = self._newest(df)
        return self._present(df)

    def read_log(self, before: float = math.inf) -> DataFrame:
        """Scan the table without deduplicating. Avoids a shuffle but may return superseded rows."""
        return self._present(self._scan(self._live(before)))

    def _live(self, before: float = math.inf) -> list[range]:
        """Return the committed version ranges not superseded by compaction, oldest first.

        Candidate directory names are derived from the start version, so no listing is needed and
        superseded directories add no overhead.
        """
        active_ranges: list[range] = []
        start = 0
        while versions := self._longest_finished(start, min(before, _MAX_VERSIONS)):
            active_ranges.append(versions)
            start = versions.stop
        return active_ranges

    def _longest_finished(self, start: int, before: float) -> range | None:
        candidates, span = [], 1
        while start % span == 0 and start + span <= before:
            candidates.append(range(start, start + span))
            span *= self.fold_every
        for versions in reversed(candidates):
            if files.exists(self.spark, f"{self._folder(versions)}/{SUCCESS_MARKER}"):
                return versions
        return None

    def _folder(self, versions: range) -> str:
        return f"{self.path}/{versions[0]}-{versions[-1]}"

    def _write(self, df: DataFrame, versions: range) -> None:
        if IS_NEW_COLUMN in df.columns:
            with unsorted_writes(df.sparkSession, folders=2):
                overwrite_table(df, self._folder(versions), IS_NEW_COLUMN)
        else:
            overwrite_table(df, self._folder(versions))

    def _split(self, version_ranges: Sequence[range]) -> tuple[list[str], list[str]]:
        """Return the insert-only paths and the paths that may contain updates or deletes."""
        insert_paths, update_paths = [], []
        for directory in map(self._folder, version_ranges):
            insert_path = f"{directory}/{IS_NEW_COLUMN}=true"
            update_path = f"{directory}/{IS_NEW_COLUMN}=false"
            if not files.exists(self.spark, insert_path):
                update_paths.append(directory)
                continue
            insert_paths.append(insert_path)
            if files.exists(self.spark, update_path):
                update_paths.append(update_path)
        return insert_paths, update_paths

    def _scan(self, version_ranges: Sequence[range]) -> DataFrame:
        return self._read([self._folder(versions) for versions in version_ranges])

    def _read(self, paths: Sequence[str]) -> DataFrame:
        schema = f"{self.schema}, removed boolean, version bigint"
        df = self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)
        return df if paths else df.limit(0)

    def _newest(self, df: DataFrame) -> DataFrame:
        newest_first = Window.partitionBy(*self.key).orderBy(F.desc("version"))
        ranked = df.withColumn("age", F.row_number().over(newest_first))
        return ranked.filter(F.col("age") == 1).drop("age")

    def _present(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        return df.filter(~F.col("removed")).select(*self.columns, *extra_columns)

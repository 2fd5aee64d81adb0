"""Append-only storage for the raw layer, with first-write-wins semantics per key."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from math import inf
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract

from matchlake.functions.text import MANIFEST_NAME, RUN_FOLDER_NAME
from matchlake.sources import schemas
from matchlake.sources.filesystem import FileSystem
from matchlake.sources.partitioned import write_partitioned
from matchlake.sources.tables import create_empty_df


@dataclass(frozen=True)
class AppendOnlyTable:
    """A table of immutable commits under ``<path>/commit=<n>/``. Appends skip existing keys.

    Each append is staged, then committed atomically by renaming it to the next commit number.
    Writers use optimistic concurrency: only one can claim a number, and the others check their
    keys against the intervening commits, rewriting their data only on a conflict. Like a streaming
    checkpoint, this requires atomic directory renames.

    ``inherited`` holds existing rows stored elsewhere. They are read as part of the table but are
    never copied or modified.
    """

    spark: SparkSession
    path: str
    columns: schemas.Columns
    key: Sequence[str]
    file_format: str = "parquet"
    partition_by: Sequence[str] = ("ingest_date",)
    inherited: DataFrame | None = None
    narrow: Callable[[DataFrame], DataFrame] | None = None
    after_commit: int = 0

    def within(self, key_filter: Callable[[DataFrame], DataFrame]) -> Self:
        """Return a filtered view for a job that only handles keys passing ``key_filter``."""
        return replace(self, narrow=key_filter)

    def from_now_on(self) -> Self:
        """Return a view of future commits only, for appending keys verified new after this call."""
        return self._after(self._commits())

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later appends are not visible in the result."""
        return self._read(self._commits())

    def unseen(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the table."""
        return self._join_stored(rows, self._commits(), "left_anti")

    def add(self, rows: DataFrame) -> None:
        """Append the rows whose key is new. ``rows`` must include the ``partition_by`` columns."""
        fs = FileSystem(self.spark, self.path)
        commits = self._commits()
        new_df = self._join_stored(rows, commits, "left_anti")
        new_df = new_df.select(*self.columns, *self.partition_by)
        with fs.work_folder(self.path, "staged") as staging_dir:
            write_partitioned(
                new_df,
                staging_dir,
                *self.partition_by,
                mode="append",
                file_format=self.file_format,
            )
            if not any(fs.data_files(staging_dir)):
                return
            incremental_view = self._after(commits)
            while not fs.rename_if_free(
                staging_dir, self._folder(incremental_view.after_commit + 1)
            ):
                staged_df = self.spark.read.load(
                    staging_dir, self.file_format, new_df.schema
                )
                commits = incremental_view._commits()
                if not incremental_view._join_stored(
                    staged_df.select(*self.key), commits, "left_semi"
                ).isEmpty():
                    incremental_view.add(staged_df)
                    return
                incremental_view = incremental_view._after(commits)

    def stored_files(self) -> DataFrame:
        """Return non-inherited rows with their ``commit``, ``ingest_date`` and ``file_name``."""
        return self._scan(self._commits())

    def compacted(self, as_of: float = inf) -> dict[date, tuple[int, int]]:
        """Return the latest compaction of each date as of commit ``as_of``.

        Each value is a tuple of the compaction's commit and the last commit it replaces.
        """
        fs = FileSystem(self.spark, self.path)
        latest_by_date = {}
        for marker in fs.modified_at(self.path, "commit=*/_replaces.*"):
            commit, through_commit, day = re.search(
                r"(\d+)/_replaces\.(\d+)\.(.+)$", marker
            ).groups()
            if int(commit) <= as_of:
                latest_by_date[day] = max(
                    latest_by_date.get(day, ()), (int(commit), int(through_commit))
                )
        return {
            date.fromisoformat(day): commits for day, commits in latest_by_date.items()
        }

    def replace_dates(self, rows: DataFrame, through_commit: int) -> None:
        """Commit ``rows`` to supersede their ingest dates in commits up to ``through_commit``.

        ``rows`` is written as a regular append, without repartitioning. Superseded files stay in
        place for active readers.
        """
        fs = FileSystem(self.spark, self.path)
        with fs.work_folder(self.path, "staged") as staging_dir:
            writer = rows.select(*self.columns, "ingest_date").write.partitionBy(
                "ingest_date"
            )
            writer.save(staging_dir, self.file_format, "append")
            for partition_dir in fs.names(staging_dir, "ingest_date=*"):
                fs.touch(
                    f"{staging_dir}/_replaces.{through_commit}.{partition_dir.partition('=')[2]}"
                )
            while not fs.rename_if_free(
                staging_dir, self._folder(max(self._commits()) + 1)
            ):
                continue

    def _commits(self) -> list[int]:
        commit_dirs = FileSystem(self.spark, self.path).names(self.path, "commit=*")
        commits = (int(name.removeprefix("commit=")) for name in commit_dirs)
        return [commit for commit in commits if commit > self.after_commit]

    def _after(self, commits: list[int]) -> Self:
        return replace(
            self, inherited=None, after_commit=max(commits, default=self.after_commit)
        )

    def _folder(self, commit: int) -> str:
        return f"{self.path}/commit={commit}"

    def _scan(self, commits: list[int]) -> DataFrame:
        columns = {**self.columns, "commit": "bigint", "ingest_date": "date"}
        if not commits:
            return create_empty_df(self.spark, {**columns, "file_name": "string"})
        reader = self.spark.read.format(self.file_format).schema(
            schemas.to_ddl(columns)
        )
        rows = reader.load(self._current_folders(commits), basePath=self.path)
        return rows.withColumn("file_name", col("_metadata.file_path"))

    def _current_folders(self, commits: list[int]) -> list[str]:
        """Return the paths to scan, skipping superseded partitions without listing their files."""
        fs = FileSystem(self.spark, self.path)
        compactions = self.compacted(max(commits))
        replaced_through = {
            f"ingest_date={day}": through_commit
            for day, (_, through_commit) in compactions.items()
        }
        last_replaced_commit = max(replaced_through.values(), default=0)
        paths = []
        for commit in commits:
            commit_dir = self._folder(commit)
            if commit > last_replaced_commit:
                paths.append(commit_dir)
            else:
                partition_dirs = fs.names(commit_dir, "ingest_date=*")
                paths += [
                    f"{commit_dir}/{name}"
                    for name in partition_dirs
                    if commit > replaced_through.get(name, 0)
                ]
        return paths

    def _read(self, commits: list[int]) -> DataFrame:
        rows = self._scan(commits).select(*self.columns)
        if self.inherited is not None:
            rows = self.inherited.select(*self.columns).unionByName(rows)
        return self.narrow(rows) if self.narrow else rows

    def _join_stored(self, rows: DataFrame, commits: list[int], how: str) -> DataFrame:
        return rows.join(self._read(commits).select(*self.key), list(self.key), how)


@dataclass(frozen=True)
class ManifestStore:
    """JSON audit manifests for completed runs, stored by ingest date and run ID.

    A manifest is split into ``part=<n>`` directories, written in parallel. Each part repeats the
    run's timestamps and counts and holds the next chunk of its ordered match IDs.
    """

    spark: SparkSession
    root: str

    def create(self, ingest_date: date, run_id: str, parts_df: DataFrame) -> str:
        """Write a run's manifest if it does not exist and return its path relative to the root."""
        relative_path = MANIFEST_NAME % (ingest_date, run_id)
        fs = FileSystem(self.spark, self.root)
        target_path = f"{self.root}/{relative_path}"
        if not fs.exists(target_path):
            with fs.work_folder(
                target_path.rpartition("/")[0], "staged"
            ) as staging_dir:
                manifest_df = parts_df.select(*schemas.RUN_MANIFESTS, "part")
                manifest_df.write.partitionBy("part").json(staging_dir, mode="append")
                fs.rename_if_free(staging_dir, target_path)
        return relative_path

    def read(self, ingest_date: date | str = "*", run_id: str = "*") -> DataFrame:
        """Return one row per ``part``, scanning only the matching manifests (all by default)."""
        pattern = f"{self.root}/{MANIFEST_NAME % (ingest_date, run_id)}"
        if not any(FileSystem(self.spark, self.root).data_files(pattern)):
            return create_empty_df(
                self.spark, {**schemas.RUN_MANIFESTS, "part": "bigint"}
            )
        parts_df = self.spark.read.json(
            pattern, schemas.to_ddl(schemas.RUN_MANIFESTS), recursiveFileLookup=True
        )
        part_number = regexp_extract("_metadata.file_path", r"/part=(\d+)/[^/]*$", 1)
        return parts_df.withColumn("part", part_number.cast("bigint"))


class RawStore:
    """The ingestion output tables under a single root directory.

    ``matches``       one document per match
    ``run_copies``    documents fetched for named players, stored by date and run
    ``manifests``     the audit manifest of each completed run
    ``planned_runs``  manifests of runs planned together in one job
    ``run_log``       the status of each match requested by each run
    ``run_totals``    the counts and manifest location of each large run
    ``set_aside``     ladder entries that a run skipped as unusable
    ``superseded``    previous versions of documents replaced by a repair
    ``unrestored``    keys for which a repair found no valid document
    """

    def __init__(
        self, spark: SparkSession, root: str, inherited: DataFrame | None = None
    ):
        self.spark, self.root = spark, root
        self.matches = AppendOnlyTable(
            spark,
            f"{root}/matches",
            schemas.BRONZE_MATCHES,
            ["match_key"],
            inherited=inherited,
        )
        self.manifests = ManifestStore(spark, root)
        self.planned_runs = AppendOnlyTable(
            spark,
            f"{root}/ingestion-runs/planned",
            schemas.RUN_MANIFESTS,
            ["run_id"],
            "json",
        )
        self.run_log = AppendOnlyTable(
            spark, f"{root}/run-log", schemas.RUN_LOG, ["run_id", "match_id"]
        )
        self.run_totals = AppendOnlyTable(
            spark, f"{root}/run-totals", schemas.RUN_TOTALS, ["run_id"], "json"
        )
        entry_key = [name for name in schemas.SKIPPED_LADDER_ENTRIES if name != "puuid"]
        self.set_aside = AppendOnlyTable(
            spark, f"{root}/set-aside", schemas.SKIPPED_LADDER_ENTRIES, entry_key
        )
        self.superseded = AppendOnlyTable(
            spark, f"{root}/superseded", schemas.BRONZE_MATCHES, ["match_key"]
        )
        self.unrestored = AppendOnlyTable(
            spark, f"{root}/unrestored", schemas.UNRESTORED_KEYS, ["match_key"]
        )

    def run_copies(self, ingest_date: date, run_id: str) -> AppendOnlyTable:
        """One run's own copies. All runs together read as the Parquet table ``match-details``."""
        run_dir = f"{self.root}/{RUN_FOLDER_NAME % (ingest_date, run_id)}"
        columns = schemas.BRONZE_RUN_COPIES
        return AppendOnlyTable(
            self.spark, run_dir, columns, ["object_name"], partition_by=()
        )

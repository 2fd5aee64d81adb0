"""Partitioned Parquet tables with full-table and partition-level overwrites."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count, expr, isnull, lit

from matchlake.errors import OutputExistsError
from matchlake.operators.joins import union_by_name
from matchlake.session import is_local, session_settings
from matchlake.sources.filesystem import FileSystem
from matchlake.sources.schemas import Columns, to_ddl
from matchlake.sources.scratch import checkpoint
from matchlake.sources.tables import create_empty_df, read_parquet

WRITE_MODES = ("error", "overwrite")
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Small writes are dominated by file-open overhead, so stop AQE from coalescing them into one task.
_PARALLEL_WRITE_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k"
}
# Parallel partition discovery only pays off on a cluster, so local mode lists on the driver.
_DRIVER_LISTING_SETTINGS = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "10000"
}


def write_partitioned(
    df: DataFrame,
    path: str,
    *partition_by: str,
    mode: str = "error",
    only_present_partitions: bool = False,
    file_format: str = "parquet",
) -> None:
    """Write a partitioned table with evenly sized files.

    The rebalance hint coalesces a small partition into one file and splits a skewed one across
    tasks. An overwrite replaces the whole table unless ``only_present_partitions`` is set, which
    enables dynamic partition overwrite.
    """
    with session_settings(df.sparkSession, _PARALLEL_WRITE_SETTINGS):
        (
            df.hint("rebalance", *partition_by)
            .write.format(file_format)
            .mode(mode)
            .option(
                "partitionOverwriteMode",
                "dynamic" if only_present_partitions else "static",
            )
            .partitionBy(*partition_by)
            .save(path)
        )


def collect_partition_values(df: DataFrame, column: str) -> set:
    """Collect the distinct values of a partition column, one per partition, to the driver."""
    return {row[0] for row in df.select(column).distinct().collect()}


def in_partitions(column: str, values: Collection) -> Column:
    """Build a partition-pruning predicate for the given date, integer or null values."""
    literals = sorted(
        f"DATE '{value}'" if isinstance(value, date) else f"{value:d}"
        for value in values
        if value is not None
    )
    predicate = (
        expr(f"`{column}` IN ({', '.join(literals)})") if literals else lit(False)
    )
    return predicate | isnull(column) if None in values else predicate


def filter_by_group_keys(
    df: DataFrame, group_keys: DataFrame, partition_column: str
) -> DataFrame:
    """Return the rows matching ``group_keys``, reading only keys from partitions with no match."""
    matching_partitions = collect_partition_values(
        df.join(group_keys, group_keys.columns, "left_semi"), partition_column
    )
    return df.filter(in_partitions(partition_column, matching_partitions)).join(
        group_keys, group_keys.columns, "left_semi"
    )


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by a date or integer column. Concurrent writers are not supported."""

    spark: SparkSession
    path: str
    columns: Columns
    partition: str = "game_date"

    @property
    def _files(self) -> FileSystem:
        return FileSystem(self.spark, self.path)

    def exists(self) -> bool:
        return self._files.exists(self.path)

    def has_data(self) -> bool:
        return any(
            name.endswith(".parquet") for name in self._files.data_files(self.path)
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the table's Parquet files, deriving the partition column from directory names.

        If ``partitions`` is given, file listing is skipped for all other partitions.
        """
        if partitions is None:
            paths = [self.path] if self.exists() else []
        else:
            existing_dirs = set(map(self._folder_name, partitions)) & set(
                self._files.names(self.path)
            )
            paths = [f"{self.path}/{name}" for name in sorted(existing_dirs)]
        if not paths:
            return create_empty_df(self.spark, self.columns)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "pathGlobFilter", "*.parquet"
        )
        with session_settings(
            self.spark, _DRIVER_LISTING_SETTINGS if is_local(self.spark) else {}
        ):
            return (
                reader.option("basePath", self.path)
                .parquet(*paths)
                .select(*self.columns)
            )

    def check_writable(self, mode: str) -> None:
        """Raise if the mode is unknown, or if the table exists and the mode is ``error``."""
        if mode not in WRITE_MODES:
            raise ValueError(f"The mode must be one of {WRITE_MODES}, not {mode!r}.")
        if mode == "error" and self.exists():
            raise OutputExistsError(
                f"{self.path} exists. Use mode 'overwrite' to replace it."
            )

    def write(self, df: DataFrame, mode: str = "error") -> None:
        """Write the whole table. Mode ``overwrite`` replaces all existing data."""
        self.check_writable(mode)
        write_partitioned(
            df.select(*self.columns), self.path, self.partition, mode=mode
        )

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        write_partitioned(
            df.select(*self.columns),
            self.path,
            self.partition,
            mode="overwrite",
            only_present_partitions=True,
        )

    def read_for_update(self, partitions: Collection | None = None) -> DataFrame:
        """Publish any fully staged rewrite left by an interrupted run, then read the table."""
        for name in self._files.names(self.path, "_rewrite-*"):
            staging_dir = f"{self.path}/{name}"
            markers = self._files.names(staging_dir)
            if "ready" in markers and "applied" not in markers:
                self._publish(staging_dir)
        return self.read(partitions)

    def rewrite(self, df: DataFrame, may_empty: Collection = ()) -> None:
        """Recoverably overwrite partitions with rows derived from ``read_for_update``.

        Spark replaces partitions one at a time, deleting the old directory first. A failure at
        that point would lose rows that should be retained, so the new data is staged beforehand.
        Partitions listed in ``may_empty`` are truncated if ``df`` has no rows for them.
        """
        with self._files.work_folder(
            self.path, "rewrite", keep_on_error=True
        ) as staging_dir:
            df.select(*self.columns).write.parquet(f"{staging_dir}/rows")
            staged_partitions = (
                collect_partition_values(self._staged(staging_dir), self.partition)
                if may_empty
                else ()
            )
            for value in set(may_empty).difference(staged_partitions):
                self._files.touch(f"{staging_dir}/emptied/{self._folder_name(value)}")
            self._files.touch(f"{staging_dir}/ready")
            self._publish(staging_dir)

    def replace_groups(
        self,
        group_keys: DataFrame,
        updates_df: DataFrame,
        partitions: Collection | None = None,
    ) -> DataFrame:
        """Replace all rows matching ``group_keys`` with ``updates_df``.

        A group may lose rows, be deleted or move to another partition. Only changed partitions
        are rewritten, so repeating the call leaves the table untouched. To avoid a full scan, pass
        ``partitions``, which must cover every old and new partition of the groups.

        Returns one row per group and partition with ``existed`` and ``changed`` flags.
        """
        target_df = self.read_for_update(partitions)
        existing_df = filter_by_group_keys(target_df, group_keys, self.partition)
        changes_df = checkpoint(
            union_by_name(
                existing_df.withColumn("old", lit(1)),
                updates_df.withColumn("new", lit(1)),
            )
            .groupBy(*self.columns)
            .agg(count("old").alias("old"), count("new").alias("new"))
            .groupBy(*group_keys.columns, self.partition)
            .agg(
                bool_or(col("old") > 0).alias("existed"),
                bool_or(col("old") != col("new")).alias("changed"),
            )
        )
        if changed_partitions := collect_partition_values(
            changes_df.filter("changed"), self.partition
        ):
            merged_df = union_by_name(
                target_df.join(group_keys, group_keys.columns, "left_anti"), updates_df
            )
            self.rewrite(
                merged_df.filter(in_partitions(self.partition, changed_partitions)),
                may_empty=changed_partitions,
            )
        return changes_df

    def _folder_name(self, value: object) -> str:
        return f"{self.partition}={NULL_PARTITION if value is None else value}"

    def _staged(self, staging_dir: str) -> DataFrame:
        return read_parquet(self.spark, f"{staging_dir}/rows", self.columns)

    def _publish(self, staging_dir: str) -> None:
        self.overwrite_partitions(self._staged(staging_dir))
        for partition_dir in self._files.names(f"{staging_dir}/emptied"):
            empty_df = create_empty_df(self.spark, self.columns).drop(self.partition)
            empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition_dir}")
        self._files.touch(f"{staging_dir}/applied")

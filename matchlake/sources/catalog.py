"""Catalog tables that analysts query with ``spark.table`` or SQL."""

import json

from pyspark.sql import DataFrame, SparkSession

from matchlake.errors import OutputExistsError
from matchlake.session import session_settings
from matchlake.sources.filesystem import FileSystem
from matchlake.sources.partitioned import PartitionedTable
from matchlake.sources.schemas import to_ddl

SILVER_MATCHES_TABLE = "silver_matches"
SILVER_PARTICIPANTS_TABLE = "silver_participants"
GOLD_TABLE = "gold_champion_performance"

_DATA_SUFFIX = ".parquet"
# Globs cannot negate a suffix, so enumerate each position where a file name can differ from it.
_NON_DATA_FILES_GLOB = "{%s}" % ",".join(
    f"*[^{char}]{_DATA_SUFFIX[position:]},{_DATA_SUFFIX[position - 1 :]}"
    for position, char in enumerate(_DATA_SUFFIX, 1)
)


def replace_table(df: DataFrame, name: str, base_dir: str) -> DataFrame:
    """Save a DataFrame as a catalog table at ``<base_dir>/<name>`` and return that table."""
    spark = df.sparkSession
    location = FileSystem(spark, base_dir).qualify(f"{base_dir}/{name}")
    df.write.format("parquet").mode("overwrite").option("path", location).saveAsTable(
        name
    )
    return spark.table(name)


def register_table(table: PartitionedTable, name: str) -> None:
    """Create or replace an external table over a partitioned directory, without copying data.

    Partitions are registered in the catalog for partition pruning. However, Spark then reads
    every non-hidden file in them. If there are non-hidden marker files, fall back to partition
    discovery from directory names so that ``pathGlobFilter`` can exclude the markers.
    """
    spark = table.spark
    fs = FileSystem(table.spark, table.path)
    location = fs.qualify(table.path)
    create_sql = f"""
        CREATE TABLE IDENTIFIER(:name) ({to_ddl(table.columns)})
        USING parquet OPTIONS (pathGlobFilter '*{_DATA_SUFFIX}')
        PARTITIONED BY (`{table.partition}`)
        LOCATION :location
    """
    if _managed_location(spark, name) == location:
        raise OutputExistsError(
            f"Replacing {name} would delete {location}, which it manages."
        )
    non_data_files = fs.names(table.path, f"{table.partition}=*/{_NON_DATA_FILES_GLOB}")
    manage_partitions = all(
        filename.startswith(("_", ".")) for filename in non_data_files
    )
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:name)", {"name": name})
    settings = {
        "spark.sql.hive.manageFilesourcePartitions": str(manage_partitions),
        "spark.sql.hive.gatherFastStats": "false",
    }
    with session_settings(spark, settings):
        spark.sql(create_sql, {"name": name, "location": location})
        if manage_partitions:
            spark.catalog.recoverPartitions(name)


def _managed_location(spark: SparkSession, name: str) -> str | None:
    """Return the managed table location that ``DROP TABLE`` would delete, if any."""
    if (
        not spark.catalog.tableExists(name)
        or spark.catalog.getTable(name).tableType != "MANAGED"
    ):
        return None
    details = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:name) AS JSON", {"name": name}
    ).first()[0]
    location = json.loads(details)["location"]
    return FileSystem(spark, location).qualify(location)

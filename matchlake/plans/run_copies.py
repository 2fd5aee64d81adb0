"""Maintenance of the run-scoped store, where each run writes its own copy of a match.

Copies are compared and selected using only their keys and timestamps. Payloads are joined
afterwards on the unique object name, which avoids skew from matches with many copies.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from matchlake.functions.text import payload_bytes, payload_digest
from matchlake.functions.times import utc_date
from matchlake.operators.joins import skew_safe_join
from matchlake.sources.partitioned import write_partitioned
from matchlake.sources.raw_store import AppendOnlyTable, RawStore
from matchlake.sources.scratch import materialize

RETENTION = timedelta(days=90)


def find_earliest_new_copies(copies: DataFrame, store: RawStore) -> DataFrame:
    """Return the object name of the earliest copy, even if corrupt, of each unstored match."""
    earliest_copies = copies.groupBy("match_key").agg(
        min_by("object_name", struct("ingested_at", "object_name")).alias("object_name")
    )
    return store.matches.unseen(earliest_copies)


def land_copies(
    copies: DataFrame, selected_copies: DataFrame, table: AppendOnlyTable
) -> None:
    """Append the selected copies unchanged, each under its original ingest date."""
    documents = copies.join(
        selected_copies.select("object_name"), "object_name", "left_semi"
    )
    table.add(documents.withColumn("ingest_date", utc_date("ingested_at")))


def merge_run_copies(copies: DataFrame, store: RawStore) -> DataFrame:
    """Merge run-scoped copies into the create-only store and return a ``verdict`` for each.

    ``same_as_stored`` is true if a copy is byte-identical to the stored document after the merge.
    """
    append_target = store.matches.from_now_on()
    selected_copies = materialize(
        find_earliest_new_copies(copies, store), "first-copies"
    )
    land_copies(copies, selected_copies, append_target)
    stored_digests = (
        store.matches.read()
        .select("match_key", payload_digest().alias("stored_digest"))
        .join(
            selected_copies.withColumnRenamed("object_name", "chosen"),
            "match_key",
            "left",
        )
    )
    merge_status = (
        when(isnull("chosen"), "skipped_existing")
        .when(col("chosen") == col("object_name"), "stored")
        .otherwise("skipped_repeat")
    )
    copy_digests = copies.select(
        "object_name", "match_key", payload_digest().alias("digest")
    )
    return skew_safe_join(copy_digests, stored_digests, ["match_key"]).select(
        "object_name",
        "match_key",
        merge_status.alias("verdict"),
        (col("digest") == col("stored_digest")).alias("same_as_stored"),
    )


def find_expired_copies(copies: DataFrame, cutoff: datetime) -> DataFrame:
    """Return object names of copies ingested at or before ``cutoff`` that have a newer copy."""
    latest_copies = copies.groupBy("match_key").agg(
        max_by("object_name", struct("ingested_at", "object_name")).alias("object_name")
    )
    expiry_candidates = copies.filter(col("ingested_at") <= lit(cutoff)).select(
        "object_name"
    )
    return expiry_candidates.join(
        latest_copies.select("object_name"), "object_name", "left_anti"
    )


def expire_run_copies(
    copies: DataFrame, output: str, as_of: datetime, retention: timedelta = RETENTION
) -> DataFrame:
    """Write the store without its expired copies, and report the space freed per ingest date.

    Retained copies are written to ``<output>/match-details`` and expired object names to
    ``<output>/expired``. The input is not modified.
    """
    find_expired_copies(copies, as_of - retention).write.parquet(f"{output}/expired")
    expired_names = copies.sparkSession.read.schema("object_name string").parquet(
        f"{output}/expired"
    )
    dated_copies = copies.withColumn("ingest_date", utc_date("ingested_at"))
    retained_copies = dated_copies.join(expired_names, "object_name", "left_anti")
    write_partitioned(retained_copies, f"{output}/match-details", "ingest_date")

    is_retained = isnull("expired")
    size = col("size")
    return (
        dated_copies.select("object_name", "ingest_date", payload_bytes().alias("size"))
        .join(expired_names.withColumn("expired", lit(True)), "object_name", "left")
        .groupBy("ingest_date")
        .agg(
            count_if(is_retained).alias("kept_copies"),
            count_if(~is_retained).alias("expired_copies"),
            F.sum(when(is_retained, size).otherwise(0)).alias("kept_bytes"),
            F.sum(when(is_retained, 0).otherwise(size)).alias("freed_bytes"),
        )
    )

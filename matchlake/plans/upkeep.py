"""Maintenance of the create-only store: small-file compaction and document repair."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnotnull, lit, min_by, struct, when

from matchlake.functions.ratios import integer_divide
from matchlake.functions.text import payload_bytes
from matchlake.functions.times import utc_date
from matchlake.operators.discovery import get_available_payloads
from matchlake.operators.joins import key_filter, skew_safe_join, union_by_name
from matchlake.operators.ordering import SlicedGroups, with_row_number
from matchlake.plans.runs import Run
from matchlake.sources.documents import parse_documents
from matchlake.sources.lease import exclusive_run
from matchlake.sources.partitioned import in_partitions
from matchlake.sources.raw_store import RawStore
from matchlake.sources.scratch import materialize, materialized

TARGET_FILE_BYTES = 128 * 2**20
WRITE_ORDER = ("ingested_at", "match_key")


def compact(store: RawStore, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Compact each date partition with new appends into files of ``target_bytes`` of payloads.

    Rows are sorted in write order. The commit is atomic, and ingestion can run concurrently. The
    small files are no longer read afterwards, but are not deleted. Returns the number of
    partitions rewritten.
    """
    with exclusive_run(store.spark, store.root):
        compaction_commits = {
            commit for commit, _ in store.matches.compacted().values()
        }
        is_compacted = in_partitions("commit", compaction_commits)
        stored_df = store.matches.stored_files().drop("file_name")
        # Opening the small files dominates the cost, so read them once and materialize the result.
        with materialized(stored_df.filter(~is_compacted), "appends") as appended_df:
            latest_commit_by_date = dict(
                appended_df.groupBy("ingest_date").agg(F.max("commit")).collect()
            )
            if latest_commit_by_date:
                compacted_df = stored_df.filter(
                    is_compacted & in_partitions("ingest_date", latest_commit_by_date)
                )
                repartitioned_df = _repartition_by_size(
                    union_by_name(compacted_df, appended_df), target_bytes
                )
                store.matches.replace_dates(
                    repartitioned_df,
                    max([*compaction_commits, *latest_commit_by_date.values()]),
                )
        return len(latest_commit_by_date)


def repair(
    stored_documents: DataFrame,
    manifests: DataFrame,
    run_copies: DataFrame,
    payloads: DataFrame,
    target: RawStore,
    run: Run,
) -> DataFrame:
    """Copy a store to ``target``, restoring lost and corrupt documents where possible.

    A document is 'broken' if a run stored it and its match id does not equal its key, and 'lost'
    if it is listed in a manifest but missing from the store. Its ``source`` is the earliest valid
    'run_copy', falling back to the match 'service', then 'none'. Replaced payloads are written to
    ``superseded`` and unrecoverable keys to ``unrestored``. All writes are create-only, so an
    interrupted run can be retried.
    """
    problems = materialize(
        _find_lost_or_corrupt(stored_documents, manifests), "problems"
    )
    filter_affected = key_filter(problems.select("match_key"))
    copies = filter_affected(run_copies)
    service_payloads = filter_affected(get_available_payloads(payloads))
    earliest_copy = min_by("object_name", struct("ingested_at", "object_name")).alias(
        "object_name"
    )
    source = when(isnotnull("object_name"), "run_copy").when(col("served"), "service")
    repair_plan = (
        problems.join(
            _filter_valid_documents(copies).groupBy("match_key").agg(earliest_copy),
            "match_key",
            "left",
        )
        .join(
            _filter_valid_documents(service_payloads).select(
                "match_key", lit(True).alias("served")
            ),
            "match_key",
            "left",
        )
        .select(
            "match_key",
            "problem",
            source.otherwise("none").alias("source"),
            "object_name",
        )
    )
    repair_plan = materialize(repair_plan, "repairs")

    restored_documents = union_by_name(
        copies.join(repair_plan, "object_name", "left_semi"),
        service_payloads.join(
            repair_plan.filter("source = 'service'"), "match_key", "left_semi"
        ),
    )
    recoverable_df = repair_plan.filter("source != 'none'")
    dated_documents = stored_documents.withColumn(
        "ingest_date", utc_date("ingested_at")
    )
    target.superseded.add(
        filter_affected(dated_documents).join(recoverable_df, "match_key", "left_semi")
    )
    target.unrestored.add(run.stamp(repair_plan.filter("source = 'none'")))
    target.matches.add(
        union_by_name(
            dated_documents.join(recoverable_df, "match_key", "left_anti"),
            run.stamp(restored_documents),
        )
    )
    return repair_plan


def _repartition_by_size(df: DataFrame, target_bytes: int) -> DataFrame:
    """Create one partition per output file, sorting only keys and sizes to assign rows to files."""
    sizes = df.select("ingest_date", *WRITE_ORDER, payload_bytes().alias("size"))
    ordered_sizes = SlicedGroups.of(sizes, ["ingest_date"], WRITE_ORDER)
    part_index = integer_divide(col("through") - col("size"), target_bytes).alias(
        "part"
    )
    layout_df = ordered_sizes.running_total("through", col("size")).rows
    layout_df = materialize(
        layout_df.select("match_key", "ingest_date", part_index), "places"
    )
    file_ids = with_row_number(
        layout_df.drop("match_key").distinct(), [], ["ingest_date", "part"], "file"
    )
    file_assignments = skew_safe_join(
        layout_df, file_ids, ["ingest_date", "part"]
    ).select("match_key", "file")
    return (
        df.join(file_assignments, "match_key")
        .repartitionById(file_ids.count(), (col("file") - 1).cast("int"))
        .sortWithinPartitions("ingest_date", *WRITE_ORDER)
    )


def _find_lost_or_corrupt(
    stored_documents: DataFrame, manifests: DataFrame
) -> DataFrame:
    run_documents = parse_documents(
        stored_documents.filter(isnotnull("run_id")), player_columns=None
    )
    corrupt_documents = run_documents.filter(
        ~col("match_id").eqNullSafe(col("match_key"))
    )
    manifest_keys = (
        manifests.select(explode("unique_match_ids").alias("match_key"))
        .dropna()
        .distinct()
    )
    missing_keys = manifest_keys.join(stored_documents, "match_key", "left_anti")
    return union_by_name(
        corrupt_documents.select("match_key", lit("broken").alias("problem")),
        missing_keys.withColumn("problem", lit("lost")),
    )


def _filter_valid_documents(documents: DataFrame) -> DataFrame:
    return parse_documents(documents, player_columns=None).filter(
        "match_id = match_key"
    )

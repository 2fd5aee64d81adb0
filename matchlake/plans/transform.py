"""Jobs that build, merge into and publish the silver tables."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, when

from matchlake.errors import JobError, NoDataError, NoValidMatchError
from matchlake.game import FULL_ROSTER
from matchlake.operators import quarantine, silver
from matchlake.operators.joins import key_filter, skew_safe_join, union_by_name
from matchlake.session import run_in_parallel
from matchlake.sources import catalog, schemas
from matchlake.sources.documents import parse_documents
from matchlake.sources.partitioned import PartitionedTable, write_partitioned
from matchlake.sources.scratch import materialize, materialized


class SilverTables:
    """The silver tables under one root directory, each partitioned by ``game_date``."""

    def __init__(self, spark: SparkSession, root: str):
        self.matches = PartitionedTable(
            spark, f"{root}/silver_matches", schemas.SILVER_MATCHES
        )
        self.participants = PartitionedTable(
            spark, f"{root}/silver_participants", schemas.SILVER_PARTICIPANTS
        )
        self.teams = PartitionedTable(
            spark, f"{root}/silver_teams", schemas.SILVER_TEAMS
        )

    def by_name(self) -> dict[str, PartitionedTable]:
        """Return the match and participant tables keyed by catalog name."""
        return {
            catalog.SILVER_MATCHES_TABLE: self.matches,
            catalog.SILVER_PARTICIPANTS_TABLE: self.participants,
        }

    def matches_with_totals(self) -> DataFrame:
        """Return the stored matches with their ``players`` count and total ``assists``."""
        totals = (
            self.participants.read()
            .groupBy("match_id")
            .agg(count("*").alias("players"), F.sum("assists").alias("assists"))
        )
        joined_df = self.matches.read().join(totals, "match_id", "left")
        return joined_df.fillna(0, ["players", "assists"])


def bronze_to_silver(
    raw_df: DataFrame,
    tables: SilverTables,
    mode: str = "error",
    after_write: Callable[[DataFrame], None] | None = None,
) -> dict[str, int]:
    """Validate raw documents, write the match and participant tables, and return the six counts.

    The documents are read and parsed once. Nothing is written if no match is valid, or if mode
    is ``error`` and either table exists. Mode ``overwrite`` fully replaces both tables.

    ``after_write`` is called with the merged matches, so additional outputs need no second pass
    over the documents. That data is deleted when the callback returns, so it must write out
    anything it needs.
    """
    for table in tables.by_name().values():
        table.check_writable(mode)

    with materialized(
        silver.merge_match_documents(parse_documents(raw_df)), "pooled-matches"
    ) as merged_matches:
        counts = silver.compute_transform_counts(merged_matches).first().asDict()
        if not counts["silver_matches"]:
            raise NoValidMatchError(counts)
        run_in_parallel(
            raw_df.sparkSession,
            lambda: tables.matches.write(silver.build_match_rows(merged_matches), mode),
            lambda: tables.participants.write(
                silver.build_participant_rows(merged_matches), mode
            ),
        )
        if after_write:
            after_write(merged_matches)
    return counts


def write_teams(raw_df: DataFrame, tables: SilverTables, mode: str = "error") -> None:
    """Write ``silver_teams``: result, bans and objectives of each accepted match's teams."""
    merged_matches = silver.merge_match_documents(
        parse_documents(raw_df, player_columns=(), teams=True)
    )
    tables.teams.write(silver.build_team_rows(merged_matches), mode)


def quarantine_documents(
    raw_df: DataFrame, path: str, mode: str = "error"
) -> DataFrame:
    """Write the rejected documents with their original payloads, partitioned by reason."""
    return _write_by_reason(quarantine.get_rejected_documents(raw_df), path, mode)


def quarantine_entries(raw_df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write the rejected player entries, partitioned by reason."""
    return _write_by_reason(quarantine.get_rejected_entries(raw_df), path, mode)


def replace_matches(
    merged_matches: DataFrame,
    tables: SilverTables,
    dates: Collection[date | None] | None = None,
) -> DataFrame:
    """Upsert accepted matches into the match and participant tables, and delete rejected ones.

    Each table computes its own diff, so if only one was updated before an interruption, a rerun
    is a no-op for it and completes the other. Returns the ``action`` per match: 'inserted',
    'updated' or 'unchanged'. If ``dates`` is given, only those partitions are scanned.
    """
    match_ids = merged_matches.select("match_id")
    changes = run_in_parallel(
        merged_matches.sparkSession,
        lambda: tables.matches.replace_groups(
            match_ids, silver.build_match_rows(merged_matches), dates
        ),
        lambda: tables.participants.replace_groups(
            match_ids, silver.build_participant_rows(merged_matches), dates
        ),
    )
    action = (
        when(~bool_or("existed"), "inserted")
        .when(bool_or("changed"), "updated")
        .otherwise("unchanged")
    )
    return union_by_name(*changes).groupBy("match_id").agg(action.alias("action"))


def upsert_silver(raw_df: DataFrame, tables: SilverTables) -> DataFrame:
    """Upsert newly fetched documents into existing tables, rewriting only changed partitions.

    A valid match replaces its stored rows; a rejected match leaves them unchanged.
    Returns the ``action`` per valid match.
    """
    accepted_matches = silver.merge_match_documents(parse_documents(raw_df)).filter(
        "accepted"
    )
    return replace_matches(materialize(accepted_matches, "fetched-matches"), tables)


def reparse_quarantine(
    path: str, tables: SilverTables, roster: silver.RosterBounds
) -> DataFrame:
    """Reprocess the documents quarantined at ``path`` that pass relaxed roster size bounds.

    Only copies of matches that failed the previous bounds are parsed. Recovered documents are
    removed from quarantine last, so an interrupted run can be retried. Returns the ``source_key``
    of each recovered document.
    """
    if not roster[0] <= FULL_ROSTER <= roster[1]:
        raise JobError(
            "A rule that rejects a full roster needs a full rebuild of silver."
        )
    quarantine_table = PartitionedTable(
        tables.matches.spark, path, schemas.QUARANTINED_DOCUMENTS, "reason"
    )
    documents = quarantine_table.read_for_update()
    bad_roster_df = documents.filter(col("reason") == "bad_roster")
    eligible_ids = bad_roster_df.filter(col("roster_size").between(*roster)).select(
        "match_id"
    )
    copies = skew_safe_join(
        key_filter(eligible_ids)(documents), eligible_ids, ["match_id"], "left_semi"
    )
    merged_matches = silver.merge_match_documents(
        parse_documents(copies.select("source_key", "payload")), roster
    )
    accepted_matches = materialize(
        merged_matches.filter("accepted"), "admitted-matches"
    )
    recovered_keys = accepted_matches.select("header.source_key")
    if not recovered_keys.isEmpty():
        replace_matches(accepted_matches, tables)
        quarantine_table.rewrite(
            bad_roster_df.join(recovered_keys, "source_key", "left_anti"),
            may_empty=["bad_roster"],
        )
    return recovered_keys


def load_tables(tables: dict[str, PartitionedTable]) -> None:
    """Create or replace the catalog tables. If any has no data, fail without registering any."""
    for table in tables.values():
        if not table.has_data():
            raise NoDataError(f"There are no Parquet files under {table.path}.")
    for name, table in tables.items():
        catalog.register_table(table, name)


def _write_by_reason(rejected_df: DataFrame, path: str, mode: str) -> DataFrame:
    write_partitioned(rejected_df, path, "reason", mode=mode)
    stored_df = rejected_df.sparkSession.read.schema(rejected_df.schema).parquet(path)
    return stored_df.select(*rejected_df.columns)

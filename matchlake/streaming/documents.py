"""Stream raw documents into the append-only raw store and the silver tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode

from matchlake.operators import silver
from matchlake.plans.run_copies import find_earliest_new_copies, land_copies
from matchlake.plans.transform import SilverTables, replace_matches
from matchlake.sources.documents import parse_documents
from matchlake.sources.partitioned import collect_partition_values
from matchlake.sources.raw_input import select_keyed_payloads
from matchlake.sources.raw_store import RawStore
from matchlake.sources.scratch import materialized
from matchlake.streaming.runner import IdempotentAppendTable, process_available_batches


def land_arrivals(copies: DataFrame, store: RawStore, checkpoint: str) -> None:
    """Append the first-arriving copy of each match to the raw store, with no lateness cutoff.

    Batches are deduplicated against the store itself, so replays are idempotent and the stream is
    stateless.
    """

    def land_batch(batch_df: DataFrame, _: int) -> None:
        incremental_view = store.matches.from_now_on()
        with materialized(
            find_earliest_new_copies(batch_df, store), "first-copies"
        ) as earliest_copies:
            land_copies(batch_df, earliest_copies, incremental_view)

    process_available_batches(copies, checkpoint, land_batch)


def update_silver(copies: DataFrame, tables: SilverTables, checkpoint: str) -> None:
    """Incrementally update both silver tables to match a full rebuild from all received copies.

    Each batch is parsed once and its best candidate per participant is stored in the checkpoint
    directory, even for rejected matches. Affected matches are then rebuilt from all their
    candidates, which can complete a match, move it to another date or delete it. The candidates
    include every date those matches have ever had, so all other silver partitions are pruned.
    """
    spark = copies.sparkSession

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        deduplicated_df = silver.deduplicate_candidates(
            silver.build_participant_candidates(
                parse_documents(select_keyed_payloads(batch_df))
            )
        )
        candidates_table = IdempotentAppendTable(
            spark, f"{checkpoint}/candidates", dict(deduplicated_df.dtypes)
        )
        candidates_table.append(
            deduplicated_df.filter("header IS NOT NULL OR player IS NOT NULL"), batch_id
        )
        with materialized(
            candidates_table.touched_by(batch_id, "match_id"), "candidates"
        ) as affected_candidates:
            candidate_dates = explode(
                array("header.game_date", "player.game_date")
            ).alias("date")
            affected_dates = collect_partition_values(
                affected_candidates.select(candidate_dates), "date"
            )
            with materialized(
                silver.merge_candidates(affected_candidates), "revised-matches"
            ) as updated_matches:
                replace_matches(updated_matches, tables, affected_dates)

    process_available_batches(copies, checkpoint, merge_batch)

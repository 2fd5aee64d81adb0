"""Backfill planning that computes many ingestion runs in one job instead of sequentially."""

from datetime import UTC, date, datetime, time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    desc,
    desc_nulls_last,
    explode,
    format_string,
    greatest,
    inline,
    lag,
    lead,
    lit,
    sequence,
    struct,
    when,
)

from matchlake.errors import IngestionError
from matchlake.functions.ratios import integer_divide
from matchlake.functions.text import is_non_empty
from matchlake.functions.times import SECONDS_PER_DAY
from matchlake.game import SOLO_LADDER
from matchlake.operators import discovery
from matchlake.operators.discovery import MATCHES_PER_PLAYER, PAGE_KEY, LadderFilter
from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.operators.ordering import with_row_number, top_per_group
from matchlake.plans.runs import Run, with_manifest_times
from matchlake.sources.raw_store import RawStore
from matchlake.sources.scratch import checkpoint

DAILY_RUN_TIME = time(18, tzinfo=UTC)

_DAY_MS = SECONDS_PER_DAY * 1000
_COUNT_COLUMNS = (
    "players_with_matches",
    "reference_count",
    "unique_match_count",
    "uploaded_new",
)


def write_page_manifests(
    ladder: DataFrame,
    history: DataFrame,
    store: RawStore,
    started_at: datetime,
    ladder_filter: LadderFilter = discovery.FULL_LADDER,
) -> DataFrame:
    """Plan one run per ladder page, in ladder order, and write each run's manifest.

    A match missing from the store counts as new for the first page that references it; downloads
    are assumed to succeed. Run ids end in the page's position in the full ladder, so different
    ladder filters can share one ``started_at``. Replanning raises ``IngestionError`` if it would
    change a stored run's matches.
    """
    references = discovery.get_match_references(ladder_filter.entries(ladder), history)
    page_matches = checkpoint(
        discovery.deduplicate_match_references(references, per=PAGE_KEY)
    )
    listings = page_matches.groupBy(*PAGE_KEY).agg(
        F.sum("reference_count").alias("reference_count"),
        discovery.ordered_match_ids("seen_order").alias("unique_match_ids"),
        count("*").alias("unique_match_count"),
    )
    first_pages = page_matches.groupBy(col("match_id").alias("match_key")).agg(
        F.min(struct(*PAGE_KEY)).alias("page")
    )
    upload_counts = (
        store.matches.unseen(first_pages)
        .select("page.*")
        .groupBy(*PAGE_KEY)
        .agg(count("*").alias("uploaded_new"))
    )
    player_count = count_if(is_non_empty("puuid")).alias("players")
    pages = ladder.distinct().groupBy(*PAGE_KEY).agg(player_count)
    page_order = [col("queue_type") != SOLO_LADDER, *PAGE_KEY]
    runs = (
        ladder_filter.entries(with_row_number(pages, [], page_order, "run_no"))
        .join(listings, list(PAGE_KEY), "left")
        .join(upload_counts, list(PAGE_KEY), "left")
        .fillna(0, ["reference_count", "unique_match_count", "uploaded_new"])
        .withColumns(
            {
                "unique_match_ids": coalesce("unique_match_ids", array()),
                "skipped_existing": col("unique_match_count") - col("uploaded_new"),
                "run_id": format_string(
                    f"{Run.start(started_at, '').run_id}-%08x", "run_no"
                ),
            }
        )
    )
    manifests = checkpoint(
        with_manifest_times(runs.drop("run_no"), started_at, started_at)
    )
    stored = store.planned_runs.read().select(
        "run_id", col("unique_match_ids").alias("stored")
    )
    conflicts = (
        manifests.join(stored, "run_id")
        .filter("stored != unique_match_ids")
        .select("run_id")
    )
    if conflict := conflicts.first():
        raise IngestionError(
            f"Run {conflict.run_id} is already recorded with other matches."
        )
    store.planned_runs.add(manifests)
    return manifests


def compute_daily_run_counts(
    players: DataFrame,
    history: DataFrame,
    first_date: date,
    last_date: date,
    run_time: time = DAILY_RUN_TIME,
    matches_per_player: int = MATCHES_PER_PLAYER,
) -> DataFrame:
    """Compute the counts each daily run in a date range would report, starting from an empty store.

    A match appears in a player's list for one contiguous interval of runs: from the first run
    after it was played until newer matches displace it. The history is therefore ranked once
    rather than per run, and only the per-interval counts are exploded into days.
    """
    if last_date < first_date:
        raise ValueError("The last run date lies before the first.")
    run_count = (last_date - first_date).days + 1
    first_run = datetime.combine(first_date, run_time)
    listing_intervals = checkpoint(
        _build_listing_intervals(
            players, history, first_run, run_count, matches_per_player
        )
    )
    non_empty_intervals = listing_intervals.filter(col("since") < col("until"))

    # A match's timestamp can differ between players, giving it up to one interval per run.
    match_window = Window.partitionBy("match_id").orderBy("since")
    prev_end = F.max("until").over(
        match_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    match_intervals = (
        non_empty_intervals.groupBy("match_id", "since")
        .agg(F.max("until").alias("until"))
        .select(
            greatest("since", prev_end).alias("since"),
            "until",
            prev_end.isNull().alias("opens"),
        )
    )
    since = col("since")
    until = col("until")
    is_first = col("opens")
    count_intervals = union_by_name(
        _build_count_intervals(
            listing_intervals,
            reference_count=until,
            players_with_matches=when(is_first, run_count),
        ),
        _build_count_intervals(
            match_intervals,
            unique_match_count=until,
            uploaded_new=when(is_first, since + 1),
        ),
    )
    counts_per_run = (
        count_intervals.filter(since < until)
        .groupBy("tally", "since", "until")
        .count()
        .select("tally", "count", explode(sequence(since, until - 1)).alias("run"))
    )
    all_runs = history.sparkSession.range(run_count).select(
        col("id").cast("int").alias("run")
    )
    totals = [
        F.sum(when(col("tally") == name, col("count")).otherwise(0)).alias(name)
        for name in _COUNT_COLUMNS
    ]
    return (
        union_by_name(counts_per_run, all_runs)
        .groupBy(date_add(lit(first_date), col("run")).alias("run_date"))
        .agg(*totals)
        .withColumn("skipped_existing", col("unique_match_count") - col("uploaded_new"))
    )


def pending_downloads(
    history: DataFrame, stored: DataFrame, ladder: DataFrame
) -> DataFrame:
    """Return matches in ``history`` with no ``match_key`` in ``stored``, ranked in ``fetch_order``.

    Matches with the most ladder players come first, then the most recent.
    """
    stored_ids = stored.select(col("match_key").alias("match_id")).distinct()
    solo_entries = discovery.FULL_LADDER.entries(ladder)
    ladder_players = solo_entries.select(
        "puuid", lit(True).alias("on_ladder")
    ).distinct()
    listings = (
        skew_safe_join(history, stored_ids, ["match_id"], "left_anti")
        .select("match_id", "puuid", "game_creation_ms")
        .distinct()
    )
    pending = (
        skew_safe_join(listings, ladder_players, ["puuid"], "left")
        .groupBy("match_id")
        .agg(
            count("*").alias("players"),
            count("on_ladder").alias("ladder_players"),
            F.max("game_creation_ms").alias("game_creation_ms"),
        )
    )
    priority_order = [
        desc("ladder_players"),
        desc_nulls_last("game_creation_ms"),
        "match_id",
    ]
    return with_row_number(pending, [], priority_order, "fetch_order")


def _build_listing_intervals(
    players: DataFrame,
    history: DataFrame,
    first_run: datetime,
    run_count: int,
    limit: int,
) -> DataFrame:
    """Return the ``[since, until)`` interval of runs that list each match for each player.

    ``opens`` flags each player's oldest row. No run can list more than ``limit`` of one day's
    matches, so a player's window partition holds at most ``limit`` rows per run.
    """
    first_run_ms = int(first_run.timestamp()) * 1000
    created_ms = col("game_creation_ms")
    since = when(created_ms < first_run_ms, 0).otherwise(
        integer_divide(created_ms - first_run_ms, _DAY_MS) + 1
    )
    eligible_history = (
        discovery.filter_ranked_history(history)
        .filter(created_ms < first_run_ms + (run_count - 1) * _DAY_MS)
        .select("puuid", "match_id", created_ms, since.cast("int").alias("since"))
    )
    player_history = skew_safe_join(
        eligible_history, players, ["puuid"], "left_semi"
    ).distinct()
    candidates = top_per_group(
        player_history, ["puuid", "since"], discovery.latest_first(), limit, "place"
    )
    player_window = Window.partitionBy("puuid").orderBy(desc("since"), "place")
    return candidates.select(
        "match_id",
        "since",
        lag("since", limit, run_count).over(player_window).alias("until"),
        lead("since").over(player_window).isNull().alias("opens"),
    )


def _build_count_intervals(df: DataFrame, **ends: Column) -> DataFrame:
    """Explode each row into one interval per named metric, from ``since`` to that metric's end."""
    intervals = [
        struct(lit(name).alias("tally"), end.alias("until"))
        for name, end in ends.items()
    ]
    return df.select("since", inline(array(*intervals)))

"""Maintain per-player summary cards (totals and recent games) from out-of-order rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    get,
    sort_array,
    struct,
    transform,
    when,
)

from matchlake.errors import JobError
from matchlake.operators.joins import union_by_name
from matchlake.operators.ordering import top_per_group
from matchlake.streaming.runner import IdempotentAppendTable, process_available_updates
from matchlake.streaming.running_totals import deduplicate_stream

MAX_RECENT_GAMES = 20

_GAME_SORT_COLUMNS = ("game_date", "match_id", "participant_id")
_GAME_COLUMNS = (*_GAME_SORT_COLUMNS, "champion_id", "summoner_name", "won")
_CARD_SCHEMA = {
    "puuid": "string",
    "games": "bigint",
    "wins": "bigint",
    "recent": (
        "array<struct<game_date:date,match_id:string,participant_id:int,"
        "champion_id:bigint,summoner_name:string,won:boolean>>"
    ),
}


class PlayerCards:
    """A merge-on-read table of player cards, stored as a snapshot plus per-batch deltas.

    Each batch writes deltas only for the players it contains. Deltas are compacted into a new
    snapshot once they have as many rows as the current one, so the amortized compaction cost is
    also proportional to batch size. Older directories are no longer read and can be expired by a
    retention policy.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._changes = IdempotentAppendTable(spark, f"{path}/changes", _CARD_SCHEMA)
        self._snapshots = IdempotentAppendTable(
            spark, f"{path}/snapshots", _CARD_SCHEMA
        )

    def read(self) -> DataFrame:
        """Return totals, latest game and recent results (W win, L loss, ? unknown) per player."""
        latest_game = get("recent", 0)
        result_codes = transform(
            "recent.won", lambda won: when(won, "W").when(~won, "L").otherwise("?")
        )
        return _merge_cards(*self._stored()).select(
            "puuid",
            "games",
            "wins",
            *[
                latest_game[name].alias(f"last_{name}")
                for name in ("game_date", "match_id", "champion_id", "summoner_name")
            ],
            array_join(result_codes, "").alias("recent_results"),
        )

    def update(self, participants: DataFrame, checkpoint: str) -> None:
        """Merge new participant rows into the cards, skipping rows with a null ``game_date``."""
        dated_df = participants.filter(col("game_date").isNotNull()).select(
            "puuid", *_GAME_COLUMNS
        )
        deduplicated_df = deduplicate_stream(dated_df, ["match_id", "participant_id"])
        process_available_updates(deduplicated_df, checkpoint, self._add_games)

    def _stored(self) -> tuple[DataFrame, DataFrame]:
        snapshot_batch_id = max(self._snapshots.batch_ids(), default=-1)
        delta_batch_ids = [
            batch_id
            for batch_id in self._changes.batch_ids()
            if batch_id > snapshot_batch_id
        ]
        return self._snapshots.read([snapshot_batch_id]), self._changes.read(
            delta_batch_ids
        )

    def _add_games(self, games_df: DataFrame, batch_id: int) -> None:
        """Append a batch's deltas and compact them into a snapshot when needed.

        Counts and recent games are reduced map-side, even for the most skewed account.
        """
        if batch_id < max(self._changes.batch_ids(), default=0):
            raise JobError("The player cards were built from another checkpoint.")
        totals_df = games_df.groupBy("puuid").agg(
            count("*").alias("games"), count_if("won").alias("wins")
        )
        latest_first = [desc(name) for name in _GAME_SORT_COLUMNS]
        recent_games_df = (
            top_per_group(
                games_df, ["puuid"], latest_first, MAX_RECENT_GAMES, "recency"
            )
            .groupBy("puuid")
            .agg(collect_list(struct(*_GAME_COLUMNS)).alias("recent"))
        )
        self._changes.append(totals_df.join(recent_games_df, "puuid"), batch_id)
        snapshot_df, deltas_df = self._stored()
        if deltas_df.count() >= snapshot_df.count():
            self._snapshots.append(_merge_cards(snapshot_df, deltas_df), batch_id)


def _merge_cards(*card_dfs: DataFrame) -> DataFrame:
    sorted_games = sort_array(flatten(collect_list("recent")), asc=False)
    grouped_by_player = union_by_name(*card_dfs).groupBy("puuid")
    return grouped_by_player.agg(
        F.sum("games").alias("games"),
        F.sum("wins").alias("wins"),
        F.slice(sorted_games, 1, MAX_RECENT_GAMES).alias("recent"),
    )

"""Reports on document fields that are not in the silver player table: bans, objectives and items.

A merged match holds its players and teams in one row, so no report needs a join on matches.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_union,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    flatten,
    get,
    getbit,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from matchlake.functions.metrics import win_rate_aggregates
from matchlake.game import OBJECTIVES, RANKED_SOLO_QUEUE
from matchlake.operators import silver
from matchlake.operators.joins import skew_safe_join
from matchlake.sources.documents import ITEM_SLOTS, parse_documents
from matchlake.sources.scratch import checkpoint, materialize

MAX_KILL_LEAD = 3


def pick_ban_rates(raw: DataFrame) -> DataFrame:
    """Compute each champion's pick and ban rates in ranked matches, per version."""
    merged = silver.merge_match_documents(
        parse_documents(raw, ["champion_id"], teams=True)
    )
    ranked_matches = merged.filter(
        col("accepted") & (col("header.queue_id") == RANKED_SOLO_QUEUE)
    )
    drafts = ranked_matches.select(
        "header.game_version",
        array_compact("players.champion_id").alias("picks"),
        coalesce(flatten(silver.match_teams()["banned_champion_ids"]), array()).alias(
            "bans"
        ),
    )
    champion_id = col("champion_id")
    total_matches = _get_group_total("matches", "champion_id", "game_version")
    return (
        drafts.withColumn(
            "champion_id", _explode_with_total_row(array_union("picks", "bans"))
        )
        .groupBy("game_version", "champion_id")
        .agg(
            count("*").alias("matches"),
            count_if(array_contains("picks", champion_id)).alias("picked_matches"),
            count_if(array_contains("bans", champion_id)).alias("banned_matches"),
        )
        .select(
            "game_version",
            "champion_id",
            total_matches.alias("version_matches"),
            "picked_matches",
            "banned_matches",
            (col("picked_matches") / total_matches).alias("pick_rate"),
            (col("banned_matches") / total_matches).alias("ban_rate"),
            (col("matches") / total_matches).alias("presence"),
        )
        .filter(champion_id.isNotNull())
    )


def objective_win_rates(raw: DataFrame) -> DataFrame:
    """Compute win rates by whether a team took an objective first and by its kill lead in it."""

    def build_observation(team: Column, opponent: Column, objective: str) -> Column:
        kills_field = f"{objective}_kills"
        return struct(
            lit(objective).alias("objective"),
            team[f"first_{objective}"].alias("took_first"),
            (team[kills_field].cast("bigint") - opponent[kills_field]).alias("lead"),
            team["won"].alias("won"),
        )

    first_team = get("teams", 0)
    second_team = get("teams", 1)
    observations = [
        build_observation(team, opponent, objective)
        for team, opponent in ((first_team, second_team), (second_team, first_team))
        for objective in OBJECTIVES
    ]
    kill_lead = greatest(least("lead", lit(MAX_KILL_LEAD)), lit(-MAX_KILL_LEAD))
    return (
        silver.merge_match_documents(
            parse_documents(raw, player_columns=(), teams=True)
        )
        .filter("accepted")
        .select("header.queue_id", silver.match_teams().alias("teams"))
        .filter((size("teams") == 2) & (first_team["won"] != second_team["won"]))
        .select("queue_id", inline(array(*observations)))
        .dropna(subset=["took_first", "lead"])
        .groupBy(
            "queue_id",
            "objective",
            "took_first",
            kill_lead.cast("int").alias("kill_lead"),
        )
        .agg(*win_rate_aggregates("teams"))
    )


def item_win_rates(raw: DataFrame) -> DataFrame:
    """Compute each final item's hold rate per champion, and the win rate with and without it."""
    games, wins = col("games"), col("wins")
    total_games = _get_group_total("games", "item_id", "champion_id")
    total_wins = _get_group_total("wins", "item_id", "champion_id")
    return (
        _extract_final_items(raw)
        .withColumn("item_id", _explode_with_total_row(col("items")))
        .groupBy("champion_id", "item_id")
        .agg(count("*").alias("games"), count_if("won").alias("wins"))
        .withColumns(
            {
                "hold_rate": games / total_games,
                "win_rate": wins / games,
                "win_rate_without": try_divide(total_wins - wins, total_games - games),
            }
        )
        .filter(col("item_id").isNotNull())
    )


def frequent_item_builds(
    raw: DataFrame, min_games: int = 5, min_support: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Find frequent itemsets of two or more items in each champion's final inventories.

    An itemset cannot be more frequent than its rarest item, so infrequent items are pruned first.
    Identical inventories are then aggregated, and each has at most 57 subsets to count.
    """
    sum_exprs = [F.sum(name).alias(name) for name in ("games", "wins")]
    games = col("games")
    total_games = col("entries")
    is_frequent = (games >= min_games) & (
        games * min_support.denominator >= total_games * min_support.numerator
    )
    inventories = checkpoint(
        _extract_final_items(raw)
        .groupBy("champion_id", "items")
        .agg(count("*").alias("games"), count_if("won").alias("wins"))
    )
    # With six item slots, each champion has at most 6 / min_support frequent items.
    frequent_items = (
        inventories.withColumn("item_id", _explode_with_total_row(col("items")))
        .groupBy("champion_id", "item_id")
        .agg(*sum_exprs)
        .withColumn("entries", _get_group_total("games", "item_id", "champion_id"))
        .filter(is_frequent)
        .groupBy("champion_id", "entries")
        .agg(collect_list("item_id").alias("common_items"))
    )
    pruned_items = sort_array(array_intersect("items", "common_items")).alias("items")
    masks = sequence(lit(3), call_function("shiftleft", lit(1), size("items")) - 1)
    subset = F.filter("items", lambda _, index: getbit("mask", index) == 1)
    return (
        skew_safe_join(
            inventories, materialize(frequent_items, "common-items"), ["champion_id"]
        )
        .select("champion_id", "entries", pruned_items, "games", "wins")
        .filter(size("items") >= 2)
        .groupBy("champion_id", "entries", "items")
        .agg(*sum_exprs)
        .withColumn("mask", explode(masks))
        .filter(bit_count("mask") >= 2)
        .groupBy(
            "champion_id",
            array_join(subset.cast("array<string>"), ",").alias("build"),
            bit_count("mask").alias("item_count"),
            "entries",
        )
        .agg(*sum_exprs)
        .filter(is_frequent)
        .withColumn("support", games / total_games)
        .drop("entries")
    )


def _extract_final_items(raw: DataFrame) -> DataFrame:
    """Return champion, result and distinct final ``items`` for silver players with a champion."""
    merged = silver.merge_match_documents(
        parse_documents(raw, ["champion_id", "won", *ITEM_SLOTS])
    )
    item_ids = F.filter(array(*ITEM_SLOTS), lambda item: item > 0)
    return (
        silver.get_accepted_entries(merged)
        .filter(col("champion_id").isNotNull())
        .select(
            "champion_id", "won", sort_array(array_distinct(item_ids)).alias("items")
        )
    )


def _explode_with_total_row(values: Column) -> Column:
    """Explode ``values`` plus a null sentinel, so the same aggregation yields the group total."""
    return explode(concat(values, array(lit(None))))


def _get_group_total(measure_col: str, value_col: str, group_col: str) -> Column:
    """Read the total from the group's null row. The window holds one row per champion or item."""
    return F.max(when(isnull(value_col), col(measure_col))).over(
        Window.partitionBy(group_col)
    )

"""Detection of premade duos and groups: players who intentionally queue together."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_overlap,
    bool_or,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    struct,
    transform,
    when,
)

from matchlake.game import MAX_PARTICIPANTS
from matchlake.operators.graph import connected_components
from matchlake.operators.joins import skew_safe_join, union_by_name
from matchlake.operators.ordering import with_row_number
from matchlake.operators.rosters import explode_combinations, build_rosters
from matchlake.sources.scratch import materialize

# Teams of five yield two pairs per player row, so each task aggregates about 500,000 pairs.
ROWS_PER_TASK = 250_000

_PAIR_KEY = ("puuid_a", "puuid_b")
_TEAM_KEY = ("match_id", "team_id")
# Pairs and match counts use the same roster columns so that Spark can reuse the shuffle.
_PARTICIPANT_COLUMNS = ("puuid", "team_id", "won")


def duos(
    participants: DataFrame, min_matches: int = 5, min_share: Fraction = Fraction(1, 5)
) -> DataFrame:
    """Find pairs of players who were teammates in at least ``min_matches`` matches.

    The shared matches must also make up at least ``min_share`` of the less active player's total.
    """
    matches_together = col("matches_together")
    num_partitions = _estimate_num_partitions(participants)
    # Most pairs occur once, so map-side aggregation would fill memory for little reduction.
    pairs = (
        _find_shared_matches(participants, min_matches, min_share, num_partitions)
        .repartition(num_partitions, *_PAIR_KEY)
        .groupBy(*_PAIR_KEY)
        .agg(
            count("*").alias("matches_together"), count_if("won").alias("wins_together")
        )
        .filter(matches_together >= min_matches)
    )
    match_counts = _count_matches_per_player(participants)
    for suffix in "ab":
        pairs = skew_safe_join(
            pairs,
            match_counts.toDF(f"puuid_{suffix}", f"matches_{suffix}"),
            [f"puuid_{suffix}"],
        )
    smaller_count = least("matches_a", "matches_b")
    return pairs.filter(
        matches_together * min_share.denominator >= smaller_count * min_share.numerator
    ).select(*_PAIR_KEY, "matches_together", "matches_a", "matches_b", "wins_together")


def groups(pairs: DataFrame) -> DataFrame:
    """Find the connected components of the duo graph, each identified by its lowest puuid."""
    edges = materialize(pairs.select(*_PAIR_KEY), "duos")
    members = connected_components(edges).toDF("puuid", "group_id")
    group_sizes = members.groupBy("group_id").agg(count("*").alias("group_size"))
    partner_counts = (
        edges.select(explode(array(*_PAIR_KEY)).alias("puuid"))
        .groupBy("puuid")
        .agg(count("*").alias("partners"))
    )
    return skew_safe_join(members, group_sizes, ["group_id"]).join(
        partner_counts, "puuid"
    )


def _estimate_num_partitions(participants: DataFrame) -> int:
    """Return a partition count that keeps the pairs per task bounded as the table grows."""
    default_parallelism = participants.sparkSession.sparkContext.defaultParallelism
    return max(default_parallelism, ceil(participants.count() / ROWS_PER_TASK))


def _find_shared_matches(
    participants: DataFrame, min_matches: int, min_share: Fraction, num_partitions: int
) -> DataFrame:
    """Return one row per match and teammate pair. Pairs that cannot be duos may be omitted.

    Pairs are fully enumerated only for matches verified to be within ``MAX_PARTICIPANTS``, so the
    work scales linearly with the number of matches, however active a single account is.
    """
    out_of_range = participants.filter(
        ~col("participant_id").between(1, MAX_PARTICIPANTS)
    )
    if out_of_range.isEmpty():
        return _generate_teammate_pairs(participants)
    oversized_ids = out_of_range.select("match_id").distinct()
    regular_pairs = _generate_teammate_pairs(
        skew_safe_join(participants, oversized_ids, ["match_id"], "left_anti")
    )
    oversized_match_rows = skew_safe_join(
        participants, oversized_ids, ["match_id"], "left_semi"
    )
    members = _get_team_members(
        oversized_match_rows, _count_matches_per_player(participants)
    )
    candidates = union_by_name(
        regular_pairs.select(*_PAIR_KEY),
        _find_candidate_duos(members, min_matches, min_share),
    )
    candidates = candidates.repartition(num_partitions, *_PAIR_KEY).distinct()
    return union_by_name(regular_pairs, _find_matches_for_pairs(candidates, members))


def _count_matches_per_player(participants: DataFrame) -> DataFrame:
    return (
        build_rosters(participants, *_PARTICIPANT_COLUMNS)
        .select(explode(array_distinct("seats.puuid")).alias("puuid"))
        .groupBy("puuid")
        .agg(count("*").alias("matches"))
    )


def _generate_teammate_pairs(participants: DataFrame) -> DataFrame:
    """Generate teammate pairs per match, merging each account's rows first to avoid duplicates."""

    def build_account(puuid: Column) -> Column:
        entries = F.filter("seats", lambda entry: entry["puuid"] == puuid)
        wins = F.filter("seats", lambda entry: entry["won"] & (entry["puuid"] == puuid))
        return struct(
            puuid.alias("puuid"),
            entries["team_id"].alias("teams"),
            wins["team_id"].alias("won_in"),
        )

    accounts = transform(array_distinct("seats.puuid"), build_account)
    # Wrap in explode: as a plain column, the array would be recomputed for each downstream filter.
    matches = build_rosters(participants, *_PARTICIPANT_COLUMNS).select(
        explode(array(accounts)).alias("accounts")
    )
    return (
        explode_combinations(matches, "accounts", "one", "other")
        .filter(arrays_overlap("one.teams", "other.teams"))
        .select(
            col("one.puuid").alias("puuid_a"),
            col("other.puuid").alias("puuid_b"),
            arrays_overlap("one.won_in", "other.won_in").alias("won"),
        )
    )


def _get_team_members(participants: DataFrame, match_counts: DataFrame) -> DataFrame:
    """Return one row per team and account.

    ``matches`` is the account's overall match count; ``teams`` counts its teams in the input rows.
    """
    members = participants.dropna(subset=["team_id"]).groupBy(*_TEAM_KEY, "puuid")
    members = materialize(members.agg(bool_or("won").alias("won")), "oversized-teams")
    player_counts = (
        members.groupBy("puuid")
        .agg(count("*").alias("teams"))
        .join(match_counts, "puuid")
    )
    return materialize(
        skew_safe_join(members, player_counts, ["puuid"]), "oversized-teams"
    )


def _find_candidate_duos(
    members: DataFrame, min_matches: int, min_share: Fraction
) -> DataFrame:
    """Use prefix filtering to find pairs that could qualify as duos from these teams alone.

    If the less active account needs k shared teams, its k - 1 largest teams can be skipped: a
    qualifying partner must still appear in one of the remaining teams.
    """
    eligible_members = members.filter(col("teams") >= min_matches)
    team_sizes = eligible_members.groupBy(*_TEAM_KEY).agg(count("*").alias("size"))
    ranked_by_size = with_row_number(
        skew_safe_join(eligible_members, team_sizes, _TEAM_KEY),
        ["puuid"],
        ["size", *_TEAM_KEY],
        "place",
    )
    remaining_teams = col("teams") - col("place") + 1
    probes = ranked_by_size.filter(
        (remaining_teams >= min_matches)
        & (
            remaining_teams * min_share.denominator
            >= col("matches") * min_share.numerator
        )
    )
    account = struct("matches", "puuid")
    candidates = skew_safe_join(
        probes.select(*_TEAM_KEY, account.alias("own")),
        eligible_members.select(*_TEAM_KEY, account.alias("other")),
        _TEAM_KEY,
    ).filter("own < other")
    puuid_cols = ("own.puuid", "other.puuid")
    return candidates.select(least(*puuid_cols), greatest(*puuid_cols)).toDF(*_PAIR_KEY)


def _find_matches_for_pairs(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Find each pair's matches as teammates, probing only from the account with fewer teams."""
    team_counts = members.select("puuid", "teams").distinct()
    for suffix in "ab":
        pairs = skew_safe_join(
            pairs,
            team_counts.toDF(f"puuid_{suffix}", f"teams_{suffix}"),
            [f"puuid_{suffix}"],
        )
    ordered_puuids = when(col("teams_a") <= col("teams_b"), array(*_PAIR_KEY))
    ordered_puuids = ordered_puuids.otherwise(array(*reversed(_PAIR_KEY)))
    pairs = pairs.select(
        *_PAIR_KEY, ordered_puuids[0].alias("rarer"), ordered_puuids[1].alias("busier")
    )
    memberships = members.select(*_TEAM_KEY, "puuid", "won")
    probes = skew_safe_join(
        pairs, memberships.toDF(*_TEAM_KEY, "rarer", "rarer_won"), ["rarer"]
    )
    return (
        skew_safe_join(
            probes,
            memberships.toDF(*_TEAM_KEY, "busier", "busier_won"),
            [*_TEAM_KEY, "busier"],
        )
        .groupBy("match_id", *_PAIR_KEY)
        .agg(bool_or(col("rarer_won") & col("busier_won")).alias("won"))
    )

"""Resolve ladder entries and public account names to the match ids to ingest."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    explode_outer,
    isnull,
    lit,
    sort_array,
    struct,
    when,
)

from matchlake.functions.text import is_non_empty
from matchlake.game import RANKED_SOLO_QUEUE, SOLO_LADDER
from matchlake.operators.joins import skew_safe_join
from matchlake.operators.ordering import with_row_number, top_per_group

SLICE_KEY = ("queue_type", "tier", "division")
PAGE_KEY = (*SLICE_KEY, "page_no")

MATCHES_PER_PLAYER = 20
DEFAULT_REQUESTED_MATCHES = 3
MAX_REQUESTED_MATCHES = 5


@dataclass(frozen=True)
class LadderFilter:
    """A filter on one ranked ladder. ``None`` matches any tier, division or page."""

    queue_type: str = SOLO_LADDER
    tier: str | None = None
    division: str | None = None
    page_no: int | None = None

    def entries(self, ladder: DataFrame) -> DataFrame:
        """Return the distinct ladder entries that match the filter."""
        for column, value in asdict(self).items():
            if value is not None:
                ladder = ladder.filter(col(column) == value)
        return ladder.distinct()

    def players(self, ladder: DataFrame) -> DataFrame:
        """Return the distinct non-empty puuids of the matching entries."""
        return (
            self.entries(ladder)
            .filter(is_non_empty("puuid"))
            .select("puuid")
            .distinct()
        )


FULL_LADDER = LadderFilter()


@dataclass(frozen=True)
class Cohort:
    """The daily sample: the first players of one ladder page and their latest ranked matches."""

    page: LadderFilter = LadderFilter(SOLO_LADDER, "GOLD", "I", 1)
    player_count: int = 10
    matches_per_player: int = MATCHES_PER_PLAYER

    def __post_init__(self) -> None:
        if None in asdict(self.page).values():
            raise ValueError(
                "A cohort comes from one page: name its tier, division and number."
            )
        if min(self.player_count, self.matches_per_player) < 1:
            raise ValueError(
                "A cohort needs at least one player and one match per player."
            )

    def entries(self, ladder: DataFrame) -> DataFrame:
        """Return the cohort's ladder entries. Those without a puuid count towards the limit."""
        return (
            self.page.entries(ladder).orderBy("page_position").limit(self.player_count)
        )


DEFAULT_COHORT = Cohort()


def find_entries_without_puuid(entries: DataFrame) -> DataFrame:
    """Return ladder entries with a null or empty puuid. Whitespace counts as non-empty."""
    return entries.filter(~is_non_empty("puuid"))


def filter_ranked_history(history: DataFrame) -> DataFrame:
    """Filter match history to the ranked solo queue."""
    return history.filter(col("queue_id") == RANKED_SOLO_QUEUE)


def latest_first() -> list[Column]:
    """Return the sort expressions that order match history from newest to oldest."""
    return [desc_nulls_last("game_creation_ms"), desc("match_id")]


def get_recent_matches(
    history: DataFrame, limit: int = MATCHES_PER_PLAYER
) -> DataFrame:
    """Return each player's latest ``limit`` matches, numbered from 1 in ``recency``."""
    deduplicated = history.select("puuid", "match_id", "game_creation_ms").distinct()
    latest = top_per_group(deduplicated, ["puuid"], latest_first(), limit, "recency")
    return latest.drop("game_creation_ms")


def get_match_references(
    players: DataFrame, history: DataFrame, limit: int = MATCHES_PER_PLAYER
) -> DataFrame:
    """Join each row of ``players`` to the account's latest ranked matches.

    The limit is applied before the join, so a very long history cannot overload a single task.
    """
    latest = get_recent_matches(filter_ranked_history(history), limit)
    return skew_safe_join(players.filter(is_non_empty("puuid")), latest, ["puuid"])


def get_first_entries(entries: DataFrame) -> DataFrame:
    """Return each account's first entry, ordered by tier, division, page and position."""
    first = F.min(struct(*PAGE_KEY, "page_position")).alias("entry")
    return (
        entries.filter(is_non_empty("puuid"))
        .groupBy("puuid")
        .agg(first)
        .select("entry.*", "puuid")
    )


def deduplicate_match_references(
    references: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return the distinct matches with their ``reference_count`` and ``seen_order``.

    ``seen_order`` numbers matches by first appearance, ordered by ladder entry and then recency.
    Numbering restarts for each group defined by the ``per`` columns.
    """
    matches = references.groupBy(*per, "match_id").agg(
        F.min(struct(*PAGE_KEY, "page_position", "recency")).alias("first_seen"),
        F.count("*").alias("reference_count"),
    )
    numbered = with_row_number(matches, per, ["first_seen"], "seen_order")
    return numbered.select(*per, "match_id", "seen_order", "reference_count")


def resolve_accounts(requests: DataFrame, accounts: DataFrame) -> DataFrame:
    """Look up ``puuid`` by exact public name: the lowest if several match, null if none do."""
    join_keys = ["game_name", "tag_line"]
    lookup = (
        accounts.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(F.min("puuid").alias("puuid"))
    )
    return skew_safe_join(requests, lookup, join_keys, "left")


def get_requested_matches(requests: DataFrame, history: DataFrame) -> DataFrame:
    """Expand each resolved request to one row per match from any queue, or one ``problem`` row."""
    match_lists = (
        get_recent_matches(history, MAX_REQUESTED_MATCHES)
        .groupBy("puuid")
        .agg(ordered_match_ids("recency").alias("latest"))
    )
    count = coalesce("match_count", lit(DEFAULT_REQUESTED_MATCHES))
    problem = (
        when(~count.between(1, MAX_REQUESTED_MATCHES), "bad_count")
        .when(isnull("puuid"), "unknown_account")
        .when(isnull("latest"), "no_matches")
    )
    match_ids = when(problem.isNull(), F.slice("latest", 1, count))
    return skew_safe_join(requests, match_lists, ["puuid"], "left").select(
        "request_id",
        explode_outer(match_ids).alias("match_id"),
        "puuid",
        problem.alias("problem"),
    )


def ordered_match_ids(order_col: str) -> Column:
    """Aggregate match ids into an array sorted by ``order_col``. Group size must be bounded."""
    matches = collect_list(struct(col(order_col).alias("place"), "match_id"))
    return sort_array(matches)["match_id"]


def get_available_payloads(payloads: DataFrame) -> DataFrame:
    """Return the match service's non-null payloads with their storage key, ``match_key``."""
    available = payloads.filter(col("payload").isNotNull())
    return available.select(col("match_id").alias("match_key"), "payload")

from collections import defaultdict
from itertools import pairwise
from random import Random

from matchlake.operators.graph import connected_components, breadth_first_search
from matchlake.queries.audits import crawl_reach
from matchlake.queries.common_sql import COHORT_CTES
from tests.builders import make_df
from tests.compare import collect_sorted_rows, fetch_sql_rows


def brute_force_shortest_paths(memberships, origins):
    """Return each reachable member's hop count and nearest origin (the lowest, if tied)."""
    visited = {origin: (0, origin) for origin in origins}
    while True:
        candidates = defaultdict(list)
        for member, group in memberships:
            for other, other_group in memberships:
                if group == other_group and member in visited and other not in visited:
                    candidates[other].append(
                        (visited[member][0] + 1, visited[member][1])
                    )
        if not candidates:
            return sorted((member, *path) for member, path in visited.items())
        visited |= {member: min(paths) for member, paths in candidates.items()}


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain_nodes = Random(5).sample(range(300), 300)
    star_edges = [(999, leaf) for leaf in range(500, 700)]
    cycle_edges = [(1001, 1002), (1002, 1003), (1003, 1001), (1002, 1001)]
    edges_df = make_df(
        spark,
        {"one": "int", "other": "int"},
        [*pairwise(chain_nodes), *star_edges, *cycle_edges],
    )
    assert dict(collect_sorted_rows(connected_components(edges_df))) == {
        **dict.fromkeys(chain_nodes, 0),
        **dict.fromkeys([*range(500, 700), 999], 500),
        **dict.fromkeys([1001, 1002, 1003], 1001),
    }


def test_bfs_selects_nearest_origin_and_breaks_ties_by_lowest_id(spark):
    groups = ["ab", "bc", "cde", "ez", "df", "fg", "xy"]
    memberships = [(member, group) for group in groups for member in group]
    origins = ["a", "z", "alone"]
    result_df = breadth_first_search(
        make_df(spark, {"member": "string", "group": "string"}, memberships),
        make_df(spark, {"member": "string"}, [(origin,) for origin in origins]),
    )
    assert collect_sorted_rows(
        result_df, "member", "hops", "origin"
    ) == brute_force_shortest_paths(memberships, origins)


def test_crawl_reach_matches_brute_force_search(spark, awkward_dir):
    ranked_history = fetch_sql_rows(
        awkward_dir, f"WITH {COHORT_CTES} SELECT puuid, match_id FROM ranked"
    )
    cohort = fetch_sql_rows(
        awkward_dir, f"WITH {COHORT_CTES} SELECT puuid FROM cohort WHERE puuid <> ''"
    )
    assert collect_sorted_rows(crawl_reach(spark, awkward_dir)) == [
        (
            puuid,
            hops,
            origin,
            sum(history_puuid == puuid for history_puuid, _ in ranked_history),
        )
        for puuid, hops, origin in brute_force_shortest_paths(
            ranked_history, [puuid for (puuid,) in cohort]
        )
    ]

"""Tests for champion and player reports, using small inputs with hand-computed results."""

from datetime import timedelta
from itertools import count

from pytest import approx

from tests.builders import (
    NOON,
    date_at_offset,
    make_match_document,
    make_participant_entry,
    make_match_row,
    make_participant_row,
)

START = NOON.replace(tzinfo=None)

_match_numbers = count()


def games(match_count, **overrides):
    """Build a row for participant 1 in each of `match_count` distinct matches."""
    return [
        make_participant_row(f"G{next(_match_numbers):05}", 1, **overrides)
        for _ in range(match_count)
    ]


def make_player_timeline(*game_overrides):
    """Build one player's games, a minute apart, with participant rows reversed and duplicated."""
    participants = [
        make_participant_row(
            f"M{99 - n}",
            1,
            **{"game_created_at": NOON + timedelta(minutes=n), **overrides},
        )
        for n, overrides in enumerate(game_overrides)
    ]
    return {
        "warehouse_participants": participants[::-1] * 2,
        "warehouse_matches": participants,
    }


def stored(*payloads):
    return [(f"key {n}", None, NOON, payload) for n, payload in enumerate(payloads)]


def test_lane_matchup_requires_one_row_per_team_and_one_winner(ask):
    def make_matchup(match_id, overrides_a=(), overrides_b=()):
        return [
            make_participant_row(match_id, 1, **dict(overrides_a)),
            make_participant_row(match_id, 6, **dict(overrides_b)),
        ]

    participants = [
        *make_matchup("lead", {"gold_earned": 9500}) * 2,
        *make_matchup("no gold", {"won": False, "gold_earned": None}, {"won": True}),
        make_participant_row("no gold", 11, team_id=None),
        *make_matchup("both won", overrides_b={"won": True}),
        *make_matchup("mirror", overrides_b={"champion_id": 1}),
        *make_matchup("crowded") + [make_participant_row("crowded", 11)],
    ]
    assert ask("lane_matchups", warehouse_participants=participants) == [
        ("TOP", 1, 6, 2, 1, 0.5, 500.0),
        ("TOP", 6, 1, 2, 1, 0.5, -500.0),
    ]


def test_sessions_split_when_gap_since_latest_game_end_exceeds_30_minutes(ask):
    game_specs = [
        (0, 10**6, True),
        (10, -5, False),
        (9000, 60, None),
        (10_861, 0, True),
    ]
    tables = make_player_timeline(
        *[
            {
                "game_created_at": NOON + timedelta(seconds=offset),
                "game_duration_seconds": duration,
                "won": won,
            }
            for offset, duration, won in game_specs
        ],
        {"game_created_at": None},
    )
    second_session_start = START + timedelta(seconds=10_861)
    assert ask("player_sessions", **tables) == [
        ("player-01", 1, START, START + timedelta(seconds=9060), 3, 1),
        ("player-01", 2, second_session_start, second_session_start, 1, 1),
    ]


def test_cube_distinguishes_null_values_from_subtotals(ask):
    matches = [make_match_row("M1", game_duration_seconds=100)] * 2 + [
        make_match_row("M2", queue_id=None)
    ]
    participants = [
        make_participant_row("M1", 1),
        make_participant_row("M1", 1),
        make_participant_row("M1", 6, puuid="player-01"),
        make_participant_row("orphan", 2),
    ]
    cube_rows = ask(
        "dashboard_cube", warehouse_matches=matches, warehouse_participants=participants
    )
    assert len(cube_rows) == 12
    assert cube_rows[-3:] == [
        (6, None, None, None, 1, 0, 0, 0, 1800),
        (6, None, None, 420, 1, 2, 1, 1, 100),
        (7, None, None, None, 2, 2, 1, 1, 100),
    ]


def test_frequent_builds_require_five_occurrences_and_ten_percent_support(ask):
    def make_picks(champion_id, pick_count, **fields):
        return [{"championId": champion_id, **fields}] * pick_count

    picks = [
        *make_picks(1, 3, item0=100, item1=20, item6=7, win=True),
        *make_picks(1, 2, item2=20, item3="100", item4=20, item6=7, win=None),
        *make_picks(1, 45) + make_picks(2, 5, item0=1, item1=2) + make_picks(2, 46),
        *make_picks(3, 4, item0=1, item1=2),
    ]
    payloads = [
        make_match_document(
            f"M{n}", gameMode="DUEL", participants=[make_participant_entry(1, **pick)]
        )
        for n, pick in enumerate(picks)
    ]
    builds = ask("frequent_item_builds", bronze_matches=stored(*payloads))
    assert builds == [(1, "20,100", 2, 5, 3, 0.1)]
    rates = ask("item_win_rates", bronze_matches=stored(*payloads))
    assert (rates[0], rates[-1]) == (
        (1, 20, 5, 3, 0.1, 0.6, 1.0),
        (3, 2, 4, 4, 1.0, 1.0, None),
    )


def test_picks_and_bans_count_once_per_ranked_match(ask):
    def make_payload(match_id, picked_id, banned_ids, **overrides):
        bans = [
            {"championId": champion_id, "pickTurn": 1} for champion_id in banned_ids
        ]
        teams = [{"teamId": team_id, "bans": bans} for team_id in (100, 200)]
        picks = [
            make_participant_entry(participant_id, championId=picked_id)
            for participant_id in (1, 6)
        ]
        return make_match_document(
            match_id, gameMode="DUEL", participants=picks, teams=teams, **overrides
        )

    payloads = [
        make_payload("M1", 7, [7, -1]),
        make_payload("M2", 8, [7]),
        make_payload("M3", 9, [9], queueId=400),
    ]
    assert ask("pick_ban_rates", bronze_matches=stored(*payloads)) == [
        ("8.1.1", 7, 2, 1, 2, 0.5, 1.0, 1.0),
        ("8.1.1", 8, 2, 1, 0, 0.5, 0.0, 0.5),
    ]


def test_objective_leads_are_clamped_and_require_single_winner(ask):
    def make_teams(team_200_won):
        towers = [{"first": True, "kills": 9}, {"first": False, "kills": 2}]
        barons = [{"first": True, "kills": 1}, {"first": False}]
        return [
            {
                "teamId": 100 * n,
                "win": won,
                "objectives": {"tower": tower, "baron": baron},
            }
            for n, won, tower, baron in zip(
                (1, 2), (True, team_200_won), towers, barons
            )
        ]

    payloads = [
        make_match_document("M1", teams=make_teams(False)),
        make_match_document("M2", teams=make_teams(True)),
    ]
    assert ask("objective_win_rates", bronze_matches=stored(*payloads)) == [
        (420, "tower", False, -3, 1, 0, 0.0),
        (420, "tower", True, 3, 1, 1, 1.0),
    ]


def test_percentiles_tie_for_equal_rates_and_are_null_for_null_rates(ask):
    game_specs = [(100, 300), (2400, 7200), (900, 300), (None, 300), (5, 299)]
    participants = [
        make_participant_row(
            f"M{n}", 1, damage_to_champions=damage, game_duration_seconds=duration
        )
        for n, (damage, duration) in enumerate(game_specs)
    ]
    percentiles = ask(
        "performance_percentiles", warehouse_participants=participants * 2
    )
    assert [row[4:6] for row in percentiles] == [
        (2 / 3, 1.0),
        (2 / 3, 0.25),
        (1.0, 1.0),
        (None, 1.0),
    ]


def test_synergy_compares_pair_win_rate_with_individual_win_rates(ask):
    participants = [
        *[
            make_participant_row("M1", 1),
            make_participant_row("M1", 2, won=None),
            make_participant_row("M1", 3, champion_id=2),
        ],
        *[
            make_participant_row("M1", 6, champion_id=1),
            make_participant_row("M2", 6),
            make_participant_row("M2", 7),
            make_participant_row("M2", 8, team_id=None),
        ],
    ]
    assert ask("champion_synergy", warehouse_participants=participants) == [
        (1, 2, 1, 1, 1.0, 0.75, approx(4 / 3)),
        (6, 7, 1, 0, 0.0, 0.0, None),
    ]


def test_patch_versions_are_sorted_numerically(ask):
    participants = [
        *games(2, game_version="7.9.1", won=False) + games(1, game_version="7.10.2"),
        *games(1, game_version="7.10.x") + games(1, game_version="7.11"),
    ]
    assert ask("patch_win_rate_shift", warehouse_participants=participants) == [
        (1, 7, 9, 2, 0, 0.0, None, None, None),
        (1, 7, 10, 2, 2, 1.0, 0.0, 1.0, 2.0),
    ]


def test_rolling_win_rate_fills_date_gaps_and_uses_seven_day_window(ask):
    participants = (
        games(1)
        + games(1, won=None)
        + games(1, champion_id=2, game_date=date_at_offset(8))
    )
    series = ask("champion_rolling_win_rate", warehouse_participants=participants)
    assert series[6:] == [
        (1, date_at_offset(6), 0, 2, 1, 0.5, 1.0),
        (1, date_at_offset(7), 0, 0, 0, None, None),
        (1, date_at_offset(8), 0, 0, 0, None, 0.0),
        (2, date_at_offset(8), 1, 1, 1, 1.0, 1.0),
    ]


def test_tier_list_penalizes_small_samples(ask):
    ranked = games(1) + games(2, champion_id=2) + games(1, champion_id=3, won=False)
    unranked = games(5, queue_id=400)
    tables = {
        "warehouse_participants": ranked + unranked,
        "warehouse_matches": ranked + unranked,
    }
    assert [row[2:] for row in ask("position_tier_list", **tables)] == [
        (1, 1, 1, approx(1 / 4.8416), 0.25, 2),
        (2, 2, 2, approx(2 / 5.8416), 0.5, 1),
        (3, 1, 0, 0.0, 0.25, 3),
    ]


def test_game_length_bucket_boundaries(ask):
    game_specs = [
        (299, True),
        (300, True),
        (1499, False),
        (2100, True),
        (7200, True),
        (7201, False),
    ]
    tables = make_player_timeline(
        *[
            {"game_duration_seconds": duration, "won": won}
            for duration, won in game_specs
        ]
    )
    assert ask("win_rate_by_game_length", **tables) == [(1, 2, 0, 2, 0.5, None, 1.0)]


def test_duplicate_ladder_entries_resolve_to_one_tier_per_player(ask):
    player_tiers = [("GOLD", "a"), ("GOLD", "a"), ("GOLD", "b"), ("TIN", "b")]
    ladder = [
        ("RANKED_SOLO_5x5", tier, "I", 1, n, p)
        for n, (tier, p) in enumerate(player_tiers)
    ]
    ladder.append(("RANKED_GROUP", "GOLD", "I", 1, 1, "c"))
    participants = games(1, puuid="a", won=None) + [
        row for p in "abc" for row in games(1, puuid=p)
    ]
    assert ask(
        "win_rate_by_ladder_tier",
        warehouse_participants=participants,
        ladder_entries=ladder,
    ) == [
        ("AMBIGUOUS", 1, 1, 1, 1, 1.0, 1.0),
        ("GOLD", 1, 2, 1, 1, 0.5, 1.0),
        ("UNLISTED", 1, 1, 1, 1, 1.0, 1.0),
    ]


def test_contribution_shares_require_positive_team_total(ask):
    participants = [
        make_participant_row("M1", 1, damage_to_champions=None, gold_earned=-5),
        make_participant_row("M1", 2, damage_to_champions=30, gold_earned=5),
        make_participant_row("M1", 3, team_id=None),
    ]
    assert [
        row[4:]
        for row in ask("team_contribution", warehouse_participants=participants * 2)
    ] == [
        (11 / 8, None, None, 2),
        (11 / 8, 1.0, None, 1),
    ]


def test_player_career_counts_rows_and_distinct_matches_separately(ask):
    participants = [
        make_participant_row(
            match_id,
            participant_id,
            puuid="p",
            champion_id=champion_id,
            deaths=0,
            game_date=game_date,
        )
        for match_id, participant_id, champion_id, game_date in [
            *[
                ("M1", 1, 9, date_at_offset(2)),
                ("M1", 6, 9, None),
                ("M2", 1, 5, date_at_offset(1)),
            ],
            *[("M3", 1, 4, date_at_offset(1)), ("M4", 1, 3, date_at_offset(1))],
        ]
    ]
    assert ask("player_career", warehouse_participants=participants * 2) == [
        (
            "p",
            None,
            None,
            5,
            4,
            4,
            0.8,
            55.0,
            4,
            [9, 3, 4],
            date_at_offset(1),
            date_at_offset(2),
        )
    ]


def test_recent_form_uses_previous_twenty_games(ask):
    form = ask(
        "player_recent_form",
        **make_player_timeline({"won": False, "deaths": 0}, *[{}] * 21),
    )[::-1]
    assert [form[game_index][4:] for game_index in (0, 1, 20, 21)] == [
        (0, 0, None, None),
        (1, 0, 11.0, 60),
        (20, 19, 220 / 38, 60),
        (20, 20, 5.5, 60),
    ]


def test_null_result_does_not_break_streak(ask):
    results = (False, True, None, True, True, False, False)
    tables = make_player_timeline(*[{"won": won} for won in results])
    assert ask("player_streaks", **tables) == [("player-01", 6, 3, 3, 2, -2)]
    assert ask("champion_learning_curve", **tables) == [
        (1, 1, 1, 1, 0, 0.0),
        (1, 2, 2, 1, 2, 1.0),
        (1, 4, 3, 1, 1, 1 / 3),
    ]


def test_reverting_to_previous_name_starts_new_validity_period(ask):
    tables = make_player_timeline(
        *[{"summoner_name": name} for name in ("A", "", "A", "a", "A")]
    )
    minute = timedelta(minutes=1)
    assert [row[1:] for row in ask("player_name_history", **tables)] == [
        (1, "A", START, START + 3 * minute, 2),
        (2, "a", START + 3 * minute, START + 4 * minute, 1),
        (3, "A", START + 4 * minute, None, 1),
    ]


def test_retention_weeks_start_on_monday_and_include_inactive_weeks(ask):
    activity = [("a", 0), ("a", 14), ("b", 6), ("c", 7)]
    participants = [
        row
        for puuid, n in activity
        for row in games(1, puuid=puuid, game_date=date_at_offset(n))
    ]
    assert ask("weekly_retention", warehouse_participants=participants) == [
        *[
            (date_at_offset(0), 0, 2, 2, 1.0),
            (date_at_offset(0), 1, 2, 0, 0.0),
            (date_at_offset(0), 2, 2, 1, 0.5),
        ],
        *[(date_at_offset(7), 0, 1, 1, 1.0), (date_at_offset(7), 1, 1, 0, 0.0)],
    ]


def test_champion_dimension_uses_most_frequent_name(ask):
    participants = games(2, champion_name="b") + games(
        2, champion_name="B", game_date=None
    )
    participants += games(1, champion_name="A") * 3
    assert ask("champion_dimension", warehouse_participants=participants) == [
        (1, "B", ["A", "b"], 5, 3, date_at_offset(0), date_at_offset(0))
    ]

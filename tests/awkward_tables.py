"""Generate small versions of all ten input tables, with as many edge cases as their keys allow.

All data, including the malformed documents, is synthetic. Values have low cardinality so that ties
are common, and keys are skewed: one account has a third of the participant rows, and one match has
a third of the run-scoped copies.
"""

from datetime import UTC, datetime, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from matchlake.game import OBJECTIVES
from matchlake.sources.schemas import INPUT_TABLES
from tests.builders import (
    DAY_MS,
    NOON,
    NOON_MS,
    make_arrow_table,
    make_match_document,
    make_participant_entry,
    make_match_row,
    make_participant_row,
)

ACCOUNTS = [f"p{i}" for i in range(24)] + ["P1", "é", "～", "\U0001f600"]
MATCH_IDS = [f"M{i}" for i in range(90)] + ["m1", "M～", "M\U0001f600"]
MAX_INT32 = 2**31 - 1


class _EdgeCaseRandom(Random):
    def mostly(self, default, *edge_cases, rate=0.06):
        return self.choice(edge_cases) if self.random() < rate else default

    def with_repeats(self, rows):
        rows = rows + self.sample(rows, len(rows) // 8) + rows[:1] * 20
        self.shuffle(rows)
        return rows

    def arrival(self):
        delay = timedelta(days=self.choice([-1, 0, 1.25, 1.5, 2, 80]))
        return NOON + delay + timedelta(microseconds=self.choice([0, 0, 1, 999_999]))


def write_edge_case_tables(output_dir: Path, seed: int) -> None:
    rng = _EdgeCaseRandom(seed)
    tables = {
        **_generate_service_tables(rng),
        **_generate_raw_tables(rng),
        **_generate_warehouse_tables(rng),
    }
    for name, columns in INPUT_TABLES.items():
        pq.write_table(
            make_arrow_table(columns, tables[name]), output_dir / f"{name}.parquet"
        )


def _generate_service_tables(rng: _EdgeCaseRandom) -> dict[str, list]:
    ladder_rows = [
        (
            queue,
            tier,
            division,
            page,
            position,
            rng.mostly(rng.choice(ACCOUNTS), None, "", " "),
        )
        for queue in ("RANKED_SOLO_5x5", "RANKED_GROUP")
        for tier, division, page, size in [
            ("GOLD", "I", 1, 13),
            ("GOLD", "I", 10, 2),
            ("GOLD", "I", 2, 2),
            ("GOLD", "II", 1, 5),
            ("AMBER", "IV", 1, 4),
        ]
        for position in range(2, 2 * size + 1, 2)
    ]
    ladder_rows += [("RANKED_SOLO_5x5", "VOID", "I", 1, 1, None)]
    ladder_rows += [("RANKED_SOLO_5x5", "GOLD", "I", 1, 3, "")]
    run_time_ms = NOON_MS + DAY_MS // 4
    creation_times = {
        match_id: run_time_ms + rng.randrange(-8, 8) * DAY_MS // 2
        for match_id in MATCH_IDS
    }
    history_rows = [
        (
            account,
            match_id,
            rng.mostly(420, None, 450, rate=0.15),
            rng.mostly(
                creation_times[match_id], None, -5, 2**62, run_time_ms + 20 * DAY_MS
            ),
        )
        for account in [*ACCOUNTS[2:], "", " ", "unlisted"]
        for match_id in rng.sample(MATCH_IDS, rng.choice([1, 2, 4, 40, 80]))
    ]
    names = ["Ana", "ana", " Ana", "Zo\u00e9", "Zoe\u0301", ""]
    return {
        "ladder_entries": rng.with_repeats(ladder_rows),
        "match_history": rng.with_repeats(history_rows),
        "player_accounts": [
            (
                account,
                rng.mostly(rng.choice(names), None),
                rng.choice(["A", "B", "C", None]),
            )
            for account in ACCOUNTS
        ],
        "player_requests": [
            (
                i,
                rng.choice(names),
                rng.choice("ABC"),
                rng.choice([None, 0, 1, 5, 6]),
                NOON,
            )
            for i in range(60)
        ],
        "match_payloads": [
            (match_id, rng.mostly(_generate_payload(rng, match_id), None))
            for match_id in MATCH_IDS[6:]
        ],
    }


def _generate_raw_tables(rng: _EdgeCaseRandom) -> dict[str, list]:
    stored_matches = [(match_id, match_id) for match_id in rng.sample(MATCH_IDS, 50)]
    stored_matches += [
        (f"{prefix}{match_id}", match_id)
        for match_id, _ in stored_matches[:8]
        for prefix in "Az"
    ]
    run_copy_keys = rng.choices(MATCH_IDS[:30], k=50) + ["M3"] * 25
    run_copies = [
        (key, _generate_payload(rng, rng.mostly(key, "M1"))) for key in run_copy_keys
    ]
    bronze_rows = [
        (
            key,
            rng.choice(["r0", "r1", "failed", None]),
            rng.arrival(),
            _generate_payload(rng, match_id),
        )
        for key, match_id in stored_matches
    ]
    run_copies += [(key, payload) for key, _, _, payload in bronze_rows[10:16]]
    timestamps = [
        "2026-03-04T18:05:46.904992+00:00",
        "2026-03-04T20:05:46+02:00",
        "soon",
        "",
    ]
    return {
        "bronze_matches": bronze_rows,
        "bronze_run_copies": [
            (f"copy-{rng.random()}", key, "run", rng.arrival(), payload)
            for key, payload in run_copies
        ],
        "run_manifests": [
            {
                "run_id": f"r{i}",
                "started_at": rng.choice(timestamps),
                "completed_at": timestamps[0],
                "unique_match_ids": rng.choices([*MATCH_IDS, None], k=size),
                "unique_match_count": size,
                "uploaded_new": size // 4,
                "skipped_existing": 0,
            }
            for i, size in enumerate([60, 200, 0, 1, 5])
        ],
    }


def _generate_payload(rng: _EdgeCaseRandom, match_id: str) -> str:
    def fuzz_number(value):
        edge_cases = [
            None,
            str(value),
            value + 0.75,
            f"{value}.5",
            "n/a",
            -1,
            2**40,
            [value],
        ]
        return rng.mostly(value, *edge_cases, rate=0.01)

    def make_participant(participant_id):
        return make_participant_entry(
            participant_id,
            participantId=rng.mostly(participant_id, None, 1, rate=0.01),
            puuid=rng.mostly(
                rng.choice(ACCOUNTS), None, " ", " p1 ", "\tp1", rate=0.02
            ),
            championId=fuzz_number(rng.randint(1, 4)),
            championName=rng.mostly(
                "Kappa", "kappa", " Kappa ", "K\u00a0", "", rate=0.03
            ),
            win=rng.mostly(participant_id <= 5, None, "true", "false"),
            deaths=fuzz_number(rng.choice([0, 3, 8])),
            assists=fuzz_number(rng.randint(0, 9)),
            totalMinionsKilled=rng.mostly(fuzz_number(100), MAX_INT32, rate=0.01),
            totalDamageDealtToChampions=fuzz_number(rng.randint(-99, 999)),
            **{
                f"item{slot}": fuzz_number(rng.choice([0, 7, 8, 9, 10, 200]))
                for slot in range(7)
            },
        )

    def make_team(team_id):
        bans = [
            {
                "championId": fuzz_number(rng.randint(-1, 6)),
                "pickTurn": rng.choice([1, 2, 3, None]),
            }
            for _ in range(rng.randint(0, 4))
        ]
        objectives = {
            name: {
                "first": rng.choice([True, False, None]),
                "kills": fuzz_number(rng.randint(0, 6)),
            }
            for name in rng.sample([*OBJECTIVES, "warden"], 3)
        }
        return {
            "teamId": rng.mostly(team_id, None, 100, "200"),
            "win": rng.mostly(team_id == 100, True, None),
            "bans": rng.mostly(bans, None, [None]),
            "objectives": objectives,
        }

    roster = [
        rng.mostly(make_participant(participant_id), None, 5, rate=0.005)
        for participant_id in range(1, 12)
    ]
    payload = make_match_document(
        rng.mostly(match_id, None, "", f" {match_id} ", f"{match_id}\t"),
        gameCreation=rng.mostly(
            NOON_MS + rng.randint(0, 3) * DAY_MS // 2 - 1, None, 10**15
        ),
        gameDuration=rng.mostly(
            rng.choice([1600, 2400]), 0, -1, None, "1600", 0.5, rate=0.1
        ),
        gameMode=rng.mostly("CLASSIC", None, "classic", "SKIRMISH", rate=0.3),
        gameVersion=rng.mostly("8.1.1", None, "8.2.1", rate=0.2),
        queueId=rng.mostly(420, None, 450),
        participants=rng.mostly(
            roster[:10], roster, roster[:6], roster[4:10], [], None, rate=0.2
        ),
        teams=rng.mostly(
            [make_team(100), make_team(200)],
            None,
            [],
            [make_team(100), None, make_team(200), make_team(7)],
        ),
    )
    return rng.mostly(
        payload,
        payload[:-9],
        payload + "x",
        f"[{payload}]",
        f"\n {payload}\n",
        "",
        " ",
        "{}",
    )


def _generate_warehouse_tables(rng: _EdgeCaseRandom) -> dict[str, list]:
    match_rows, participant_rows = [], []
    for match_id in MATCH_IDS:
        created_at = datetime(
            2025, 12, rng.choice([1, 7, 8, 9, 10, 23, 24]), tzinfo=UTC
        )
        created_at += timedelta(
            minutes=30 * rng.randint(0, 12), seconds=rng.choice([0, 0, 1])
        )
        match_row = make_match_row(
            match_id,
            game_created_at=rng.mostly(created_at, None),
            game_date=rng.mostly(created_at.date(), None),
            game_duration_seconds=rng.mostly(
                rng.choice([300, 1500, 1800, 2100]), 0, -4, 10**6
            ),
            game_mode=rng.mostly("CLASSIC", None, "classic", "SKIRMISH", rate=0.15),
            game_version=rng.mostly(
                rng.choice(["7.9.1", "7.10.2", "07.9.x"]), None, "", " 7.9."
            ),
            queue_id=rng.mostly(420, None, 450, rate=0.2),
            loaded_at=created_at + timedelta(hours=rng.choice([1, 48, 49, 600])),
        )
        match_rows += rng.mostly([match_row], [])
        first_team_won = rng.random() < 0.5
        for participant_id in range(1, rng.mostly(10, 0, 2, 9, 16, rate=0.2) + 1):
            defaults = {
                "participant_id": participant_id,
                "summoner_name": rng.mostly("Name", "name", "", rate=0.3),
                "team_id": 100 if participant_id <= 5 else 200,
                "champion_id": rng.choice([1, 2, 3, 4, 5, 6, 2**40]),
                "won": (participant_id <= 5) == first_team_won,
                "gold_earned": rng.choice([-9000, 0, 8000, MAX_INT32]),
                "lane_minions_killed": rng.mostly(rng.choice([0, 50, 60]), MAX_INT32),
                "damage_to_champions": rng.choice([-731, 0, 1500, 1800, 20001]),
                "vision_score": rng.choice([0, 0, 5, 6]),
                **{
                    key: match_row[key]
                    for key in ("game_duration_seconds", "game_version", "game_date")
                },
            }
            overrides = {
                key: rng.mostly(value, None, rate=0.015)
                for key, value in defaults.items()
            }
            overrides |= {
                "participant_id": (
                    rng.mostly(participant_id, None)
                    if participant_id == 2
                    else participant_id
                ),
                "puuid": rng.mostly(
                    ACCOUNTS[participant_id + rng.choice([0, 0, 11])], "BOT", rate=0.33
                ),
                "champion_name": rng.choice(["Kappa", "Kappa", "kappa", "Kappa\u00a0"]),
                "kills": rng.mostly(rng.randint(0, 3), MAX_INT32, rate=0.01),
                "deaths": rng.choice([0, 0, 3, 8]),
                "loaded_at": created_at
                + timedelta(hours=rng.mostly(2, 30, 700, rate=0.1)),
                **rng.mostly(
                    {},
                    *[
                        {"team_position": position}
                        for position in (None, "", "NONE", "TOP")
                    ],
                ),
            }
            participant_rows.append(
                make_participant_row(match_id, participant_id, **overrides)
            )
    return {
        "warehouse_matches": rng.with_repeats(match_rows),
        "warehouse_participants": rng.with_repeats(participant_rows),
        "summer_participants": participant_rows,
    }

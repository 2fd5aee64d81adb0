"""Compare models with single-node reference implementations and evaluate them on holdout data."""

import json
from collections import Counter, defaultdict
from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col
from pytest import approx

from matchlake.models import churn, draft, playstyles, positions, suspicious, tastes
from matchlake.queries import models
from matchlake.queries.common_sql import DISTINCT_MATCHES_CTE, DISTINCT_PARTICIPANTS_CTE
from matchlake.queries.inputs import warehouse_matches, read_warehouse_players
from matchlake.queries.season import HOLDOUT_DATE
from matchlake.sources.schemas import LADDER_ENTRIES, SUMMER_PARTICIPANTS
from tests import builders as build
from tests.compare import collect_sorted_rows, run_sql, fetch_sql_rows


def load_lineups(data_dir, member_column):
    """Return the week, both lineups and team 100's result for each 5v5 match with one winner."""
    query = f"""
        WITH {DISTINCT_PARTICIPANTS_CTE}, {DISTINCT_MATCHES_CTE}
        SELECT date_trunc('week', min(g.game_date)), list({member_column}) FILTER (team_id = 100) AS one,
               list({member_column}) FILTER (team_id = 200) AS other, bool_or(won AND team_id = 100)
        FROM seats LEFT JOIN games g USING (match_id) GROUP BY match_id
        HAVING count(*) = 10 AND count(won) = 10 AND len(one) = 5 AND len(other) = 5
           AND count(DISTINCT won = (team_id = 100)) = 1"""
    return fetch_sql_rows(data_dir, query)


def load_distinct_participants(data_dir):
    return run_sql(
        data_dir, f"WITH {DISTINCT_PARTICIPANTS_CTE} SELECT * FROM seats"
    ).to_pandas()


def area_under_roc(labels, probabilities):
    margins = (
        probabilities[labels].to_numpy()[:, None] - probabilities[~labels].to_numpy()
    )
    return (np.sign(margins).mean() + 1) / 2


def read_quality_metrics(output_dir):
    (path,) = (output_dir / "quality").glob("part-*")
    return json.loads(path.read_text())


@pytest.fixture(scope="module")
def season(spark, sample_dir):
    return read_warehouse_players(spark, sample_dir(0.01)), warehouse_matches(
        spark, sample_dir(0.01)
    )


def test_champion_coefficients_maximize_penalized_likelihood(spark, awkward_dir):
    drafts = [
        row
        for row in load_lineups(awkward_dir, "champion_id")
        if None not in row[1] + row[2]
    ]
    result = models.champion_strength(spark, awkward_dir).toPandas()
    pick_counts = Counter(
        champion
        for _, team_100, team_200, _ in drafts
        for champion in team_100 + team_200
    )
    assert dict(zip(result.champion_id, result.games)) == pick_counts

    design_matrix = np.array(
        [
            [a.count(c) - b.count(c) for c in result.champion_id] + [1]
            for _, a, b, _ in drafts
        ]
    )
    coefficients = np.log([*result.odds_ratio, result.side_odds_ratio[0]])
    residuals = np.array([won for *_, won in drafts]) - 1 / (
        1 + np.exp(-design_matrix @ coefficients)
    )
    assert design_matrix.T @ residuals == approx(coefficients, abs=1e-9)


def test_champion_models_scale_to_thousands_of_champions(spark, tmp_path):
    picks = (
        np.random.default_rng(5).permutation(np.arange(12_000) % 6000).reshape(-1, 10)
    )
    participants = [
        build.make_participant_row(
            f"M{i}",
            participant_id,
            champion_id=champion,
            game_date=build.date_at_offset(i // 1000),
        )
        | {
            "puuid": f"p{(i + participant_id) % 700}",
            "won": (participant_id <= 5) == (i % 3 == 0),
        }
        for i, lineup in enumerate(picks.tolist())
        for participant_id, champion in enumerate(lineup, 1)
    ]
    players_df = build.players(spark, participants)
    matches_df = build.matches(spark, participants)

    strength = (
        draft.estimate_champion_strength(players_df)
        .toPandas()
        .sort_values("champion_id")
    )
    coefficients = np.log(strength.odds_ratio.to_numpy())
    signs = np.repeat([1, -1], 5)
    logits = coefficients[picks] @ signs + np.log(strength.side_odds_ratio[0])
    residuals = (np.arange(len(picks)) % 3 == 0) - 1 / (1 + np.exp(-logits))
    gradient = np.bincount(picks.ravel(), np.outer(residuals, signs).ravel())
    assert len(coefficients) == 6000 and gradient == approx(coefficients, abs=1e-9)

    predictions_df = draft.train_and_score(
        players_df, matches_df, build.date_at_offset(1), str(tmp_path / "draft")
    )
    assert (
        predictions_df.where("win_probability > 0 AND win_probability < 1").count()
        == 200
    )
    recommendations_df = tastes.train_and_recommend(
        players_df, build.date_at_offset(2), str(tmp_path / "tastes")
    )
    recommended_pairs = set(
        collect_sorted_rows(recommendations_df, "puuid", "champion_id")
    )
    assert (
        len(
            recommended_pairs
            - {(row["puuid"], row["champion_id"]) for row in participants}
        )
        == 5 * 700
    )


def test_elo_ratings_match_reference_implementation(spark, awkward_dir):
    ratings = defaultdict(lambda: 1500.0)
    peak_ratings = defaultdict(lambda: 1500.0)
    game_counts = Counter()
    dated_lineups = [row for row in load_lineups(awkward_dir, "puuid") if row[0]]
    for _, weekly_lineups in groupby(dated_lineups, key=lambda row: row[0]):
        residuals_by_player = defaultdict(list)
        for _, team_100, team_200, won in weekly_lineups:
            for team, opponents, outcome in (
                (team_100, team_200, won),
                (team_200, team_100, not won),
            ):
                rating_diff = np.mean([ratings[p] for p in opponents]) - np.mean(
                    [ratings[p] for p in team]
                )
                for puuid in team:
                    residuals_by_player[puuid].append(
                        outcome - 1 / (1 + 10 ** (rating_diff / 400))
                    )
        for puuid, residuals in residuals_by_player.items():
            ratings[puuid] += 320 * sum(residuals) / max(len(residuals), 10)
            peak_ratings[puuid] = max(peak_ratings[puuid], ratings[puuid])
            game_counts[puuid] += len(residuals)

    assert game_counts and collect_sorted_rows(
        models.player_ratings(spark, awkward_dir)
    ) == [
        (
            puuid,
            game_counts[puuid],
            approx(ratings[puuid], rel=1e-12),
            approx(peak_ratings[puuid], rel=1e-12),
        )
        for puuid in sorted(game_counts)
    ]


def test_draft_model_predicts_holdout_matches_and_can_be_reloaded(
    spark, season, tmp_path
):
    predictions = draft.train_and_score(*season, HOLDOUT_DATE, str(tmp_path)).toPandas()
    auc = area_under_roc(predictions.team_100_won, predictions.win_probability)
    assert len(predictions) >= 300 and auc >= 0.58
    assert read_quality_metrics(tmp_path)["area_under_roc"] == approx(auc, abs=0.01)

    reloaded_model = draft.DraftModel.load(spark, str(tmp_path / "model"))
    rescored_df = draft.get_complete_drafts(season[0]).select(
        "match_id", reloaded_model.win_probability()
    )
    assert set(zip(predictions.match_id, predictions.win_probability)) <= set(
        collect_sorted_rows(rescored_df)
    )


def test_position_classifier_is_accurate_on_holdout_participants(season, tmp_path):
    predictions = positions.train_and_score(
        *season, HOLDOUT_DATE, str(tmp_path)
    ).toPandas()
    labelled = predictions.dropna(subset="known_position")
    accuracy = (labelled.known_position == labelled.predicted_position).mean()
    assert 1000 <= len(labelled) < len(predictions) and accuracy >= 0.95
    assert read_quality_metrics(tmp_path) == {
        "rows": len(labelled),
        "accuracy": approx(accuracy),
    }


def test_position_classifier_scores_all_eligible_edge_case_participants(
    spark, awkward_dir
):
    expected_sql = f"""
        WITH {DISTINCT_PARTICIPANTS_CTE}, {DISTINCT_MATCHES_CTE}
        SELECT match_id, participant_id FROM seats s JOIN games USING (match_id)
        WHERE game_mode = 'CLASSIC' AND s.game_date IS NOT NULL
          AND (s.game_date >= '{HOLDOUT_DATE}' OR coalesce(team_position, '') IN ('', 'NONE'))"""
    result = collect_sorted_rows(models.position_classifier(spark, awkward_dir))
    assert [row[:2] for row in result] == fetch_sql_rows(awkward_dir, expected_sql)
    assert {row[3] for row in result} <= set(positions.POSITIONS)


def test_churn_is_predicted_without_data_leakage(season, sample_dir, tmp_path):
    result = churn.train_and_score(season[0], HOLDOUT_DATE, str(tmp_path))
    expected_sql = f"""
        WITH {DISTINCT_PARTICIPANTS_CTE}
        SELECT puuid, count(*) FILTER (game_date < '{HOLDOUT_DATE}') AS games,
               DATE '{HOLDOUT_DATE}' - max(game_date) FILTER (game_date < '{HOLDOUT_DATE}'),
               count(*) FILTER (game_date - DATE '{HOLDOUT_DATE}' BETWEEN 0 AND 20) = 0
        FROM seats GROUP BY puuid HAVING games > 0"""
    assert collect_sorted_rows(result.drop("churn_probability")) == fetch_sql_rows(
        sample_dir(0.01), expected_sql
    )
    predictions = result.toPandas()
    assert area_under_roc(predictions.churned, predictions.churn_probability) >= 0.85

    train_df = season[0].where(col("game_date") < HOLDOUT_DATE)
    churn.train_and_score(train_df, HOLDOUT_DATE, str(tmp_path / "blind"))
    pre_holdout_model = churn.ChurnModel.load(str(tmp_path / "blind" / "model"))
    rescored_df = pre_holdout_model.predict(
        churn.build_activity_snapshots(train_df, HOLDOUT_DATE)
    )
    assert dict(
        collect_sorted_rows(rescored_df, "puuid", "churn_probability")
    ) == approx(dict(zip(predictions.puuid, predictions.churn_probability)))


def test_recommendation_scores_use_full_profiles_and_all_similar_champions(spark):
    rng = np.random.default_rng(3)
    densities = np.array([0.95, 0.9, *[0.1] * 30, *[0.02] * 8])[:, None]
    game_counts = rng.integers(1, 9, (40, 300)) * (rng.random((40, 300)) < densities)
    rows = [
        (str(player), np.flatnonzero(counts).tolist(), counts[counts > 0].tolist())
        for player, counts in enumerate(game_counts)
    ]
    profiles_df = spark.createDataFrame(
        rows, "puuid string, champions array<long>, games array<long>"
    )
    result = (
        tastes.recommend_champions(profiles_df)
        .toPandas()
        .sort_values("recommendation_rank")
    )

    weights = np.log1p(game_counts) / np.linalg.norm(
        np.log1p(game_counts), axis=1, keepdims=True
    )
    champion_vectors = weights / np.linalg.norm(weights, axis=0)
    expected = np.where(
        game_counts > 0, -1, weights @ champion_vectors.T @ champion_vectors
    )
    for player, scores in enumerate(expected):
        recommendations = result[result.puuid == str(player)]
        assert list(recommendations.score) == approx(
            sorted(scores, reverse=True)[:5], abs=1e-8
        )
        assert list(recommendations.score) == approx(
            scores[recommendations.champion_id], abs=1e-8
        )


def test_recommendations_exclude_played_champions_and_beat_popularity_baseline(
    season, sample_dir, tmp_path
):
    result = tastes.train_and_recommend(
        season[0], HOLDOUT_DATE, str(tmp_path)
    ).toPandas()
    rows = load_distinct_participants(sample_dir(0.01)).dropna(
        subset=["champion_id", "game_date"]
    )
    train_pairs, holdout_pairs = (
        set(zip(split.puuid, split.champion_id))
        for split in (
            rows[rows.game_date < HOLDOUT_DATE],
            rows[rows.game_date >= HOLDOUT_DATE],
        )
    )
    players = {puuid for puuid, _ in train_pairs}
    popularity = Counter(c for _, c in train_pairs)
    ranking = sorted(popularity, key=lambda champion: (-popularity[champion], champion))
    baseline_pairs = {
        pair
        for p in players
        for pair in [(p, c) for c in ranking if (p, c) not in train_pairs][:5]
    }
    recommended_pairs = set(zip(result.puuid, result.champion_id))

    assert not recommended_pairs & train_pairs
    assert Counter(result.puuid) == Counter(puuid for puuid, _ in baseline_pairs)
    ranked_scores = result.sort_values("recommendation_rank").groupby("puuid").score
    assert ranked_scores.is_monotonic_decreasing.all()
    metrics = {
        "hits": len(recommended_pairs & holdout_pairs),
        "baseline_hits": len(baseline_pairs & holdout_pairs),
    }
    assert read_quality_metrics(tmp_path) == metrics
    assert metrics["hits"] >= 1.1 * metrics["baseline_hits"]


def test_approximate_neighbors_are_near_optimal_with_exact_similarities(
    spark, sample_dir
):
    rows = load_distinct_participants(sample_dir(0.1))
    counts = rows.groupby(["puuid", "champion_id"]).size().unstack(fill_value=0)
    counts = counts[counts.sum(axis=1) >= 10]
    unit_vectors = counts.to_numpy() / np.linalg.norm(counts, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, 0)

    result = models.similar_players(spark, sample_dir(0.1)).toPandas()
    player_idx, neighbor_idx = (
        counts.index.get_indexer(result[name]) for name in ("puuid", "neighbor_puuid")
    )
    assert result.similarity.to_numpy() == approx(
        similarities[player_idx, neighbor_idx], abs=1e-12
    )
    assert not result.duplicated(["puuid", "neighbor_puuid"]).any()
    assert result.neighbor_rank.max() == 5
    similarity_sums = np.bincount(player_idx, result.similarity, len(counts))
    assert (
        np.mean(similarity_sums >= 0.95 * np.sort(similarities)[:, -5:].sum(axis=1))
        >= 0.97
    )


def test_playstyle_clusters_are_compact_with_correct_centroid_distances(
    spark, season, sample_dir, tmp_path
):
    stat_columns = list(playstyles.STYLE_STATISTICS)
    rows = load_distinct_participants(sample_dir(0.01)).dropna(subset=stat_columns)
    games_by_player = rows[rows.game_duration_seconds.between(300, 7200)].groupby(
        "puuid"
    )
    rates = (
        games_by_player[stat_columns]
        .sum()
        .div(games_by_player.game_duration_seconds.sum(), axis=0)
    )
    rates = rates[games_by_player.size() >= 10]
    features = (rates - rates.mean()) / rates.std(ddof=0)

    result = (
        playstyles.cluster_players(season[0], str(tmp_path))
        .toPandas()
        .set_index("puuid")
    )
    offsets = features - features.groupby(result.cluster_id).transform("mean")
    assert dict(result.distance) == approx(dict(np.sqrt((offsets**2).sum(axis=1))))
    assert (result.distance**2).sum() <= 0.42 * (features**2).to_numpy().sum()
    centroids_df = spark.read.parquet(str(tmp_path / "centres"))
    assert collect_sorted_rows(centroids_df, "cluster_id") == [
        (cluster_id,) for cluster_id in range(8)
    ]


@pytest.mark.parametrize("summer", [False, True])
def test_flags_tier_outliers_and_account_transfers_but_not_role_changes_or_top_players(
    spark, summer
):
    rng = Random(11)
    accounts = [
        "expert",
        "handed over",
        "new role",
        *[f"ordinary {n}" for n in range(29)],
    ]
    skill_multipliers = {
        "expert": 2,
        "the very best": 3,
        **{f"strong {n}": 1.3 for n in range(7)},
    }
    tiers = dict.fromkeys(skill_multipliers, "TOP") | dict.fromkeys(accounts, "GOLD")
    accounts = list(tiers)
    matches, participants = [], []
    for i in range(200):
        matches.append(
            build.make_match_row(f"M{i}", game_date=build.date_at_offset(i // 5))
        )
        lineup = rng.sample(accounts, 10)
        lineup.sort(key=lambda puuid: (puuid == "new role") * (1 if i >= 105 else -1))
        for participant_id, puuid in enumerate(lineup, start=1):
            row = build.make_participant_row(
                f"M{i}",
                participant_id,
                puuid=puuid,
                game_date=build.date_at_offset(i // 5),
            )
            if row["team_position"] == "UTILITY":
                row |= {"vision_score": 80, "lane_minions_killed": 30}
            for stat in positions.STATISTICS:
                multiplier = skill_multipliers.get(puuid, 1) if stat != "deaths" else 1
                row[stat] = round(row[stat] * multiplier * rng.lognormvariate(0, 0.3))
            if puuid == "handed over" and i // 5 >= 21:
                row["vision_score"] *= 4
            participants.append(row)
    ladder = [
        ("RANKED_SOLO_5x5", tiers[p], "I", 1, n, p) for n, p in enumerate(accounts)
    ]

    result = suspicious.score_accounts(
        (
            build.make_df(spark, SUMMER_PARTICIPANTS, participants)
            if summer
            else build.players(spark, participants)
        ),
        None if summer else build.matches(spark, matches),
        build.make_df(spark, LADDER_ENTRIES, ladder),
    ).toPandas()
    flagged = result[result.suspicious].set_index("puuid")
    assert len(result) == len(accounts)
    assert dict(flagged.above_tier) == {"expert": True, "handed over": False}
    assert flagged.change_week["handed over"] == build.date_at_offset(21)

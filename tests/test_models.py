"""Test the models against brute-force solutions and simple baselines on held-out matches."""

import logging
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from ladderworks.operators.neighbors import nearest_neighbors
from ladderworks.plans.audits.accounts import unusual_accounts
from ladderworks.plans.models.neighbors import similar_players
from ladderworks.plans.models.outcomes import (
    draft_win_model,
    performance_score_model,
    player_skill_ratings,
)
from ladderworks.plans.models.recommendations import (
    NUM_NEIGHBORS,
    champion_recommendations,
)
from ladderworks.plans.models.styles import player_style_clusters
from ladderworks.schemas import COUNTERS
from ladderworks.statements import load_statement
from tests.awkward import generate_edge_case_tables
from tests.support import fact, make_full_match, run_sql, collect_tuples


def query_to_pandas(folder: str, sql: str = "FROM participant_stats") -> pd.DataFrame:
    return run_sql(folder, sql).to_pandas()


def run_job_to_pandas(job, spark, folder: str, **options) -> pd.DataFrame:
    return job(spark, folder, **options).toArrow().to_pandas()


def sigmoid(logits):
    return 1 / (1 + np.exp(-logits))


def log_loss(probs, labels) -> float:
    return -np.log(np.where(labels, probs, 1 - probs)).mean()


def newton_fit(features: np.ndarray, labels: np.ndarray, penalty: float) -> np.ndarray:
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        probs = sigmoid(features @ weights)
        hessian = features.T @ (
            features * (probs * (1 - probs))[:, None]
        ) + 2 * penalty * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, features.T @ (labels - probs) - 2 * penalty * weights
        )
    return weights


@pytest.fixture
def lopsided_dir(data, small_keys_are_hot):
    """Skewed matches where one fixed team always wins and every opposing team includes the same player ID."""
    opponents = [f"c{n}" for n in range(60)]
    rng = random.Random(1)
    rows = [
        row
        for n in range(1500)
        for row in make_full_match(n, list("abcde"), ["BOT", *rng.sample(opponents, 4)])
    ]
    return data(participant_stats=rows)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "lopsided_dir"])
def test_ratings_converge_to_optimum(spark, request, folder):
    folder = request.getfixturevalue(folder)
    ratings = (
        run_job_to_pandas(player_skill_ratings, spark, folder)
        .set_index("puuid")
        .sort_index()
    )
    participants = query_to_pandas(folder, load_statement("full_match_rows"))
    team_sign = np.where(participants.win, 1, -1)
    rating_diff = (
        (team_sign * participants.puuid.map(ratings.rating))
        .groupby(participants.match_id)
        .transform("sum")
    )
    by_player = participants.assign(chance=sigmoid(team_sign * rating_diff)).groupby(
        "puuid"
    )

    assert ratings.play_count.to_dict() == by_player.size().to_dict()
    assert ratings.win_count.to_dict() == by_player.win.sum().to_dict()
    gradient = ratings.win_count - by_player.chance.sum() - 4 * ratings.rating
    assert (gradient.abs() <= 0.02 * np.sqrt(ratings.play_count)).all()


def get_logged_metrics(caplog, prefix: str) -> dict:
    [record] = [
        record for record in caplog.records if record.getMessage().startswith(prefix)
    ]
    return record.args if isinstance(record.args, dict) else record.args[-1]


@pytest.fixture
def decisive_drafts_dir(data):
    """Matches where champion strengths vary so widely that strong regularization reduces accuracy."""
    rng, rows = np.random.default_rng(3), []
    strengths = rng.normal(0, 1.5, 160)
    for match_id, picks in enumerate(rng.integers(160, size=(6500, 10))):
        a_wins = rng.random() < sigmoid(
            strengths[picks[:5]].sum() - strengths[picks[5:]].sum()
        )
        for slot, champion in enumerate(picks):
            rows.append(
                fact(
                    match_id,
                    f"p{slot}",
                    champion_name=f"c{champion}",
                    win=bool(a_wins == (slot < 5)),
                )
            )
    return data(participant_stats=rows)


@pytest.mark.parametrize("folder", ["large_dir", "decisive_drafts_dir"])
def test_draft_model_log_loss_is_comparable_to_exact_fit(
    spark, request, caplog, folder
):
    folder = request.getfixturevalue(folder)
    caplog.set_level(logging.INFO, "ladderworks")
    predictions = (
        run_job_to_pandas(draft_win_model, spark, folder)
        .set_index("match_id")
        .sort_index()
    )
    participants = query_to_pandas(folder, load_statement("full_match_rows"))
    a_won = participants.sort_values("puuid").groupby("match_id").win.first()
    participants["side"] = np.where(
        participants.win == participants.match_id.map(a_won), 1, -1
    )
    features = participants.pivot_table(
        "side", "match_id", "champion_name", "sum", fill_value=0
    ).to_numpy()
    held_out = a_won.index % 5 == 0
    labels = a_won.to_numpy()

    assert (
        predictions.a_won.to_dict() == a_won.to_dict()
        and (predictions.held_out == held_out).all()
    )
    exact_probs = sigmoid(
        features @ newton_fit(features[~held_out], labels[~held_out], penalty=1)
    )
    loss = log_loss(predictions.a_win_chance[held_out], labels[held_out])
    assert loss <= log_loss(exact_probs[held_out], labels[held_out]) + 0.005
    accuracy = ((predictions.a_win_chance > 0.5) == labels)[held_out].mean()
    expected = {"held_out_rows": held_out.sum(), "log_loss": loss, "accuracy": accuracy}
    assert get_logged_metrics(caplog, "draft model") == pytest.approx(expected)


def test_draft_model_is_symmetric_and_ignores_unknown_champions(spark, data):
    def make_match(match_id, a_champion, b_champion):
        rows = make_full_match(match_id, list("abcde"), list("fghij"))
        return [
            row
            | {"champion_name": {"a": a_champion, "f": b_champion}.get(row["puuid"])}
            for row in rows
        ]

    drafts = {
        1: ("Bo", "Cy"),
        2: ("Bo", "Cy"),
        5: ("Bo", "Cy"),
        10: ("Cy", "Bo"),
        15: ("New", None),
        20: ("Bo", "Bo"),
    }
    folder = data(
        participant_stats=[
            row
            for match_id, picks in drafts.items()
            for row in make_match(match_id, *picks)
        ]
    )
    probs = dict(
        collect_tuples(draft_win_model(spark, folder), "match_id", "a_win_chance")
    )
    assert probs[1] == probs[5] == pytest.approx(1 - probs[10], abs=1e-12)
    assert probs[5] > probs[15] == probs[20] == 0.5


@pytest.mark.parametrize("scale, shift", [(1, 0), (50, 0), (1, -30)])
def test_performance_model_log_loss_is_comparable_to_exact_fit(
    spark, sample_dir, data, caplog, scale, shift
):
    rescale_exprs = ", ".join(
        f"{scale} * {name} + {shift} AS {name}" for name in COUNTERS
    )
    rescaled = run_sql(
        sample_dir, f"SELECT * REPLACE ({rescale_exprs}) FROM participant_stats"
    )
    folder = data(participant_stats=rescaled.to_pylist())
    caplog.set_level(logging.INFO, "ladderworks")
    stats = query_to_pandas(folder).dropna(subset=COUNTERS)
    scored = run_job_to_pandas(performance_score_model, spark, folder).merge(
        stats.drop(columns="win"), validate="1:1"
    )
    assert (
        len(scored) == len(stats)
        and (scored.groupby(COUNTERS).score.nunique() == 1).all()
    )

    labeled = scored.dropna(subset="win")
    features = labeled[COUNTERS].assign(intercept=1).to_numpy()
    labels = labeled.win.to_numpy(bool)
    held_out = labeled.match_id.to_numpy() % 5 == 0
    exact_probs = sigmoid(
        features @ newton_fit(features[~held_out], labels[~held_out], penalty=0)
    )
    loss = log_loss(labeled.score[held_out], labels[held_out])
    assert loss <= log_loss(exact_probs[held_out], labels[held_out]) + 0.001
    assert get_logged_metrics(caplog, "performance model")["log_loss"] == pytest.approx(
        loss
    )


@pytest.mark.parametrize(
    "model, column",
    [(draft_win_model, "a_win_chance"), (performance_score_model, "score")],
)
def test_held_out_labels_do_not_leak_into_training(
    spark, data, awkward_dir, model, column
):
    flipped = [
        (
            row | {"win": not row["win"]}
            if row["match_id"] % 5 == 0 and row["win"] is not None
            else row
        )
        for row in generate_edge_case_tables(seed=1)["participant_stats"]
    ]
    probs = [
        run_job_to_pandas(model, spark, folder)[column]
        for folder in (awkward_dir, data(participant_stats=flipped))
    ]
    assert probs[0].between(0, 1, inclusive="neither").all()
    assert sorted(probs[0]) == pytest.approx(sorted(probs[1]), abs=1e-9)


def test_performance_model_handles_single_class_training_data(spark, data):
    rows = [fact(1, puuid, win=True, kills=1, deaths=1, assists=1) for puuid in "ab"]
    scores = run_job_to_pandas(
        performance_score_model, spark, data(participant_stats=rows)
    ).score
    assert len(scores) == 2 and scores.between(0.99, 1, inclusive="neither").all()


def test_performance_model_is_robust_to_extreme_outlier(spark, data):
    kills = np.random.default_rng(4).poisson([9, 3] * 1000).tolist()
    rows = [
        fact(n, "a", win=n % 2 == 0, kills=value, deaths=1, assists=1)
        for n, value in enumerate(kills)
    ]
    rows.append(fact(1, "b", win=True, kills=2**31 - 1, deaths=1, assists=1))
    scored = run_job_to_pandas(
        performance_score_model, spark, data(participant_stats=rows)
    )
    assert log_loss(scored.score, scored.win) < 0.3


def compute_inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


def k_means(points: np.ndarray, seed: int) -> np.ndarray:
    centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
    for _ in range(100):
        labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.array(
            [points[labels == label].mean(0) for label in np.unique(labels)]
        )
    return labels


@pytest.mark.parametrize("folder", ["sample_dir", "large_dir"])
def test_style_cluster_inertia_is_close_to_best_of_ten_k_means_runs(
    spark, request, folder
):
    folder = request.getfixturevalue(folder)
    clustered = run_job_to_pandas(player_style_clusters, spark, folder).sort_values(
        "puuid"
    )
    by_player = query_to_pandas(folder).dropna(subset=COUNTERS).groupby("puuid")
    averages = by_player[COUNTERS].mean()[by_player.size() >= 10].to_numpy()
    assert clustered[[f"avg_{name}" for name in COUNTERS]].to_numpy() == pytest.approx(
        averages
    )

    points = (averages - averages.mean(0)) / averages.std(0)
    assert set(clustered.style_id) == set(range(5))
    best_inertia = min(
        compute_inertia(points, k_means(points, seed)) for seed in range(10)
    )
    assert compute_inertia(points, clustered.style_id.to_numpy()) <= 1.1 * best_inertia


@pytest.mark.parametrize("varying", [["kills"], COUNTERS])
@pytest.mark.parametrize("levels, styles", [([3], 1), ([3, 3], 1), ([3, 3, 9], 2)])
def test_players_with_identical_stats_share_a_cluster(
    spark, data, varying, levels, styles
):
    counters = [
        dict.fromkeys(COUNTERS, 1) | dict.fromkeys(varying, level) for level in levels
    ]
    rows = [
        fact(n, f"p{player}", **values)
        for player, values in enumerate(counters)
        for n in range(10)
    ]
    assert (
        run_job_to_pandas(
            player_style_clusters, spark, data(participant_stats=rows)
        ).style_id.nunique()
        == styles
    )


def get_training_pools(folder: str) -> tuple[pd.DataFrame, pd.Series, list[str]]:
    picks = query_to_pandas(folder).dropna(subset="champion_name")
    training = picks[picks.match_id % 5 != 0]
    counts = training.champion_name.value_counts()
    return (
        picks,
        training.groupby("puuid").champion_name.agg(set),
        sorted(counts.index, key=lambda c: (-counts[c], c)),
    )


@pytest.fixture
def many_champions_dir(data):
    """2,000 champions in groups of ten. Each player picks from one group, except one who has played all champions."""
    rng = random.Random(8)
    rows = [fact(5 * n + 1, "BOT", champion_name=f"c{n}") for n in range(2000)]
    for player in range(3000):
        champion_group = [f"c{10 * (player % 200) + n}" for n in range(10)]
        rows += [
            fact(n, f"p{player}", champion_name=name)
            for n, name in enumerate(rng.sample(champion_group, 5))
        ]
    return data(participant_stats=rows)


@pytest.mark.parametrize(
    "folder, factor", [("large_dir", 1.3), ("many_champions_dir", 50)]
)
def test_recommendations_outperform_popularity_baseline(
    spark, request, caplog, folder, factor
):
    folder = request.getfixturevalue(folder)
    caplog.set_level(logging.INFO, "ladderworks")
    picks, pools, by_popularity = get_training_pools(folder)
    played = set(zip(picks.puuid, picks.champion_name))
    baseline = {
        (puuid, c)
        for puuid, pool in pools.items()
        for c in [c for c in by_popularity if c not in pool][:5]
    }
    recommended = set(
        collect_tuples(
            champion_recommendations(spark, folder), "puuid", "champion_name"
        )
    )
    assert not any(champion in pools[puuid] for puuid, champion in recommended)
    assert len(recommended & played) >= factor * max(1, len(baseline & played))
    expected = {
        "recommended": len(recommended & played),
        "most_played": len(baseline & played),
    }
    assert get_logged_metrics(caplog, "recommendation hits") == expected


@pytest.fixture
def wide_pools_dir(data):
    """Pools of 20 to 80 out of 1,100 champions, skewed toward the first 300. One player has played all champions."""
    rng = random.Random(3)
    pools = [
        range(1100),
        *[
            rng.sample(range(300 if player % 8 else 1100), rng.randint(20, 80))
            for player in range(120)
        ],
    ]
    rows = [
        fact(5 * n + 1, f"p{player}", champion_name=f"c{n}")
        for player, pool in enumerate(pools)
        for n in pool
    ]
    return data(participant_stats=rows)


@pytest.mark.parametrize("folder", ["large_dir", "wide_pools_dir"])
@pytest.mark.parametrize("with_hot_keys", [False, True])
def test_recommendations_match_brute_force_cooccurrence(
    spark, request, folder, with_hot_keys
):
    folder = request.getfixturevalue(folder)
    if with_hot_keys:
        request.getfixturevalue("small_keys_are_hot")
    _, pools, by_popularity = get_training_pools(folder)
    interactions = np.array(
        [[champion in pool for champion in by_popularity] for pool in pools], np.int64
    )
    cooccurrence = interactions.T @ interactions
    np.fill_diagonal(cooccurrence, 0)
    np.put_along_axis(
        cooccurrence,
        np.argsort(-cooccurrence, kind="stable")[:, NUM_NEIGHBORS:],
        0,
        axis=1,
    )
    scores = interactions @ (
        1_000_000 * cooccurrence // interactions.sum(axis=0)[:, None]
    )
    expected = [
        (puuid, rank, champion)
        for (puuid, pool), order in zip(
            pools.items(), np.argsort(-scores, kind="stable")
        )
        for rank, champion in enumerate(
            [by_popularity[n] for n in order if by_popularity[n] not in pool][:5], 1
        )
    ]
    assert collect_tuples(champion_recommendations(spark, folder)) == sorted(expected)


@pytest.mark.parametrize("neighbors", [1, 100])
def test_recommends_five_unplayed_champions_or_all_remaining(
    spark, awkward_dir, small_keys_are_hot, neighbors
):
    _, pools, by_popularity = get_training_pools(awkward_dir)
    recommendations = run_job_to_pandas(
        champion_recommendations, spark, awkward_dir, neighbors=neighbors
    )
    assert set(recommendations.puuid) <= set(pools.index)
    for puuid, pool in pools.items():
        player_recs = recommendations[recommendations.puuid == puuid]
        unplayed = set(by_popularity) - pool
        assert sorted(player_recs.pick_rank) == list(
            range(1, min(5, len(unplayed)) + 1)
        )
        assert (
            player_recs.champion_name.is_unique
            and set(player_recs.champion_name) <= unplayed
        )


@pytest.fixture
def tasteless_dir(data):
    """Uniformly random champion picks, the worst case for sorting players by their most played champions."""
    picks = np.random.default_rng(6).integers(160, size=(3000, 20))
    rows = [
        fact(n, f"p{player}", champion_name=f"c{champion}")
        for (player, n), champion in np.ndenumerate(picks)
    ]
    return data(participant_stats=rows)


@pytest.mark.parametrize(
    "folder, block, share",
    [("large_dir", 512, 0.99), ("awkward_dir", 6, 0.95), ("tasteless_dir", 64, 0.95)],
)
def test_similar_players_approximates_exact_nearest_neighbors(
    spark, request, folder, block, share
):
    folder = request.getfixturevalue(folder)
    picks = query_to_pandas(folder)
    profiles = pd.crosstab(picks.puuid, picks.champion_name)
    profiles = profiles[profiles.sum(axis=1) >= 10]
    unit_vectors = profiles.to_numpy() / np.linalg.norm(profiles, axis=1, keepdims=True)
    similarities = unit_vectors @ unit_vectors.T
    np.fill_diagonal(similarities, -1)

    result = run_job_to_pandas(similar_players, spark, folder, block=block).sort_values(
        ["puuid", "neighbor_rank"]
    )

    player_idx = profiles.index.get_indexer(result.puuid)
    neighbor_idx = profiles.index.get_indexer(result.neighbor_puuid)
    assert list(result.neighbor_rank) == [1, 2, 3, 4, 5] * len(profiles)
    assert not result.duplicated(["puuid", "neighbor_puuid"]).any()
    assert result.similarity.to_numpy() == pytest.approx(
        similarities[player_idx, neighbor_idx], abs=1e-12
    )
    assert (np.diff(result.similarity.to_numpy().reshape(-1, 5)) <= 0).all()
    assert result.similarity.sum() >= share * np.sort(similarities)[:, -5:].sum()


@pytest.mark.parametrize(
    "players, quality, share", [(25_000, 0.97, 0.95), (5_000, 2.0, 1 - 1e-12)]
)
def test_neighbor_search_converges_on_large_uniform_dataset(
    spark, players, quality, share
):
    play_counts = np.random.default_rng(9).multinomial(20, [1 / 160] * 160, players)
    columns = {
        "id": map(str, range(players)),
        "dimensions": map(np.flatnonzero, play_counts),
        "weights": (counts[counts > 0] for counts in play_counts),
    }
    vectors_df = spark.createDataFrame(
        pa.table({name: list(values) for name, values in columns.items()})
    )
    result = nearest_neighbors(vectors_df, 5, 512, quality).toArrow().to_pandas()

    unit_vectors = play_counts / np.linalg.norm(play_counts, axis=1, keepdims=True)
    exact_similarity_sum = np.sort(unit_vectors[:500] @ unit_vectors.T)[:, -6:-1].sum()
    assert (
        len(result) == 5 * players and not result.duplicated(["id", "neighbor"]).any()
    )
    assert (
        result.similarity[result.id.astype(int) < 500].sum()
        >= share * exact_similarity_sum
    )


@pytest.mark.parametrize("players", [1, 3])
def test_small_population_returns_all_neighbors_even_with_zero_similarity(
    spark, data, players
):
    rows = [
        fact(n, f"p{player}", champion_name=f"c{player}")
        for player in range(players)
        for n in range(10)
    ]
    neighbors_df = similar_players(spark, data(participant_stats=rows))
    assert collect_tuples(neighbors_df, "similarity") == [(0.0,)] * (
        players * (players - 1)
    )


def test_unusual_accounts_uses_per_champion_baselines(spark, data):
    rng = np.random.default_rng(2)

    def make_history(puuid, champion, num_matches, win_rate, avg_kills, avg_deaths):
        counters = rng.poisson([avg_kills, avg_deaths, 6], (num_matches, 3)).tolist()
        return [
            fact(
                n,
                puuid,
                champion_name=champion,
                win=bool(rng.random() < win_rate),
                **dict(zip(COUNTERS, values)),
            )
            for n, values in enumerate(counters)
        ]

    rows = [
        row
        for n in range(200)
        for row in make_history(f"support{n}", "Bo", 25, 0.5, 2, 5)
    ]
    rows += [
        row
        for n in range(60)
        for row in make_history(f"carry{n}", "Cy", 25, 0.5, 11, 5)
    ]
    rows += make_history("busy", "Bo", 3000, 0.53, 2.2, 5) + make_history(
        "lucky", "Bo", 2, 1, 30, 0
    )
    rows += make_history("ringer", "Bo", 30, 0.9, 11, 2) + make_history(
        "feeder", "Cy", 30, 0.1, 2, 16
    )
    rows += [
        fact(-1, "ringer"),
        fact(
            -2, "feeder", champion_name="Rare", win=False, kills=-1, deaths=0, assists=0
        ),
    ]

    flagged_df = unusual_accounts(spark, data(participant_stats=rows))
    assert collect_tuples(flagged_df, "puuid", "finding") == [
        ("feeder", "underperforming"),
        ("ringer", "overperforming"),
    ]

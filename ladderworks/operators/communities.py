"""Community detection on the bipartite graph of players and matches.

Operating on seats (player-match edges) rather than player pairs keeps every step linear in the number of fact rows.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr

from ladderworks.operators.skew import (
    HotKeys,
    Join,
    find_hot_keys,
    skew_join,
    prepared_join,
)
from ladderworks.sources.scratch import checkpoint_rows

log = logging.getLogger(__name__)


def find_communities(
    seats: DataFrame, min_gain: float = 0.02, tolerance: float = 0.01
) -> DataFrame:
    """Assign a community ``label`` to each ``node`` in ``seats`` (``node``, ``match_id``).

    Label propagation first forms small, dense communities. These are then merged iteratively: a community joins a
    neighbour if the fraction of its edges leading there exceeds the random expectation by ``min_gain``. Each phase
    stops when modularity improves by less than ``tolerance``. A final propagation step reassigns boundary players.
    """
    with prepared_join(seats, ["node"]) as join_on_node, prepared_join(
        seats, ["match_id"]
    ) as join_on_match:
        labels = seats.groupBy("node").agg(
            expr("min(xxhash64(match_id)) AS label"), expr("count(*) AS seats")
        )
        labels = _propagate_labels(labels, join_on_node, join_on_match, tolerance)

        match_labels = _assign_match_labels(labels, join_on_node).selectExpr(
            "match_id", "label AS other"
        )
        labeled_seats = skew_join(
            join_on_node(labels),
            match_labels,
            ["match_id"],
            hot=find_hot_keys(seats, ["match_id"]),
        )
        edges = labeled_seats.selectExpr(
            "stack(2, label, other, other, label) AS (label, other)", "1L AS weight"
        )
        label_mapping = _merge_groups(edges, 2 * seats.count(), min_gain, tolerance)
        labels = skew_join(labels, label_mapping, ["label"]).selectExpr(
            "node", "merged AS label", "seats"
        )
        return _propagation_step(labels, join_on_node, join_on_match).select(
            "node", "label"
        )


def _propagate_labels(
    labels: DataFrame, join_on_node: Join, join_on_match: Join, tolerance: float
) -> DataFrame:
    """Propagate labels until modularity (the fraction of intra-community edges minus its expected value) converges."""
    prev_modularity = -1.0
    while True:
        new_labels = _propagation_step(labels, join_on_node, join_on_match)
        communities = new_labels.groupBy("label").agg(
            expr("sum(seats) AS volume"), expr("sum(own_seats) AS inside")
        )
        modularity_df = communities.selectExpr(
            "sum(inside) / sum(volume) - sum(pow(volume, 2)) / pow(sum(volume), 2)"
        )
        modularity = modularity_df.first()[0] or 0.0
        log.info("a sweep brings the modularity to %.4f", modularity)
        if modularity - prev_modularity < tolerance:
            return labels
        labels, prev_modularity = new_labels, modularity


def _propagation_step(
    labels: DataFrame, join_on_node: Join, join_on_match: Join
) -> DataFrame:
    """Label each match by a weighted vote of its players, then each player by a weighted vote of their matches."""
    match_votes = _assign_match_labels(labels, join_on_node).selectExpr(
        "match_id", "label", "support DIV seats AS vote"
    )
    return checkpoint_rows(
        _select_top_label(join_on_match(match_votes), "node").drop("support")
    )


def _assign_match_labels(labels: DataFrame, join_on_node: Join) -> DataFrame:
    # Down-weight high-degree players; otherwise an id that appears everywhere would pull everyone into its community.
    votes = labels.selectExpr("node", "label", "bigint(1000 / ln(seats + 20)) AS vote")
    return _select_top_label(join_on_node(votes), "match_id")


def _select_top_label(votes: DataFrame, key_col: str) -> DataFrame:
    """Return, per key, the total ``seats``, the ``label`` with the most ``support``, and that label's ``own_seats``."""
    vote_totals = votes.groupBy(key_col, "label").agg(
        expr("sum(vote) AS support"), expr("count(*) AS seats")
    )
    top_label = expr("max(struct(support, label, seats AS own_seats)) AS best")
    return (
        vote_totals.groupBy(key_col)
        .agg(top_label, expr("sum(seats) AS seats"))
        .select(key_col, "seats", "best.*")
    )


def _merge_groups(
    edges: DataFrame, total_weight: int, min_gain: float, tolerance: float
) -> DataFrame:
    """Map each ``label`` to its ``merged`` label. ``edges`` must be symmetric, with weights summing to ``total_weight``."""
    edges = _sum_edge_weights(edges)
    label_mapping = edges.selectExpr("label", "label AS merged").distinct()
    while True:
        hot_keys = find_hot_keys(edges, ["label"])
        moves = checkpoint_rows(_best_moves(edges, total_weight, min_gain, hot_keys))
        modularity_gain = moves.selectExpr(
            f"coalesce(try_divide(sum(gain * volume), {total_weight / 2}), 0)"
        ).first()[0]
        log.info(
            "merging communities would add %.4f to the modularity", modularity_gain
        )
        if modularity_gain < tolerance:
            return label_mapping
        edges = _sum_edge_weights(
            _apply_moves(
                _apply_moves(edges, "label", moves, hot_keys), "other", moves, hot_keys
            )
        )
        label_mapping = checkpoint_rows(_apply_moves(label_mapping, "merged", moves))


def _best_moves(
    edges: DataFrame, total_weight: int, min_gain: float, hot_keys: HotKeys
) -> DataFrame:
    """Return each community's best merge ``target``. Communities only merge into larger ones, which prevents swaps."""
    volumes = edges.groupBy("label").agg(expr("sum(weight) AS volume"))
    with_volumes = skew_join(edges, volumes, ["label"], hot=hot_keys)
    with_volumes = skew_join(
        with_volumes, volumes.toDF("other", "other_volume"), ["other"], hot=hot_keys
    )
    candidates = (
        with_volumes.filter("(other_volume, other) > (volume, label)")
        .withColumn("gain", expr(f"weight / volume - other_volume / {total_weight}"))
        .filter(f"gain >= {min_gain}")
    )
    best = candidates.groupBy("label", "volume").agg(
        expr("max(struct(gain, other AS target)) AS best")
    )
    return best.select("label", "volume", "best.*")


def _apply_moves(
    df: DataFrame, column: str, moves: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    joined = skew_join(
        df, moves.selectExpr(f"label AS {column}", "target"), [column], "left", hot_keys
    )
    return joined.withColumn(column, coalesce("target", column)).drop("target")


def _sum_edge_weights(edges: DataFrame) -> DataFrame:
    return checkpoint_rows(
        edges.groupBy("label", "other").agg(expr("sum(weight) AS weight"))
    )

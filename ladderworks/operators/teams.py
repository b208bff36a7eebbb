"""Teams derived from fact rows: teammates share a match and an outcome."""

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from ladderworks.schemas import TEAM_SIZE


def full_matches(facts: DataFrame, member_col: str, **aggregates: str) -> DataFrame:
    """Return one row per match that has exactly five winners and five losers.

    The ``winners`` and ``losers`` arrays hold the non-null values of ``member_col`` in ascending order. Any
    ``aggregates`` (SQL expressions) are also computed over the match's rows.

    Eleven rows are enough to detect an oversized match, so each match is limited to eleven. Spark pushes that
    limit below the shuffle, so a corrupt match id with millions of rows cannot overload a single task.
    """
    match_size = 2 * TEAM_SIZE
    window_spec = f"PARTITION BY match_id ORDER BY {member_col}"
    aggregates = {
        "winners": f"collect_list(if(win, {member_col}, NULL))",
        "losers": f"collect_list(if(win, NULL, {member_col}))",
        **aggregates,
    }
    count_aggs = {
        "seat_count": "count(*)",
        "winner_count": "count_if(win)",
        "loser_count": "count_if(NOT win)",
    }
    match_window = (
        f"OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    return (
        facts.withColumn("seat_no", expr(f"row_number() OVER ({window_spec})"))
        .filter(f"seat_no <= {match_size + 1}")
        .withColumns(
            {
                name: expr(f"{aggregate} {match_window}")
                for name, aggregate in (aggregates | count_aggs).items()
            }
        )
        .filter(
            f"seat_no = 1 AND seat_count = {match_size} AND winner_count = {TEAM_SIZE} AND loser_count = {TEAM_SIZE}"
        )
        .select("match_id", *aggregates)
    )


def explode_teams(matches: DataFrame) -> DataFrame:
    """Unpivot each full match into two rows, one per team, with its ``members`` and ``win`` flag."""
    return matches.selectExpr(
        "match_id", "stack(2, winners, true, losers, false) AS (members, win)"
    )


def explode_subsets(
    members_col: str, sizes: Iterable[int], output_cols: list[str]
) -> Column:
    """Generate a team's subsets of the given sizes, with one member per column in ``output_cols``.

    A team has at most five members, so the number of rows per team is fixed. Columns beyond a subset's size
    are null, and ``fits`` is false for subsets that index past the end of a smaller team.
    """
    stack_rows = []
    for size in sizes:
        for indices in combinations(range(TEAM_SIZE), size):
            values = [f"get({members_col}, {index})" for index in indices] + [
                "string(NULL)"
            ] * (len(output_cols) - size)
            stack_rows.append(
                ", ".join(
                    [*values, f"size({members_col}) > {max(indices, default=-1)}"]
                )
            )
    return expr(
        f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS ({', '.join(output_cols)}, fits)"
    )

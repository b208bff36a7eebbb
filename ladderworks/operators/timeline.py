"""Ordered window functions that stay parallel under key skew.

A standard window sorts each key in a single task. A :class:`Timeline` range-partitions hot keys into slices,
evaluates the window per slice, and adjusts each slice using a small summary of the preceding ones. The results
match those of a standard window, and without hot keys the plan is just a standard window.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, when

from ladderworks.functions.ordering import bucket_index
from ladderworks.operators.skew import SAMPLES_PER_PIECE, HotKeys, find_hot_keys
from ladderworks.sources.scratch import checkpoint_rows, stage

_MAX_SLICES = 20_000
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


@dataclass(frozen=True)
class Timeline:
    """A skew-aware window, partitioned by a non-null ``key`` and sorted ascending by ``order``.

    Sort keys and values are SQL expressions. Use ``~x`` to sort an integer descending; unlike ``-x`` it cannot overflow.
    """

    frame: DataFrame
    key: Sequence[str]
    order: Sequence[str]
    hot: HotKeys

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        outline: DataFrame | None = None,
    ) -> "Timeline":
        """Sample ``df`` for hot keys and split them into slices. An empty ``key`` gives a global ordering.

        ``df`` is read more than once, so checkpoint it first if it is expensive. If given, ``outline`` is sampled
        instead; it can be any cheaper DataFrame with a similar distribution of partition and sort keys.
        """
        outline = df if outline is None else outline
        hot_keys = find_hot_keys(outline, key)
        return cls(
            _slice_hot_keys(df, outline, key, order, hot_keys) if hot_keys else df,
            key,
            order,
            hot_keys,
        )

    @property
    def rows(self) -> DataFrame:
        """The input rows with all columns added so far."""
        return self.frame.drop("_slice")

    def apart(self) -> list["Timeline"]:
        """Split into a timeline of non-skewed keys and, if there are hot keys, a staged timeline of those.

        The first stays partitioned by the key alone, so a later grouping that includes the key needs no shuffle.
        """
        if not self.hot:
            return [self]
        non_skewed = replace(
            self,
            frame=self.rows.filter(~self.hot.contain(self.key)),
            hot=replace(self.hot, hashes=()),
        )
        return [non_skewed, replace(self, frame=stage(self._hot_rows()))]

    def with_columns(self, **exprs: str) -> "Timeline":
        """Add columns from row-level expressions."""
        return replace(self, frame=_with_expressions(self.frame, exprs))

    def numbered(self, name: str) -> "Timeline":
        """Add a 1-based row number within each key, as a bigint."""
        return self.running_sum(**{name: "1"})

    def running_sum(self, **exprs: str) -> "Timeline":
        """Add cumulative sums per key, including the current row and treating nulls as 0."""
        exprs = {name: f"coalesce({expr}, 0)" for name, expr in exprs.items()}
        return self._accumulate(
            "sum", exprs, "ROWS UNBOUNDED PRECEDING", "{own} + coalesce({carried}, 0)"
        )

    def running_max(self, **exprs: str) -> "Timeline":
        """Add the cumulative maximum per key, including the current row and its ties and ignoring nulls."""
        return self._accumulate(
            "max", exprs, "RANGE UNBOUNDED PRECEDING", "greatest({own}, {carried})"
        )

    def max_before(self, **exprs: str) -> "Timeline":
        """Add the maximum over the key's preceding rows, ignoring nulls."""
        return self._accumulate(
            "max", exprs, _PRECEDING_ROWS_FRAME, "greatest({own}, {carried})"
        )

    def lag(self, name: str, expr: str, offset: int = 1) -> "Timeline":
        """Add the value of ``expr`` from ``offset`` rows earlier within the key, or null if there is no such row."""
        partial = _with_expressions(
            self.frame, {name: f"lag({expr}, {offset}) {self._over_slice()}"}
        )
        if not self.hot:
            return replace(self, frame=partial)

        desc_window = _over_clause(
            [*self.key, "_slice"], [f"{column} DESC" for column in self.order]
        )
        tails = (
            _with_expressions(
                self._hot_rows(), {"_from_end": f"row_number() {desc_window}"}
            )
            .filter(f"_from_end <= {offset}")
            .groupBy(*self.key, "_slice")
            .agg(
                F.expr(
                    f"sort_array(collect_list(struct(_from_end, {expr} AS value)), false).value AS _tail"
                )
            )
        )
        lookback_window = _over_clause(
            self.key, ["_slice"], f"ROWS BETWEEN {offset} PRECEDING AND 1 PRECEDING"
        )
        carryover = _with_expressions(
            tails, {"_tail": f"flatten(collect_list(_tail) {lookback_window})"}
        )
        partial = _with_expressions(
            partial, {"_back": f"row_number() {self._over_slice()} - {offset + 1}"}
        )
        merged = self._stitch(
            partial,
            carryover,
            {name: f"if(_back < 0, try_element_at(_tail, _back), {name})"},
        )
        return replace(self, frame=merged.frame.drop("_back"))

    def numbered_runs(self, name: str, expr: str) -> "Timeline":
        """Assign a 1-based id to each run of consecutive rows with equal ``expr`` (null-safe gaps and islands)."""
        wrapped_expr = f"array({expr})"
        runs = self.lag("_previous", wrapped_expr).running_sum(
            **{name: f"int({wrapped_expr} IS DISTINCT FROM _previous)"}
        )
        return replace(self, frame=runs.frame.drop("_previous"))

    def marked_last(self, name: str) -> "Timeline":
        """Add a flag that is true for the last row of each key."""
        partial = _with_expressions(
            self.frame, {name: f"lead(true) {self._over_slice()} IS NULL"}
        )
        if not self.hot:
            return replace(self, frame=partial)

        slices = self._hot_rows().select(*self.key, "_slice").distinct()
        next_slices = _with_expressions(
            slices,
            {"_next_slice": f"lead(_slice) {_over_clause(self.key, ['_slice'])}"},
        )
        return self._stitch(
            partial, next_slices, {name: f"{name} AND _next_slice IS NULL"}
        )

    def recent(self, window_size: int, run_of: str, **exprs: str) -> "Timeline":
        """Add rolling sums of non-null ``exprs`` over the last ``window_size`` rows per key, plus ``run_length``.

        ``run_length`` counts the consecutive rows with equal ``run_of`` that end at the current row. Later slices only
        need the trailing rows of earlier ones, so all summaries are computed in one pass over the hot keys.
        """
        rolling_frame = f"ROWS {window_size - 1} PRECEDING"
        run_value = f"array({run_of})"
        partial = _with_expressions(
            self.frame,
            {
                "_values": f"struct({', '.join(f'{sql} AS {name}' for name, sql in exprs.items())})"
            },
        )
        helper_exprs = {
            "_place": f"sum(1) {self._over_slice('ROWS UNBOUNDED PRECEDING')}",
            "_opens": f"{run_value} IS DISTINCT FROM lag({run_value}) {self._over_slice()}",
            "_near_end": f"lead(true, {window_size}) {self._over_slice()} IS NULL",
        }
        partial = _with_expressions(
            partial,
            helper_exprs
            | {
                name: f"sum(_values.{name}) {self._over_slice(rolling_frame)}"
                for name in exprs
            },
        )
        run_start = (
            f"max(if(_opens, _place, 0)) {self._over_slice('ROWS UNBOUNDED PRECEDING')}"
        )
        partial = _with_expressions(
            partial, {"run_length": f"_place - {run_start} + 1"}
        )
        if self.hot:
            tails = (
                partial.filter(self.hot.contain(self.key))
                .filter("_near_end")
                .groupBy(*self.key, "_slice")
            )
            tail_struct = f"struct(_place AS size, run_length AS run, {run_value} AS outcome, _values AS values)"
            carryover = self._recent_before(
                checkpoint_rows(
                    tails.agg(
                        F.expr(f"sort_array(collect_list({tail_struct})) AS _ends")
                    )
                ),
                window_size,
            )
            # Only a slice's first rows have incomplete windows, so skip the costly higher-order functions elsewhere.
            needs_carryover = f"_place < {window_size} AND _tail IS NOT NULL"
            missing_values = (
                f"filter(_tail, (each, i) -> size(_tail) - i + _place <= {window_size})"
            )
            corrections = {
                n: f"if({needs_carryover}, aggregate({missing_values}.{n}, {n}, (a, b) -> a + b), {n})"
                for n in exprs
            }
            corrections["run_length"] = (
                f"run_length + if(run_length = _place AND {run_value} = _outcome, _run, 0)"
            )
            partial = self._stitch(partial, carryover, corrections).frame
        return replace(self, frame=partial.drop("_values", *helper_exprs))

    def _recent_before(self, tails: DataFrame, window_size: int) -> DataFrame:
        """Return, per slice, the values of the immediately preceding rows and the length and value of their last run."""
        lag_window = _over_clause(self.key, ["_slice"])
        cumulative_window = _over_clause(
            self.key, ["_slice"], "ROWS UNBOUNDED PRECEDING"
        )
        lookback_window = _over_clause(
            self.key,
            ["_slice"],
            f"ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING",
        )
        continues_run = f"_last.run = _last.size AND _last.outcome = lag(_last.outcome) {lag_window}"
        slices = _with_expressions(tails, {"_last": "element_at(_ends, -1)"})
        slices = _with_expressions(
            slices,
            {"_end": f"sum(_last.size) {cumulative_window}", "_goes_on": continues_run},
        )
        slices = _with_expressions(
            slices,
            {
                "_whole_run": f"_end - max(if(_goes_on, 0, _end - _last.run)) {cumulative_window}"
            },
        )
        return slices.selectExpr(
            *self.key,
            "_slice",
            f"flatten(collect_list(_ends.values) {lookback_window}) AS _tail",
            f"lag(_whole_run) {lag_window} AS _run",
            f"lag(_last.outcome) {lag_window} AS _outcome",
        )

    def _accumulate(
        self,
        agg_func: str,
        exprs: dict[str, str],
        window_frame: str,
        merge_template: str,
    ) -> "Timeline":
        aggregates = {name: f"{agg_func}({expr})" for name, expr in exprs.items()}
        partial = _with_expressions(
            self.frame,
            {
                name: f"{agg} {self._over_slice(window_frame)}"
                for name, agg in aggregates.items()
            },
        )
        if not self.hot:
            return replace(self, frame=partial)

        by_slice = self._hot_rows().groupBy(*self.key, "_slice")
        totals = by_slice.agg(
            *[F.expr(f"{agg} AS _{name}") for name, agg in aggregates.items()]
        )
        preceding_window = _over_clause(self.key, ["_slice"], _PRECEDING_ROWS_FRAME)
        carryover = _with_expressions(
            totals,
            {f"_{name}": f"{agg_func}(_{name}) {preceding_window}" for name in exprs},
        )
        return self._stitch(
            partial,
            carryover,
            {
                name: merge_template.format(own=name, carried=f"_{name}")
                for name in exprs
            },
        )

    def _stitch(
        self, partial: DataFrame, carryover: DataFrame, corrections: dict[str, str]
    ) -> "Timeline":
        """Join per-slice results to ``carryover`` and apply ``corrections``. The join reuses the window's shuffle."""
        joined = partial.join(checkpoint_rows(carryover), [*self.key, "_slice"], "left")
        quoted_cols = [f"`{name.replace('`', '``')}`" for name in partial.columns]
        return replace(
            self, frame=_with_expressions(joined, corrections).select(quoted_cols)
        )

    def _hot_rows(self) -> DataFrame:
        return self.frame.filter(self.hot.contain(self.key))

    def _over_slice(self, window_frame: str = "") -> str:
        return _over_clause(
            [*self.key, "_slice"] if self.hot else self.key, self.order, window_frame
        )


def _over_clause(
    partition_by: Sequence[str], order_by: Sequence[str], window_frame: str = ""
) -> str:
    partition_clause = f"PARTITION BY {', '.join(partition_by)}" if partition_by else ""
    return f"OVER ({partition_clause} ORDER BY {', '.join(order_by)} {window_frame})"


def _with_expressions(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    return df.withColumns({name: F.expr(expr) for name, expr in exprs.items()})


def _slice_hot_keys(
    df: DataFrame,
    outline: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    hot_keys: HotKeys,
) -> DataFrame:
    """Add ``_slice``: the number of range boundaries at or before the row for hot keys, and 0 for all other keys.

    The boundaries come from a fixed number of samples per slice and are embedded in the plan as a literal, so
    slice assignment is deterministic across task retries.
    """
    is_hot = hot_keys.contain(key)
    sort_key = F.expr(
        f"struct({', '.join(f'{column} AS o{i}' for i, column in enumerate(order))})"
    )
    rows_per_slice = max(hot_keys.rows_per_piece, hot_keys.estimated_rows / _MAX_SLICES)
    fraction = min(1.0, SAMPLES_PER_PIECE / rows_per_slice)
    stride = max(1, int(rows_per_slice * fraction))
    sample = (
        outline.sample(fraction, seed=2)
        .filter(is_hot)
        .select(sort_key.alias("position"))
    )
    boundaries_df = sample.selectExpr(
        f"filter(sort_array(collect_list(position)), (p, i) -> (i + 1) % {stride} = 0) AS cuts"
    )
    boundaries_json, boundary_count = boundaries_df.selectExpr(
        "to_json(cuts)", "size(cuts)"
    ).first()
    boundaries = from_json(lit(boundaries_json), boundaries_df.schema["cuts"].dataType)
    slice_index = bucket_index(col("_position"), boundaries, boundary_count)
    return (
        df.withColumn("_position", when(is_hot, sort_key))
        .withColumn("_slice", slice_index)
        .drop("_position")
    )

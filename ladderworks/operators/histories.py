"""Extract match refs from match history responses. A history lists a player's matches newest first."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast

from ladderworks.operators.matches import filter_by_refs
from ladderworks.operators.records import latest_per_key, repartition_for_parsing
from ladderworks.schemas import MATCHES_PER_SEED
from ladderworks.sources.scratch import stage, stage_with_metrics

# Maximum worklist size for a direct broadcast, and the per-row overhead on top of the ref itself.
_BROADCAST_BYTES = 8 * 2**20
_ROW_BYTES = 64


def successful_fetches(histories: DataFrame, max_matches: int) -> DataFrame:
    """Return the fetches with a non-null ``body``, truncated to what a request for ``max_matches`` would return."""
    return histories.filter("body IS NOT NULL").withColumn(
        "body", F.slice("body", 1, max_matches)
    )


def latest_histories(
    histories: DataFrame, max_matches: int = MATCHES_PER_SEED
) -> DataFrame:
    """Return each player's latest history. Failed fetches are ignored, but an empty list supersedes earlier ones."""
    return latest_per_key(successful_fetches(histories, max_matches), "puuid")


def explode_match_refs(histories: DataFrame) -> DataFrame:
    """Return one row per ``match_ref`` with its ``history_pos``. Nulls are dropped but still occupy a position."""
    other_cols = [name for name in histories.columns if name != "body"]
    return histories.selectExpr(
        *other_cols, "posexplode(body) AS (history_pos, match_ref)"
    ).filter("match_ref IS NOT NULL")


def match_refs_for_players(
    histories: DataFrame, players: DataFrame, max_matches: int = MATCHES_PER_SEED
) -> DataFrame:
    """Return the recent match refs of the given players, one row per player and position."""
    return explode_match_refs(
        latest_histories(histories, max_matches).join(players, "puuid", "left_semi")
    )


def distinct_refs(match_refs: DataFrame) -> DataFrame:
    """Deduplicate ``match_ref`` values and stage them for the join with the match responses."""
    return stage(match_refs.select("match_ref").distinct())


@dataclass(frozen=True)
class Worklist:
    """Staged :func:`distinct_refs` for seed players, with their byte size and counts of ``seeds`` and ``match_refs``."""

    refs: DataFrame
    bytes: int
    counts: dict[str, int]

    @classmethod
    def of(
        cls, histories: DataFrame, seeds: DataFrame, max_matches: int = MATCHES_PER_SEED
    ) -> "Worklist":
        """Build the worklist for ``seeds``, which must be distinct.

        Each seed also emits a null sentinel, so one write counts both seeds and refs. The nulls are aggregated map-side.
        """
        seed_histories = seeds.join(
            latest_histories(histories, max_matches).select("puuid", "body"),
            "puuid",
            "left",
        )
        exploded = seed_histories.selectExpr(
            "explode(array_append(coalesce(array_compact(body), array()), NULL)) AS match_ref"
        )
        refs, metrics = stage_with_metrics(
            exploded.groupBy("match_ref").count(),
            seeds="coalesce(sum(if(match_ref IS NULL, count, 0)), 0)",
            match_refs="count(match_ref)",
            bytes=f"coalesce(sum(octet_length(match_ref) + {_ROW_BYTES}), 0)",
        )
        return cls(refs.select("match_ref").dropna(), metrics.pop("bytes"), metrics)

    def responses(self, records: DataFrame) -> DataFrame:
        """Return the match responses for these refs. A worklist small enough to broadcast needs no prefilter."""
        if self.bytes > _BROADCAST_BYTES:
            return filter_by_refs(records, self.refs, self.counts["match_refs"])
        return repartition_for_parsing(
            records.join(broadcast(self.refs), "match_ref", "left_semi"), source=records
        )

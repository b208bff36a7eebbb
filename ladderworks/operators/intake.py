"""Split match responses into valid and rejected rows in a single pass.

A load needs three outputs from the response bodies: the net write per key, the rejects, and metrics for its log.
Parsing three times would be slow, and caching the parsed feed would fill the executors' disks. Instead, rejects and
one receipt (audit row) per response go through the same aggregation that merges the writes. Each has a ``note``
struct that is part of the grouping key, so it is only ever merged with its own duplicates.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, expr, isnotnull, isnull, struct, when

from ladderworks.functions.constraints import participant_reject_reason
from ladderworks.functions.documents import json_text
from ladderworks.operators.matches import PARTICIPANT_COLUMNS, parse_matches
from ladderworks.operators.upsert import RESPONSE_ORDER, collapse_writes
from ladderworks.sources.ranges import Extent
from ladderworks.sources.scratch import stage_with_metrics

# Metrics logged by each load, as SQL aggregate expressions over the intake rows.
COUNTS = {
    "failed_fetches": "count_if(note.reject_reason = 'failed')",
    "unsound_bodies": "count_if(note.participant_pos IS NULL AND note.payload IS NOT NULL)",
    "documents": "count_if(note IS NOT NULL AND note.reject_reason IS NULL)",
    "participant_rows": "coalesce(sum(note.participant_count), 0)",
    "rejected_rows": "count(note.participant_pos)",
    "loaded_rows": "count_if(note IS NULL)",
}


@dataclass(frozen=True)
class Intake:
    """The staged output of :func:`sift`, with the ``COUNTS`` metrics and key statistics collected during staging."""

    rows: DataFrame
    counts: dict[str, int]
    changed_matches: Extent
    rejected_responses: Extent
    responses: Extent

    @classmethod
    def of(cls, records: DataFrame) -> "Intake":
        key_stats_exprs = {
            "changed_matches": Extent.sql("match_id", "note IS NULL"),
            "rejected_responses": Extent.sql("fetch_seq", "note.payload IS NOT NULL"),
            "responses": Extent.sql(
                "fetch_seq", "note IS NOT NULL AND note.participant_pos IS NULL"
            ),
        }
        staged_df, metrics = stage_with_metrics(
            sift(records), dense=True, **COUNTS, **key_stats_exprs
        )
        return cls(
            staged_df,
            {name: metrics[name] for name in COUNTS},
            **{name: metrics[name] for name in key_stats_exprs},
        )

    @property
    def changes(self) -> DataFrame:
        """The net write per key, with the earliest (``first_seq``) and latest (``fetch_seq``) source response."""
        return self.rows.filter("note IS NULL").drop("note")

    @property
    def rejects(self) -> DataFrame:
        """Invalid bodies and rejected participants, each with its reject reason and its text as ``payload``."""
        return (
            self.rows.filter("note.payload IS NOT NULL")
            .select("note.*")
            .drop("participant_count")
        )

    @property
    def receipts(self) -> DataFrame:
        """One row per response: its ``verdict`` (``sound`` or a fault) and its total and rejected participant counts."""
        notes_df = self.rows.filter("note IS NOT NULL").select("note.*")
        return notes_df.groupBy("fetch_seq", "match_ref").agg(
            expr(
                "coalesce(max(reject_reason) FILTER (WHERE participant_pos IS NULL), 'sound') AS verdict"
            ),
            expr("coalesce(max(participant_count), 0) AS participant_rows"),
            expr("count(participant_pos) AS rejected_rows"),
        )


def sift(records: DataFrame) -> DataFrame:
    """Parse match responses and aggregate them into net writes (null ``note``), receipts and rejects."""
    passthrough_cols = [
        "fetch_seq",
        "match_ref",
        "match_id",
        "fault",
        "body",
        "participant_count",
    ]
    receipt_and_participants = "array_prepend(coalesce(participants, array()), NULL)"
    exploded_df = (
        parse_matches(records)
        .withColumns(
            {
                "body": expr("if(sound, NULL, body)"),
                "participant_count": array_size("participants"),
            }
        )
        .selectExpr(
            *passthrough_cols,
            f"posexplode({receipt_and_participants}) AS (slot, participant)",
        )
        .selectExpr(
            *passthrough_cols, "nullif(slot, 0) - 1 AS participant_pos", "participant.*"
        )
    )
    is_receipt = isnull("participant_pos")
    reject_reason = participant_reject_reason()
    note = struct(
        "fetch_seq",
        "participant_pos",
        "match_ref",
        when(is_receipt, col("fault")).otherwise(reject_reason).alias("reject_reason"),
        when(is_receipt, col("body"))
        .otherwise(json_text("match_id", *PARTICIPANT_COLUMNS))
        .alias("payload"),
        when(is_receipt, col("participant_count")).alias("participant_count"),
    )
    annotated_df = exploded_df.withColumn(
        "note", when(is_receipt | isnotnull(reject_reason), note)
    )
    return collapse_writes(
        annotated_df,
        RESPONSE_ORDER,
        "max(fetch_seq) AS fetch_seq",
        "min(fetch_seq) AS first_seq",
        apart=["note"],
    )

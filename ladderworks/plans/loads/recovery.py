"""Recover match responses that were quarantined only because of coercible type mismatches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from ladderworks.operators.counts import log_counts
from ladderworks.operators.intake import Intake
from ladderworks.operators.records import parse_bodies, repartition_for_parsing
from ladderworks.plans.loads.facts import apply_changes
from ladderworks.plans.loads.matches import load_matches
from ladderworks.schemas import COUNTERS, FACT_KEY, PARTICIPANT_STATS_SCHEMA
from ladderworks.sources.inputs import read_table
from ladderworks.sources.scratch import stage_with_metrics
from ladderworks.sources.warehouse import Warehouse

_TEXT_KEYS = ["puuid", "summonerName", "championName"]
_TYPED_KEYS = {"win": "BOOLEAN", **dict.fromkeys(COUNTERS, "INT")}


def quarantine_recovery(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Load all match responses, then recover those quarantined for quoted numbers or numeric ``win`` values.

    Returns the fact table, read back after the write. ``recovered`` flags the rows written from a repaired response.
    """
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    load_matches(
        repartition_for_parsing(read_table(spark, data_dir, "match_fetches")), warehouse
    )
    recovered_keys = recover_quarantined(warehouse).select(
        *FACT_KEY, col("fetch_seq").alias("repaired_seq")
    )
    facts = warehouse.facts.read().join(recovered_keys, FACT_KEY, "left")
    return facts.selectExpr(
        *PARTICIPANT_STATS_SCHEMA.names,
        "(fetch_seq = repaired_seq) IS TRUE AS recovered",
    )


def recover_quarantined(warehouse: Warehouse) -> DataFrame:
    """Upsert the repairable responses in the match quarantine, log the counts, and return the net change per key.

    A repaired response never overwrites a newer valid one or changes the champion of an existing row. All bodies stay
    in the quarantine, and invalid participants of repaired bodies go to a separate ``repaired_matches`` quarantine.
    """
    quarantined = (
        warehouse.table("quarantine/match_fetches")
        .read()
        .filter("participant_pos IS NULL")
    )
    bodies = repair_bodies(
        quarantined.selectExpr("fetch_seq", "match_ref", "payload AS body")
    )
    bodies, counts = stage_with_metrics(
        bodies,
        repaired_bodies="count(body)",
        unrepaired_bodies="count_if(body IS NULL)",
    )
    log_counts("quarantine recovery", counts)

    intake = Intake.of(bodies.filter("body IS NOT NULL"))
    warehouse.quarantine(
        "repaired_matches", intake.rejects, extent=intake.rejected_responses
    )
    changes_without_first_seq = intake.changes.withColumn(
        "first_seq", expr("CAST(NULL AS BIGINT)")
    )
    apply_changes(changes_without_first_seq, intake.changed_matches, warehouse)
    return intake.changes


def repair_bodies(records: DataFrame) -> DataFrame:
    """Coerce the values in each ``body`` to their expected types, or set it to null if it has other errors.

    Integers may be given as digit strings, and ``win`` as 0 or 1. Only the fields used by the load are kept.
    """
    fields = [
        *(f"{key}: STRING" for key in _TEXT_KEYS),
        *(f"{key}: VARIANT" for key in _TYPED_KEYS),
    ]
    parsed = parse_bodies(
        records,
        f"info: STRUCT<gameId: VARIANT, participants: ARRAY<STRUCT<{', '.join(fields)}>>>",
    )

    field_exprs = [f"p.{key} AS {key}" for key in _TEXT_KEYS]
    field_exprs += [
        f"{_convert_variant_sql(f'p.{key}', data_type)} AS {key}"
        for key, data_type in _TYPED_KEYS.items()
    ]
    participants = f"transform(document.info.participants, p -> struct({', '.join(field_exprs)})) AS participants"
    info = f"struct({_convert_variant_sql('document.info.gameId', 'BIGINT')} AS gameId, {participants}) AS info"

    has_cast_error = " OR ".join(
        _is_inconvertible_sql(f"p.{key}", data_type)
        for key, data_type in _TYPED_KEYS.items()
    )
    is_unrepairable = f"{_is_inconvertible_sql('document.info.gameId', 'BIGINT')} OR exists(document.info.participants, p -> {has_cast_error})"
    body = f"if(NOT sound OR {is_unrepairable}, NULL, to_json(struct({info}))) AS body"
    return parsed.selectExpr("fetch_seq", "match_ref", body)


def _convert_variant_sql(variant: str, data_type: str) -> str:
    """Build SQL that casts a VARIANT to ``data_type``, yielding null unless it has that type or a coercible format."""
    pattern = "true|false|0|1" if data_type == "BOOLEAN" else '-?[0-9]+|"-?[0-9]+"'
    is_supported_type = (
        f"schema_of_variant({variant}) IN ('BOOLEAN', 'BIGINT', 'STRING')"
    )
    return f"if({is_supported_type} AND to_json({variant}) RLIKE '^({pattern})$', try_cast({variant} AS {data_type}), NULL)"


def _is_inconvertible_sql(variant: str, data_type: str) -> str:
    return f"(schema_of_variant({variant}) <> 'VOID' AND {_convert_variant_sql(variant, data_type)} IS NULL)"

"""Incremental, idempotent loading of match responses: each is loaded once, even if the feed is replayed.

The ``match_receipts`` table has a row for every loaded response. Pending responses are identified from that table
and the feed's two key columns, and only their bodies are parsed.
"""

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ladderworks.operators.bitmaps import build_bitmaps
from ladderworks.operators.counts import log_counts
from ladderworks.operators.histories import Worklist
from ladderworks.operators.intake import COUNTS, Intake
from ladderworks.operators.ladders import seeds
from ladderworks.operators.records import repartition_for_parsing
from ladderworks.operators.skew import among
from ladderworks.plans.loads.matches import store_intake
from ladderworks.schemas import MATCHES_PER_SEED, SEEDS_PER_LADDER
from ladderworks.sources.inputs import read_tables
from ladderworks.sources.ranges import RangedTable
from ladderworks.sources.scratch import scratch_scope
from ladderworks.sources.warehouse import Warehouse

_RECEIPTS_SCHEMA = "fetch_seq BIGINT, match_ref STRING, verdict STRING, participant_rows INT, rejected_rows BIGINT, loaded_by STRING"


def match_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seeds_per_ladder: int = SEEDS_PER_LADDER,
    matches_per_seed: int = MATCHES_PER_SEED,
) -> DataFrame:
    """Load all match responses that have no receipt yet, starting with the seed players' recent matches.

    This updates the top players' pages before the longer backfill begins. An interrupted run can be resumed, and no
    bodies are read if the warehouse is up to date. Returns all receipts, with ``loaded_by`` set to the step that
    loaded them: ``seeded`` or ``backfill``.
    """
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    histories, records = read_tables(
        spark, data_dir, "history_fetches", "match_fetches"
    )
    with scratch_scope():
        worklist = Worklist.of(
            histories,
            seeds(warehouse.read_players(), seeds_per_ladder),
            matches_per_seed,
        )
        load_new_matches(records, warehouse, "seeded", worklist)
    load_new_matches(records, warehouse, "backfill")
    return get_receipts_table(warehouse).read()


def get_receipts_table(warehouse: Warehouse) -> RangedTable:
    return warehouse.ranged("match_receipts", "fetch_seq", _RECEIPTS_SCHEMA)


@scratch_scope()
def load_new_matches(
    records: DataFrame, warehouse: Warehouse, step: str, wanted: Worklist | None = None
) -> dict[str, int]:
    """Load responses without a receipt, limited to the ``wanted`` worklist if given, and log and return the counts.

    The feed is processed in batches, one per bitmap. Each is committed separately, so a failure loses at most one.
    """
    landed_keys = records.select("fetch_seq", "match_ref")
    if wanted:
        landed_keys = among(
            landed_keys,
            wanted.refs,
            ["match_ref"],
            "fetch_seq",
            wanted.counts["match_refs"],
        )
    pending_keys = get_receipts_table(warehouse).missing(
        landed_keys.select("fetch_seq").distinct(), ["fetch_seq"]
    )
    totals = Counter(dict.fromkeys(COUNTS, 0))
    for bitmap in build_bitmaps(pending_keys):
        totals.update(
            _load_backfill_step(
                repartition_for_parsing(bitmap.select(records), source=records),
                warehouse,
                step,
            )
        )
    return log_counts(f"{step} match load", dict(totals))


@scratch_scope()
def _load_backfill_step(
    records: DataFrame, warehouse: Warehouse, step: str
) -> dict[str, int]:
    intake = Intake.of(records)
    # Write receipts last: after a failure between the writes, the same responses are reloaded, which is idempotent.
    store_intake(intake, warehouse)
    get_receipts_table(warehouse).append(
        intake.receipts.withColumn("loaded_by", lit(step)), extent=intake.responses
    )
    return intake.counts

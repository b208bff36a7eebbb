"""Row counts for run logs."""

import logging
from functools import reduce

from pyspark.sql import DataFrame

log = logging.getLogger(__name__)


def stage_counts(**stages: DataFrame) -> DataFrame:
    """Return one row per named ``stage`` with its ``item_count``, including empty stages."""
    counts = [
        df.selectExpr(f"'{stage}' AS stage", "count(*) AS item_count")
        for stage, df in stages.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def unpivot_counts(counts: DataFrame) -> DataFrame:
    """Unpivot a single row of counts to the schema of :func:`stage_counts`."""
    return counts.unpivot([], counts.columns, "stage", "item_count")


def report_counts(job: str, *stages: DataFrame) -> dict[str, int]:
    """Compute stage counts in one action, then log and return them."""
    return log_counts(job, dict(reduce(DataFrame.unionByName, stages).collect()))


def log_counts(job: str, counts: dict[str, int]) -> dict[str, int]:
    """Log and return precomputed counts."""
    log.info("%s: %s", job, counts)
    return counts

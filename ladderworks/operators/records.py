"""Transformations shared by all raw feeds."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, expr, isnotnull, isnull, when

from ladderworks.functions.documents import parse_strict_json


def repartition_for_parsing(
    records: DataFrame, source: DataFrame | None = None
) -> DataFrame:
    """Repartition records before parsing if the scan has fewer partitions than there are cores.

    Bodies compress tenfold, so even a few small files are expensive to parse. Larger inputs are not shuffled.
    If ``records`` is not itself a scan, pass the underlying scan as ``source``.
    """
    num_cores = records.sparkSession.sparkContext.defaultParallelism
    num_partitions = (records if source is None else source).rdd.getNumPartitions()
    return records.repartition(num_cores) if num_partitions < num_cores else records


def dedup_records(records: DataFrame, *key_cols: str) -> DataFrame:
    """Deduplicate by ``key_cols`` (default ``fetch_seq``). Rows with the same key are assumed to be identical."""
    return records.dropDuplicates(list(key_cols or ["fetch_seq"]))


def latest_per_key(records: DataFrame, *key_cols: str) -> DataFrame:
    """Return the record with the highest ``fetch_seq`` per key. Hot keys are pre-aggregated before the shuffle."""
    return _select_by_fetch_seq("max_by", records, key_cols)


def earliest_per_key(records: DataFrame, *key_cols: str) -> DataFrame:
    """Return the record with the lowest ``fetch_seq`` per key."""
    return _select_by_fetch_seq("min_by", records, key_cols)


def _select_by_fetch_seq(
    agg_func: str, records: DataFrame, key_cols: tuple[str, ...]
) -> DataFrame:
    # Aggregate each column separately rather than as one struct, so that Spark can prune unused columns.
    value_cols = [name for name in records.columns if name not in key_cols]
    return records.groupBy(*key_cols).agg(
        *[expr(f"{agg_func}({name}, fetch_seq) AS {name}") for name in value_cols]
    )


def parse_bodies(records: DataFrame, schema_ddl: str) -> DataFrame:
    """Parse each JSON ``body`` against ``schema_ddl`` and add:

    * ``document``: the parsed object, or null;
    * ``sound``: whether the body is valid, meaning a single complete object whose field types match the schema;
    * ``fault``: for invalid bodies, ``failed`` (no body), ``unreadable`` (not a single object) or ``mistyped``.
    """
    # Spark inlines a projected expression into every filter that references it, but never inlines a generator.
    # Exploding a single-element array therefore prevents each body from being parsed multiple times.
    parsed_df = records.withColumn(
        "document", explode(array(parse_strict_json("body", schema_ddl)))
    )
    is_valid = isnotnull("document")
    error_reason = (
        when(isnull("body"), "failed")
        .when(isnull(parse_strict_json("body")), "unreadable")
        .otherwise("mistyped")
    )
    return parsed_df.withColumns(
        {"sound": is_valid, "fault": when(~is_valid, error_reason)}
    )

"""Helpers for running streaming queries over all available data and replaying stored feeds through them."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import percentile_approx

from ladderworks.session import run_concurrently
from ladderworks.sources.inputs import read_table
from ladderworks.sources.landing import Landing
from ladderworks.sources.scratch import scratch_scope, stage
from ladderworks.sources.tables import BatchId
from ladderworks.sources.warehouse import Warehouse

BatchHandler = Callable[[DataFrame, BatchId], object]

# Number of deliveries each feed is split into during a replay. The stream is restarted between deliveries.
DELIVERIES = 2

# Use RocksDB because the state never expires and may outgrow the JVM heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def process_available(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    handler: BatchHandler,
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each micro-batch of new rows and return once all available data is processed.

    Progress is checkpointed in the warehouse under ``name``. Spark retries the last batch after a failure, so
    ``handler`` must be idempotent. Any data it stages is cleaned up after each batch.
    """

    @scratch_scope()
    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query id is stored in the checkpoint, so a new checkpoint's batch numbers do not collide with old ones.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, BatchId(query_id or name, batch_number))

    writer = (
        stream.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    with _default_settings(stream.sparkSession, _ROCKSDB_STATE_SETTINGS):
        query = writer.start(checkpointLocation=f"{warehouse.root}/_checkpoints/{name}")
    try:
        query.awaitTermination()
    finally:
        query.stop()


def process_available_updates(
    aggregate: DataFrame, warehouse: Warehouse, name: str, handler: BatchHandler
) -> None:
    """Run :func:`process_available` on a streaming aggregation, passing each batch's updated rows to ``handler``.

    Computing those rows updates the state store, so they are staged to be evaluated exactly once, whether ``handler``
    reads them several times or not at all.
    """
    process_available(
        aggregate,
        warehouse,
        name,
        lambda updates, batch: handler(stage(updates), batch),
        output_mode="update",
    )


def replay_feeds(
    streaming_job: Callable[[Landing, Warehouse], None],
    feeds: Sequence[str],
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DELIVERIES,
) -> Warehouse:
    """Replay stored feeds into a landing zone in arrival order, calling ``streaming_job`` after each delivery."""
    warehouse = Warehouse.for_run(spark, data_dir, output_dir)
    landing = Landing(spark, f"{warehouse.root}/_replays/{streaming_job.__name__}")
    split_tasks = [
        partial(in_arrival_order, read_table(spark, data_dir, feed), deliveries)
        for feed in feeds
    ]
    for delivery in zip(*run_concurrently(spark, *split_tasks)):
        run_concurrently(
            spark,
            *[
                partial(landing.deliver, feed, records)
                for feed, records in zip(feeds, delivery)
            ],
        )
        streaming_job(landing, warehouse)
    return warehouse


def in_arrival_order(records: DataFrame, parts: int) -> list[DataFrame]:
    """Split a feed into ``parts`` consecutive sequence number ranges of approximately equal size."""
    seq_col = "row_seq" if "row_seq" in records.columns else "fetch_seq"
    quantiles = [part / parts for part in range(parts + 1)]
    boundaries = records.agg(percentile_approx(seq_col, quantiles, 100)).first()[0] or [
        0
    ] * len(quantiles)
    chunks = []
    for part in range(parts):
        lower_filter = f"{seq_col} > {boundaries[part]}" if part > 0 else "true"
        upper_filter = (
            f"{seq_col} <= {boundaries[part + 1]}" if part < parts - 1 else "true"
        )
        chunks.append(records.filter(f"{lower_filter} AND {upper_filter}"))
    return chunks


@contextmanager
def _default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any settings the user has not set. A streaming query copies the session config at startup."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)

"""The archive of match responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ladderworks.functions.times import utc_date
from ladderworks.operators.records import dedup_records
from ladderworks.operators.timeline import Timeline
from ladderworks.sources.inputs import read_table
from ladderworks.sources.scratch import checkpoint_rows
from ladderworks.sources.warehouse import Warehouse


def landing_compaction(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Archive the deduplicated match documents, partitioned by first fetch date.

    A load needs only the first and last sequence number of each document to reproduce the same facts. The landed
    input is not modified. Returns the published archive, with body lengths in place of the bodies.
    """
    archive = Warehouse.for_run(spark, data_dir, output_dir).table("match_archive")
    documents = deduplicate_documents(read_table(spark, data_dir, "match_fetches"))
    archive.replace(
        documents.hint("rebalance", "fetch_date"), partition_by=["fetch_date"]
    )
    return archive.read().selectExpr(
        "first_seq",
        "match_ref",
        "version_no",
        "last_seq",
        "fetch_count",
        "fetch_date",
        "length(body) AS body_length",
    )


def deduplicate_documents(records: DataFrame) -> DataFrame:
    """Return one row per distinct ``match_ref`` and ``body``, numbered per ref by ``version_no``.

    Grouping and numbering use SHA-256 digests. The bodies are joined back at the end on their first sequence number.
    """
    with_body = records.filter("body IS NOT NULL")
    digests = with_body.select(
        "fetch_seq",
        "match_ref",
        expr("unhex(sha2(body, 256)) AS digest"),
        utc_date("fetched_at").alias("fetch_date"),
    )
    versions = digests.groupBy("match_ref", "digest").agg(
        expr("min(fetch_seq) AS first_seq"),
        expr("max(fetch_seq) AS last_seq"),
        expr("count(DISTINCT fetch_seq) AS fetch_count"),
        expr("min_by(fetch_date, fetch_seq) AS fetch_date"),
    )
    timeline = Timeline.of(
        checkpoint_rows(versions.drop("digest")), ["match_ref"], ["first_seq"]
    )
    numbered = (
        timeline.numbered("version_no").with_columns(version_no="int(version_no)").rows
    )
    bodies = dedup_records(
        with_body.selectExpr("fetch_seq AS first_seq", "body"), "first_seq"
    )
    return numbered.join(bodies, "first_seq")


def restore_responses(archive: DataFrame) -> DataFrame:
    """Rebuild each archived document's first and last fetch. Loading these is equivalent to loading all originals."""
    return archive.selectExpr(
        "explode(array_distinct(array(first_seq, last_seq))) AS fetch_seq",
        "match_ref",
        "body",
    )

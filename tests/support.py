"""Test data builders and result assertions. All IDs and names in the tests are synthetic."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from ladderworks.schemas import SCHEMAS
from ladderworks.sources import files, retention
from ladderworks.statements import load_statement

START = datetime(2025, 3, 1, tzinfo=UTC)


def at(minutes: float) -> datetime:
    return START + timedelta(minutes=minutes)


def epoch_millis(minutes: float) -> int:
    return int(at(minutes).timestamp() * 1000)


def make_fetch(seq: int, body, **columns) -> dict:
    return {
        "fetch_seq": seq,
        "fetched_at": at(seq),
        "http_status": 200,
        "body": body,
        **columns,
    }


def ladder_fetch(seq: int, entries, ladder_id: int = 1, **columns) -> dict:
    return make_fetch(
        seq, json.dumps({"entries": entries}), ladder_id=ladder_id, **columns
    )


def make_match_fetch(
    seq: int, game_id: int | None, participants, ref: str | None = None, **info
) -> dict:
    body = json.dumps(
        {"info": {"gameId": game_id, "participants": participants, **info}}
    )
    return make_fetch(seq, body, match_ref=ref or f"M{game_id}")


def make_player(ladder_id: int, puuid: str, rank: int, **columns) -> dict:
    return {
        "ladder_id": ladder_id,
        "puuid": puuid,
        "leaderboard_rank": rank,
        "last_updated": at(-60),
        **columns,
    }


def fact(match_id: int | None, puuid: str | None, **columns) -> dict:
    return {"match_id": match_id, "puuid": puuid, **columns}


def make_batch_row(
    seq: int, match_id: int | None, puuid: str | None, **columns
) -> dict:
    return fact(
        match_id,
        puuid,
        row_seq=seq,
        batch_id=seq // 10,
        queued_at=at(seq),
        lp=0,
        ladder_rank=0,
        **columns,
    )


def make_full_match(match_id: int, winners: list[str], losers: list[str]) -> list[dict]:
    return [
        fact(match_id, puuid, win=puuid in winners) for puuid in [*winners, *losers]
    ]


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(folder: Path, **tables: list[dict]) -> str:
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def stopping_at_write(table: str, published: bool = False):
    """Inject a failure once the data files of ``table`` are written: just before commit, or after if ``published``."""
    original_create_text = files.create_text

    def fail_on_commit(spark, path, text):
        if f"/{table}/_versions/" not in path:
            return original_create_text(spark, path, text)
        if published:
            original_create_text(spark, path, text)
        raise OSError("stopped by the test")

    with mock.patch.object(files, "create_text", fail_on_commit), pytest.raises(
        Exception, match="stopped by the test"
    ):
        yield


@contextmanager
def folders_read(table):
    """Yield a set that is populated on exit with the table directories Spark was asked to read in the block."""
    folders, prefix = set(), f"{table.path}/"
    with mock.patch.object(
        DataFrameReader, "load", autospec=True, side_effect=DataFrameReader.load
    ) as load_spy:
        yield folders
    paths = [
        path
        for call in load_spy.call_args_list
        if isinstance(call.args[1], list)
        for path in call.args[1]
    ]
    folders.update(
        path.removeprefix(prefix) for path in paths if path.startswith(prefix)
    )


def get_file_row_counts(table) -> dict[Path, int]:
    """Return the row count of each Parquet file under the table's directory, across all versions."""
    return {
        path: pq.read_metadata(path).num_rows
        for path in Path(table.path).rglob("part-*.parquet")
    }


@contextmanager
def rows_written(table):
    """Yield a list that is populated on exit with the total row count of files added to the table in the block."""
    existing_files = get_file_row_counts(table)
    result = []
    yield result
    result.append(
        sum(
            count
            for path, count in get_file_row_counts(table).items()
            if path not in existing_files
        )
    )


@contextmanager
def rows_shuffled(spark: SparkSession):
    """Yield a list that is populated on exit with the number of shuffle records written by jobs in the block."""
    jvm_context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    result = []
    first_job_id = jvm_context.dagScheduler().numTotalJobs()
    yield result
    jvm_context.listenerBus().waitUntilEmpty()
    jobs = map(
        tracker.getJobInfo,
        range(first_job_id, jvm_context.dagScheduler().numTotalJobs()),
    )
    # Spark evicts skipped stages first when the status store reaches its retention limit.
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    result.append(
        sum(
            jvm_context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
            for stage in stages
        )
    )


def simulate_new_application():
    """Temporarily clear the retention registries so earlier writes are untracked, as in a new application."""
    return mock.patch.dict(retention._REGISTRIES_BY_TABLE, clear=True)


def run_sql(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples sorted by their non-float values, with timestamps in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    values = [
        (
            column.cast(pa.timestamp("us", "UTC"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()
        for column in table.select(columns or table.column_names).columns
    ]
    return sorted(
        zip(*values),
        key=lambda row: [(v is not None, v) for v in row if not isinstance(v, float)],
    )


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    assert (
        actual.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual_rows = collect_tuples(actual)
    expected_rows = collect_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def assert_matches_sql(actual: DataFrame, statement_name: str, data_dir: str) -> None:
    assert_same_rows(actual, run_sql(data_dir, load_statement(statement_name)))


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted

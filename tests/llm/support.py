"""Helpers for building small test corpora and checking results. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ladderworks.statements import load_statement

# Column names that the operators use internally or add to their output, plus some that require quoting.
CLASHING_NAMES = """row id_key text_key group_key size shard SLOT fingerprint node component_id bucket place others rank
score position lines words kept n_lines n_dropped high low leaks licenses shared bigrams candidates token_ids decoded
lang_pred lang_score quality_score label chars marks n_words state segments col pos 1:text a.b c`d
start matches edit bundle anchor window terms tf length item""".split()


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    return rows.select("*", *[lit("extra").alias(name) for name in CLASHING_NAMES])


def assert_extra_columns_preserved(result: DataFrame, *added_cols: str) -> None:
    """Assert that column names are unique and the clashing columns are unchanged, except those the operator adds."""
    arrow_table = result.toArrow()
    assert (
        len({name.lower() for name in arrow_table.column_names})
        == arrow_table.num_columns
    )
    for name in CLASHING_NAMES:
        assert name.lower() in added_cols or set(arrow_table[name].to_pylist()) == {
            "extra"
        }


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                Path(data_dir, f"{table_name}.parquet"), columns=list(columns)
            )
            .to_pydict()
            .values()
        )
    )


def run_reference_sql(
    statement_name: str, data_dir: str, *table_names: str
) -> pa.Table:
    with duckdb.connect() as connection:
        for table_name in table_names:
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
            )
        return connection.sql(load_statement(statement_name)).to_arrow_table()


def get_physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(rows: DataFrame) -> None:
    assert not any(
        keyword in get_physical_plan(rows) for keyword in ("Python", "Pandas", "Arrow")
    )

"""Expose the warehouse tables in the Spark catalog so that users can query them by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, get, lit

from ladderworks.schemas import PRIMARY_KEYS, SCHEMAS


def create_tables(spark: SparkSession, database: str, location: str) -> None:
    """Create the database at ``location`` and both of its tables, skipping any that already exist."""
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION '{escaped}'",
        {"database": database},
    )
    for name in PRIMARY_KEYS:
        statement = f"CREATE TABLE IF NOT EXISTS IDENTIFIER(:table) ({SCHEMAS[name].toDDL()}) USING parquet"
        spark.sql(statement, {"table": f"{database}.{name}"})


def check_primary_key(rows: DataFrame, key: list[str]) -> None:
    """Raise ``ValueError`` on a null or duplicate key. Parquet tables cannot enforce primary key constraints."""
    violation_sql = " OR ".join(["count > 1", *[f"{column} IS NULL" for column in key]])
    violation = rows.groupBy(key).count().filter(violation_sql).first()
    if violation:
        raise ValueError(
            f"The primary key {key} is null or repeated, for instance in {violation.asDict()}"
        )


def load_table(database: str, name: str, rows: DataFrame) -> None:
    """Insert rows whose primary key is not yet in the table, so rerunning or resuming a load is idempotent."""
    table = f"{database}.{name}"
    new_rows = rows.join(
        rows.sparkSession.table(table), PRIMARY_KEYS[name], "left_anti"
    )
    new_rows.select(SCHEMAS[name].names).write.insertInto(table)


def profile_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    """Return one row per column with its data type and row, null and distinct counts, computed in a single scan."""
    table = spark.table(f"{database}.{name}")
    cast_exprs = [
        (
            f"string(unix_micros({column}))"
            if data_type == "timestamp"
            else f"string({column})"
        )
        for column, data_type in table.dtypes
    ]
    unpivoted = table.selectExpr(
        f"posexplode(array({', '.join(cast_exprs)})) AS (position, value)"
    )
    # Add a zero-count row per column so that every column is reported even if the table is empty.
    placeholders = spark.range(len(cast_exprs), numPartitions=1).selectExpr(
        "int(id)", "string(NULL)", "0L"
    )
    counts = (
        unpivoted.groupBy("position", "value")
        .count()
        .union(placeholders)
        .groupBy("position")
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr("count(value) AS distinct_count"),
        )
    )
    return counts.select(
        lit(name).alias("table_name"),
        get(lit(table.columns), "position").alias("column_name"),
        expr("position + 1 AS column_position"),
        get(lit([data_type for _, data_type in table.dtypes]), "position").alias(
            "data_type"
        ),
        "row_count",
        "null_count",
        "distinct_count",
    )

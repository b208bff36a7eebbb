"""Initial creation and loading of the stored tables."""

import uuid
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from ladderworks.schemas import PRIMARY_KEYS
from ladderworks.session import run_concurrently
from ladderworks.sources.catalog import (
    check_primary_key,
    create_tables,
    load_table,
    profile_table,
)
from ladderworks.sources.database import Database
from ladderworks.sources.inputs import read_table
from ladderworks.sources.scratch import new_scratch_path


def table_bootstrap(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    database: str | None = None,
    runs: int = 1,
) -> DataFrame:
    """Create a catalog database with both typed tables, load the existing rows, and profile the tables.

    With ``runs`` > 1, the counts read back from the catalog also verify that the setup is idempotent: no rows are
    lost or duplicated. If ``database`` is omitted, its name is derived from ``data_dir`` and ``output_dir``, so
    repeated calls reuse the same database.
    """
    database = (
        database
        or f"ladderworks_{uuid.uuid5(uuid.NAMESPACE_URL, repr((data_dir, output_dir))).hex[:12]}"
    )
    location = (
        f"{output_dir}/{database}.db"
        if output_dir
        else new_scratch_path(spark, "database")
    )
    tables = {name: read_table(spark, data_dir, name) for name in PRIMARY_KEYS}
    run_concurrently(
        spark,
        *[
            partial(check_primary_key, df, PRIMARY_KEYS[name])
            for name, df in tables.items()
        ],
    )
    for _ in range(runs):
        create_tables(spark, database, location)
        run_concurrently(
            spark,
            *[partial(load_table, database, name, df) for name, df in tables.items()],
        )
    return reduce(
        DataFrame.unionByName, [profile_table(spark, database, name) for name in tables]
    )


def import_database(
    database: Database, data_dir: str, ladder_id: int | None = None
) -> None:
    """Copy both tables from an existing relational database into ``data_dir`` as the initial state for the loads.

    Fails instead of overwriting tables that already exist in the directory.
    """
    for name in PRIMARY_KEYS:
        database.read(name, ladder_id).write.parquet(f"{data_dir}/{name}.parquet")

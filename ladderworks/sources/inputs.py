"""Readers for the feeds and tables in a data directory."""

from functools import reduce
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from ladderworks.schemas import PRIMARY_KEYS, SCHEMAS
from ladderworks.sources import files
from ladderworks.sources.landing import Landing
from ladderworks.sources.tables import Table


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a feed or a stored table with its declared schema, from the first source that exists:

    * ``<data_dir>/<name>``, if a load has published it there, so that reports reflect the latest load;
    * ``<data_dir>/<name>.parquet``, a Parquet file or folder;
    * ``<data_dir>/<name>.json``, a JSON Lines file or folder.

    A published feed, as produced by an erasure, is unioned with any files that have landed since. Raises
    ``FileNotFoundError`` if no source exists.
    """
    table = Table(spark, f"{data_dir}/{name}")
    dfs = [table.read().select(SCHEMAS[name].names)] if table.exists() else []
    if not (dfs and name in PRIMARY_KEYS):
        landings = (
            Landing(spark, data_dir, file_format)
            for file_format in files.FORMAT_OPTIONS
        )
        dfs += islice(
            (
                landing.read(name)
                for landing in landings
                if files.exists(spark, landing.path(name))
            ),
            1,
        )
    if not dfs:
        raise FileNotFoundError(
            f"{data_dir} holds neither {name}.parquet nor {name}.json"
        )
    return reduce(DataFrame.union, dfs)


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read each named feed or table with :func:`read_table`."""
    return [read_table(spark, data_dir, name) for name in names]

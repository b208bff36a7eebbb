"""DataFrame helpers shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, explode, inline, lit, xxhash64

from ladderworks.sources import files

SMALLEST_ID, LARGEST_ID = -(2**63), 2**63 - 1
ROW_KEY = ["id_key", "text_key"]

_STASH_PREFIX = ":"
_MAX_REPARTITION_BYTES = 256 * 2**20


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, repartitioning small tables that have too few files to use all cores."""
    path = f"{data_dir}/{name}.parquet"
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    file_count, total_bytes = files.get_file_count_and_size(spark, path)
    return (
        df.repartition(parallelism)
        if file_count < parallelism and total_bytes < _MAX_REPARTITION_BYTES
        else df
    )


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def id_key(column: str = "doc_id", null_as: int = SMALLEST_ID) -> Column:
    """Convert an integer id column to a non-null bigint join key."""
    return coalesce(col(column).cast("long"), lit(null_as))


def row_key(null_id_as: int = SMALLEST_ID) -> list[Column]:
    """Return the ``ROW_KEY`` columns, used to join results back to their text even if ids are null or duplicated."""
    return [
        id_key(null_as=null_id_as).alias("id_key"),
        xxhash64("text").alias("text_key"),
    ]


def once(column: Column) -> Column:
    """Wrap ``column`` so that Spark evaluates it only once per row when it is selected.

    Spark inlines an ordinary projection into the filters and lambdas that use it, but never inlines a generator.
    """
    return explode(array(column))


def stash_columns(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Prefix all input columns to avoid name collisions, and append ``columns``."""
    extended_df = df.select("*", *columns)
    stashed_names = [
        f"{position}{_STASH_PREFIX}{name}" for position, name in enumerate(df.columns)
    ]
    return extended_df.toDF(*stashed_names, *extended_df.columns[len(stashed_names) :])


def stashed_name(df: DataFrame, name: str) -> str:
    """Return the name that :func:`stash_columns` gives to column ``name`` of ``df``."""
    position = [column.lower() for column in df.columns].index(name)
    return f"{position}{_STASH_PREFIX}{df.columns[position]}"


def stashed_column(df: DataFrame, name: str) -> Column:
    """Return a reference to column ``name`` by its :func:`stashed_name`."""
    return col(stashed_name(df, name))


def restore_columns(df: DataFrame, *new_columns: str) -> DataFrame:
    """Restore the columns from :func:`stash_columns` and keep ``new_columns``, which replace any of the same name."""
    columns, remaining = [], list(new_columns)
    for column in df.columns:
        _, is_stashed, name = column.partition(_STASH_PREFIX)
        if name.lower() in remaining:
            columns.append(remaining.pop(remaining.index(name.lower())))
        elif is_stashed and name.lower() not in new_columns:
            columns.append(col(f"`{column.replace('`', '``')}`").alias(name))
    return df.select(*columns, *remaining)


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate ``struct_col`` once per row and add its fields as columns."""
    expanded_df = stash_columns(df, inline(array(struct_col)))
    return restore_columns(expanded_df, *expanded_df.columns[len(df.columns) :])

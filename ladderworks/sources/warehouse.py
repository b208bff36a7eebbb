"""The warehouse directory where load jobs publish their tables."""

from contextlib import suppress
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from ladderworks.schemas import FACT_KEY, SCHEMAS
from ladderworks.sources.inputs import read_table
from ladderworks.sources.ranges import Extent, RangedTable
from ladderworks.sources.scratch import new_scratch_path
from ladderworks.sources.tables import Table, empty_frame


class Warehouse:
    """Provides access to the two stored tables, the quarantine and the published reports under ``root``.

    New ``players`` and ``participant_stats`` tables are seeded from ``import_dir``, or start empty. In addition to
    their declared columns, both store the ``fetch_seq`` of the last response that wrote each row. Facts also store the
    ``first_seq`` of the response that created the row, if any. This allows responses to be loaded in any order.
    """

    def __init__(self, spark: SparkSession, root: str, import_dir: str | None = None):
        self.spark = spark
        self.root = root
        self.import_dir = import_dir

    @classmethod
    def for_run(
        cls, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> "Warehouse":
        """Return the warehouse at ``output_dir``, defaulting to a new one in the shared scratch directory."""
        return cls(spark, output_dir or new_scratch_path(spark, "warehouse"), data_dir)

    @cached_property
    def players(self) -> RangedTable:
        """The leaderboard table. Writing a ladder replaces all of its existing rows."""
        return self.ranged(
            "players",
            "ladder_id",
            self._initial("players", "fetch_seq"),
            identity=["ladder_id"],
        )

    @cached_property
    def facts(self) -> RangedTable:
        """The fact table. Its files are sorted by match and have Bloom filters for player lookups."""
        initial = self._initial("participant_stats", "fetch_seq", "first_seq")
        return self.ranged(
            "participant_stats",
            "match_id",
            initial,
            identity=FACT_KEY,
            lookup_columns=["puuid"],
        )

    def read_players(self) -> DataFrame:
        return self.players.read().drop("fetch_seq")

    def read_facts(self) -> DataFrame:
        return self.facts.read().drop("fetch_seq", "first_seq")

    def table(
        self, name: str, initial: DataFrame | None = None, file_format: str = "parquet"
    ) -> Table:
        return Table(self.spark, f"{self.root}/{name}", initial, file_format)

    def ranged(
        self,
        name: str,
        key: str,
        initial: DataFrame | StructType | str,
        **layout: list[str],
    ) -> RangedTable:
        """Return a table range-partitioned by ``key``, seeded from ``initial`` (or empty if that is a schema)."""
        return RangedTable(self.spark, f"{self.root}/{name}", key, initial, **layout)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and read it back."""
        table = self.table(name)
        table.replace(df)
        return table.read()

    def quarantine(
        self,
        feed: str,
        rejected_df: DataFrame,
        record_key: str = "fetch_seq",
        extent: Extent | None = None,
    ) -> Table:
        """Append rejected records to the feed's quarantine table, skipping any that are already quarantined."""
        table = self.ranged(f"quarantine/{feed}", record_key, rejected_df.schema)
        table.append_missing(rejected_df, extent)
        return table

    def imported(self, name: str) -> DataFrame:
        """Read a feed or stored table from ``import_dir``, or return an empty DataFrame if it is not found."""
        if self.import_dir:
            with suppress(FileNotFoundError):
                return read_table(self.spark, self.import_dir, name)
        return empty_frame(self.spark, SCHEMAS[name])

    def _initial(self, name: str, *sequence_columns: str) -> DataFrame:
        return self.imported(name).withColumns(
            dict.fromkeys(sequence_columns, expr("CAST(NULL AS BIGINT)"))
        )

"""The landing zone where fetchers and collectors write their raw files."""

from pyspark.sql import DataFrame, SparkSession

from ladderworks.schemas import SCHEMAS
from ladderworks.sources import files
from ladderworks.sources.scratch import new_scratch_path

# By default, Spark silently skips files that are over a week older than the latest file it has seen.
_UNLIMITED_MAX_FILE_AGE = "1000000d"


class Landing:
    """A landing zone with one Parquet or JSON Lines folder per feed, named ``<feed>.parquet`` or ``<feed>.json``.

    Streams process a backlog in micro-batches limited by either ``files_per_batch`` or ``bytes_per_batch``. The byte
    limit bounds the work per batch even when file sizes vary. A file over that limit gets its own batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        file_format: str = "parquet",
        files_per_batch: int | None = None,
        bytes_per_batch: int | None = None,
    ):
        if files_per_batch and bytes_per_batch:
            raise ValueError(
                "A batch can be limited by files or by bytes, but not by both"
            )
        self.spark = spark
        self.root = root
        self.file_format = file_format
        self.files_per_batch = files_per_batch
        self.bytes_per_batch = bytes_per_batch
        self._options = files.FORMAT_OPTIONS[file_format]

    @classmethod
    def scratch(cls, spark: SparkSession, file_format: str = "parquet") -> "Landing":
        """Return a new, empty landing zone in the shared scratch directory."""
        return cls(spark, new_scratch_path(spark, "landing"), file_format)

    def path(self, feed: str) -> str:
        return f"{self.root}/{feed}.{self.file_format}"

    def deliver(self, feed: str, df: DataFrame) -> None:
        """Append records to a feed as new files."""
        df.write.save(self.path(feed), self.file_format, "append", **self._options)

    def read(self, feed: str) -> DataFrame:
        """Read all of a feed's landed files. Malformed records raise an error instead of being parsed as nulls."""
        return self.spark.read.load(
            self.path(feed),
            self.file_format,
            SCHEMAS[feed],
            mode="FAILFAST",
            **self._options,
        )

    def stream(self, feed: str) -> DataFrame:
        """Stream a feed, oldest files first. Late-arriving files are read regardless of their modification time."""
        files.make_folder(self.spark, self.path(feed))
        reader = self.spark.readStream.options(
            mode="FAILFAST", maxFileAge=_UNLIMITED_MAX_FILE_AGE, **self._options
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        if self.bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", self.bytes_per_batch)
        return reader.load(self.path(feed), self.file_format, SCHEMAS[feed])

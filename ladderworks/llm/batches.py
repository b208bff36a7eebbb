"""Helpers for operators that process Arrow batches of text on executors."""

from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python workers at 4 MB, unless the session already sets a limit.

    Splitting text uses about 20 times its size in memory, so Spark's default of 64 MB is too large.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, "4m")


def iter_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return (text.decode(errors="replace") for text in iter_bytes(texts))


def portions(
    batch: pa.RecordBatch, row_costs: np.ndarray | pa.Array, target_cost: int
) -> Iterator[pa.RecordBatch]:
    """Split the batch at row boundaries into slices whose ``row_costs`` sum to roughly ``target_cost``."""
    bounds = [
        *np.flatnonzero(np.diff(np.cumsum(row_costs) // target_cost, prepend=-1)),
        len(batch),
    ]
    return (batch.slice(start, end - start) for start, end in pairwise(bounds))


def index_pieces(
    texts: Iterable[str], split: Callable[[str], list[str]]
) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Split texts into pieces and dictionary-encode them, so each distinct piece is processed only once.

    Returns the distinct pieces, the dictionary index of every piece in input order, and the start offset of each
    text followed by the total piece count.
    """
    piece_to_index = defaultdict(count().__next__)
    indices, offsets = array("i"), [0]
    for text in texts:
        indices.extend(map(piece_to_index.__getitem__, split(text)))
        offsets.append(len(indices))
    return list(piece_to_index), np.asarray(indices), np.array(offsets)

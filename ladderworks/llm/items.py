"""Split benchmark items and search queries into blocks that are small enough to broadcast."""

import math
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod

Item = tuple[int | None, str]


class ItemBlocks:
    """Distinct pairs of ``item_id`` and non-null ``text``, hash-partitioned into blocks of about ``block_bytes``.

    There is always at least one block. Blocks are collected to the driver one at a time.
    """

    def __init__(self, items: DataFrame, block_bytes: int) -> None:
        self._items = (
            items.filter("text IS NOT NULL")
            .select(col("item_id").cast("long"), "text")
            .distinct()
        )
        total_bytes = self._items.agg(F.sum(octet_length("text") + 8)).first()[0] or 0
        self._count = max(1, math.ceil(total_bytes / block_bytes))

    def __len__(self) -> int:
        return self._count

    def __iter__(self) -> Iterator[list[Item]]:
        block_id = pmod(F.hash("item_id", "text"), lit(self._count))
        return (
            [tuple(row) for row in self._items.filter(block_id == i).collect()]
            for i in range(self._count)
        )

"""Near-duplicate detection with SimHash: find texts whose 64-bit fingerprints are within a small Hamming distance.

Fingerprints are deduplicated first. Two fingerprints within distance ``r`` match on at least one of ``r + 1`` disjoint
bands of bits, so only those that share a band are compared. Oversized buckets are split recursively in the same way,
on the bits that vary within the bucket. No matching pair is missed, and no task holds a large bucket.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    explode,
    expr,
    lit,
    nullif,
    row_number,
    sequence,
    struct,
    to_json,
    transform,
)
from xxhash import xxh64_intdigest

from ladderworks.llm.batches import iter_bytes, limit_batch_bytes
from ladderworks.llm.bit_planes import close_pairs
from ladderworks.llm.frames import (
    LARGEST_ID,
    ROW_KEY,
    stashed_name,
    once,
    restore_columns,
    row_key,
    stash_columns,
)
from ladderworks.operators.bloom import BloomFilter
from ladderworks.operators.graphs import connected_components
from ladderworks.operators.skew import find_hot_keys, skew_join
from ladderworks.sources.scratch import stage

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_ROWS = 1024

_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` (bigint) and ``component_id``, the smallest id in its cluster.

    Words are split on ASCII whitespace, with A-Z lowercased. A fingerprint bit is set if it is set in the XXH64 of
    more than half of the text's shingles of ``shingle_words`` words; a shorter text is one shingle. Clusters are the
    connected components of fingerprints within Hamming distance ``max_distance``. ``bucket_rows`` limits how many
    fingerprints are compared pairwise at once, and does not affect the result.

    Null, empty and blank texts have fingerprint 0 and are clustered normally. Long texts are not truncated. Duplicate
    rows are preserved, and sharing an id does not put rows in the same cluster. ``component_id`` is null only if all
    ids in the cluster are null. Empty input gives empty output. Other columns are ignored.
    """
    hashed = _fingerprinted(docs, shingle_words)
    clusters = stage(
        _cluster_fingerprints(hashed, max_distance, bucket_rows).select(
            "fingerprint", "component.id_key"
        )
    )
    hot_keys = find_hot_keys(hashed, ["fingerprint"], hashed.count())
    labelled = skew_join(
        hashed.select("doc_id", "fingerprint"), clusters, ["fingerprint"], hot=hot_keys
    )
    component_id = coalesce(nullif(col("id_key"), lit(LARGEST_ID)), "doc_id")
    return labelled.select("doc_id", "fingerprint", component_id.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by :func:`near_duplicate_groups`.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by text hash, then by the other columns.
    Apart from Bloom filter false positives, text is shuffled only for rows that are dropped or have exact duplicates.
    """
    hashed = _fingerprinted(docs, shingle_words)
    clusters = _cluster_fingerprints(hashed, max_distance, bucket_rows)
    representatives = clusters.filter("node = component").selectExpr(
        "node.*", "true AS leads"
    )
    key_counts = (
        hashed.selectExpr(*ROW_KEY, "false AS leads")
        .unionByName(representatives)
        .groupBy(*ROW_KEY)
    )
    key_counts = key_counts.agg(
        expr("bool_or(leads) AS leads"), expr("count_if(NOT leads) AS repeats")
    )
    duplicate_keys = stage(key_counts.filter("NOT leads OR repeats > 1"))

    df = stash_columns(docs, *row_key(LARGEST_ID))
    bloom_filter = BloomFilter.of(duplicate_keys.select(ROW_KEY))
    # Without once(), the optimizer would infer constraints for every subset of the other columns.
    tiebreaker = once(
        to_json(struct("*").dropFields(f"`{stashed_name(docs, 'text')}`"))
    )
    row_num = row_number().over(Window.partitionBy(*ROW_KEY).orderBy("others"))
    # Spark also applies the window limit before the shuffle, so each task emits a heavily duplicated row only once.
    deduped = (
        bloom_filter.passed(df)
        .withColumn("others", tiebreaker)
        .withColumn("place", row_num)
        .filter("place = 1")
    )
    retained = deduped.join(duplicate_keys, ROW_KEY, "left").filter(
        "leads IS NOT FALSE"
    )
    return restore_columns(bloom_filter.stopped(df)).union(restore_columns(retained))


def _fingerprinted(docs: DataFrame, shingle_words: int) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    limit_batch_bytes(docs.sparkSession)

    @arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_fingerprint(text, shingle_words) for text in iter_bytes(texts)],
            pa.int64(),
        )

    return stage(
        docs.select(
            "doc_id",
            *row_key(LARGEST_ID),
            compute_fingerprints("text").alias("fingerprint"),
        )
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = np.fromiter(
        map(xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), np.uint64
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0])


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Return each distinct ``fingerprint`` with its smallest row key (``node``) and its cluster's (``component``)."""
    if max_distance < 0 or bucket_rows < 2**max_distance:
        raise ValueError(
            "max_distance must not be negative, and bucket_rows must be at least 2 ** max_distance"
        )
    nodes = stage(
        fingerprints.groupBy("fingerprint").agg(F.min(struct(*ROW_KEY)).alias("node"))
    )
    node_type = nodes.schema["node"].dataType.simpleString()
    edges = (
        _build_bounded_buckets(nodes, max_distance + 1, bucket_rows)
        .repartition("bucket")
        .sortWithinPartitions("bucket", "node")
        .mapInArrow(
            partial(_spanning_edges, max_distance),
            f"node {node_type}, root {node_type}",
        )
    )
    labelled = nodes.join(connected_components(edges), "node", "left")
    return labelled.withColumn("component", coalesce("component", "node"))


def _build_bounded_buckets(nodes: DataFrame, bands: int, bucket_rows: int) -> DataFrame:
    """Replicate nodes into buckets of at most ``bucket_rows``; any two within distance ``bands - 1`` share a bucket."""
    masks = (
        nodes.sparkSession.sql("SELECT -1L AS bits")
        .select(_round_robin_masks(col("bits"), bands))
        .first()[0]
    )
    pending = _split_buckets(
        nodes.withColumns(
            {"bucket": expr("0L"), "masks": lit(masks).cast("array<bigint>")}
        )
    )
    finalized = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = pending.groupBy("bucket").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        oversized = bucket_stats.filter(col("size") > bucket_rows)
        oversized = stage(
            oversized.select(
                "bucket", _round_robin_masks(col("varying"), bands).alias("masks")
            )
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, pending)
        with_masks = stage(skew_join(pending, oversized, ["bucket"], "left"))
        finalized.append(with_masks.filter("masks IS NULL").drop("masks"))
        pending = _split_buckets(with_masks.filter("masks IS NOT NULL"))


def _round_robin_masks(bits: Column, bands: int) -> Column:
    """Distribute the set bits of ``bits`` round-robin across ``bands`` masks."""
    single_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: bit.bitwiseAND(bits) != 0)

    def build_mask(band: Column) -> Column:
        return aggregate(
            F.filter(set_bits, lambda _, i: i % bands == band),
            expr("0L"),
            lambda acc, x: acc + x,
        )

    return transform(sequence(lit(0), lit(bands - 1)), build_mask)


def _split_buckets(df: DataFrame) -> DataFrame:
    exploded = df.withColumn("mask", explode("masks"))
    return exploded.selectExpr(
        "xxhash64(bucket, mask, fingerprint & mask) AS bucket", "fingerprint", "node"
    )


def _spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from each node to the first node of its component within the bucket, at most one per row."""
    for batch in _rebatch_by_bucket(batches):
        buckets = batch["bucket"].to_numpy()
        hashes = batch["fingerprint"].to_numpy().view(np.uint64)
        roots = _find_component_roots(
            len(batch),
            *close_pairs(
                hashes, np.searchsorted(buckets, buckets, "right"), max_distance
            ),
        )
        non_roots = np.flatnonzero(roots != np.arange(len(batch)))
        yield pa.record_batch(
            {
                "node": batch["node"].take(non_roots),
                "root": batch["node"].take(roots[non_roots]),
            }
        )


def _rebatch_by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Realign batch boundaries so that no bucket spans multiple batches. The input must be sorted by bucket."""
    carryover = []
    for batch in batches:
        combined = pa.concat_batches([*carryover, batch])
        buckets = combined["bucket"].to_numpy()
        last_bucket_start = np.searchsorted(buckets, buckets[-1])
        carryover = [combined.slice(last_bucket_start)]
        if last_bucket_start:
            yield combined.slice(0, last_bucket_start)
    yield from carryover


def _find_component_roots(
    count: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest index connected to each of ``count`` nodes, using union-find over the given edges."""
    roots = np.arange(count)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots

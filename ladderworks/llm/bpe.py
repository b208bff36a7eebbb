"""Byte-level byte-pair encoding (BPE) and lossless decoding with a given vocabulary. Neither requires a shuffle."""

import base64
import os
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, struct

from ladderworks.llm.batches import limit_batch_bytes
from ladderworks.llm.frames import expand_struct
from ladderworks.llm.merge_trees import (
    NO_PAIR,
    NO_TOKEN,
    merge_many,
    encode_piece,
    tree_width,
)
from ladderworks.llm.pieces import SPLIT_PATTERN, split_texts

# Below this many trees, a vectorized merge step is slower than processing each tree individually.
_MIN_VECTORIZED_TREES = 48
_LEAVES_PER_BATCH = 2**16


def load_ranks(
    filename: str = "byte_bpe_50k.tiktoken", folder: str | None = None
) -> dict[bytes, int]:
    """Load a vocabulary file with one Base64 token and its rank per line. ``folder`` defaults to ``$TOKENIZER_DIR``."""
    lines = (
        Path(folder or os.environ["TOKENIZER_DIR"], filename).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


def encode(
    docs: DataFrame, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add ``token_ids`` by tokenizing the full ``text``, encoding each match of ``split_pattern`` independently.

    A piece found in the vocabulary becomes a single token. Otherwise, the lowest-ranked adjacent pair (leftmost on
    ties) is merged until no merges remain. There are no special tokens: such strings are encoded as ordinary text.

    Null and empty texts produce no tokens, and a long text with no split points takes O(n log n). Rows are encoded
    independently, so duplicate rows, null ids and empty tables need no special handling. An existing ``token_ids``
    column is overwritten; other columns are preserved.
    """
    encoder = _make_encoder(docs.sparkSession, ranks, split_pattern)
    return expand_struct(
        docs, struct(arrow_udf(encoder, "array<int>")("text").alias("token_ids"))
    )


def decode(df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``decoded`` by decoding ``token_ids`` to bytes. A partial token sequence may not decode to valid UTF-8.

    An empty array decodes to empty bytes. The result is null if the array is null or contains a null or unknown id.
    An existing ``decoded`` column is overwritten; other columns are preserved.
    """
    decoder = _make_decoder(df.sparkSession, ranks)
    return expand_struct(
        df, struct(arrow_udf(decoder, "binary")("token_ids").alias("decoded"))
    )


def encode_and_decode(
    docs: DataFrame, ranks: Mapping[bytes, int], split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode` in a single UDF, using one Python worker per task instead of two.

    Also adds ``packed_ids``: the ids as little-endian 32-bit integers, for training data loaders to memory-map.
    """
    encoder = _make_encoder(docs.sparkSession, ranks, split_pattern)
    decoder = _make_decoder(docs.sparkSession, ranks)

    @arrow_udf("token_ids array<int>, packed_ids binary, decoded binary")
    def round_trip(texts: pa.Array) -> pa.Array:
        id_lists = encoder(texts)
        packed = pa.array(
            (ids.values.to_numpy().astype("<u4").tobytes() for ids in id_lists),
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [id_lists, packed, decoder(id_lists)],
            ["token_ids", "packed_ids", "decoded"],
        )

    return expand_struct(docs, round_trip("text"))


def _make_encoder(
    spark: SparkSession, ranks: Mapping[bytes, int], split_pattern: str
) -> Callable[[pa.Array], pa.Array]:
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must have a token for every byte")
    limit_batch_bytes(spark)
    lookup_tables = spark.sparkContext.broadcast(
        (dict(ranks), _build_pair_table(ranks))
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        pieces = split_texts(texts, split_pattern)
        dict_encoded = pieces.values.dictionary_encode()
        tokens = _encode_pieces(
            dict_encoded.dictionary.to_pylist(), *lookup_tables.value
        ).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(
            tokens.offsets.take(pieces.offsets), tokens.values
        )

    return encode_batch


def _make_decoder(
    spark: SparkSession, ranks: Mapping[bytes, int]
) -> Callable[[pa.Array], pa.Array]:
    limit_batch_bytes(spark)
    token_by_rank = {rank: token for token, rank in ranks.items()}
    unknown_id = max(token_by_rank) + 1
    vocabulary = spark.sparkContext.broadcast(
        pa.array(map(token_by_rank.get, range(unknown_id + 1)), pa.binary())
    )

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.values.fill_null(unknown_id).to_numpy()
        tokens = vocabulary.value.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(id_lists.offsets, tokens), b""
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)

    return decode_batch


def _build_pair_table(ranks: Mapping[bytes, int]) -> np.ndarray:
    """Build a two-row merge table: sorted pair keys (``left << 32 | right``) and merged ranks, ending in a sentinel."""
    pairs = [
        (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
        for token, rank in ranks.items()
        for split in range(1, len(token))
        if token[:split] in ranks and token[split:] in ranks
    ]
    return np.array([*sorted(pairs), (2**63 - 1, NO_PAIR)]).T.copy()


def _encode_pieces(
    pieces: list[bytes], ranks: Mapping[bytes, int], pair_table: np.ndarray
) -> pa.ListArray:
    """Return the token ids of each piece, vectorizing the merges when enough pieces share a tree width."""
    single_tokens = {}
    indices_by_width = defaultdict(list)
    for index, piece in enumerate(pieces):
        if piece in ranks:
            single_tokens[index] = [ranks[piece]]
        else:
            indices_by_width[tree_width(len(piece))].append(index)

    chunks = [pa.array(single_tokens.values(), pa.list_(pa.int32()))]
    for width, indices in indices_by_width.items():
        for batch in batched(
            map(pieces.__getitem__, indices), max(1, _LEAVES_PER_BATCH // width)
        ):
            if len(batch) < _MIN_VECTORIZED_TREES:
                chunks.append(
                    pa.array(
                        [encode_piece(piece, ranks) for piece in batch],
                        pa.list_(pa.int32()),
                    )
                )
            else:
                chunks.append(_merge_vectorized(batch, width, ranks, pair_table))
    return pa.concat_arrays(chunks).take(
        np.argsort(
            np.fromiter(chain(single_tokens, *indices_by_width.values()), np.int64)
        )
    )


def _merge_vectorized(
    pieces: Sequence[bytes],
    width: int,
    ranks: Mapping[bytes, int],
    pair_table: np.ndarray,
) -> pa.ListArray:
    pair_keys, merged_ranks = pair_table

    def lookup_pair_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left << 32 | right
        indices = np.searchsorted(pair_keys, keys)
        return np.where(pair_keys[indices] == keys, merged_ranks[indices], NO_PAIR)

    byte_tokens = np.array([ranks[bytes([byte])] for byte in range(256)])
    lengths = np.fromiter(map(len, pieces), np.int64)
    tokens = np.full((len(pieces), width), NO_TOKEN)
    tokens[np.arange(width) < lengths[:, None]] = byte_tokens[
        np.frombuffer(b"".join(pieces), np.uint8)
    ]
    tokens = merge_many(tokens, lookup_pair_ranks)
    token_mask = tokens != NO_TOKEN
    offsets = np.concatenate([[0], np.cumsum(token_mask.sum(axis=1))])
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), tokens[token_mask].astype(np.int32)
    )

import random
import struct
from hashlib import sha256
from itertools import batched, chain, product

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ladderworks.llm import bpe
from ladderworks.llm.merge_trees import encode_piece
from ladderworks.llm.pieces import split_texts
from ladderworks.llm.queries import token_digests
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    get_physical_plan,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import collect_tuples

FRAGMENTS = [*"''  \n\t\x00\x1c\x85\u2028stmdrevlS7²!é語😀", "'re", "'ve", "'ll", "'s"]


@pytest.fixture(scope="module")
def ranks():
    return bpe.load_ranks()


@pytest.fixture(scope="module")
def unsplit_encoder(ranks):
    return make_tiktoken_encoder(ranks, r"(?s).+")


def make_tiktoken_encoder(ranks, pattern: str = bpe.SPLIT_PATTERN):
    return tiktoken.Encoding(
        "test", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@settings(deadline=None, max_examples=300)
@given(text=st.text("aaeeht =-é語", min_size=1, max_size=150))
def test_encode_piece_matches_tiktoken(ranks, unsplit_encoder, text):
    assert text.encode() in ranks or encode_piece(
        text.encode(), ranks
    ) == unsplit_encoder(text)


@settings(deadline=None, max_examples=1000)
@given(
    st.lists(
        st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        max_size=5,
    )
)
def test_batch_split_matches_per_text_regex_split(texts):
    expected = [
        [piece.encode() for piece in regex.findall(bpe.SPLIT_PATTERN, text or "")]
        for text in texts
    ]
    assert split_texts(pa.array(texts, pa.string())).to_pylist() == expected


def test_encode_supports_custom_split_pattern(spark, ranks):
    pattern = r"(\p{N}{1,3})|[^\p{N}]+"
    texts = ["in 1234567 ways", "", "é 12"]
    encoded_df = bpe.encode(documents(spark, list(enumerate(texts))), ranks, pattern)
    assert collect_tuples(encoded_df, "doc_id", "token_ids") == list(
        enumerate(map(make_tiktoken_encoder(ranks, pattern), texts))
    )


def test_equal_rank_pairs_merge_leftmost_first(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 300}
    encoded_df = bpe.encode(documents(spark, [(0, "aaa"), (1, "a" * 201)]), ranks)
    assert [ids for _, ids in collect_tuples(encoded_df, "doc_id", "token_ids")] == [
        [300, 97],
        [300] * 100 + [97],
    ]

    suffixes = list(product(b"bcdefghijk", repeat=2))
    multi_piece_df = bpe.encode(
        documents(spark, [(0, "".join(f" aaa{b:c}{c:c}" for b, c in suffixes))]), ranks
    )
    assert multi_piece_df.first().token_ids == [
        token for suffix in suffixes for token in (32, 300, 97, *suffix)
    ]


@pytest.mark.parametrize(
    "vocabulary", ["byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"]
)
def test_edge_case_texts_match_tiktoken_and_round_trip(spark, vocabulary):
    ranks = bpe.load_ranks(vocabulary)
    rng = random.Random(1)
    alphabet = [
        *"aeht  \n\r\t\x00\x1c\x85\xa0 　́'sSll09²٣!.=éßЖ語😀",
        "<|endoftext|>",
        "=" * 31,
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(1500)]
    texts += [
        None,
        "",
        "again",
        "again",
        "ab" * 32,
        "ab" * 32 + "a",
        "".join(rng.choices("the", k=150_000)),
    ]
    rows = [(n % 100 or None, text) for n, text in enumerate(texts)]
    result_df = bpe.decode(
        bpe.encode(with_clashing_columns(documents(spark, rows)), ranks), ranks
    )

    reference_encoder = make_tiktoken_encoder(ranks)
    actual = result_df.select("text", "token_ids", "decoded").collect()
    assert len(actual) == len(texts)
    for text, token_ids, decoded in actual:
        assert (token_ids, decoded) == (
            reference_encoder(text or ""),
            (text or "").encode(),
        )
    assert_extra_columns_preserved(
        result_df.filter("length(text) < 9"), "token_ids", "decoded"
    )


def test_long_text_without_spaces_matches_tiktoken(spark, ranks):
    rng = random.Random(2)
    kana = list(map(chr, range(0x3041, 0x3094)))
    text = "。".join(
        "".join(rng.choices(kana, k=rng.randint(10, 170))) for _ in range(1000)
    )
    assert bpe.encode(
        documents(spark, [(1, text)]), ranks
    ).first().token_ids == make_tiktoken_encoder(ranks)(text)


def test_unicode_character_splitting_matches_tiktoken(spark, ranks):
    # A contraction is one token after a letter or a number; any other character is grouped with the apostrophe.
    characters = map(chr, chain(range(0xD800), range(0xE000, 0x40000)))
    texts = ["'s".join(batch) for batch in batched(characters, 4096)]
    encoded_df = bpe.encode(documents(spark, list(enumerate(texts))), ranks)
    reference_encoder = make_tiktoken_encoder(ranks)
    assert [
        doc_id
        for doc_id, ids in collect_tuples(encoded_df, "doc_id", "token_ids")
        if ids != reference_encoder(texts[doc_id])
    ] == []


def test_decode_returns_null_for_invalid_token_ids(spark, ranks):
    token_id_lists = [
        [ranks[b"a"], ranks[b"\xff"]],
        [],
        None,
        [None],
        [-1],
        [len(ranks)],
        [1, 10**9],
    ]
    decoded_df = bpe.decode(
        table(
            spark, "n int, token_ids array<int>", list(enumerate(token_id_lists))
        ).coalesce(1),
        ranks,
    )
    assert [value for _, value in collect_tuples(decoded_df, "n", "decoded")] == [
        b"a\xff",
        b"",
        *[None] * 5,
    ]


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, ranks, rows):
    assert bpe.decode(bpe.encode(documents(spark, rows), ranks), ranks).collect() == [
        (1, None, [], b"")
    ] * len(rows)


def test_rejects_vocabulary_with_missing_bytes(spark):
    with pytest.raises(ValueError):
        bpe.encode(documents(spark, []), {b"a": 0})


def test_token_digests_match_tiktoken_and_encode_once(spark, sample_dir, ranks):
    reference_encoder = make_tiktoken_encoder(ranks)
    expected = []
    for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids = reference_encoder(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(packed).hexdigest(),
                sha256(text.encode()).hexdigest(),
            )
        )
    digests_df = token_digests(spark, sample_dir)
    assert get_physical_plan(digests_df).count("ArrowEvalPython") == 1
    assert collect_tuples(digests_df) == sorted(expected)

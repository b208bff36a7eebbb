import random
import re
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import explode, lit
from xxhash import xxh64_intdigest

from ladderworks.llm import simhash
from ladderworks.llm.bit_planes import close_pairs
from ladderworks.llm.queries import simhash_components
from ladderworks.llm.simhash import drop_near_duplicates, near_duplicate_groups
from ladderworks.sources.scratch import stage
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    generate_text,
    read_stored_rows,
    table,
    with_clashing_columns,
)
from tests.support import settings, collect_tuples


def reference_fingerprint(text: str | None, shingle_size: int = 3) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [
            words[i : i + shingle_size]
            for i in range(max(1, len(words) - shingle_size + 1))
        ]
        if words
        else []
    )
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    components = {}
    for root in sorted(fingerprints):
        queue = [] if root in components else [root]
        components.setdefault(root, root)
        for node in queue:
            neighbors = [
                n
                for n in fingerprints
                if n not in components
                and (fingerprints[node] ^ fingerprints[n]).bit_count() <= radius
            ]
            components |= dict.fromkeys(neighbors, root)
            queue += neighbors
    return components


def generate_clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate fingerprints, most within a small Hamming distance of an earlier one."""
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(0, 6)))
        fingerprints.append(
            rng.choice(fingerprints) ^ flip_mask
            if rng.random() < 0.95
            else rng.getrandbits(64)
        )
    return fingerprints


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4, 7, 9])
def test_bit_sliced_comparison_matches_brute_force_hamming_distance(radius):
    fingerprints = generate_clustered_fingerprints(radius, 330)
    bucket_ends = np.repeat([1, 64, 70, 71, 330], [1, 63, 6, 1, 259])
    actual = zip(
        *(
            indices.tolist()
            for indices in close_pairs(
                np.array(fingerprints, np.uint64), bucket_ends, radius
            )
        )
    )
    pairs = [(i, j) for i in range(330) for j in range(i + 1, bucket_ends[i])]
    assert sorted(actual) == [
        (i, j)
        for i, j in pairs
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= radius
    ]


@pytest.mark.parametrize("radius, bucket_rows", [(3, 16), (1, 1024)])
def test_components_match_reference_when_buckets_are_split_or_span_batches(
    spark, small_keys_are_hot, radius, bucket_rows
):
    fingerprints = dict(enumerate(generate_clustered_fingerprints(5, 400)))
    signed_fingerprints = (
        np.array(list(fingerprints.values()), np.uint64).view(np.int64).tolist()
    )
    schema = "doc_id long, id_key long, text_key long, fingerprint long"
    input_df = table(
        spark, schema, [(n, n, 0, value) for n, value in enumerate(signed_fingerprints)]
    )
    small_batches = settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    )
    with mock.patch.object(
        simhash, "_fingerprinted", return_value=input_df
    ), small_batches:
        groups_df = near_duplicate_groups(
            input_df, max_distance=radius, bucket_rows=bucket_rows
        )
        assert dict(
            collect_tuples(groups_df, "doc_id", "component_id")
        ) == reference_components(fingerprints, radius)


def test_sample_components_match_brute_force(spark, sample_dir):
    fingerprints = {
        n: reference_fingerprint(text)
        for n, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    }
    components = reference_components(fingerprints, 3)
    assert collect_tuples(simhash_components(spark, sample_dir)) == [
        (n, f"{fingerprints[n]:016x}", components[n]) for n in fingerprints
    ]


def test_document_revisions_are_grouped_transitively(spark):
    texts = {n: generate_text(1, 1500 + 6 * n) for n in range(40)}
    fingerprints = {n: reference_fingerprint(text) for n, text in texts.items()}
    components = reference_components(fingerprints, 3)
    assert any(
        (fingerprints[n] ^ fingerprints[root]).bit_count() > 3
        for n, root in components.items()
    )
    groups_df = near_duplicate_groups(documents(spark, list(texts.items())))
    assert dict(collect_tuples(groups_df, "doc_id", "component_id")) == components


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one\vTWO",
        "É é\xa0x\x1cy z w",
        "a b c d",
        "a a a a a",
        generate_text(1, 70_000),
    ]
    groups_df = near_duplicate_groups(
        with_clashing_columns(documents(spark, list(enumerate(texts))))
    )
    actual = collect_tuples(groups_df)
    assert [value % 2**64 for _, value, _ in actual] == [
        reference_fingerprint(text) for text in texts
    ]
    assert [component for _, _, component in actual] == [0, 0, 0, 3, 4, 5, 6, 7, 8]


NULL_AND_DUPLICATE_ID_ROWS = [
    (None, "aa"),
    (7, "AA"),
    (7, "AA"),
    (7, "bb"),
    (3, "bb "),
    (None, "cc"),
    (None, "dd"),
    (None, "dd"),
]


def test_null_and_duplicate_ids_do_not_merge_components(spark):
    groups_df = near_duplicate_groups(documents(spark, NULL_AND_DUPLICATE_ID_ROWS))
    expected = [(None, None)] * 3 + [(None, 7), (3, 3), (7, 3), (7, 7), (7, 7)]
    assert collect_tuples(groups_df, "doc_id", "component_id") == expected


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(documents(spark, NULL_AND_DUPLICATE_ID_ROWS))
    )
    assert collect_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "cc"),
        (None, "dd"),
        (3, "bb "),
        (7, "AA"),
    ]
    assert_extra_columns_preserved(deduplicated_df)


def test_deduplication_handles_wide_tables(spark):
    extra_columns = [f"id + {n} AS c{n}" for n in range(60)]
    docs_df = spark.range(4).selectExpr(
        "id AS doc_id", "string(id % 2) AS text", *extra_columns
    )
    assert collect_tuples(
        drop_near_duplicates(stage(docs_df)).filter("c1 > 0"), "doc_id", "c59"
    ) == [(0, 59), (1, 60)]


def test_deduplication_breaks_ties_on_remaining_columns(spark):
    docs_df = documents(spark, [(1, "same")]).withColumn(
        "source", explode(lit(["c", "a", "b"]))
    )
    assert collect_tuples(drop_near_duplicates(docs_df)) == [(1, "same", "a")]


@pytest.mark.parametrize("operator", [near_duplicate_groups, drop_near_duplicates])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(documents(spark, [])).collect() == []

"""Periodic runs against a trial of every period. All texts are made up."""

from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ladderworks.llm.queries import periodic_run_digests
from ladderworks.llm.runs import RunFinder, collapse_runs
from tests.llm.brute_force import summarize_runs, find_runs_brute_force
from tests.llm.support import (
    assert_extra_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_tuples

repeat_specs = st.tuples(
    st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=5), st.integers(1, 7)
)
repetitive_words = st.lists(repeat_specs, max_size=5).map(
    lambda some: [word for unit, times in some for word in unit * times]
)
nested_repeats = st.tuples(repetitive_words, st.integers(1, 5)).map(
    lambda pair: pair[0] * pair[1]
)


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    texts=st.lists(nested_repeats, max_size=4),
    min_words=st.integers(1, 9),
    min_repeats=st.integers(2, 5),
)
def test_the_runs_equal_a_trial_of_every_period(texts, min_words, min_repeats):
    found = RunFinder(min_words, min_repeats).runs(
        [b" ".join(words) for words in texts]
    )
    assert found == [
        find_runs_brute_force(words, min_words, min_repeats) for words in texts
    ]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    words=nested_repeats,
    chunk=st.integers(1, 3),
    many_classes=st.integers(0, 4),
    min_repeats=st.integers(2, 4),
)
def test_chunks_and_the_list_of_all_positions_change_no_run(
    words, chunk, many_classes, min_repeats
):
    with mock.patch.multiple(
        "ladderworks.llm.maximal_pairs", _CHUNK=chunk, _MANY_CLASSES=many_classes
    ):
        assert RunFinder(2, min_repeats).runs([b" ".join(words)]) == [
            find_runs_brute_force(words, 2, min_repeats)
        ]


def test_a_large_table_of_equal_cells_has_one_run_per_row():
    table = "".join(f"row{n} " + "0 " * 499 for n in range(500))
    assert RunFinder(6, 4).runs([table.encode()]) == [
        [(500 * n + 1, 499, 1) for n in range(500)]
    ]


def test_a_fibonacci_word_has_all_its_many_runs():
    shorter, words = [b"a"], [b"a", b"b"]
    while len(words) < 900:
        shorter, words = words, words + shorter
    [found] = RunFinder(2, 2).runs([b" ".join(words)])
    assert found == find_runs_brute_force(words, 2, 2) and len(found) > 700


def test_very_long_texts_and_periods():
    refrain = " ".join(f"w{n} and so it goes on" for n in range(30_000))
    texts = ["ha " * 200_000, "once " + f"{generate_text(1, 30_000)} " * 4, refrain]
    assert RunFinder(6, 4).runs([text.encode() for text in texts]) == [
        [(0, 200_000, 1)],
        [(1, 120_000, 30_000)],
        [],
    ]


def test_a_run_keeps_its_first_period_and_the_rest_its_spacing(spark):
    rows = [
        (1, "So\n\nno é\tno é no é no é no  more\n"),
        (2, "no no no no no"),
        (3, None),
        (None, ""),
        (None, ""),
    ]
    collapsed = collapse_runs(
        with_clashing_columns(documents(spark, rows)).selectExpr("*", "1 AS RUNS")
    )
    assert [
        (row.doc_id, row.text, [tuple(run) for run in row.runs])
        for row in collapsed.collect()
    ] == [
        (1, "So\n\nno é\tmore\n", [(1, 9, 2)]),
        *[(*row, []) for row in rows[1:]],
    ]
    assert_extra_columns_preserved(collapsed)
    assert "Exchange" not in get_physical_plan(collapsed)


def test_the_digests_name_the_first_of_the_longest_runs(spark):
    texts = [
        "x y " * 4 + "z " * 8,
        ("a " * 6 + "b ") * 4,
        "a b c",
        " \x0b",
        "",
        None,
        "\u00a0 " * 7 + "\x1f\x0c.",
    ]
    rows = list(enumerate(texts))
    assert collect_tuples(periodic_run_digests(documents(spark, rows))) == [
        (n, *summarize_runs(text)) for n, text in rows
    ]
    assert summarize_runs(texts[0])[:5] == (2, 0, 8, 2, 4000)
    assert collect_tuples(periodic_run_digests(documents(spark, []))) == []


def test_a_single_period_is_no_run(spark):
    with pytest.raises(ValueError):
        collapse_runs(documents(spark, []), min_repeats=1)

"""Tests for the session configuration and executor dependencies that tasks require."""

import subprocess
import sys

from pyspark import cloudpickle

from ladderworks.llm import (
    bit_planes,
    decontamination,
    language,
    lexical,
    merge_trees,
    passages,
    runs,
    search,
)
from ladderworks.llm.batches import limit_batch_bytes
from ladderworks.llm.suffix_automaton import SuffixAutomaton

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_task_code_unpickles_without_package_installed():
    task_code = [
        bit_planes.close_pairs,
        decontamination.PieceIndex,
        language.LanguageModel,
        merge_trees.merge_many,
    ]
    task_code += [
        lexical.guarded,
        passages.anchor_runs,
        runs.RunFinder,
        SuffixAutomaton,
    ]
    script = "import pickle, sys; sys.modules['ladderworks'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=cloudpickle.dumps([*task_code, search.SortedLists]),
        check=True,
    )


def test_limit_batch_bytes_respects_user_config(spark):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(BATCH_BYTES, "1m")
    for session in (default_session, custom_session):
        limit_batch_bytes(session)
    assert [
        session.conf.get(BATCH_BYTES) for session in (default_session, custom_session)
    ] == ["4m", "1m"]

"""Physical plans: work stays in the JVM, scans are pruned, top-N is bounded."""

import re

from lexicount.plans import documents, lines
from tests.conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df, capsys):
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_word_count_plan(spark, capsys):
    plan = _plan(lines.word_count(spark, data_dir("sf0.001")), capsys)
    assert not any(node in plan for node in PYTHON_NODES)
    assert "ReadSchema: struct<line:string>" in plan
    assert "PushedFilters: [IsNotNull(line)]" in plan
    assert "partial_count" in plan


def test_top_n_has_no_global_sort(spark, capsys):
    plan = _plan(lines.top_n_frequencies(spark, data_dir("sf0.001")), capsys)
    assert "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_top_n_per_group_limits_before_shuffle(spark, capsys):
    plan = _plan(lines.top_n_per_file(spark, data_dir("sf0.001")), capsys)
    assert "WindowGroupLimit" in plan
    assert "Partial" in plan


def test_top_n_moves_only_partial_per_count_rows(spark, capsys):
    # The greatest word per count is pre-aggregated in every task, and no
    # side is broadcast, so the plan does not depend on the number of groups.
    for df in (lines.top_n_frequencies(spark, data_dir("sf0.001")), lines.top_n_per_file(spark, data_dir("sf0.001"))):
        plan = _plan(df, capsys)
        assert "partial_max(word" in plan
        assert "BroadcastExchange" not in plan
        assert "BroadcastHashJoin" not in plan


def test_documents_prune_to_text(spark, capsys):
    plan = _plan(documents.word_count_documents(spark, data_dir("sf0.001")), capsys)
    assert "ReadSchema: struct<text:string>" in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_bucket_layout_uses_direct_partition_ids(spark, capsys):
    plan = _plan(lines.sort_within_buckets(spark, data_dir("sf0.001")), capsys)
    assert "hashpartitioning(bucket" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


def test_per_file_counts_shuffle_on_file_and_word(spark, capsys):
    # A file holding a large share of all rows still spreads over its words.
    plan = _plan(lines.word_count_per_file(spark, data_dir("sf0.001")), capsys)
    assert re.search(r"hashpartitioning\(file_id#\d+L, word#\d+", plan)
    assert "partial_count" in plan


def test_dataset_counts_join_the_manifest_after_counting_per_file(spark, capsys):
    plan = _plan(lines.word_count_by_dataset(spark, data_dir("sf0.001")), capsys)
    assert re.search(r"hashpartitioning\(file_id#\d+L?, word#\d+", plan)

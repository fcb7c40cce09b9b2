import datetime

from lexicount.operators import saved


def _tables(spark):
    t = datetime.datetime(2026, 1, 1)
    runs = spark.createDataFrame(
        [
            (1, "ranked_count", "/out/a", t, "succeeded"),
            (2, "ranked_count", "/out/a", t + datetime.timedelta(days=1), "succeeded"),
            (3, "bucket_count", "/out/b", t, "succeeded"),
            (4, "plain_count", "/out/a", t + datetime.timedelta(days=2), "failed"),
            (5, "top_n", None, t, "succeeded"),
            (6, "plain_count", "/out/c", t, "succeeded"),
            (7, "plain_count", "/out/c", t, "succeeded"),
        ],
        "run_id bigint, job string, output_path string, started_at timestamp, status string",
    )
    outputs = spark.createDataFrame(
        [
            (1, "part-00000", 0, "(5,old)"),
            (2, "part-00000", 0, "(12,a,b)"),
            (2, "part-00000", 1, "(3,)"),
            (2, "part-00000", 1, "(3,)"),
            (2, "part-00000", 2, "( 3,ab)"),
            (2, "part-00000", 3, "(x,abc)"),
            (2, "part-00000", 4, "#"),
            (2, "part-00000", 5, ""),
            (2, "part-00001", 0, "(7,(p))"),
            (3, "part-r-00000", 0, "a\tb\t12"),
            (3, "part-r-00000", 1, "\t4"),
            (3, "part-r-00000", 2, "x\t1 "),
            (3, "part-r-00000", 3, "(3,a)"),
            (4, "part-00000", 0, "(9,a,b)"),
            (4, "part-00000", 1, "(9,cut"),
            (9, "part-00000", 0, "(1,orphan)"),
            (6, "part-00000", 0, "(2,six)"),
            (7, "part-00000", 0, "(2,seven)"),
            (7, "part-00000", 1, "(1234567890123456789,toolong)"),
        ],
        "run_id bigint, part_name string, line_no bigint, line string",
    )
    return outputs, runs


def test_read_tuple_counts(spark):
    outputs, runs = _tables(spark)
    got = sorted(tuple(r) for r in saved.read_tuple_counts(outputs, runs).collect())
    assert (2, "part-00000", 0, 12, "a,b") in got
    assert (2, "part-00000", 1, 3, "") in got
    assert (2, "part-00001", 0, 7, "(p)") in got
    assert (4, "part-00000", 0, 9, "a,b") in got
    assert not [r for r in got if r[0] == 2 and r[2] in (2, 3, 4, 5)]
    assert len([r for r in got if r[:3] == (2, "part-00000", 1)]) == 1
    assert not [r for r in got if r[0] in (3, 9)]


def test_read_tsv_counts_splits_at_last_tab(spark):
    outputs, runs = _tables(spark)
    got = sorted(tuple(r) for r in saved.read_tsv_counts(outputs, runs).collect())
    assert got == [(3, "part-r-00000", 0, "a\tb", 12), (3, "part-r-00000", 1, "", 4)]


def test_malformed_lines(spark):
    outputs, runs = _tables(spark)
    got = {(r.run_id, r.line_no, r.part_name): r for r in saved.malformed_count_lines(outputs, runs).collect()}
    keys = {(k[0], k[1]) for k in got}
    assert {(2, 2), (2, 3), (2, 4), (2, 5), (3, 2), (3, 3), (4, 1), (9, 0), (7, 1)} == keys
    assert got[(9, 0, "part-00000")].job is None
    assert got[(4, 1, "part-00000")].status == "failed"


def test_merge_saved_counts_uses_each_folders_last_success(spark):
    outputs, runs = _tables(spark)
    winners = sorted(tuple(r) for r in saved.latest_succeeded_runs(runs).select("output_path", "run_id").collect())
    assert winners == [("/out/a", 2), ("/out/b", 3), ("/out/c", 7)]
    got = dict((r.word, r.cnt) for r in saved.merge_saved_counts(outputs, runs).collect())
    assert got == {"a,b": 12, "": 3 + 4, "(p)": 7, "a\tb": 12, "seven": 2}


def test_quarantine_job_writes_both_sides(spark, tmp_path):
    from lexicount.plans.jobs import quarantine_count_lines

    outputs, runs = _tables(spark)
    good, bad = str(tmp_path / "parsed"), str(tmp_path / "quarantine")
    quarantine_count_lines(outputs, runs, good, bad)
    parsed = spark.read.parquet(good)
    held = spark.read.parquet(bad)
    distinct = outputs.dropDuplicates(["run_id", "part_name", "line_no"]).count()
    assert parsed.count() + held.count() == distinct
    assert held.count() == saved.malformed_count_lines(outputs, runs).count()

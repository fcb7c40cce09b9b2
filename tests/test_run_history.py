"""Changes of saved counts and reports as of a run's start, against plain Python."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta

from lexicount.operators import saved

START = datetime(2026, 3, 1)


def test_changes_follow_each_folder(spark):
    log = [
        (1, "plain_count", "succeeded", "/out/a", 1), (2, "plain_count", "failed", "/out/a", 2), (3, "bucket_count", "succeeded", "/out/a", 3),
        (5, "plain_count", "succeeded", "/out/a", 4), (4, "plain_count", "succeeded", "/out/a", 4), (6, "ranked_count", "succeeded", "/out/b", 2),
        (7, "ranked_count", "succeeded", None, 2),
    ]
    lines = [
        (1, "p0", 0, "(3,x)"), (1, "p0", 0, "(3,x)"), (1, "p0", 1, "(1,)"), (1, "p1", 0, "(2,x)"), (1, "p1", 1, "(2,y"), (2, "p0", 0, "(9,x)"),
        (3, "p0", 0, "x\t5"), (3, "p0", 1, "y\t1"), (5, "p0", 0, "(1,y)"), (6, "p0", 0, "(4,x)"), (7, "p0", 0, "(4,x)"),
    ]
    job_runs = spark.createDataFrame(
        [(*r[:4], START + timedelta(hours=r[4])) for r in log],
        "run_id bigint, job string, status string, output_path string, started_at timestamp",
    )
    outputs = spark.createDataFrame(lines, "run_id bigint, part_name string, line_no bigint, line string")
    found = sorted(map(tuple, saved.count_changes(outputs, job_runs).collect()))
    # Run 4 saved nothing and follows run 3; run 5 comes last.
    assert found == [
        ("/out/a", 1, "", 0, 1), ("/out/a", 1, "x", 0, 5), ("/out/a", 3, "", 1, 0), ("/out/a", 3, "y", 0, 1),
        ("/out/a", 4, "x", 5, 0), ("/out/a", 4, "y", 1, 0), ("/out/a", 5, "y", 0, 1), ("/out/b", 6, "x", 0, 4),
    ]


def made_up_history(spark, folder):
    """Made-up job log, saved counts and landed lines; run 3 writes into its own input."""
    at = [START + timedelta(hours=i) for i in range(10)]
    log = [
        (1, "ranked_count", "succeeded", "/in/a", "/out/a", at[1]), (2, "ranked_count", "succeeded", "/in/a", "/out/a", at[4]),
        (3, "bucket_count", "succeeded", "/in", "/in/counts", at[4]), (4, "plain_count", "succeeded", None, "/out/c", at[2]),
        (5, "plain_count", "failed", "/in/b", "/out/c", at[9]), (6, "bucket_count", "succeeded", "/in/b/*", "/out/d", at[5]),
    ]
    files = [(1, "/in/a/x.txt", at[0]), (2, "/in/b/y.txt", at[6]), (3, "/other", at[0])]
    lines = [(1, 0, "k,k", at[1]), (1, 1, "k,m", at[5]), (2, 0, "m,n ", at[3]), (2, 1, None, at[8]), (3, 0, "z", at[9])]
    outputs = [(1, "p", 0, "(9,k)"), (2, "p", 0, "(2,k)"), (2, "p", 0, "(2,k)"), (2, "p", 1, "(2,"), (3, "p", 0, "k,k\t1"), (4, "p", 0, "(4,)")]
    run = "run_id bigint, job string, status string, input_path string, output_path string, started_at timestamp"
    spark.createDataFrame(log, run).write.parquet(f"{folder}/job_runs.parquet")
    spark.createDataFrame(files, "file_id bigint, path string, created_at timestamp").write.parquet(f"{folder}/source_files.parquet")
    spark.createDataFrame(lines, "file_id bigint, line_no bigint, line string, ingested_at timestamp").write.parquet(f"{folder}/text_lines.parquet")
    spark.createDataFrame(outputs, "run_id bigint, part_name string, line_no bigint, line string").write.parquet(f"{folder}/count_outputs.parquet")

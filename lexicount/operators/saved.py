"""Saved outputs of counting runs, read back into counts.

Ranked and plain counts were written as ``(cnt,word)`` lines, bucketed counts
as ``word<TAB>cnt`` lines.  Words may be empty or hold commas, tabs,
parentheses and any other character, and nothing is trimmed:

* ``(cnt,word)``: ``(``, one to eighteen ASCII digits, a comma, then the word
  up to the final ``)``;
* ``word<TAB>cnt``: split at the last tab, one to eighteen ASCII digits after it.

Lines that do not parse (cut-off last lines, stray spaces, junk) are set
aside by ``malformed_count_lines``.  Part-file rows that repeat
``(run_id, part_name, line_no)`` are copies and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TUPLE_JOBS = ("ranked_count", "plain_count")
TSV_JOBS = ("bucket_count",)
COUNTING_JOBS = TUPLE_JOBS + TSV_JOBS

# \z, not $, so a line ending in a line terminator does not parse.
TUPLE_PATTERN = r"(?s)^\(([0-9]{1,18}),(.*)\)\z"
TSV_PATTERN = r"(?s)^(.*)\t([0-9]{1,18})\z"

LINE_KEY = ["run_id", "part_name", "line_no"]


def with_run(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """Attach ``job`` and ``status`` of each line's run (NULL when unknown).

    ``runs`` has one row per run; Spark broadcasts it when its estimated
    size is under the broadcast threshold and shuffles otherwise.
    """
    return outputs.join(runs.select("run_id", "job", "status"), "run_id", "left")


def _parsed(df: DataFrame) -> DataFrame:
    line = F.col("line")
    is_tuple = F.col("job").isin(*TUPLE_JOBS)
    is_tsv = F.col("job").isin(*TSV_JOBS)
    ok = F.coalesce(
        (is_tuple & line.rlike(TUPLE_PATTERN)) | (is_tsv & line.rlike(TSV_PATTERN)), F.lit(False)
    )
    cnt = (
        F.when(is_tuple, F.regexp_extract(line, TUPLE_PATTERN, 1))
        .when(is_tsv, F.regexp_extract(line, TSV_PATTERN, 2))
        .cast("bigint")
    )
    word = F.when(is_tuple, F.regexp_extract(line, TUPLE_PATTERN, 2)).when(
        is_tsv, F.regexp_extract(line, TSV_PATTERN, 1)
    )
    return df.select("*", ok.alias("_ok"), F.when(ok, cnt).alias("cnt"), F.when(ok, word).alias("word"))


def classify_count_lines(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """Every distinct saved line with its run and whether it parses.

    Columns: run_id, part_name, line_no, job, status, line, parsed, cnt, word.
    """
    # Rows equal in the line key are exact copies, so a hash distinct on the
    # whole row drops them without sorting.
    distinct_lines = outputs.select(*LINE_KEY, "line").distinct()
    parsed = _parsed(with_run(distinct_lines, runs))
    return parsed.withColumnRenamed("_ok", "parsed")


def _parsed_lines_of(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """Parsable lines of ``runs`` (``run_id, job``), each once, after one join with them."""
    lines = outputs.join(runs.select("run_id", "job"), "run_id").select(*LINE_KEY, "line", "job").distinct()
    return _parsed(lines).where("_ok").select(*LINE_KEY, "word", "cnt")


def read_tuple_counts(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """Parsed ``(cnt,word)`` lines of ranked and plain runs, any status."""
    return _parsed_lines_of(outputs, runs.where(F.col("job").isin(*TUPLE_JOBS))).select(*LINE_KEY, "cnt", "word")


def read_tsv_counts(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """Parsed ``word<TAB>cnt`` lines of bucketed runs, any status."""
    return _parsed_lines_of(outputs, runs.where(F.col("job").isin(*TSV_JOBS)))


def malformed_count_lines(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """Lines that fail their run's format, or whose run is unknown or not counting."""
    return (
        classify_count_lines(outputs, runs)
        .where(~F.col("parsed"))
        .select(*LINE_KEY, "job", "status", "line")
    )


def parsed_counts(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """All parsable count lines of counting runs: ``(run_id, part_name, line_no, word, cnt)``."""
    return _parsed_lines_of(outputs, runs.where(F.col("job").isin(*COUNTING_JOBS)))


def succeeded_runs(runs: DataFrame) -> DataFrame:
    """Succeeded counting runs that wrote to a folder."""
    return runs.where(
        F.col("job").isin(*COUNTING_JOBS) & (F.col("status") == "succeeded") & F.col("output_path").isNotNull()
    )


def latest_succeeded_runs(runs: DataFrame) -> DataFrame:
    """Per output folder, the succeeded counting run that wrote it last.

    Later starts win, ties go to the larger run_id; earlier runs into the
    folder were overwritten.  One row per folder: ``(output_path, run_id, job)``.
    """
    last = F.max_by(F.struct("run_id", "job"), F.struct("started_at", "run_id")).alias("last")
    return succeeded_runs(runs).groupBy("output_path").agg(last).select("output_path", "last.*")


def merge_saved_counts(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """Current totals: each folder's last succeeded run, parsed, summed per word."""
    lines = _parsed_lines_of(outputs, latest_succeeded_runs(runs))
    return lines.groupBy("word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def latest_counts(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """What each folder's last succeeded run saved: ``(run_id, word, cnt)``."""
    lines = _parsed_lines_of(outputs, latest_succeeded_runs(runs))
    return lines.groupBy("run_id", "word").agg(F.sum("cnt").cast("bigint").alias("cnt"))


def latest_count_end(runs: DataFrame):
    """End time of the last succeeded counting run (a scalar), or None."""
    row = runs.where(
        F.col("job").isin(*COUNTING_JOBS) & (F.col("status") == "succeeded")
    ).agg(F.max("ended_at").alias("t")).first()
    return None if row is None else row["t"]


def count_changes(outputs: DataFrame, runs: DataFrame) -> DataFrame:
    """What each succeeded run changed in its folder: ``(output_path, run_id, word, prev_cnt, cnt)``.

    A run is compared with the one before it in the same folder (by start, then
    id), the first one with nothing.  A word without lines counts 0, and words
    whose count stays have no row, so a word's changes add up to its last count.

    A run's counts enter one sum twice: as its own and, for the run after it, as
    the previous ones.  So the two snapshots of a pair are never joined, and a word
    that only one of them holds needs no special case.
    """
    history = Window.partitionBy("output_path").orderBy("started_at", "run_id")
    done = succeeded_runs(runs).select("run_id", "job", "output_path", F.lead("run_id").over(history).alias("next_id"))
    counts = _parsed_lines_of(outputs, done).groupBy("run_id", "word").agg(F.sum("cnt").alias("n"))
    none = F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("run_id").alias("of"), F.col("n").alias("cnt"), none.alias("prev_cnt")),
        F.struct(F.col("next_id").alias("of"), none.alias("cnt"), F.col("n").alias("prev_cnt")),
    )
    both = counts.join(done.select("run_id", "output_path", "next_id"), "run_id")
    entries = both.select("output_path", "word", F.explode(sides).alias("side")).where("side.of is not null")
    compared = entries.groupBy("output_path", F.col("side.of").alias("run_id"), "word").agg(
        F.sum("side.prev_cnt").alias("prev_cnt"), F.sum("side.cnt").alias("cnt")
    )
    return compared.where(F.col("prev_cnt") != F.col("cnt"))

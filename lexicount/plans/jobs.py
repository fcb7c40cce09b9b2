"""Path-to-path jobs: read text files, count, and write text output.

Inputs are a file, a folder, a glob or comma-separated paths, read as lines
by Spark's line reader.  Each job also accepts a DataFrame of lines in
place of paths (``lines=``), so tables feed the same jobs.

* ``ranked_word_count``: comma rule, most frequent first, ``(cnt,word)``
  lines in rank order across part files; fails if the output exists.
* ``plain_word_count``: space rule, unordered ``(cnt,word)`` lines; fails if
  the output exists.
* ``bucketed_word_count``: space rule, n Java-hash buckets as
  ``word<TAB>cnt`` files, one per bucket in descending UTF-16 word order;
  replaces the output, after refusing an output equal to or inside an input.
* ``top_n_job``: the n highest distinct frequencies as a ``cnt -- word``
  report, lowest first.
* ``generate_corpus_files``: appends seeded random lines with CRLF.
* ``generated_run_files``: re-appends the corpus of every seeded generator run.
* ``incremental_totals``: writes resumed totals with the cutoff they used.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators import buckets, counts, ranking
from lexicount.operators.tokenize import tokenize
from lexicount.sinks.text import append_text_crlf, write_report, write_tsv_overwrite, write_tuple_text
from lexicount.sources.corpus import generate_corpus, generated_lines
from lexicount.sources.text import read_text_files, split_paths


def _lines(spark: SparkSession, inputs, lines: DataFrame | None) -> DataFrame:
    if lines is not None:
        return lines
    return read_text_files(spark, inputs)


def ranked_word_count(spark: SparkSession, inputs, output: str, lines: DataFrame | None = None) -> DataFrame:
    """Count comma-rule words and write them most frequent first."""
    c = counts.count_words(tokenize(_lines(spark, inputs, lines), "comma"))
    ranked = ranking.sort_by_count(counts.key_by_count(c))
    return write_tuple_text(ranked, output)


def plain_word_count(spark: SparkSession, inputs, output: str, lines: DataFrame | None = None) -> DataFrame:
    """Count space-rule words and write them unordered."""
    c = counts.count_words(tokenize(_lines(spark, inputs, lines)))
    return write_tuple_text(counts.key_by_count(c), output)


def bucketed_word_count(spark: SparkSession, inputs, output: str, n: int = 2, lines: DataFrame | None = None) -> DataFrame:
    """Count space-rule words into n bucket files replacing ``output``."""
    c = counts.count_words(tokenize(_lines(spark, inputs, lines)))
    laid_out = buckets.sort_within_buckets(buckets.assign_hash_bucket(c, n), n, with_pos=False)
    return write_tsv_overwrite(laid_out, output, split_paths(inputs) if inputs is not None else ())


def top_n_job(spark: SparkSession, inputs, n: int = 10, output: str | None = None, lines: DataFrame | None = None) -> DataFrame:
    """The n highest distinct frequencies, rendered lowest count first.

    Writes the report to ``output`` when given; returns ``(pos, cnt, word, line)``.
    """
    c = counts.count_words(tokenize(_lines(spark, inputs, lines)))
    top = ranking.top_n_distinct(c, n)
    if output is not None:
        write_report(top, output)
    return ranking.top_n_report(top)


def generate_corpus_files(spark: SparkSession, output: str, n_lines: int = 5, seed: int = 0) -> DataFrame:
    """Append ``n_lines`` seeded random lines (CRLF-terminated) to ``output``."""
    corpus = generate_corpus(spark, n_lines, seed)
    append_text_crlf(corpus, output)
    return corpus


def generated_run_files(runs: DataFrame, output: str) -> DataFrame:
    """Append the lines of all seeded generator runs under ``output``.

    ``runs`` holds (run_id, output_path, seed, n_param).  One pass generates and
    writes all runs; each ``output_path`` has its own folder, named
    ``output_path=<escaped path>``.  A run without an output path has nowhere to
    append and is skipped.
    """
    lines = generated_lines(runs.where(F.col("output_path").isNotNull()), "seed", "n_param", keep=["run_id", "output_path"])
    append_text_crlf(lines, output, keys=["output_path"])
    return lines


def incremental_totals(totals: DataFrame, cutoff, output: str) -> None:
    """Write resumed totals as ``(cnt,word)`` lines plus a record of the cutoff.

    The totals go to ``output/counts``; the text folder ``output/cutoff`` records the
    cutoff, so a rerun can show which arrivals the totals include.
    """
    write_tuple_text(counts.key_by_count(totals), os.path.join(output, "counts"))
    spark = totals.sparkSession
    record = json.dumps({"cutoff": None if cutoff is None else str(cutoff)})
    spark.createDataFrame([(record,)], "value string").coalesce(1).write.mode("errorifexists").text(
        os.path.join(output, "cutoff")
    )


def quarantine_count_lines(outputs: DataFrame, runs: DataFrame, parsed_output: str, quarantine_output: str) -> None:
    """Split saved count lines into parsed counts and quarantined lines.

    Parsed lines go to ``parsed_output`` as Parquet ``(run_id, part_name,
    line_no, word, cnt)``; lines that fail their run's format go, whole and
    unchanged, to ``quarantine_output`` as Parquet with their run's job and
    status.  Both targets must not exist yet.  One classification pass feeds
    both writes through a checkpoint, so the lines are parsed once.
    """
    from lexicount.operators.saved import LINE_KEY, classify_count_lines
    from lexicount.session import checkpoint_root

    checkpoint_root(outputs.sparkSession)
    classified = classify_count_lines(outputs, runs).checkpoint(eager=True)
    classified.where("parsed").select(*LINE_KEY, "word", "cnt").write.mode("errorifexists").parquet(parsed_output)
    classified.where(~F.col("parsed")).select(*LINE_KEY, "job", "status", "line").write.mode(
        "errorifexists"
    ).parquet(quarantine_output)

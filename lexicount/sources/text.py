"""Text sources.

* ``lines_of_text_column`` turns a table's text column into one row per line,
  so text tables and text files feed the same counting operators.
* ``lines_of_raw_bytes`` decodes whole-file bytes (a BINARY column) into lines
  with their position in the file.
* ``read_text_files`` reads files, folders, globs or comma-separated paths as
  lines with Spark's splittable line reader (best for very large files).
* ``scan_files_as_lines`` reads the same paths as whole files and numbers
  their lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.functions.lines import drop_bom, split_stripped, strip_final_break, valid_utf8
from lexicount.operators.paths import split_path_list


def split_paths(paths: str | Iterable[str]) -> list[str]:
    """A path list from one string of comma-separated paths or an iterable."""
    out = [p for path in ([paths] if isinstance(paths, str) else paths) for p in split_path_list(path)]
    if not out:
        raise ValueError("no input path given")
    return out


def _explode_lines(df: DataFrame, keep: list, line_no_col: str, line_col: str) -> DataFrame:
    # `_text` is projected first and its stripped form next, so each is
    # computed once per row before the split.
    staged = df.select(*keep, "_text", strip_final_break(F.col("_text")).alias("_stripped"))
    return staged.select(
        *keep, F.posexplode(split_stripped(F.col("_text"), F.col("_stripped"))).alias(line_no_col, line_col)
    )


def lines_of_text_column(
    df: DataFrame,
    text_col: str = "text",
    keep: Iterable[str] = (),
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """One row per line of ``text_col`` with its 0-based ``line_no``.

    Lines end at LF, CR or CRLF; a final terminator starts no line and an
    empty or NULL text has none.  ``keep`` columns are carried along.
    """
    keep = list(keep)
    return _explode_lines(df.select(*keep, F.col(text_col).alias("_text")), keep, line_no_col, line_col)


def lines_of_raw_bytes(
    df: DataFrame,
    content_col: str = "content",
    keep: Iterable[str] = (),
    line_no_col: str = "line_no",
    line_col: str = "line",
) -> DataFrame:
    """Decode file bytes as UTF-8 (BOM dropped, invalid bytes to U+FFFD) into lines."""
    keep = list(keep)
    decoded = df.select(*keep, valid_utf8(F.col(content_col)).alias("_raw"))
    text = decoded.select(*keep, drop_bom(F.col("_raw")).alias("_text"))
    lines = _explode_lines(text, keep, line_no_col, line_col)
    return lines.withColumn(line_no_col, F.col(line_no_col).cast("bigint"))


def lines_of_text_files(files: DataFrame) -> DataFrame:
    """``(path, line)`` of a table or stream that Spark's text reader gives."""
    return files.select(F.col("_metadata.file_path").alias("path"), F.make_valid_utf8(F.col("value")).alias("line"))


def read_text_files(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Lines of text files via Spark's line reader: ``(path, line)``.

    The reader splits large files across tasks, ends lines at LF, CR or
    CRLF and skips a UTF-8 byte-order mark; invalid bytes become U+FFFD.
    """
    return lines_of_text_files(spark.read.text(split_paths(paths)))


def scan_files_as_lines(spark: SparkSession, paths: str | Iterable[str]) -> DataFrame:
    """Lines of whole files, numbered: ``(path, line_no, line)``.

    Each file is read as one binary row, so this suits files that fit in a
    task's memory; use ``read_text_files`` for huge files.
    """
    files = spark.read.format("binaryFile").load(split_paths(paths))
    return lines_of_raw_bytes(files.select("path", "content"), keep=["path"])


TUPLE_LINE = r"(?s)^\(([0-9]+),(.*)\)\z"
TSV_LINE = r"(?s)^(.*)\t([0-9]+)\z"


def _written_lines(spark: SparkSession, path: str) -> DataFrame:
    # Count lines end at LF only; a word may hold a CR.
    return spark.read.option("lineSep", "\n").text(path).select(F.col("value").alias("line"))


def read_tuple_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(cnt,word)`` lines back: ``(cnt, word, line)``; the word runs to the final ``)``."""
    lines = _written_lines(spark, path).where(F.col("line").rlike(TUPLE_LINE))
    return lines.select(
        F.regexp_extract("line", TUPLE_LINE, 1).cast("bigint").alias("cnt"),
        F.regexp_extract("line", TUPLE_LINE, 2).alias("word"),
        "line",
    )


def read_tsv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read ``word<TAB>cnt`` lines back, split at the last tab: ``(word, cnt, line)``.

    Spark's text reader takes a U+FEFF at the very start of a file for a byte-order
    mark, so a first word that begins with it comes back without it.
    """
    lines = _written_lines(spark, path).where(F.col("line").rlike(TSV_LINE))
    return lines.select(
        F.regexp_extract("line", TSV_LINE, 1).alias("word"),
        F.regexp_extract("line", TSV_LINE, 2).cast("bigint").alias("cnt"),
        "line",
    )


def read_table_text_lines(spark: SparkSession, paths: str | Iterable[str], text_col: str) -> DataFrame:
    """Lines of a text column of Parquet tables at ``paths``: ``(line_no, line)``."""
    table = spark.read.parquet(*split_paths(paths)).select(text_col)
    return lines_of_text_column(table, text_col)

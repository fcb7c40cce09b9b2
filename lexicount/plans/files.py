"""Queries over uploaded file bytes (``raw_files``).

Bytes are read the way a text-file reader does: one leading UTF-8 BOM is
dropped, the rest is decoded as UTF-8 with invalid sequences replaced by
U+FFFD (UTF-16 uploads included), and lines end at LF, CR or CRLF.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lexicount.operators import counts
from lexicount.operators.tokenize import tokenize
from lexicount.sources.tables import read_table
from lexicount.sources.text import lines_of_raw_bytes


def raw_file_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    files = read_table(spark, data_dir, "raw_files").select("raw_id", "content")
    return lines_of_raw_bytes(files, "content", keep=["raw_id"])


def scan_text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every upload: ``(raw_id, line_no, line)``."""
    return raw_file_lines(spark, data_dir).select("raw_id", "line_no", "line")


def word_count_raw_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-rule word counts over all uploads: ``(cnt, word)``."""
    return counts.key_by_count(counts.count_words(tokenize(raw_file_lines(spark, data_dir))))

"""Queries over landed text lines (``text_lines``).

Every row of ``text_lines`` is one line; re-delivered copies count again and
NULL lines give nothing.  Words compare exactly (case, accents and Unicode
normalization forms matter) and the empty word is a word.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.operators import buckets, counts, ranking, sketches, stats
from lexicount.operators.tokenize import tokenize
from lexicount import sinks
from lexicount.functions.tokens import space_rule_tokens
from lexicount.plans import sql
from lexicount.session import scratch_path
from lexicount.sources.lifelike import text_like
from lexicount.sources.tables import read_table
from lexicount.sources.text import read_tuple_text

DEFAULT_TOP_N = 10
DEFAULT_BUCKETS = 2
DEFAULT_TOP_K = 5


def text_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "text_lines")


def _words(spark, data_dir, rule="space", keep=(), with_pos=False) -> DataFrame:
    lines = text_lines(spark, data_dir).where(F.col("line").isNotNull())
    return tokenize(lines, rule, keep=keep, with_pos=with_pos)


def _word_counts(spark, data_dir, rule="space", keys=()) -> DataFrame:
    return counts.count_words(_words(spark, data_dir, rule, keep=keys), keys=keys)


# Tokenizers --------------------------------------------------------------

TOKENIZE_SPACE_SQL = f"SELECT file_id, line_no, pos, word FROM ({sql.space_words('text_lines', 'file_id, line_no', with_pos=True)})"
TOKENIZE_SPACE_COMMA_SQL = (
    f"SELECT file_id, line_no, pos, word FROM ({sql.space_words('text_lines', 'file_id, line_no', with_pos=True, comma=True)})"
)


def tokenize_space(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-rule tokens of every line: ``(file_id, line_no, pos, word)``."""
    return _words(spark, data_dir, "space", keep=["file_id", "line_no"], with_pos=True).select(
        "file_id", "line_no", "pos", "word"
    )


def tokenize_space_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-rule tokens of every line: ``(file_id, line_no, pos, word)``."""
    return _words(spark, data_dir, "comma", keep=["file_id", "line_no"], with_pos=True).select(
        "file_id", "line_no", "pos", "word"
    )


# Counting -------------------------------------------------------------------

WORD_COUNTS_SQL = f"SELECT word, count(*)::BIGINT AS cnt FROM ({sql.space_words('text_lines', '')}) GROUP BY word"
COMMA_WORD_COUNTS_SQL = (
    f"SELECT word, count(*)::BIGINT AS cnt FROM ({sql.space_words('text_lines', '', comma=True)}) GROUP BY word"
)
UNIT_WEIGHTS_SQL = f"SELECT word, 1::BIGINT AS cnt FROM ({sql.space_words('text_lines', '')})"
SUM_BY_WORD_SQL = WORD_COUNTS_SQL
KEY_BY_COUNT_SQL = f"SELECT cnt, word FROM ({WORD_COUNTS_SQL})"
WORD_COUNT_SQL = KEY_BY_COUNT_SQL
WORD_COUNT_RANKED_SQL = f"SELECT cnt, word FROM ({COMMA_WORD_COUNTS_SQL}) ORDER BY cnt DESC, word"


def unit_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ``(word, cnt=1)`` row per token."""
    return counts.unit_weights(_words(spark, data_dir))


def sum_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit weights summed per word: ``(word, cnt)``."""
    return counts.sum_by_word(counts.unit_weights(_words(spark, data_dir)))


def key_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts with the count first: ``(cnt, word)``."""
    return counts.key_by_count(_word_counts(spark, data_dir))


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-rule word counts, unordered: ``(cnt, word)``."""
    return counts.key_by_count(_word_counts(spark, data_dir))


def word_count_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-rule word counts, most frequent first (ties by word): ``(cnt, word)``."""
    return ranking.sort_by_count(counts.key_by_count(_word_counts(spark, data_dir, "comma")))


SORT_BY_COUNT_SQL = (
    f"SELECT row_number() OVER (ORDER BY cnt DESC, word)::BIGINT AS pos, cnt, word FROM ({WORD_COUNTS_SQL})"
)


def sort_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every word with its place in (count desc, word asc) order: ``(pos, cnt, word)``."""
    return ranking.with_global_position(
        counts.key_by_count(_word_counts(spark, data_dir)), ranking.rank_order()
    )


COUNT_HISTOGRAM_SQL = f"SELECT cnt, count(*)::BIGINT AS n_words FROM ({WORD_COUNTS_SQL}) GROUP BY cnt"


def count_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency of frequencies: ``(cnt, n_words)``."""
    return stats.count_histogram(_word_counts(spark, data_dir))


# Buckets ------------------------------------------------------------------------

ASSIGN_HASH_BUCKET_SQL = (
    f"SELECT {sql.java_bucket('word', DEFAULT_BUCKETS)} AS bucket, word, cnt FROM ({WORD_COUNTS_SQL})"
)
SORT_WITHIN_BUCKETS_SQL = (
    f"SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY {sql.utf16_units('word')} DESC)::BIGINT AS pos, "
    f"word, cnt FROM ({ASSIGN_HASH_BUCKET_SQL})"
)
WORD_COUNT_BUCKETED_SQL = ASSIGN_HASH_BUCKET_SQL
BUCKET_SIZES_SQL = (
    f"SELECT bucket, count(*)::BIGINT AS n_words, sum(cnt)::BIGINT AS n_tokens FROM ({ASSIGN_HASH_BUCKET_SQL}) GROUP BY bucket"
)


def assign_hash_bucket(spark: SparkSession, data_dir: str, n: int = DEFAULT_BUCKETS) -> DataFrame:
    """Word counts with their Java-hash bucket: ``(bucket, word, cnt)``."""
    return buckets.assign_hash_bucket(_word_counts(spark, data_dir), n)


def sort_within_buckets(spark: SparkSession, data_dir: str, n: int = DEFAULT_BUCKETS) -> DataFrame:
    """One partition per bucket in descending UTF-16 word order: ``(bucket, pos, word, cnt)``."""
    return buckets.sort_within_buckets(assign_hash_bucket(spark, data_dir, n), n)


def word_count_bucketed(spark: SparkSession, data_dir: str, n: int = DEFAULT_BUCKETS) -> DataFrame:
    """The bucketed count laid out for writing: ``(bucket, word, cnt)``, one partition per bucket."""
    return buckets.sort_within_buckets(assign_hash_bucket(spark, data_dir, n), n, with_pos=False)


def bucket_sizes(spark: SparkSession, data_dir: str, n: int = DEFAULT_BUCKETS) -> DataFrame:
    """Words and tokens per bucket: ``(bucket, n_words, n_tokens)``."""
    return stats.bucket_sizes(assign_hash_bucket(spark, data_dir, n))


# Top-N --------------------------------------------------------------------------

TOP_100_FREQUENCIES_SQL = sql.top_n_distinct(WORD_COUNTS_SQL, 100)
TOP_N_FREQUENCIES_SQL = sql.top_n_distinct(WORD_COUNTS_SQL, DEFAULT_TOP_N)
TOP_N_REPORT_SQL = (
    f"SELECT row_number() OVER (ORDER BY cnt)::INTEGER AS pos, cnt, word, cnt::VARCHAR || ' -- ' || word AS line "
    f"FROM ({TOP_N_FREQUENCIES_SQL})"
)
TOP_K_WORDS_SQL = (
    f"SELECT pos, word, cnt, word || ': ' || cnt::VARCHAR AS line FROM ("
    f"SELECT row_number() OVER (ORDER BY cnt DESC, word)::INTEGER AS pos, word, cnt FROM ({COMMA_WORD_COUNTS_SQL})) "
    f"WHERE pos <= {DEFAULT_TOP_K}"
)


def top_n_frequencies(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n highest distinct counts, one word each: ``(cnt, word)``."""
    return ranking.top_n_distinct(_word_counts(spark, data_dir), n)


def top_100_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 highest distinct counts, one word each: ``(cnt, word)``."""
    return top_n_frequencies(spark, data_dir, 100)


def top_n_report(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """``cnt -- word`` report lines, lowest count first: ``(pos, cnt, word, line)``."""
    return ranking.top_n_report(top_n_frequencies(spark, data_dir, n))


def top_k_words(spark: SparkSession, data_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k most frequent words of the comma-rule count: ``(pos, word, cnt, line)``."""
    return ranking.top_k_words(_word_counts(spark, data_dir, "comma"), k)


# Per file, per day, per dataset ------------------------------------------------------

WORD_COUNT_PER_FILE_SQL = (
    f"SELECT file_id, word, count(*)::BIGINT AS cnt FROM ({sql.space_words('text_lines', 'file_id')}) GROUP BY file_id, word"
)
TOP_N_PER_FILE_SQL = sql.top_n_distinct(WORD_COUNT_PER_FILE_SQL, DEFAULT_TOP_N, "file_id")
MERGE_TOP_N_SQL = sql.top_n_distinct(f"SELECT cnt, word FROM ({TOP_N_PER_FILE_SQL})", DEFAULT_TOP_N)
MERGE_TOP_N_ROUNDS_SQL = MERGE_TOP_N_SQL
TOKEN_STATS_PER_FILE_SQL = f"""
WITH rows_ AS (SELECT file_id, count(*)::BIGINT AS n_rows, count(line)::BIGINT AS n_lines FROM text_lines GROUP BY file_id),
w AS (SELECT file_id, count(*)::BIGINT AS n_tokens, count(DISTINCT word)::BIGINT AS n_words
      FROM ({sql.space_words('text_lines', 'file_id')}) GROUP BY file_id)
SELECT r.file_id, n_rows, n_lines, coalesce(n_tokens, 0)::BIGINT AS n_tokens, coalesce(n_words, 0)::BIGINT AS n_words
FROM rows_ r LEFT JOIN w USING (file_id)
"""
WORD_COUNT_BY_INGEST_DAY_SQL = (
    "SELECT day, word, count(*)::BIGINT AS cnt FROM ("
    + sql.space_words("(SELECT *, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day FROM text_lines)", "day")
    + ") GROUP BY day, word"
)
WORD_COUNT_BY_DATASET_SQL = (
    "SELECT dataset, word, count(*)::BIGINT AS cnt FROM ("
    + sql.space_words(
        "(SELECT t.*, s.dataset FROM text_lines t LEFT JOIN source_files s USING (file_id))", "dataset"
    )
    + ") GROUP BY dataset, word"
)
TOP_N_PER_DATASET_SQL = sql.top_n_distinct(WORD_COUNT_BY_DATASET_SQL, DEFAULT_TOP_N, "dataset")


def word_count_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every file: ``(file_id, word, cnt)``."""
    return _word_counts(spark, data_dir, keys=["file_id"])


def top_n_per_file(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Each file's n highest distinct counts: ``(file_id, cnt, word)``."""
    return ranking.top_n_distinct(word_count_per_file(spark, data_dir), n, keys=["file_id"])


def merge_top_n(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Pool the per-file top-10 summaries and reduce them to one top-n: ``(cnt, word)``."""
    return ranking.merge_top_n(top_n_per_file(spark, data_dir, DEFAULT_TOP_N), n)


def merge_top_n_rounds(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per-file top-n summaries merged pairwise in rounds to one: ``(cnt, word)``."""
    return ranking.merge_top_n_rounds(top_n_per_file(spark, data_dir, n), n, "file_id")


def token_stats_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, lines, tokens and distinct words per file."""
    return stats.token_stats(text_lines(spark, data_dir).select("file_id", "line"))


def word_count_by_ingest_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per UTC arrival day: ``(day, word, cnt)``."""
    lines = text_lines(spark, data_dir).where(F.col("line").isNotNull()).select(_arrival_day().alias("day"), "line")
    c = counts.count_words(tokenize(lines, keep=["day"]), keys=["day"])
    return c.select("day", "word", "cnt")


def word_count_by_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per dataset of the file manifest: ``(dataset, word, cnt)``.

    Words are counted per file first; the manifest joins those counts, which are
    far smaller than the lines.  A hot file's counts spread over its vocabulary.
    """
    datasets = read_table(spark, data_dir, "source_files").select("file_id", "dataset")
    joined = word_count_per_file(spark, data_dir).join(datasets, "file_id", "left")
    return counts.sum_by_word(joined.select("dataset", "word", "cnt"), keys=["dataset"]).select("dataset", "word", "cnt")


def top_n_per_dataset(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Each dataset's n highest distinct counts: ``(dataset, cnt, word)``."""
    return ranking.top_n_distinct(word_count_by_dataset(spark, data_dir), n, keys=["dataset"])


# Rendered outputs ---------------------------------------------------------------------

WRITE_TUPLE_TEXT_SQL = f"SELECT cnt, word, '(' || cnt::VARCHAR || ',' || word || ')' AS line FROM ({WORD_COUNTS_SQL})"
WRITE_TSV_OVERWRITE_SQL = f"SELECT word, cnt, word || chr(9) || cnt::VARCHAR AS line FROM ({WORD_COUNTS_SQL})"
APPEND_TEXT_CRLF_SQL = "SELECT file_id, line_no, line FROM text_lines WHERE line IS NOT NULL"


def write_tuple_text(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Write word counts as ``(cnt,word)`` lines to a new folder and read them back.

    ``output`` defaults to a fresh folder under the checkpoint folder; an
    existing folder makes the write fail untouched.  Returns ``(cnt, word, line)``
    as parsed from the written files.
    """
    target = output or scratch_path(spark, "tuple-text")
    sinks.write_tuple_text(_word_counts(spark, data_dir), target)
    return read_tuple_text(spark, target)


def write_tsv_overwrite(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Replace a folder with ``word<TAB>cnt`` lines; returns the written rows ``(word, cnt, line)``.

    The target is refused before anything is deleted when it equals or lies
    inside the input table.
    """
    target = output or scratch_path(spark, "tsv-text")
    source = os.path.join(data_dir, "text_lines.parquet")
    return sinks.write_tsv_overwrite(_word_counts(spark, data_dir), target, inputs=[source])


def append_text_crlf(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Append every non-NULL line, CRLF-terminated, as new files of a folder.

    Returns the appended rows ``(file_id, line_no, line)``.
    """
    target = output or scratch_path(spark, "crlf-text")
    rows = text_lines(spark, data_dir).where(F.col("line").isNotNull()).select("file_id", "line_no", "line")
    sinks.append_text_crlf(rows, target)
    return rows


# Estimates ------------------------------------------------------------------------------


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size: one row ``n_words_est``."""
    return sketches.approx_distinct_words(_words(spark, data_dir))


def approx_distinct_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size of every file: ``(file_id, n_words_est)``."""
    lines = text_lines(spark, data_dir).select("file_id", "line")
    words = lines.select("file_id", F.explode_outer(space_rule_tokens(F.col("line"))).alias("word"))
    return sketches.approx_distinct_words(words, keys=["file_id"])


def approx_heavy_hitters(spark: SparkSession, data_dir: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Words with at least ``phi`` of all tokens and their estimated counts."""
    return sketches.heavy_hitters(_words(spark, data_dir), phi, eps)


def approx_word_frequency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles 0.5, 0.9, 0.99, 0.999 of word counts: ``(q, cnt)``."""
    return sketches.approx_count_quantiles(_word_counts(spark, data_dir))


# Cleaned counts and vocabulary growth ----------------------------------------------------

DEDUPLICATED_WORD_COUNT_SQL = (
    "SELECT count(*)::BIGINT AS cnt, word FROM ("
    + sql.space_words("(SELECT DISTINCT file_id, line_no, line FROM text_lines)", "")
    + ") GROUP BY word"
)
VOCABULARY_GROWTH_BY_DAY_SQL = """
WITH w AS (
  SELECT word, min(day) AS first_day FROM (
    """ + sql.space_words(
    "(SELECT *, CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day FROM text_lines)", "day"
) + """) GROUP BY word),
d AS (SELECT DISTINCT CAST(ingested_at AT TIME ZONE 'UTC' AS DATE) AS day FROM text_lines WHERE line IS NOT NULL),
n AS (SELECT first_day AS day, count(*) AS new_words FROM w GROUP BY first_day)
SELECT d.day, coalesce(n.new_words, 0)::BIGINT AS new_words,
       (sum(coalesce(n.new_words, 0)) OVER (ORDER BY d.day))::BIGINT AS vocabulary
FROM d LEFT JOIN n USING (day)
"""


def deduplicated_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-rule counts with re-delivered copies counted once: ``(cnt, word)``.

    Rows equal in ``(file_id, line_no)`` are exact copies of one line, so a
    hash distinct on the row drops them; it shuffles on the whole row, which
    spreads a hot file over its line numbers.
    """
    unique_lines = (
        text_lines(spark, data_dir)
        .where(F.col("line").isNotNull())
        .select("file_id", "line_no", "line")
        .distinct()
    )
    return counts.key_by_count(counts.count_words(tokenize(unique_lines)))


def _arrival_day():
    return F.date_from_unix_date(F.floor(F.unix_micros("ingested_at") / F.lit(86_400_000_000)).cast("int"))


def vocabulary_growth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC arrival day: words first seen that day and the vocabulary so far.

    ``(day, new_words, vocabulary)``, one row per day with any non-NULL line.
    Each word's first day is one aggregation keyed by word; the running sum
    then runs over one row per day, a table bounded by the calendar span.
    A NULL word per line, kept apart by day, stands for days without new words.
    """
    marked = F.concat(F.array(F.lit(None).cast("string")), space_rule_tokens(F.col("line")))
    words = (
        text_lines(spark, data_dir)
        .where(F.col("line").isNotNull())
        .select(_arrival_day().alias("day"), F.explode(marked).alias("word"))
    )
    own_day = F.when(F.col("word").isNull(), F.col("day")).alias("own_day")
    first_seen = words.groupBy("word", own_day).agg(F.min("day").alias("day"))
    per_day = first_seen.groupBy("day").agg(F.count("word").alias("new_words"))
    running = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    return per_day.select("day", "new_words", F.sum("new_words").over(running).cast("bigint").alias("vocabulary"))


TOP_N_PER_INGEST_DAY_SQL = sql.top_n_distinct(WORD_COUNT_BY_INGEST_DAY_SQL, DEFAULT_TOP_N, "day")


def top_n_per_ingest_day(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per UTC arrival day, the n highest distinct word counts: ``(day, cnt, word)``."""
    return ranking.top_n_distinct(word_count_by_ingest_day(spark, data_dir), n, keys=["day"])


def generate_text_like_corpus(spark: SparkSession, data_dir: str, n: int | None = None, seed: int = 1, output: str | None = None) -> DataFrame:
    """Random lines with the word frequencies and line lengths of the landed ones: ``(line_id, line)``.

    They are also appended to the text folder ``output``, each ended by CRLF, by
    default a new folder under the checkpoint folder.
    """
    target = output or scratch_path(spark, "lifelike-text")
    made = text_like(text_lines(spark, data_dir), n, seed).checkpoint()
    sinks.append_text_crlf(made, target)
    return made

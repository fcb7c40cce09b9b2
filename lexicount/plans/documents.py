"""Queries over a table's text column (``documents``).

Each text is split into lines at CRLF, CR or LF first (a final terminator
starts no extra line; NULL or empty text has none), so a newline never ends
up inside a word; then lines are tokenized like text-file lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.operators import buckets, counts, ranking
from lexicount.operators.language import predict_naive_bayes, train_naive_bayes
from lexicount.operators.tokenize import tokenize
from lexicount.plans import sql
from lexicount.sources.tables import read_table
from lexicount.sources.text import lines_of_text_column

DEFAULT_TOP_N = 10
DEFAULT_BUCKETS = 2
HOLDOUT_MODULUS = 5


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def document_lines(
    spark: SparkSession, data_dir: str, keep=("doc_id", "lang", "source"), partitions: int | None = None
) -> DataFrame:
    """One row per line: ``(*keep, line_no, line)``.

    A table stored in a few large row groups is read by as few tasks; give
    ``partitions`` to deal its rows out to more before splitting.
    """
    docs = documents(spark, data_dir).select(*keep, "text")
    docs = docs.repartition(partitions) if partitions else docs
    return lines_of_text_column(docs, "text", keep=keep)


def _doc_counts(spark, data_dir, rule="space", keys=()) -> DataFrame:
    lines = document_lines(spark, data_dir, keep=tuple(keys))
    return counts.count_words(tokenize(lines, rule, keep=keys), keys=keys)


SPLIT_TEXT_COLUMN_LINES_SQL = f"SELECT doc_id, line_no, line, lang, source FROM ({sql.document_lines()})"
_DOC_WORDS = sql.space_words(f"({sql.document_lines()})", "doc_id, lang, source")
_DOC_COMMA_WORDS = sql.space_words(f"({sql.document_lines()})", "doc_id", comma=True)
DOCUMENT_WORD_COUNTS_SQL = f"SELECT word, count(*)::BIGINT AS cnt FROM ({_DOC_WORDS}) GROUP BY word"
WORD_COUNT_DOCUMENTS_SQL = f"SELECT cnt, word FROM ({DOCUMENT_WORD_COUNTS_SQL})"
WORD_COUNT_RANKED_DOCUMENTS_SQL = (
    f"SELECT count(*)::BIGINT AS cnt, word FROM ({_DOC_COMMA_WORDS}) GROUP BY word ORDER BY cnt DESC, word"
)
TOP_100_FREQUENCIES_DOCUMENTS_SQL = sql.top_n_distinct(DOCUMENT_WORD_COUNTS_SQL, 100)
TOP_N_FREQUENCIES_DOCUMENTS_SQL = sql.top_n_distinct(DOCUMENT_WORD_COUNTS_SQL, DEFAULT_TOP_N)
WORD_COUNT_BUCKETED_DOCUMENTS_SQL = (
    f"SELECT bucket, row_number() OVER (PARTITION BY bucket ORDER BY {sql.utf16_units('word')} DESC)::BIGINT AS pos, "
    f"word, cnt FROM (SELECT {sql.java_bucket('word', DEFAULT_BUCKETS)} AS bucket, word, cnt FROM ({DOCUMENT_WORD_COUNTS_SQL}))"
)
WORD_COUNT_BY_LANGUAGE_SQL = f"SELECT lang, word, count(*)::BIGINT AS cnt FROM ({_DOC_WORDS}) GROUP BY lang, word"
TOP_N_PER_GROUP_SQL = sql.top_n_distinct(WORD_COUNT_BY_LANGUAGE_SQL, DEFAULT_TOP_N, "lang")
TOP_N_PER_SOURCE_SQL = sql.top_n_distinct(
    f"SELECT source, word, count(*)::BIGINT AS cnt FROM ({_DOC_WORDS}) GROUP BY source, word", DEFAULT_TOP_N, "source"
)


def split_text_column_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of every document: ``(doc_id, line_no, line, lang, source)``."""
    return document_lines(spark, data_dir).select("doc_id", "line_no", "line", "lang", "source")


def word_count_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Space-rule word counts of all documents, unordered: ``(cnt, word)``."""
    return counts.key_by_count(_doc_counts(spark, data_dir))


def word_count_ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-rule word counts of all documents, most frequent first: ``(cnt, word)``."""
    return ranking.sort_by_count(counts.key_by_count(_doc_counts(spark, data_dir, "comma")))


def top_n_frequencies_documents(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The n highest distinct word counts of the documents: ``(cnt, word)``."""
    return ranking.top_n_distinct(_doc_counts(spark, data_dir), n)


def top_100_frequencies_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 highest distinct word counts of the documents: ``(cnt, word)``."""
    return top_n_frequencies_documents(spark, data_dir, 100)


def word_count_bucketed_documents(spark: SparkSession, data_dir: str, n: int = DEFAULT_BUCKETS) -> DataFrame:
    """Document word counts in n Java-hash buckets: ``(bucket, pos, word, cnt)``."""
    return buckets.sort_within_buckets(buckets.assign_hash_bucket(_doc_counts(spark, data_dir), n), n)


def word_count_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per document language: ``(lang, word, cnt)``."""
    return _doc_counts(spark, data_dir, keys=["lang"]).select("lang", "word", "cnt")


def top_n_per_group(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per language, the n highest distinct counts: ``(lang, cnt, word)``."""
    return ranking.top_n_distinct(word_count_by_language(spark, data_dir), n, keys=["lang"])


def top_n_per_source(spark: SparkSession, data_dir: str, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Per document source, the n highest distinct counts: ``(source, cnt, word)``."""
    per_source = _doc_counts(spark, data_dir, keys=["source"])
    return ranking.top_n_distinct(per_source, n, keys=["source"])


def language_from_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Naive Bayes language prediction for held-out documents: ``(doc_id, lang, predicted)``.

    Documents whose id is not a multiple of 5 train the model; the others are
    predicted from their words alone.
    """
    lines = document_lines(spark, data_dir, keep=("doc_id", "lang"))
    words = tokenize(lines, keep=["doc_id", "lang"])
    held_out = F.pmod(F.col("doc_id"), F.lit(HOLDOUT_MODULUS)) == 0
    table = documents(spark, data_dir).select("doc_id", "lang")
    model, labels = train_naive_bayes(words.where(~held_out), table.where(~held_out), "lang")
    docs = table.where(held_out)
    return predict_naive_bayes(docs, words.where(held_out).select("doc_id", "word"), model, labels).select(
        "doc_id", "lang", "predicted"
    )


DOCUMENT_FREQUENCY_SQL = (
    f"SELECT word, count(DISTINCT doc_id)::BIGINT AS n_docs, count(*)::BIGINT AS cnt FROM ({_DOC_WORDS}) GROUP BY word"
)


def document_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per word, the documents holding it and its total count: ``(word, n_docs, cnt)``.

    Counting per ``(doc_id, word)`` first keeps the second aggregation to one
    row per document and word, however frequent the word.
    """
    per_doc = _doc_counts(spark, data_dir, keys=["doc_id"])
    return per_doc.groupBy("word").agg(
        F.count(F.lit(1)).alias("n_docs"), F.sum("cnt").cast("bigint").alias("cnt")
    )

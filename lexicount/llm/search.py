"""Ranked lexical search of many queries over all documents.

Documents are read once into segments of an inverted index that holds the terms of
the queries only.  Each query then goes through its terms one at a time, rarest
first, and adds what every occurrence is worth to one accumulator per document.  As
soon as the terms still to come cannot lift a new document to the k-th best score,
no more accumulators are made; those that exist are updated to their exact scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexicount.llm.lists import list_column
from lexicount.session import scratch_path
from lexicount.sources.tables import read_table

# Occurrences of query terms and documents that one index segment holds.
SEGMENT_TERMS, SEGMENT_DOCS = 2_000_000, 1 << 16
# Bytes of query text that are searched for in one pass over the documents.
QUERY_BYTES = 1 << 24
# A-Z in lower case; ASCII letters, digits and all bytes of other characters belong to terms.
_FOLD = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def text_terms(text: bytes | None) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return (text or b"").translate(_FOLD).split()


def segment(ids: pa.Array, sizes: Sequence[int], found: Sequence[np.ndarray]) -> pa.RecordBatch:
    """An index segment, as one row, from each document's number of terms and its query terms.

    Documents are in ascending order of their ids.  Postings are in order of
    terms: ``holders`` tells how many of them each of ``terms`` has.
    """
    order = pc.sort_indices(ids, null_placement="at_end").to_numpy()
    place = np.empty(len(order), np.int64)
    place[order] = np.arange(len(order))
    owner = np.repeat(place, [len(f) for f in found])
    keys, tfs = np.unique(np.concatenate(found) << 32 | owner, return_counts=True)
    terms, holders = np.unique(keys >> 32, return_counts=True)
    lengths = np.array(sizes, np.int32)[order]
    columns = {
        "n_docs": pa.array([np.count_nonzero(lengths)], pa.int64()),
        "n_terms": pa.array([sum(sizes)], pa.int64()),
        "ids": list_column(ids.take(pa.array(order))),
        "lengths": list_column(lengths),
        "terms": list_column(terms.astype(np.int32)),
        "holders": list_column(holders.astype(np.int32)),
        "docs": list_column((keys & 0xFFFFFFFF).astype(np.int32)),
        "tfs": list_column(tfs.astype(np.int32)),
    }
    return pa.RecordBatch.from_pydict(columns)


def index_documents(docs: DataFrame, numbers: Mapping[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Segments of an inverted index of ``docs`` over the terms in ``numbers``, written once."""
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast(numbers)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        ids, sizes, found, held = [], [], [], 0
        for batch in batches:
            start = 0
            for at, text in enumerate(batch.column("text")):
                terms = text_terms(text.as_py())
                codes = np.fromiter(map(number, terms, repeat(-1)), np.int64, len(terms))
                sizes.append(len(terms))
                found.append(codes[codes >= 0])
                held += len(found[-1])
                if held >= SEGMENT_TERMS or len(sizes) >= SEGMENT_DOCS:
                    yield segment(pa.concat_arrays([*ids, batch.column("id")[start : at + 1]]), sizes, found)
                    ids, sizes, found, held, start = [], [], [], 0, at + 1
            ids.append(batch.column("id")[start:])
        if sizes:
            yield segment(pa.concat_arrays(ids), sizes, found)

    kind = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"n_docs bigint, n_terms bigint, ids array<{kind}>, lengths array<int>, terms array<int>, holders array<int>, "
        "docs array<int>, tfs array<int>"
    )
    path = scratch_path(spark, "search-index")
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    rows.mapInArrow(build, schema).write.parquet(path)
    return spark.read.parquet(path)


def term_weight(n_docs: int, holders: int) -> int:
    """What a term is worth, by how few documents hold it."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))


def kth_largest(scores: np.ndarray, k: int) -> int:
    return int(np.partition(scores, -k)[-k]) if len(scores) >= k else 0


def accumulate(postings: Sequence[tuple[np.ndarray, np.ndarray]], n_docs: int, k: int, least: int = 0) -> np.ndarray:
    """Scores by document of one query; exact for each that can be among the ``k`` best.

    ``postings`` has the documents and gains of each term, rarest first.  A score
    below ``least`` is of no interest.
    """
    scores = np.zeros(n_docs, np.int64)
    to_come = np.cumsum([int(gains.max(initial=0)) for _, gains in postings][::-1])[::-1]
    survivors = None
    for (docs, gains), rest in zip(postings, to_come.tolist(), strict=True):
        if survivors is None and (rest < least or (rest < scores.max() and rest < kth_largest(scores, k))):
            survivors = scores > 0
        if survivors is not None:
            kept = survivors[docs]
            docs, gains = docs[kept], gains[kept]
        scores[docs] += gains
    return scores


class Searcher:
    """Runs all queries over index segments and keeps the ``k`` best documents of each."""

    def __init__(self, queries: Sequence[Sequence[int]], weights: Mapping[int, int], n_docs: int, n_terms: int, k: int):
        self.queries, self.weights, self.n_docs, self.n_terms, self.k = queries, weights, n_docs, n_terms, k
        self.best: list[list[tuple[int, bool, object]]] = [[] for _ in queries]

    def add(self, row: Mapping[str, pa.Array]) -> None:
        """Search one segment."""
        ids, lengths = row["ids"], row["lengths"].to_numpy().astype(np.int64)
        docs, tfs = row["docs"].to_numpy(), row["tfs"].to_numpy().astype(np.int64)
        damping = 100 - 50 + 50 * lengths * self.n_docs // max(1, self.n_terms)
        shares = 1_000_000_000 * tfs // (1000 * tfs + 20 * damping[docs])
        ends = np.cumsum(row["holders"].to_numpy()).tolist()
        postings = {
            term: (docs[a:b], self.weights[term] * shares[a:b])
            for term, a, b in zip(row["terms"].to_pylist(), [0, *ends], ends)
        }
        for i, query in enumerate(self.queries):
            best = self.best[i]
            least = -best[-1][0] if len(best) == self.k else 0
            scores = accumulate([postings[t] for t in query if t in postings], len(lengths), self.k, least)
            places = np.flatnonzero(scores >= max(least, kth_largest(scores, self.k), 1))
            places = places[np.argsort(-scores[places], kind="stable")][: self.k]
            new = [(-s, doc is None, doc) for s, doc in zip(scores[places].tolist(), ids.take(pa.array(places)).to_pylist())]
            self.best[i] = sorted(best + new, key=lambda hit: hit[:2] if hit[1] else hit)[: self.k]


def query_blocks(queries: DataFrame, id_col: str, text_col: str) -> Iterator[tuple[pa.Array, list[set[bytes]]]]:
    """Ids of queries and their distinct terms, in blocks of about ``QUERY_BYTES`` of text."""
    rows = queries.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    n_blocks = (rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    for block in range(n_blocks):
        table = rows.where(F.pmod(F.xxhash64("id"), F.lit(n_blocks)) == block).toArrow()
        terms: dict[object, set[bytes]] = {}
        for name, text in zip(table["id"].to_pylist(), table["text"].to_pylist(), strict=True):
            terms.setdefault(name, set()).update(text_terms(text))
        yield pa.array(list(terms), table["id"].type), list(terms.values())


def search_block(
    docs: DataFrame, names: pa.Array, queries: list[set[bytes]], k: int, id_col: str, text_col: str, query_kind: str
) -> DataFrame:
    """The ``k`` best documents of each part of the table for a block of queries: ``query, score, doc_id``."""
    spark = docs.sparkSession
    numbers = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    index = index_documents(docs, numbers, id_col, text_col)
    n_docs, n_terms = (value or 0 for value in index.agg(F.sum("n_docs"), F.sum("n_terms")).first())
    postings = index.select(F.explode(F.arrays_zip("terms", "holders")).alias("x")).select("x.*")
    holders = dict(postings.groupBy("terms").agg(F.sum("holders")).collect())
    weights = {term: term_weight(n_docs, n) for term, n in holders.items()}
    found = [{numbers[t] for t in terms} & holders.keys() for terms in queries]
    rarest_first = [sorted(terms, key=lambda t: (holders[t], t)) for terms in found]
    plan = spark.sparkContext.broadcast((rarest_first, weights, names))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarest_first, weights, names = plan.value
        searcher, id_type = Searcher(rarest_first, weights, n_docs, n_terms, k), None
        for batch in batches:
            id_type = batch.schema.field("ids").type.value_type
            for at in range(len(batch)):
                searcher.add({name: batch.column(name)[at].values for name in batch.schema.names})
        hits = [(i, -score, doc) for i, best in enumerate(searcher.best) for score, _, doc in best]
        if hits:
            query, score, doc = zip(*hits)
            columns = [names.take(pa.array(query)), pa.array(score, pa.int64()), pa.array(doc, id_type)]
            yield pa.RecordBatch.from_arrays(columns, ["query", "score", "doc_id"])

    kind = docs.schema[id_col].dataType.simpleString()
    parts = index.select("ids", "lengths", "terms", "holders", "docs", "tfs")
    return parts.mapInArrow(search, f"query {query_kind}, score bigint, doc_id {kind}")


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 50, id_col: str = "doc_id", text_col: str = "text",
    query_id_col: str = "item_id", query_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that score highest for each query: ``<query_id_col>, rank, doc_id, score``.

    Equal scores rank by ascending id, a NULL id last.  Repeated documents rank
    one after the other.  Rows of ``queries`` with the same id, NULL included, are
    one query.  NULL and empty texts match nothing, and a query that matches
    nothing, like an empty table, gives no rows.  The driver holds one block of
    queries at a time; documents are never gathered.
    """
    kind = queries.schema[query_id_col].dataType.simpleString()
    blocks = [
        search_block(docs, names, terms, k, id_col, text_col, kind)
        for names, terms in query_blocks(queries, query_id_col, query_text_col)
    ]
    order = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
    hits = reduce(DataFrame.union, blocks).withColumn("rank", F.row_number().over(order))
    return hits.where(F.col("rank") <= k).select(F.col("query").alias(query_id_col), "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest in wording to each benchmark item."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))

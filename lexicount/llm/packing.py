"""Pack tokenized documents into few sequences of fixed capacity.

The packing itself only sees how many pieces have each length, a table of at
most ``capacity`` rows.  On it runs a linear grouping scheme: large lengths
form groups of equal cardinality and round up to the group's longest; the few
rounded sizes are combined into the fullest configurations; actual lengths
replace the rounded ones; small pieces then fill the gaps, best fit first.  The
outcome is a short list of runs, "these n pieces of this length go to these n
sequences, at this offset", which a join applies to all pieces.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.encoding import Encoder, read_vocabulary
from lexicount.llm.positions import with_running_total
from lexicount.session import scratch_path
from lexicount.sources.tables import read_table

END_OF_TEXT = 2


class Run(NamedTuple):
    """``n`` equal sequences; ``slots`` holds (length, rank of the first piece) in order."""

    n: int
    slots: tuple[tuple[int, int], ...]

    @property
    def used(self) -> int:
        return sum(length for length, _ in self.slots)

    def parts(self, n: int) -> tuple[Run, Run]:
        """The first ``n`` sequences and the rest."""
        return Run(n, self.slots), Run(self.n - n, tuple((length, rank + n) for length, rank in self.slots))


def linear_groups(counts: dict[int, int], n_groups: int) -> list[list[tuple[int, int, int]]]:
    """Pieces by falling length in groups of equal cardinality: (length, rank, count) entries."""
    each = max(1, -(-sum(counts.values()) // n_groups))
    groups, room = [], 0
    for length in sorted(counts, reverse=True):
        rank = 0
        while rank < counts[length]:
            if not room:
                groups.append([])
                room = each
            n = min(room, counts[length] - rank)
            groups[-1].append((length, rank, n))
            rank, room = rank + n, room - n
    return groups


def fullest(sizes: Sequence[int], left: Sequence[int], gap: int) -> list[int]:
    """Indexes (with repeats) of the available ``sizes`` whose sum comes closest to ``gap``."""
    reached: dict[int, tuple[int, ...]] = {0: ()}
    for i, size in enumerate(sizes):
        for _ in range(min(left[i], gap // size)):
            more = {s + size: (*c, i) for s, c in reached.items() if s + size <= gap and s + size not in reached}
            if not more:
                break
            reached |= more
        if gap in reached:
            break
    return list(reached[max(reached)])


def configurations(sizes: Sequence[int], counts: Sequence[int], capacity: int) -> Iterator[tuple[list[int], int]]:
    """Fullest combinations of a few sizes, largest size first, each with its number of uses."""
    left = list(counts)
    for i, size in enumerate(sizes):
        while left[i]:
            left[i] -= 1
            chosen = Counter([i, *fullest(sizes, left, capacity - size)])
            left[i] += 1
            times = min(left[j] // k for j, k in chosen.items())
            for j, k in chosen.items():
                left[j] -= k * times
            yield sorted(chosen.elements()), times


def _take(group: list[tuple[int, int, int]], n: int) -> list[tuple[int, int, int]]:
    """Remove ``n`` pieces from the front of a group."""
    taken = []
    while n:
        length, rank, count = group.pop(0)
        used = min(n, count)
        taken.append((length, rank, used))
        if used < count:
            group.insert(0, (length, rank + used, count - used))
        n -= used
    return taken


def plan(counts: dict[int, int], capacity: int, n_groups: int = 1024, small: float = 1 / 16) -> list[Run]:
    """Runs that place every piece of the length histogram ``counts``."""
    small_up_to = int(capacity * small)
    groups = linear_groups({k: n for k, n in counts.items() if k > small_up_to}, n_groups)
    sizes, totals = [g[0][0] for g in groups], [sum(n for *_, n in g) for g in groups]
    open_runs: list[tuple[int, Run]] = []
    for chosen, times in configurations(sizes, totals, capacity):
        columns = [_take(groups[i], times) for i in chosen]
        while times:
            n = min(column[0][2] for column in columns)
            run = Run(n, tuple(column[0][:2] for column in columns))
            insort(open_runs, (capacity - run.used, run))
            for column in columns:
                length, rank, count = column.pop(0)
                if count > n:
                    column.insert(0, (length, rank + n, count - n))
            times -= n
    for length in sorted((k for k in counts if k <= small_up_to), reverse=True):
        rank = 0
        while rank < counts[length]:
            left = counts[length] - rank
            at = bisect_left(open_runs, (length,))
            if at < len(open_runs):
                gap, run = open_runs.pop(at)
            else:
                gap, run = capacity, Run(max(1, left // (capacity // length)), ())
            run, rest = run.parts(min(left, run.n))
            if rest.n:
                insort(open_runs, (gap, rest))
            insort(open_runs, (gap - length, Run(run.n, (*run.slots, (length, rank)))))
            rank += run.n
    return [run for _, run in open_runs]


def tokenized_pieces(docs: DataFrame, vocabulary_path: str, capacity: int, id_col: str, text_col: str) -> DataFrame:
    """Encode every text and cut longer ones: ``doc_id, piece, start, length, ids_crc32``."""
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast(read_vocabulary(spark, vocabulary_path))

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = Encoder(*vocabulary.value)
        end = END_OF_TEXT.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, ids in zip(batch["doc_id"], encoder.encode(batch["text"].tolist()), strict=True):
                data = ids.tobytes() + end
                total = len(data) // 4
                first = (total - 1) % capacity + 1
                cuts = [0, *range(first, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    rows.append((doc_id, piece, a, b - a, zlib.crc32(data[4 * a : 4 * b])))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint"
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInPandas(pieces, schema)


def pack_documents(
    docs: DataFrame, vocabulary_path: str, capacity: int = 1024, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Place every document, as token ids and an end mark, into sequences of ``capacity``.

    Returns a row per piece: ``doc_id, piece, start, length, ids_crc32,
    sequence_id, offset``.  Only documents longer than ``capacity`` are cut, into
    full pieces after a first one that may be shorter.

    NULL and empty texts are a lone end mark.  Repeated rows are placed once
    each.  An empty table gives an empty result.  Texts are encoded once; the
    driver sees only the histogram of piece lengths, and the broadcast list of
    runs is bounded by ``capacity``, not by the number of documents.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "pieces")
    tokenized_pieces(docs, vocabulary_path, capacity, id_col, text_col).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count(F.lit(1)).alias("n")).collect()}
    first, at = {}, 0
    for length in sorted(counts):
        first[length] = at
        at += counts[length]
    rows, sequence = [], 0
    for run in plan(counts, capacity):
        offset = 0
        for length, rank in run.slots:
            rows.append((length, first[length] + rank, first[length] + rank + run.n, sequence, offset))
            offset += length
        sequence += run.n
    runs = spark.createDataFrame(rows, "length bigint, low bigint, high bigint, sequence bigint, offset bigint")
    placed = with_running_total(pieces, [F.col(c) for c in ("length", "doc_id", "piece", "ids_crc32")], F.lit(0))
    inside = (F.col("position") >= F.col("low")) & (F.col("position") < F.col("high"))
    return placed.join(F.broadcast(runs), "length").where(inside).select(
        *pieces.columns, (F.col("sequence") + F.col("position") - F.col("low")).alias("sequence_id"), "offset"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 1,024 tokens; the vocabulary is in ``TOKENIZER_DIR``."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(read_table(spark, data_dir, "documents"), vocabulary)

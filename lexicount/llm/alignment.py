"""Which tokens of two tokenizers cover the same bytes of a text.

Both tokenizers cut the same bytes, so their tokens are two ascending lists of
ends.  The shorter list drives a galloping search into the longer one: hops of
doubling length pass the wanted end, a binary search then finds it.  Ends in both
lists cut a text into groups, and the differences between the ranks that the search
returns are the ranges of tokens that overlap.

A space followed by a visible character starts a new token in both vocabularies, so
each distinct word of a part of the table is cut and aligned once.  Texts with other
spaces are aligned as a whole.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.encoding import Encoder, read_ranks
from lexicount.llm.lists import text_parts
from lexicount.session import scratch_path
from lexicount.sources.tables import read_table

# Characters of text that are aligned at once.
PART_CHARS = 8_000_000
# Rows that a task hands over at once.
BATCH_ROWS = 1_000
_OTHER_SPACES = re.compile(r" (?:\s|\Z)")


def gallop(wanted: np.ndarray, ends: np.ndarray, start: np.ndarray) -> np.ndarray:
    """For each of ``wanted`` the place of the first of ``ends`` not below it, at ``start`` or later.

    The last of ``ends`` is not below any wanted value.
    """
    last = len(ends) - 1
    low, hop = start.copy(), np.ones(len(wanted), np.int64)
    short = np.flatnonzero(ends[low] < wanted)
    high = low.copy()
    while len(short):
        low[short] = high[short] + 1
        high[short] = np.minimum(high[short] + hop[short], last)
        hop[short] *= 2
        short = short[ends[high[short]] < wanted[short]]
    while len(open_ := np.flatnonzero(low < high)):
        middle = (low[open_] + high[open_]) // 2
        below = ends[middle] < wanted[open_]
        low[open_[below]] = middle[below] + 1
        high[open_[~below]] = middle[~below]
    return low


class Overlaps(NamedTuple):
    """Pairs of overlapping tokens in order, and the tokens at which groups end."""

    a: np.ndarray
    b: np.ndarray
    a_stops: np.ndarray
    b_stops: np.ndarray


def overlaps(a_ends: np.ndarray, b_ends: np.ndarray, a_starts: np.ndarray, b_starts: np.ndarray) -> Overlaps:
    """Align two lists of token ends over the same bytes.

    ``a_starts`` and ``b_starts`` are the first tokens of stretches that both
    lists begin anew; the search for an end starts at its own stretch.
    """
    if len(a_ends) > len(b_ends):
        b, a, b_stops, a_stops = overlaps(b_ends, a_ends, b_starts, a_starts)
        return Overlaps(a, b, a_stops, b_stops)
    stretch = np.repeat(b_starts, np.diff(a_starts, append=len(a_ends)))
    place = gallop(a_ends, b_ends, stretch)
    common = b_ends[place] == a_ends
    first = np.concatenate([[0], (place + common)[:-1]]).astype(np.int64)[: len(place)]
    n = place - first + 1
    a = np.repeat(np.arange(len(a_ends)), n)
    b = np.arange(len(a)) - np.repeat(np.cumsum(n) - n - first, n)
    return Overlaps(a, b, np.flatnonzero(common), place[common])


class Stretches(NamedTuple):
    """Figures, groups and links of distinct stretches of text; a stretch that cannot be aligned is not ``good``."""

    good: np.ndarray
    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    groups: list[str]
    links: np.ndarray
    n_links: np.ndarray


class Aligner:
    """Cuts texts with a byte-level vocabulary (a) and a piece model (b), and aligns the tokens."""

    def __init__(self, ranks: dict[bytes, int], model: bytes):
        self.encoder = Encoder(ranks)
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = range(self.model.get_piece_size())
        self.pieces = [
            bytes([int(self.model.id_to_piece(i)[1:-1], 16)]) if self.model.is_byte(i)
            else b"" if self.model.is_control(i) or self.model.is_unknown(i)
            else self.model.id_to_piece(i).replace("▁", " ").encode()
            for i in pieces
        ]
        self.piece_widths = np.array([len(p) for p in self.pieces], np.int64)
        n_a = len(self.encoder.widths)
        self.marked = [f"{i}{mark}" for mark in ",|" for i in range(n_a)] + [f"{i}{mark}" for mark in ",;\n" for i in pieces]

    def stretches(self, texts: Sequence[str]) -> Stretches:
        """Align each of ``texts``, which start with a space."""
        data = [text.encode() for text in texts]
        a_ids, a_counts = self._byte_tokens(texts, data)
        found = self.model.encode([text[1:] for text in texts], num_threads=1)
        b_counts = np.array([len(ids) for ids in found], np.int64)
        b_ids = np.fromiter(chain.from_iterable(found), np.int64, b_counts.sum())
        good = np.ones(len(texts), bool)
        if b"".join(map(self.pieces.__getitem__, b_ids.tolist())) != b"".join(data):
            good[:] = [b"".join(map(self.pieces.__getitem__, ids)) == own for ids, own in zip(found, data)]
            a_ids, b_ids = a_ids[np.repeat(good, a_counts)], b_ids[np.repeat(good, b_counts)]
            a_counts, b_counts = a_counts * good, b_counts * good
        starts = np.flatnonzero(good)
        a_starts, b_starts = (np.cumsum(n)[starts] - n[starts] for n in (a_counts, b_counts))
        hit = overlaps(np.cumsum(self.encoder.widths[a_ids]), np.cumsum(self.piece_widths[b_ids]), a_starts, b_starts)
        a_stretch, b_stretch = (np.repeat(np.arange(len(texts)), n) for n in (a_counts, b_counts))
        return Stretches(
            good,
            a_counts,
            b_counts,
            np.bincount(a_stretch[hit.a_stops], minlength=len(texts)),
            self._group_texts(a_ids, b_ids, hit, b_stretch, good),
            a_ids[hit.a] << 32 | b_ids[hit.b],
            np.bincount(a_stretch[hit.a], minlength=len(texts)),
        )

    def _byte_tokens(self, texts: Sequence[str], data: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts, those that are single words in one go, and their number for each text."""
        single = np.array([_OTHER_SPACES.search(text) is None for text in texts], bool)
        joined = self.encoder.whole("".join(text for text, one in zip(texts, single) if one)).astype(np.int64)
        stops = np.cumsum([len(own) for own, one in zip(data, single) if one])
        ends = np.searchsorted(np.cumsum(self.encoder.widths[joined]), stops) + 1
        counts = np.zeros(len(texts), np.int64)
        counts[single] = np.diff(ends, prepend=0)
        if single.all():
            return joined, counts
        words = iter(np.split(joined, ends[:-1]))
        parts = [next(words) if one else self.encoder.whole(text).astype(np.int64) for text, one in zip(texts, single)]
        return np.concatenate(parts), np.array([len(part) for part in parts], np.int64)

    def _group_texts(self, a_ids: np.ndarray, b_ids: np.ndarray, hit: Overlaps, b_stretch: np.ndarray, good: np.ndarray) -> list[str]:
        """The groups of each stretch as ``a1,a2|b1;a3|b2``."""
        n_a, n_b = len(self.encoder.widths), len(self.pieces)
        a_marked, b_marked = a_ids.copy(), b_ids + 2 * n_a
        a_marked[hit.a_stops] += n_a
        b_marked[hit.b_stops] += n_b
        b_marked[np.flatnonzero(np.diff(b_stretch, append=-1))] += n_b
        # Within a group all of a comes before all of b.
        a_group = np.searchsorted(hit.a_stops, np.arange(len(a_ids)))
        b_group = np.searchsorted(hit.b_stops, np.arange(len(b_ids)))
        order = np.argsort(np.concatenate([2 * a_group, 2 * b_group + 1]), kind="stable")
        marked = np.concatenate([a_marked, b_marked])[order]
        lines = iter("".join(map(self.marked.__getitem__, marked.tolist())).split("\n"))
        return [next(lines) if one else "" for one in good]


class Part(NamedTuple):
    """Aligned documents: figures and groups by document, and links by document as pairs with their number."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    groups: list[str]
    pairs: np.ndarray
    held: np.ndarray
    links: np.ndarray
    times: np.ndarray


def align_texts(aligner: Aligner, texts: Sequence[str | None]) -> Part:
    """Align all ``texts``; those that are NULL, empty or not aligned have no tokens."""
    numbers: dict[str, int] = {}
    words = []
    for text in texts:
        spaced = f" {text}" if text else ""
        if _OTHER_SPACES.search(spaced):
            own = [text]
        else:
            own = text.split(" ") if text else []
        words.append(np.array([numbers.setdefault(word, len(numbers)) for word in own], np.int64))
    found = aligner.stretches([f" {word}" for word in numbers])
    words = [own if found.good[own].all() else own[:0] for own in words]
    n, every = len(texts), np.concatenate([np.empty(0, np.int64), *words])
    owner = np.repeat(np.arange(n), [len(own) for own in words])
    totals = [np.bincount(owner, x[every], n).astype(np.int64) for x in (found.n_a, found.n_b, found.n_groups, found.n_links)]
    pairs, codes = np.unique(found.links, return_inverse=True)
    sizes = found.n_links[every]
    ends = np.cumsum(sizes)
    picked = np.arange(sizes.sum()) + np.repeat((np.cumsum(found.n_links) - found.n_links)[every] - ends + sizes, sizes)
    keys, times = np.unique(np.repeat(owner, sizes) << 32 | codes[picked], return_counts=True)
    groups = [";".join(map(found.groups.__getitem__, own.tolist())) for own in words]
    return Part(*totals, groups, pairs, np.bincount(keys >> 32, minlength=n), keys & 0xFFFFFFFF, times)


class Vocabularies(NamedTuple):
    """The two vocabularies, as bytes of fixed size that tasks receive."""

    ranks: dict[bytes, int]
    model: bytes


def read_vocabularies(spark: SparkSession, ranks_path: str, model_path: str) -> Vocabularies:
    model = spark.read.format("binaryFile").load(model_path).select("content").first()[0]
    return Vocabularies(read_ranks(spark, ranks_path), bytes(model))


def token_groups(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The aligned groups of every text: ``doc_id, n_a, n_b, n_groups, n_links, groups``.

    ``groups`` lists the token ids of each group as ``a1,a2|b1;a3|b2,b3``.  NULL
    and empty texts have no tokens, like texts whose pieces do not spell them (for
    instance with U+2581 in them).  Repeated rows are aligned once each.
    """
    spark = docs.sparkSession
    vocabularies = spark.sparkContext.broadcast(read_vocabularies(spark, ranks_path, model_path))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(*vocabularies.value)
        for ids, texts in text_parts(batches, PART_CHARS):
            part = align_texts(aligner, texts)
            columns = [ids, *map(pa.array, part[:5])]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(align, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups string")


def alignment_statistics(docs: DataFrame, ranks_path: str, model_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How each text's tokens link to each other, against the habits of the whole table.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum,
    groups_sha256``.  Two tokens are linked where they overlap.  The count of a pair
    of ids is how often it is linked in all texts; ``count_sum`` adds up the counts
    of a text's links, and ``n_best`` tells how many of them no other pair with the
    same id of the second vocabulary beats.  ``groups_sha256`` is a checksum of the
    groups that ``token_groups`` returns, empty for texts without tokens.

    Each part of the table is written with its distinct pairs, so only one row
    per part and pair is counted and joined, however often the pair occurs.
    Every text and every pair is a row of its own: writers and readers hold many
    rows at once, so rows that grow with a part would fill the memory of long tasks.
    """
    spark = docs.sparkSession
    vocabularies = spark.sparkContext.broadcast(read_vocabularies(spark, ranks_path, model_path))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, task = Aligner(*vocabularies.value), TaskContext.get().partitionId()
        for i, (ids, texts) in enumerate(text_parts(batches, PART_CHARS)):
            part = align_texts(aligner, texts)
            sums = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in part.groups]
            totals = np.bincount(part.links, part.times, len(part.pairs)).astype(np.int64)
            starts = pa.array(np.concatenate([[0], np.cumsum(part.held)]).astype(np.int32))
            lists = (pa.ListArray.from_arrays(starts, pa.array(x.astype(np.int32))) for x in (part.links, part.times))
            number = pa.scalar(task << 32 | i)
            texts_told = [ids, *map(pa.array, part[:4]), pa.array(sums, pa.string()), *lists]
            pairs_told = [pa.array(np.arange(len(part.pairs))), pa.array(part.pairs), pa.array(totals)]
            no_pairs = [pa.nulls(len(ids), x.type) for x in pairs_told]
            no_texts = [pa.nulls(len(totals), x.type) for x in texts_told]
            for columns in ([*texts_told, *no_pairs], [*no_texts, *pairs_told]):
                rows = pa.table([pa.repeat(number, len(columns[0])), *columns], names)
                yield from rows.to_batches(BATCH_ROWS)

    names = ["part", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links", "times", "place", "pairs", "totals"]
    kind = docs.schema[id_col].dataType.simpleString()
    kinds = ["bigint", kind, *["bigint"] * 4, "string", *["array<int>"] * 2, *["bigint"] * 3]
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    path = scratch_path(spark, "aligned")
    rows.mapInArrow(align, ", ".join(f"{name} {kind}" for name, kind in zip(names, kinds))).write.parquet(path)

    held = spark.read.parquet(path).where("place IS NOT NULL").select("part", "place", "pairs", "totals")
    counts = held.groupBy("pairs").agg(F.sum("totals").alias("count")).withColumn("b", F.col("pairs").bitwiseAND(F.lit(0xFFFFFFFF)))
    highest = counts.groupBy("b").agg(F.max("count").alias("highest"))
    judged = counts.join(highest, "b").select("pairs", "count", (F.col("count") == F.col("highest")).cast("int").alias("best"))
    scored = held.select("part", "place", "pairs").join(judged, "pairs").select("part", "place", "count", "best")

    def add_up(part: pa.Table, scores: pa.Table) -> pa.Table:
        place = scores["place"].to_numpy()
        count, best = np.zeros((2, len(place)), np.int64)
        count[place], best[place] = scores["count"].to_numpy(), scores["best"].to_numpy()
        links, times = (part[name].combine_chunks().flatten().to_numpy() for name in ("links", "times"))
        ends = np.cumsum(pc.list_value_length(part["links"]).to_numpy().astype(np.int64))
        for name, value in (("n_best", best), ("count_sum", count)):
            sums = np.concatenate([[0], np.cumsum(value[links] * times)])
            part = part.append_column(name, pa.array(np.diff(sums[ends], prepend=0)))
        return part.select(result)

    result = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    schema = f"doc_id {kind}, {', '.join(f'{name} bigint' for name in result[1:-1])}, groups_sha256 string"
    figures = spark.read.parquet(path).where("place IS NULL").drop("place", "pairs", "totals")
    return figures.groupBy("part").cogroup(scored.groupBy("part")).applyInArrow(add_up, schema)


def document_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment figures of all documents; the vocabularies are in ``TOKENIZER_DIR``."""
    folder = os.environ["TOKENIZER_DIR"]
    ranks, model = os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model")
    return alignment_statistics(read_table(spark, data_dir, "documents"), ranks, model)

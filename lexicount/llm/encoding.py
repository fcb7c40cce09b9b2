"""Byte-level BPE token ids of whole texts, with a cache of words.

The vocabulary is a public rank file (``token rank`` lines, tokens in base 64) or
the JSON file of a byte-level tokenizer, which also names added tokens.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import tiktoken
from pyspark.sql import SparkSession

from lexicount.llm.shingles import segment_hashes, slices

# The split pattern that belongs to the rank file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Only a space before a visible character always starts a new token.
_SPACED_OUT = re.compile(r" (?:\s|\Z)")


def read_ranks(spark: SparkSession, path: str) -> dict[bytes, int]:
    """The vocabulary in ``path``: a file of fixed size, wherever Spark can read it."""
    lines = spark.read.text(path).where("value <> ''").collect()
    return {base64.b64decode(token): int(rank) for token, rank in (line.value.split(" ") for line in lines)}


class Vocabulary(NamedTuple):
    """Ranks of byte-level tokens, and ids of added tokens, which texts hold as plain strings."""

    ranks: dict[bytes, int]
    added: dict[str, int]


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in a JSON vocabulary: itself if printable, else one from U+0100 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def read_vocabulary(spark: SparkSession, path: str) -> Vocabulary:
    """The vocabulary in ``path``, a rank file or the JSON file of a tokenizer."""
    if not path.endswith(".json"):
        return Vocabulary(read_ranks(spark, path), {})
    told = json.loads(spark.read.text(path, wholetext=True).first()[0])
    letters = _byte_letters()
    added = {token["content"]: token["id"] for token in told["added_tokens"]}
    tokens = {token: i for token, i in told["model"]["vocab"].items() if token not in added}
    return Vocabulary({bytes(map(letters.__getitem__, token)): i for token, i in tokens.items()}, added)


class Encoder:
    """Token ids of texts.

    A single space between words always starts a new token, so each distinct
    word of a batch is encoded once, together with the space before it.  Texts
    with longer runs of white space or with ``added`` tokens are encoded whole.
    """

    def __init__(self, ranks: Mapping[bytes, int], added: Mapping[str, int] | None = None):
        added = dict(added or {})
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self.apart = re.compile("|".join([_SPACED_OUT.pattern, *map(re.escape, added)]))
        self.widths = np.zeros(max([*ranks.values(), *added.values()]) + 1, np.int64)
        for token, rank in ranks.items():
            self.widths[rank] = len(token)

    def whole(self, text: str) -> np.ndarray:
        return np.array(self.bpe.encode(text, allowed_special="all"), "<u4")

    def encode(self, texts: Sequence[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order; none for a NULL or empty text."""
        heads, tails = [], []
        for text in texts:
            head, space, tail = (text or "").partition(" ")
            if space and self.apart.search(text):
                head, space, tail = text, "", ""
            heads.append(head)
            tails.append((space + tail).encode())
        counts = [tail.count(b" ") for tail in tails]
        data = b"".join(tails)
        words, ids, starts, sizes = self._distinct_words(data)
        at = 0
        for head, count in zip(heads, counts, strict=True):
            own = words[at : at + count]
            at += count
            n = sizes[own]
            ends = np.cumsum(n)
            picked = np.arange(ends[-1] if count else 0) + np.repeat(starts[own] - ends + n, n)
            yield np.concatenate([self.whole(head), ids[picked]])

    def _distinct_words(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For each space-led word of ``data`` its number; all numbers' ids, with starts and sizes."""
        hashes, begins = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
        offset = 0
        for piece in slices(data):
            codes = np.frombuffer(piece, np.uint8)
            spaces = np.flatnonzero(codes == 32)
            hashes.append(segment_hashes(codes, spaces, np.append(spaces[1:], len(codes))))
            begins.append(spaces + offset)
            offset += len(piece)
        begins = np.append(np.concatenate(begins), len(data))
        _, first, words = np.unique(np.concatenate(hashes), return_index=True, return_inverse=True)
        stretches = zip(begins[first].tolist(), begins[first + 1].tolist(), strict=True)
        ids = self.whole(b"".join([data[a:b] for a, b in stretches]).decode())
        ends = np.cumsum(begins[first + 1] - begins[first])
        stops = np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1
        sizes = np.diff(stops, prepend=0)
        return words, ids, stops - sizes, sizes

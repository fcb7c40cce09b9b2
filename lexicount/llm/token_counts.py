"""Unigram token counts of whole texts, with shared work for shared prefixes.

A unigram tokenizer cuts each word into the pieces of highest total log
probability.  The best score of every prefix of a word depends on that prefix
alone, so the distinct words of a batch are walked as a trie: in sorted order,
each word keeps the scores of the prefix that it shares with the one before.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator, Mapping
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexicount.llm.encoding import read_ranks
from lexicount.sources.tables import read_table

_TEXT_GROUP = 4_000_000


def zipf_scores(ranks: Mapping[bytes, int]) -> dict[bytes, float]:
    """Log probabilities of a ranked vocabulary by Zipf's law: proportional to 1 / (rank + 1)."""
    total = math.log(sum(1 / (rank + 1) for rank in ranks.values()))
    return {piece: -math.log(rank + 1) - total for piece, rank in ranks.items()}


class WordTrie:
    """Counts the pieces of words under a unigram vocabulary that covers all bytes."""

    def __init__(self, scores: Mapping[bytes, float]):
        # Every ending of a piece is a key, so a search to the left stops where no piece can match.
        self.endings: dict[bytes, float | None] = {}
        for piece in scores:
            for i in range(1, len(piece)):
                self.endings.setdefault(piece[i:], None)
        self.endings.update(scores)

    def count(self, words: Iterable[bytes]) -> dict[bytes, int]:
        """Pieces per distinct word; of equally likely cuts the one with fewer pieces."""
        counts: dict[bytes, int] = {}
        last = b""
        best: list[tuple[float, int]] = [(0.0, 0)]
        endings = self.endings
        for word in sorted(set(words)):
            shared = len(os.path.commonprefix((word, last)))
            del best[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                top = (-math.inf, 0)
                for start in range(end - 1, -1, -1):
                    score = endings.get(word[start:end], 0)
                    if score == 0:
                        break
                    if score is not None:
                        before = best[start]
                        top = max(top, (before[0] + score, before[1] - 1))
                best.append(top)
            counts[word] = -best[-1][1]
            last = word
        return counts


def text_words(text: str | None) -> list[str]:
    """Words of a text, without the single space before each."""
    return text.split(" ") if text else []


def count_tokens(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_words, n_tokens`` of every row, repeated rows included.

    A word reaches from one space to the next and includes the space before it.
    NULL and empty texts have no words and no tokens; an empty table gives no
    rows.  Nothing is shuffled, and memory holds the words of a few million
    characters at a time.
    """
    spark = docs.sparkSession
    ranks = spark.sparkContext.broadcast(read_ranks(spark, ranks_path))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = WordTrie(zipf_scores(ranks.value))
        for batch in batches:
            group = (batch["text"].str.len().fillna(0).cumsum() // _TEXT_GROUP).to_numpy()
            for _, part in batch.groupby(group):
                split = [text_words(text) for text in part["text"]]
                later = set(chain.from_iterable(words[1:] for words in split))
                pieces = trie.count((" " + word).encode() for word in later)
                sizes = {word: pieces[(" " + word).encode()] for word in later}
                first = trie.count(words[0].encode() for words in split if words)
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"].to_numpy(),
                        "n_words": [len(words) for words in split],
                        "n_tokens": [
                            first[words[0].encode()] + sum(map(sizes.__getitem__, words[1:])) if words else 0 for words in split
                        ],
                    }
                )

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(count, f"doc_id {kind}, n_words bigint, n_tokens bigint")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents; the vocabulary is in ``TOKENIZER_DIR``."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return count_tokens(read_table(spark, data_dir, "documents"), ranks)

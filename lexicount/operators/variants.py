"""Rare words matched to frequent words that differ in one or two characters.

No word meets all others.  Two short words within reach are equal once each has lost
as many characters as edits are allowed, so both are filed under all texts that such
deletions leave.

Long words would leave too many texts.  A word cut into one more piece than edits are
allowed keeps at least one piece whole in every word within reach, moved by no more
places than there are edits.  So long frequent words are filed under their pieces, and
a rare word looks up the few places where such a piece can be.  Pieces of short words
have two or three characters, which far too many words share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexicount.session import checkpoint_root

MIN_LENGTH = 3
# Words of this length may differ in two characters, shorter ones in one.
TWO_EDITS_FROM = 6
# Longer words are compared by pieces.
SHORT = 14
# So many long frequent words at most go to every task.
FEW_WORDS = 100_000


def _numbers(low: int, high: int) -> Column:
    return F.explode(F.array(*(F.lit(i) for i in range(low, high + 1))))


def _bounds(length: Column, piece: Column, edits: int) -> tuple[Column, Column]:
    """First character (from 0) and end of a piece of a word of ``length``."""
    start, end = (F.floor((piece + i) * length / (edits + 1)).cast("int") for i in (0, 1))
    return start, end


def _with_deletions(words: DataFrame, column: str, edits: int) -> DataFrame:
    """A row for every ``text`` that up to ``edits`` deletions leave of ``column``."""
    left = words.select("*", F.col(column).alias("text"), F.lit(0).alias("at"))
    for _ in range(edits):
        # Behind the last character there is nothing to delete: the text stays whole.
        left = left.withColumn("at", F.explode(F.sequence("at", F.length("text"))))
        left = left.withColumn("text", F.concat(F.substring("text", F.lit(1), F.col("at")), F.substring("text", F.col("at") + 2, F.length("text"))))
    return left.drop("at")


def _confirmed(near: DataFrame, edits: int, ratio: float) -> DataFrame:
    near = near.where((F.col("variant_cnt") >= ratio * F.col("cnt")) & (F.col("word") != F.col("variant_of")))
    distance = F.levenshtein("word", "variant_of", edits)
    return near.select("word", "cnt", "variant_of", "variant_cnt", distance.alias("edits")).where("edits > 0")


def short_variant_pairs(rare: DataFrame, frequent: DataFrame, edits: int, ratio: float) -> DataFrame:
    """As ``variant_pairs``, for words with few characters."""
    filed = _with_deletions(frequent.select(F.col("word").alias("variant_of"), F.col("cnt").alias("variant_cnt")), "variant_of", edits)
    return _confirmed(_with_deletions(rare.select("word", "cnt"), "word", edits).join(filed, "text"), edits, ratio)


def variant_pairs(rare: DataFrame, frequent: DataFrame, edits: int, ratio: float) -> DataFrame:
    """Pairs of words up to ``edits`` apart: ``(word, cnt, variant_of, variant_cnt, edits)``.

    Both tables have ``word, cnt, length``.  A pair may come up more than once.
    """
    renamed = frequent.toDF("variant_of", "variant_cnt", "of_length")
    filed = renamed.select("*", _numbers(0, edits).alias("piece"))
    start, end = _bounds(F.col("of_length"), F.col("piece"), edits)
    filed = filed.withColumn("text", F.substring("variant_of", start + 1, end - start))
    asked = rare.select("word", "cnt", "length", _numbers(-edits, edits).alias("longer"))
    asked = asked.select("word", "cnt", "length", (F.col("length") + F.col("longer")).alias("of_length"), _numbers(0, edits).alias("piece"))
    start, end = _bounds(F.col("of_length"), F.col("piece"), edits)
    asked = asked.select("*", start.alias("start"), end.alias("end"), _numbers(-edits, edits).alias("moved"))
    asked = asked.where((F.col("start") + F.col("moved") >= 0) & (F.col("end") + F.col("moved") <= F.col("length")))
    text = F.substring("word", F.col("start") + F.col("moved") + 1, F.col("end") - F.col("start"))
    asked = asked.select("word", "cnt", "of_length", "piece", text.alias("text"))
    if frequent.limit(FEW_WORDS + 1).count() <= FEW_WORDS:
        filed = F.broadcast(filed)
    return _confirmed(asked.join(filed, ["of_length", "piece", "text"]), edits, ratio)


def spelling_variants(counts: DataFrame, ratio: float = 10) -> DataFrame:
    """The frequent word that each rare word is probably a variant of.

    ``counts`` is ``(word, cnt)``.  Words of three or more characters take part.  A
    candidate occurs at least ``ratio`` times as often and is one edit away, or
    up to two for words of six or more characters.  The fewest edits win, then the
    highest count, then the first word.  Returns ``(word, cnt, variant_of,
    variant_cnt, edits)``; case, accents and punctuation are characters like any other.
    """
    checkpoint_root(counts.sparkSession)
    length = F.col("length")
    known = counts.select("word", "cnt", F.length("word").alias("length")).where(length >= MIN_LENGTH).checkpoint()
    frequent = known.where(F.col("cnt") >= ratio)
    one_edit = short_variant_pairs(known.where(length < TWO_EDITS_FROM), frequent.where(length <= TWO_EDITS_FROM), 1, ratio)
    middle = known.where(length.between(TWO_EDITS_FROM, SHORT))
    two_edits = short_variant_pairs(middle, frequent.where(length.between(TWO_EDITS_FROM - 2, SHORT + 2)), 2, ratio)
    long = variant_pairs(known.where(length > SHORT), frequent.where(length >= SHORT - 1), 2, ratio)
    pairs = one_edit.union(two_edits).union(long)
    best = F.min(F.struct("edits", (-F.col("variant_cnt")).alias("order"), "variant_of", "variant_cnt")).alias("best")
    return pairs.groupBy("word", "cnt").agg(best).select("word", "cnt", "best.variant_of", "best.variant_cnt", "best.edits")

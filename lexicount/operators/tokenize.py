"""Tokenizers: one row per token of each line.

``tokenize_space`` splits at single U+0020 spaces; ``tokenize_space_comma``
also splits at commas.  Both keep leading and inner empty tokens, drop
trailing ones, give one empty token for an empty line and none for a line
of only spaces or a NULL line (see ``lexicount.functions.tokens``).  Other
columns named in ``keep`` are carried through, so one tokenizer serves text
files and tables alike.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexicount.functions.tokens import tokens_of_trimmed, trim_trailing_spaces

RULES = ("space", "comma")


def tokenize(
    df: DataFrame,
    rule: str = "space",
    line_col: str = "line",
    keep: Iterable[str] = (),
    with_pos: bool = False,
    word_col: str = "word",
) -> DataFrame:
    """Explode lines into words; with ``with_pos`` also the 0-based ``pos``.

    The comma replacement and the trimmed line are projected once before the
    split, so each is computed once per line.
    """
    if rule not in RULES:
        raise ValueError(f"unknown tokenizer rule {rule!r}")
    keep = list(keep)
    line = F.col(line_col)
    if rule == "comma":
        df = df.select(*keep, F.translate(line, ",", " ").alias("_line"))
    else:
        df = df.select(*keep, line.alias("_line"))
    staged = df.select(*keep, "_line", trim_trailing_spaces(F.col("_line")).alias("_trimmed"))
    tokens = tokens_of_trimmed(F.col("_line"), F.col("_trimmed"))
    if with_pos:
        return staged.select(*keep, F.posexplode(tokens).alias("pos", word_col))
    return staged.select(*keep, F.explode(tokens).alias(word_col))


def tokenize_space(df: DataFrame, line_col: str = "line", keep: Iterable[str] = (), with_pos: bool = False) -> DataFrame:
    """Words split at single spaces."""
    return tokenize(df, "space", line_col, keep, with_pos)


def tokenize_space_comma(df: DataFrame, line_col: str = "line", keep: Iterable[str] = (), with_pos: bool = False) -> DataFrame:
    """Words split at spaces and commas."""
    return tokenize(df, "comma", line_col, keep, with_pos)

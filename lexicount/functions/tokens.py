"""Tokenizer expressions.

The space rule is the word splitting of a Java ``String.split(" ")``:

* an empty line is one empty token;
* a line made only of U+0020 spaces has no tokens;
* otherwise trailing spaces are dropped and the rest is split at every
  single space, so empty tokens survive between adjacent spaces and at the
  start of the line.

Only U+0020 delimits.  Tabs, CR, NBSP and every other character belong to
tokens.  The comma rule first turns every comma into a space.

Spark's ``split`` keeps trailing empty tokens, so the trailing spaces are
trimmed before splitting.  A NULL line yields NULL, which ``explode`` turns
into no rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexicount.functions.util import as_col


def trim_trailing_spaces(line: Column) -> Column:
    """``line`` without its trailing U+0020 spaces."""
    return F.rtrim(line, F.lit(" "))


def tokens_of_trimmed(line: Column, trimmed: Column) -> Column:
    """Space-rule tokens given a line and its trimmed form, computed once upstream."""
    return F.when(
        trimmed == F.lit(""),
        F.when(line == F.lit(""), F.array(F.lit(""))).otherwise(F.array().cast("array<string>")),
    ).otherwise(F.split(trimmed, " ", -1))


def _split_space_rule(line: Column) -> Column:
    return tokens_of_trimmed(line, trim_trailing_spaces(line))


def space_rule_tokens(line) -> Column:
    """Array of the space-rule tokens of ``line`` (NULL for a NULL line)."""
    return _split_space_rule(as_col(line))


def comma_rule_tokens(line) -> Column:
    """Array of tokens when both spaces and commas delimit."""
    return _split_space_rule(F.translate(as_col(line), ",", " "))

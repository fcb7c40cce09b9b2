"""Sort keys.

Spark orders strings by UTF-8 bytes, which is code point order.  Java's
``String.compareTo`` orders by UTF-16 code units, which differs only
between U+E000..U+FFFF and supplementary characters.  The UTF-16BE bytes of
a word sort (unsigned, bytewise) exactly like its code units.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexicount.functions.util import as_col


def utf16_sort_key(word) -> Column:
    """BINARY key that orders words by UTF-16 code units."""
    return F.encode(as_col(word), "UTF-16BE")

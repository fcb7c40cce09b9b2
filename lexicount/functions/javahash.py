"""Java ``String.hashCode`` as a Spark expression, and buckets derived from it.

The hash runs over UTF-16 code units u1..uL (a supplementary character is two
units): h = sum(ui * 31^(L-i)) modulo 2^32, read as a signed 32-bit integer.
The word is encoded as UTF-16BE, written in hex, cut into four-digit units
and folded with ``aggregate``; reducing modulo 2^32 at every step keeps the
arithmetic inside BIGINT, so ANSI overflow checks never trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexicount.functions.util import as_col

_TWO_32 = 4294967296
_TWO_31 = 2147483648


def java_string_hash(word) -> Column:
    """Signed 32-bit Java string hash of ``word`` as INT."""
    units = F.regexp_extract_all(F.hex(F.encode(as_col(word), "UTF-16BE")), F.lit(".{4}"), 0)
    folded = F.aggregate(
        units,
        F.lit(0).cast("bigint"),
        lambda h, u: F.pmod(h * 31 + F.conv(u, 16, 10).cast("bigint"), F.lit(_TWO_32)),
    )
    return F.when(folded >= _TWO_31, folded - _TWO_32).otherwise(folded).cast("int")


def hash_bucket(word, n: int) -> Column:
    """Bucket 0..n-1 of ``word``: its Java hash taken modulo ``n`` into range.

    Java's ``%`` gives -1 for a negative odd hash and two buckets; ``pmod``
    agrees with it wherever that is non-negative and never fails.
    """
    if n < 1:
        raise ValueError("bucket count must be at least 1")
    return F.pmod(java_string_hash(word), F.lit(n)).cast("int")

"""Line splitting and byte decoding, the way a text-file reader does it.

A line ends at LF, CR or CRLF (CRLF is a single break).  A final terminator
starts no extra line, an empty text has no lines, and blank lines stay as
empty strings.  Raw bytes lose one leading UTF-8 byte-order mark and are
decoded as UTF-8 with every maximal invalid byte sequence replaced by one
U+FFFD (``make_valid_utf8``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lexicount.functions.util import as_col

LINE_BREAK = "\r\n|\r|\n"
UTF8_BOM = "﻿"


def strip_final_break(text) -> Column:
    """``text`` without one final CRLF, LF or CR (a final terminator starts no line)."""
    t = as_col(text)
    n = F.length(t)
    return (
        F.when(F.endswith(t, F.lit("\r\n")), F.substr(t, F.lit(1), n - F.lit(2)))
        .when(F.endswith(t, F.lit("\n")) | F.endswith(t, F.lit("\r")), F.substr(t, F.lit(1), n - F.lit(1)))
        .otherwise(t)
    )


def split_stripped(text, stripped) -> Column:
    """Lines of ``text`` given its final-break-stripped form, computed once upstream.

    Texts without a CR split at LF with a plain literal split; only texts
    holding a CR need the CRLF|CR|LF pattern.
    """
    t, s = as_col(text), as_col(stripped)
    return (
        F.when(t == F.lit(""), F.array().cast("array<string>"))
        .when(F.instr(s, "\r") == 0, F.split(s, "\n", -1))
        .otherwise(F.split(s, LINE_BREAK, -1))
    )


def split_lines(text) -> Column:
    """Array of the lines of ``text``; empty for an empty text, NULL for NULL."""
    t = as_col(text)
    return split_stripped(t, strip_final_break(t))


def valid_utf8(content) -> Column:
    """UTF-8 text of a BINARY column, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(as_col(content).cast("string"))


def drop_bom(text) -> Column:
    """``text`` without one leading U+FEFF (a decoded UTF-8 byte-order mark)."""
    t = as_col(text)
    return F.when(F.startswith(t, F.lit(UTF8_BOM)), F.substring(t, 2, 2147483647)).otherwise(t)


def decode_text_bytes(content) -> Column:
    """UTF-8 text of a BINARY column with one leading BOM removed."""
    return drop_bom(valid_utf8(content))

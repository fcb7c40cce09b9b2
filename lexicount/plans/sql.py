"""DuckDB SQL fragments shared by the reference statements of the queries."""

from __future__ import annotations


def space_words(table: str, cols: str, line: str = "line", with_pos: bool = False, comma: bool = False) -> str:
    """Rows of ``cols`` plus ``word`` (and ``pos``) under the space or comma rule."""
    s = f"replace({line}, ',', ' ')" if comma else line
    pos = ", unnest(range(len(string_split(rtrim(s, ' '), ' '))))::INTEGER AS pos" if with_pos else ""
    sel = f"{cols}, " if cols else ""
    return (
        f"SELECT {sel}unnest(string_split(rtrim(s, ' '), ' ')) AS word{pos} "
        f"FROM (SELECT *, {s} AS s FROM {table}) WHERE s = '' OR rtrim(s, ' ') <> ''"
    )


def utf16_units(word: str) -> str:
    """List of the UTF-16 code units of ``word``."""
    return (
        "flatten(list_transform(regexp_extract_all(" + word + ", '(?s).'), lambda ch: "
        "CASE WHEN unicode(ch) >= 65536 THEN [55296 + (unicode(ch) - 65536) // 1024, "
        "56320 + (unicode(ch) - 65536) % 1024] ELSE [unicode(ch)] END))"
    )


def java_bucket(word: str, n: int) -> str:
    """Java string hash of ``word`` modulo ``n`` into 0..n-1, as INTEGER."""
    h = (
        "list_reduce(list_prepend(0::BIGINT, list_transform(" + utf16_units(word) + ", lambda u: u::BIGINT)), "
        "lambda h, x: (h * 31 + x) % 4294967296)"
    )
    signed = f"(CASE WHEN {h} >= 2147483648 THEN {h} - 4294967296 ELSE {h} END)"
    return f"((({signed}) % {n} + {n}) % {n})::INTEGER"


def document_lines(table: str = "documents") -> str:
    """Lines of ``text`` with their 0-based ``line_no`` and the document columns."""
    parts = "regexp_split_to_array(text, '\\r\\n|\\r|\\n')"
    arr = (
        f"CASE WHEN text = '' THEN []::VARCHAR[] "
        f"WHEN {parts}[-1] = '' THEN {parts}[1:len({parts}) - 1] ELSE {parts} END"
    )
    return (
        f"SELECT doc_id, lang, source, unnest(a) AS line, "
        f"unnest(range(len(a)))::INTEGER AS line_no FROM (SELECT *, {arr} AS a FROM {table} WHERE text IS NOT NULL)"
    )


def top_n_distinct(counts: str, n: int, keys: str = "") -> str:
    """Per ``keys`` (comma list, may be empty) the n highest distinct counts."""
    if n <= 0:
        sel = f"{keys}, " if keys else ""
        return f"SELECT {sel}cnt, word FROM ({counts}) WHERE false"
    part = f"PARTITION BY {keys} " if keys else ""
    sel = f"{keys}, " if keys else ""
    grp = f"{keys}, cnt" if keys else "cnt"
    return (
        f"SELECT {sel}cnt, word FROM (SELECT {sel}cnt, word, row_number() OVER ({part}ORDER BY cnt DESC) AS rk "
        f"FROM (SELECT {grp}, max(word) AS word FROM ({counts}) GROUP BY {grp})) WHERE rk <= {n}"
    )

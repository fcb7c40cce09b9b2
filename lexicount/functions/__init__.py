"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from lexicount.functions.tokens import comma_rule_tokens, space_rule_tokens
from lexicount.functions.lines import decode_text_bytes, split_lines
from lexicount.functions.javahash import java_string_hash, hash_bucket
from lexicount.functions.ordering import utf16_sort_key

__all__ = [
    "comma_rule_tokens",
    "space_rule_tokens",
    "decode_text_bytes",
    "split_lines",
    "java_string_hash",
    "hash_bucket",
    "utf16_sort_key",
]

"""Column expressions: tokenizers, per-line measures and record parsers."""

from textyard.functions.records import count_line_fields, salary_fields, strip_control
from textyard.functions.text import (
    ascii_letter_count,
    lower_first_char,
    sentence_count,
    whitespace_count,
    whitespace_token_chars,
)
from textyard.functions.tokens import (
    TOKENIZERS,
    characters,
    first_char,
    sentences,
    token_count,
    tokenize,
)

__all__ = [
    "TOKENIZERS",
    "ascii_letter_count",
    "characters",
    "count_line_fields",
    "first_char",
    "lower_first_char",
    "salary_fields",
    "sentence_count",
    "sentences",
    "strip_control",
    "token_count",
    "tokenize",
    "whitespace_count",
    "whitespace_token_chars",
]

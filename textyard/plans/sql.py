"""Building blocks of the DuckDB SQL that restates each job for cross-checking.

Each job module keeps, next to its Spark code, a SQL constant that computes
the same result in DuckDB over the same tables (registered as views under
their table names). Tests run both and compare. The pieces below spell out
the shared definitions (input lines, tokenizers, case mapping) in DuckDB's
dialect (RE2 regular expressions).
"""

# Input lines of the text jobs: non-NULL lines, each (file_id, byte_offset) once.
LINES_CTE = """lines AS (
  SELECT file_id, byte_offset, any_value(line) AS line
  FROM text_lines WHERE line IS NOT NULL
  GROUP BY file_id, byte_offset
)"""

# Token arrays of a string expression {x}.
WS_TOKENS = r"regexp_extract_all({x}, '[^ \t\n\v\f\r]+')"
RAW_WS_TOKENS = (
    r"CASE WHEN regexp_matches({x}, '\A(?:\z|[ \t\n\v\f\r]+[^ \t\n\v\f\r])') "
    r"THEN list_prepend('', regexp_extract_all({x}, '[^ \t\n\v\f\r]+')) "
    r"ELSE regexp_extract_all({x}, '[^ \t\n\v\f\r]+') END"
)
DELIM_TOKENS = r"regexp_extract_all({x}, '[^ \t\n\r\f]+')"
RAW_LETTER_TOKENS = (
    r"CASE WHEN regexp_matches({x}, '[A-Za-z]') THEN regexp_extract_all({x}, '[A-Za-z]+') ELSE [''] END"
)
ALNUM_TOKENS = r"regexp_extract_all(regexp_replace({x}, '[^A-Za-z0-9 \t\n\v\f\r]+', '', 'g'), '[^ \t\n\v\f\r]+')"
NO_PUNCT_TOKENS = r"regexp_extract_all(regexp_replace({x}, '[[:punct:]]+', '', 'g'), '[^ \t\n\v\f\r]+')"

# Unicode full lower-casing of one token {x}: DuckDB's lower maps characters
# one by one, so the two context rules that occur in the corpus are added:
# U+0130 becomes 'i' + U+0307, and a sigma that ends a word becomes final sigma.
FULL_LOWER = (
    "regexp_replace(lower(replace({x}, chr(304), 'i' || chr(775))), "
    r"'(\p{{L}}[\p{{Mn}}.'':]*)σ([\p{{Mn}}.'':]*(?:\z|[^\p{{L}}\p{{Mn}}.'':]))', '\1ς\2', 'g')"
)

SENTENCE_COUNT = r"len(regexp_extract_all({x}, '[^.!?\x00-\x20][^.!?]*'))"
WHITESPACE_COUNT = (
    r"len(regexp_extract_all({x}, '[\t-\r\x1c-\x20\x{{1680}}\x{{2000}}-\x{{2006}}"
    r"\x{{2008}}-\x{{200a}}\x{{2028}}\x{{2029}}\x{{205f}}\x{{3000}}]'))"
)


def fill(template: str, x: str) -> str:
    """Substitute the expression ``x`` into a template above."""
    return template.format(x=x)


def words_cte(tokens: str, lower: bool, source: str = "lines", keep: str = "") -> str:
    """CTE ``words(word)`` (plus ``keep`` columns) of one tokenizer over ``source``."""
    word = fill(FULL_LOWER, "t") if lower else "t"
    cols = f"{keep}, " if keep else ""
    return (
        f"words AS (SELECT {cols}{word} AS word FROM "
        f"(SELECT {cols}unnest({fill(tokens, 'line')}) AS t FROM {source}))"
    )

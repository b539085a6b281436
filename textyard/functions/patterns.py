"""Regular expressions (Java syntax, as Spark evaluates them) that define units of text.

Every tokenizer, character class and record grammar used by the library lives
here, so the word definitions are stated once and shared by batch and streaming
jobs alike.
"""

# Whitespace as the tokenizers see it: space, tab, LF, VT (U+000B), FF, CR.
WS_CLASS = r" \t\n\x0B\f\r"
WS_CHARS = " \t\n\x0b\x0c\r"

# A whitespace token: a maximal run of characters that are not in WS_CLASS.
WHITESPACE_TOKEN = r"[^ \t\n\x0B\f\r]+"

# A line that starts a raw whitespace split with one empty token: the empty
# line, or a line that starts with whitespace and still holds a token.
RAW_LEADING_EMPTY = r"\A(?:\z|[ \t\n\x0B\f\r]+[^ \t\n\x0B\f\r])"

# A delimited token: delimiters are space, tab, LF, CR and FF; VT is not one.
DELIMITED_TOKEN = r"[^ \t\n\r\f]+"

# A letter token: a maximal run of ASCII letters.
LETTER_TOKEN = r"[A-Za-z]+"
ASCII_LETTER = r"[A-Za-z]"
NOT_ASCII_LETTERS = r"[^A-Za-z]+"

# Characters deleted before alphanumeric tokens are taken.
NOT_ALNUM_OR_WS = r"[^A-Za-z0-9 \t\n\x0B\f\r]+"

# The 32 ASCII punctuation characters (POSIX punct).
ASCII_PUNCT = r"\p{Punct}+"

# One character (code point) other than U+0020.
NON_SPACE_CHAR = r"[^ ]"

# One character of Unicode general category L.
LETTER_CHAR = r"\p{L}"

# A sentence piece: starts at a character above U+0020 that is not . ! ?
# and runs to the next . ! ? or the end of the line.
SENTENCE = r"[^.!?\x00-\x20][^.!?]*"

# Characters U+0000-U+0020 at the end of a piece.
TRAILING_CONTROL = r"[\x00-\x20]+\z"

# The same set as plain characters, for character deletion with translate.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006"
    "\u2008\u2009\u200a\u2028\u2029\u205f\u3000"
)

# Whitespace characters as counted by the whitespace job (the Java
# Character.isWhitespace set): U+0009-U+000D, U+001C-U+0020, U+1680,
# U+2000-U+2006, U+2008-U+200A, U+2028, U+2029, U+205F, U+3000.
WHITESPACE_CHAR = (
    r"[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{1680}\x{2000}-\x{2006}"
    r"\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"
)

# Line terminators inside a document text: CR LF, lone CR, lone LF.
EOL = r"\r\n|\r|\n"
FINAL_EOL = r"(?:\r\n|\r|\n)\z"

# Characters U+0000-U+0020 at either end of a string (what Java's trim strips).
EDGE_CONTROL = r"\A[\x00-\x20]+|[\x00-\x20]+\z"
TRAILING_COMMAS = r",+\z"

# A floating-point literal as java.lang.Double.valueOf accepts it, without
# surrounding blanks: optional sign, then NaN, Infinity, a decimal number with
# optional exponent, or a hexadecimal number with binary exponent; numbers may
# end with one of d D f F.
FLOAT_LITERAL = (
    r"\A[+-]?(?:NaN|Infinity|(?:"
    r"(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
    r"|0[xX](?:[0-9a-fA-F]+\.?|[0-9a-fA-F]*\.[0-9a-fA-F]+)[pP][+-]?[0-9]+"
    r")[fFdD]?)\z"
)

# A word-count output line: the key is everything before the last tab, the
# count an optional minus sign and 1 to 19 ASCII digits.
COUNT_LINE = r"(?s)\A(.*)\t(-?[0-9]{1,19})\z"

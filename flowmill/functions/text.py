"""Tokenizers and text expressions, all JVM-side column expressions.

Every tokenizer returns an ``array<string>`` column without empty tokens, so
callers can ``explode`` it directly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: blank, tab, newline, vertical tab, form feed, carriage return.
ASCII_WHITESPACE_RUN = r"[ \t\n\x0B\f\r]+"
# A maximal run of Unicode letters (general category L).
LETTER_RUN = r"\p{L}+"
# Lower-cased word characters of the ASCII \w class.
ASCII_WORD_SEPARATORS = r"[^a-z0-9_]+"
# Letters or decimal digits of any script.
ALNUM_RUN = r"[\p{L}\p{Nd}]+"
# All characters up to the blank.
CONTROLS = "".join(map(chr, range(0x21)))


def _drop_empty(tokens: Column) -> Column:
    return F.filter(tokens, lambda t: t != F.lit(""))


def whitespace_tokens(line: Column | str) -> Column:
    """Split on runs of ASCII white space; tokens keep case and punctuation."""
    return _drop_empty(F.split(F.col(line) if isinstance(line, str) else line,
                               ASCII_WHITESPACE_RUN, -1))


def blank_tokens(line: Column | str) -> Column:
    """Split on single blanks only; tabs stay inside tokens."""
    return _drop_empty(F.split(F.col(line) if isinstance(line, str) else line, " ", -1))


def letter_tokens(line: Column | str) -> Column:
    """Maximal runs of Unicode letters; case is kept."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(c, F.lit(LETTER_RUN), 0)


def lower_word_tokens(line: Column | str) -> Column:
    """Lower-case, then split on runs of characters outside ASCII [a-z0-9_]."""
    c = F.col(line) if isinstance(line, str) else line
    return _drop_empty(F.split(F.lower(c), ASCII_WORD_SEPARATORS, -1))


def alnum_tokens(line: Column | str) -> Column:
    """Maximal runs of Unicode letters and digits."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_extract_all(c, F.lit(ALNUM_RUN), 0)


TOKENIZERS = {
    "whitespace": whitespace_tokens,
    "space": blank_tokens,
    "letters": letter_tokens,
    "word": lower_word_tokens,
    "alnum": alnum_tokens,
}


def tokenize(line: Column | str, mode: str = "whitespace") -> Column:
    """Tokenize ``line`` with one of the modes of :data:`TOKENIZERS`."""
    return TOKENIZERS[mode](line)


def is_blank(line: Column | str) -> Column:
    """True when the line is empty or only white space."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_like(c, F.lit(r"^\s*$"))


def java_trim(c: Column) -> Column:
    """Trim characters <= U+0020 from both ends, like ``String.trim``."""
    return F.btrim(c, F.lit(CONTROLS))


def normalize_label_part(c: Column) -> Column:
    """Upper-case; non-word characters become blanks; collapse and trim blanks."""
    up = F.upper(c)
    cleaned = F.regexp_replace(up, r"[^A-Za-z0-9_\s]", " ")
    collapsed = F.regexp_replace(cleaned, r"\s+", " ")
    return F.regexp_replace(collapsed, r"^ | $", "")

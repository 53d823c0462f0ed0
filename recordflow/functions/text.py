"""Column expressions for text lines: tokenizers, lengths and UTF-8 decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Separators of whitespace tokens: space, tab, line feed, carriage return, form feed.
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_words(c: Column | str) -> Column:
    """Words of a line split at single spaces (U+0020 only).

    An empty line gives one empty word; a line of spaces gives none; otherwise
    trailing spaces are dropped and every single space separates, so leading and
    doubled spaces give empty words.  Tabs and other whitespace stay inside words.
    """
    c = _col(c)
    trimmed = F.regexp_replace(c, " +$", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def whitespace_tokens(c: Column | str) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed."""
    return F.regexp_extract_all(_col(c), F.lit(WHITESPACE_TOKEN), 0)


def utf16_length(c: Column | str) -> Column:
    """Length in UTF-16 code units: characters above U+FFFF count 2."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("long")


def utf8_text(c: Column | str) -> Column:
    """Bytes decoded as UTF-8; each maximal invalid subpart becomes one U+FFFD.

    Decoding never fails, null stays null and zero bytes give ''.
    """
    return F.make_valid_utf8(_col(c).cast("string"))


def utf8_bytes(c: Column | str) -> Column:
    """The UTF-8 bytes of a string (the inverse of ``utf8_text`` on valid text)."""
    return _col(c).cast("binary")

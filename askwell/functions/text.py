"""Tokenisation as Spark expressions.

``tokens`` is the single token rule shared by indexing and search: lower
case, English contractions split off, pieces split on white space, slashes,
hyphens and dashes, every non-word character deleted inside a piece, empty
pieces and stop words dropped.  Order and repeats are kept.  Applying it to
its own space-joined output gives the same list.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word characters as Unicode letters, digits and underscore (Java's \w is ASCII only).
WORD_CHAR = r"[\p{L}\p{N}_]"
NON_WORD_CHAR = r"[^\p{L}\p{N}_]"
# English contraction endings split off as their own piece when followed by a
# non-word character or the end; straight or curly apostrophe.
_CONTRACTION = r"(n['’]t|['’](?:s|m|d|ll|re|ve))(?=[^\p{L}\p{N}_]|\z)"
# Piece separators: Unicode white space, slash, hyphen, en dash, em dash.
_SEPARATORS = r"[\s\p{Z}\x1C-\x1F\x85/–—-]+"
# Negation words that flip a sentiment hit; ``nt`` is what remains of n't.
NEGATIONS = ["no", "not", "never", "nt"]


def tokenize(c: Column) -> Column:
    """Split a text into lower-cased pieces; NULL text counts as empty.

    Contraction endings become pieces of their own; empty pieces are dropped.
    """
    text = F.lower(F.coalesce(c, F.lit("")))
    text = F.regexp_replace(text, _CONTRACTION, " $1")
    return F.filter(F.split(text, _SEPARATORS), lambda p: p != F.lit(""))


def lowercase_tokens(tokens: Column) -> Column:
    """Lower-case every token (a no-op after ``tokenize``, kept as its own step)."""
    return F.transform(tokens, lambda t: F.lower(t))


def strip_punctuation(tokens: Column) -> Column:
    """Delete non-word characters inside tokens and drop tokens left empty (``c++`` -> ``c``)."""
    cleaned = F.transform(tokens, lambda p: F.regexp_replace(p, NON_WORD_CHAR, ""))
    return F.filter(cleaned, lambda p: p != F.lit(""))


def drop_words(tokens: Column, words: Iterable[str]) -> Column:
    """Remove every token found in ``words``; order and repeats are kept."""
    words = sorted(set(words))
    if not words:
        return tokens
    return F.filter(tokens, lambda t: ~t.isin(words))


def normalize_tokens(tokens: Column, stop_words: Iterable[str]) -> Column:
    """Lower case, then punctuation stripped, then stop words dropped, in that order.

    Punctuation goes first, so a stop word written with an apostrophe
    (``don't``) never matches its stripped token (``dont``).
    """
    return drop_words(strip_punctuation(lowercase_tokens(tokens)), stop_words)


def pieces(c: Column) -> Column:
    """Lower-cased, punctuation-free pieces of a text, stop words kept."""
    return strip_punctuation(tokenize(c))


def tokens(c: Column, stop_words: Iterable[str]) -> Column:
    """The token list used for vectors and vocabulary: ``tokenize`` then ``normalize_tokens``."""
    return drop_words(pieces(c), stop_words)


def code_tokens(c: Column) -> Column:
    """Maximal runs of word characters, case kept."""
    return F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(WORD_CHAR + "+"), 0)

"""Tag-string helpers.  Tags are stored as one ``|``-delimited string."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``split`` takes a regular expression, so the delimiter is escaped.
_DELIMITER = r"\|"


def tag_pieces(tags: Column) -> Column:
    """All pieces of the tag string, empty ones included; [] for NULL."""
    return F.coalesce(F.split(tags, _DELIMITER), F.array().cast("array<string>"))


def tag_list(tags: Column) -> Column:
    """Distinct non-empty tags, compared exactly (case and spaces kept)."""
    return F.array_distinct(F.filter(tag_pieces(tags), lambda t: t != F.lit("")))


def has_tag(tags: Column, tag: str) -> Column:
    """Whole-tag membership; NULL tags never match."""
    return F.coalesce(F.array_contains(F.split(tags, _DELIMITER), F.lit(tag)), F.lit(False))


def contains_tag_text(tags: Column, tag: str) -> Column:
    """Case-sensitive substring test on the raw tag string; NULL never matches."""
    return F.coalesce(tags.contains(tag), F.lit(False))

"""HTML reduction as Spark expressions (no parser, no Python per row).

A post's *lead text* is the text of its first paragraph followed, with no
separator, by the text of its first preformatted block, after the first
``<code>`` element has been removed.  The regular expressions below avoid
look-around so the same steps read the same in any regex engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Elements whose content is never text: comments, scripts, styles.
_NON_TEXT = r"(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>"
# Bare leading text (not starting with a tag) counts as a paragraph.
_BARE_START = r"\A\s*([^<\s])"
# The first <code> element with its content; an unclosed one runs to the end.
_FIRST_CODE = r"(?is)\A(.*?)<code(?:\s[^>]*)?>.*?(?:</code>|\z)"
# Content of the first <p>, ending at the next block-level tag or the end.
_FIRST_P = (
    r"(?is)<p(?:\s[^>]*)?>(.*?)"
    r"(?:</?(?:p|pre|div|ul|ol|li|table|blockquote|article|body|h[1-6])[\s>]|\z)"
)
# Content of the first <pre>, ending at </pre> or the end.
_FIRST_PRE = r"(?is)<pre(?:\s[^>]*)?>(.*?)(?:</pre>|\z)"
# Any remaining start or end tag.
_ANY_TAG = r"</?[A-Za-z][^>]*>"
# Contents of every <code> element, in document order.
_CODE_BODY = r"(?is)<code(?:\s[^>]*)?>(.*?)(?:</code>|\z)"
# Any tag-like run, replaced by a space before scoring whole texts.
_TAG_RUN = r"<[^>]*>"

# The entities decoded in text, in the order they are decoded: the four
# character entities first, then the ampersand exactly once.
ENTITIES = [("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")]


def decode_entities(c: Column) -> Column:
    for entity, char in ENTITIES:
        c = F.replace(c, F.lit(entity), F.lit(char))
    return c


def delete_tags(c: Column) -> Column:
    return F.regexp_replace(c, _ANY_TAG, "")


def lead_text(c: Column) -> Column:
    """Lead text of an HTML (or plain) string; NULL counts as ''."""
    html = F.regexp_replace(F.coalesce(c, F.lit("")), _NON_TEXT, "")
    html = F.regexp_replace(html, _BARE_START, "<p>$1")
    html = F.regexp_replace(html, _FIRST_CODE, "$1")
    first_p = F.regexp_extract(html, _FIRST_P, 1)
    first_pre = F.regexp_extract(html, _FIRST_PRE, 1)
    return decode_entities(delete_tags(F.concat(first_p, first_pre)))


def tags_to_spaces(c: Column) -> Column:
    """Whole text of a post with every tag replaced by a space; NULL is ''."""
    return F.regexp_replace(F.coalesce(c, F.lit("")), _TAG_RUN, " ")


def code_text(c: Column) -> Column:
    """Contents of all code elements, tags deleted, entities decoded, joined by spaces."""
    blocks = F.regexp_extract_all(F.coalesce(c, F.lit("")), F.lit(_CODE_BODY), 1)
    return F.array_join(F.transform(blocks, lambda b: decode_entities(delete_tags(b))), " ")

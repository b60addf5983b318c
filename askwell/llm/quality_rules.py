"""Quality rules as a short-circuit cascade.

A rule looks at one text and rejects it or lets it pass; a text is kept when
no rule rejects it.  The verdict does not depend on the order of the rules,
the cost does: ``order_rules`` times every rule on a small sample, measures
how many texts it rejects, and puts the rules with the most rejections per
second first.  ``judge`` then stops at the first rule that rejects a text.
"""

from __future__ import annotations

import re
import time
from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from askwell.llm.texts import keep_texts, map_texts, text_batches

SYMBOLS = b"#*$%&|<>"
COUNTS = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


class Page:
    """One text and what the rules measure on it, each measured when first asked for."""

    def __init__(self, raw: bytes):
        self.raw = raw

    @cached_property
    def words(self) -> list[bytes]:
        return self.raw.split()

    @cached_property
    def word_chars(self) -> int:
        """Code points in words."""
        return len(b"".join(self.words).decode())

    @cached_property
    def n_symbols(self) -> int:
        return len(self.raw) - len(self.raw.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.raw.split(b"\n") if line.strip()]

    @cached_property
    def n_dup_lines(self) -> int:
        """Lines equal to an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside a three-word window that the text holds twice or more."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        found = Counter(windows)
        total, covered = 0, 0
        for at, window in enumerate(windows):
            if found[window] > 1:
                total += at + 3 - max(at, covered)
                covered = at + 3
        return total

    @cached_property
    def capitals(self) -> float:
        """Share of capitals among the letters A-Z and a-z."""
        upper = len(re.findall(rb"[A-Z]", self.raw))
        return upper / max(1, upper + len(re.findall(rb"[a-z]", self.raw)))

    def counts(self) -> tuple[int, int, int, int, int]:
        return len(self.words), self.word_chars, self.n_symbols, self.n_dup_lines, self.n_repeat_words


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[Page], bool]


# The first two hold for every corpus; the others cut tables, symbol noise,
# shouting and pages of repeated lines, which prose stays far below.
BASE_RULES = (
    Rule("too_few_words", lambda p: len(p.words) < 50),
    Rule("repeated_words", lambda p: 100 * p.n_repeat_words > 50 * len(p.words)),
)
RULES = (
    *BASE_RULES,
    Rule("symbols", lambda p: p.n_symbols > 0.25 * len(p.words)),
    Rule("capitals", lambda p: p.capitals > 0.4),
    Rule("repeated_lines", lambda p: p.n_dup_lines > 0.5 * len(p.lines)),
    Rule("word_length", lambda p: not 2 <= p.word_chars / max(1, len(p.words)) <= 25),
)


def order_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500, text_col: str = "text"
) -> list[Rule]:
    """The rules by rejections per second on at most ``sample_rows`` sampled texts.

    Each rule is timed on a fresh page, so it pays for all it measures.  Only
    sums per rule reach the driver.  Without texts the given order stays.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in text_batches(batches):
            rejected, seconds = [], []
            for rule in rules:
                began = time.perf_counter()
                rejected.append(sum(rule.rejects(Page(t)) for t in texts))
                seconds.append(time.perf_counter() - began)
            yield pa.RecordBatch.from_pydict({"rule": list(range(len(rules))), "rejected": rejected, "seconds": seconds})

    sample = docs.select(F.lit(0).alias("id"), text_col).sample(0.1, 7).limit(sample_rows)
    sums = (
        sample.mapInArrow(measure, "rule bigint, rejected bigint, seconds double")
        .groupBy("rule")
        .agg(F.sum("rejected").alias("rejected"), F.sum("seconds").alias("seconds"))
        .collect()
    )
    gain = {r.rule: r.rejected / max(r.seconds, 1e-9) for r in sums}
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain.get(i, 0.0))]


def judge(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    with_counts: bool = False,
    sample_rows: int = 500,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``id, kept`` per document; with ``with_counts`` also the measured counts and ``base_failed``.

    The cascade runs in the order that ``order_rules`` finds and stops at the
    first rejection.  An empty or null text is rejected for its length; equal
    texts get equal verdicts; an empty table gives an empty result.
    """
    ordered = order_rules(docs, rules, sample_rows, text_col)

    def verdict(raw: bytes) -> tuple:
        page = Page(raw)
        kept = not any(rule.rejects(page) for rule in ordered)
        if not with_counts:
            return (kept,)
        return (*page.counts(), any(rule.rejects(page) for rule in BASE_RULES), kept)

    fields = f"{COUNTS}, base_failed boolean, kept boolean" if with_counts else "kept boolean"
    return map_texts(docs, lambda: verdict, fields, id_col, text_col)


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 500, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with their own columns."""
    ordered = order_rules(docs, rules, sample_rows, text_col)

    def passes(raw: bytes) -> bool:
        page = Page(raw)
        return not any(rule.rejects(page) for rule in ordered)

    return keep_texts(docs, lambda: passes, text_col)

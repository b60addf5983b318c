"""Phrase mining, lexical search and language identification, against plain recomputation."""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from askwell.llm import language_id, lexical_search, phrases

LOWER = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})


def sequences(text: str | None, longest: int):
    for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
        words = re.findall("[^ \t]+", piece)
        yield len(words), [tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1)]


def plain_collocations(rows: list, min_count: int, top: int, longest: int = 5) -> list:
    found, totals = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        for n, grams in sequences(text, longest):
            totals[lang or "und"] += n
            found[lang or "und"].update(grams)
    out = []
    for lang, counts in found.items():
        often = {p: a for p, a in counts.items() if a >= min_count}
        ranked = []
        for p, a in often.items():
            inside = [q for q in often if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q))) and often[q] >= a]
            if len(p) > 1 and not inside:
                score, k = min((1000 * a * totals[lang] // (often[p[:k]] * often[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), often[p[:k]], often[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:top])]
    return sorted(out)


@pytest.fixture
def repetitive(prose):
    draw = random.Random(5)
    set_phrases = ["in the long Run", "as soon as", "von a bis z und zurück", "go go go go go go go"]
    rows = []
    for i in range(120):
        parts = [p for k in range(12) for p in (prose(i * 12 + k, 4), draw.choice(set_phrases), draw.choice(["", ",", "\n", "\t", ". "]))]
        rows.append((i, " ".join(parts), ["en", "de", None][i % 3 if i % 2 else 0]))
    return [*rows, (200, None, "en"), (201, "", None), (202, " ,.\n", "xx"), (203, "é \x00 漢字", "en")]


@pytest.mark.parametrize(("trie", "block"), [(500_000, 2_000_000), (7, 300)])  # the second: many tries and many blocks
def test_collocations_equal_plain_counts(spark, repetitive, monkeypatch, trie, block):
    monkeypatch.setattr(phrases, "PHRASES_PER_TRIE", trie)
    monkeypatch.setattr(phrases, "TOKENS_PER_BLOCK", block)
    docs = spark.createDataFrame(repetitive, "doc_id int, text string, lang string")
    longest = 5 if trie > 7 else 3
    found = phrases.collocations(docs, min_count=12, top=15, longest=longest).collect()
    expected = plain_collocations(repetitive, 12, 15, longest)
    assert sorted(map(tuple, found)) == expected and len(expected) > 20


def test_trie_finds_exactly_its_rows():
    draw = np.random.default_rng(3)
    rows = np.unique(draw.integers(0, 40, (300, 3)) * 7, axis=0)
    trie = phrases.Trie.of(rows)
    words = np.concatenate([[-1], np.arange(0, 300)])  # most of them unknown to the trie
    tokens = np.concatenate([draw.integers(0, 301, 2000), rows.reshape(-1) + 1])
    known = {tuple(r): i + 1 for i, r in enumerate(rows)}
    expected = [known.get(tuple(words[tokens[i : i + 3]]), 0) for i in range(len(tokens))]
    assert trie.walk(words, tokens, 3).tolist() == expected and sum(map(bool, expected)) >= len(rows)


def test_trie_of_many_phrases_is_built_quickly():
    draw = np.random.default_rng(1)
    # A few words are in most phrases, as in real text, so some nodes have thousands of children.
    rows = np.unique((20_000 ** draw.random((210_000, 2))).astype(np.int64), axis=0)
    begun = time.process_time()
    trie = phrases.Trie.of(rows)
    assert time.process_time() - begun < 15  # placing large nodes word by word took minutes
    found = trie.walk(np.arange(20_000), rows.reshape(-1), 2)
    assert len(rows) > 70_000 and found[::2].tolist() == list(range(1, len(rows) + 1))


def plain_search(docs: list, queries: list, k: int) -> list:
    terms = lambda text: Counter(re.findall("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+", (text or "").translate(LOWER)))
    held = [(i, c, sum(c.values())) for i, c in ((i, terms(t)) for i, t in docs) if c]
    n, words, df = len(held), sum(s for *_, s in held), Counter(t for _, c, _ in held for t in c)
    out = []
    for item, text in queries:
        weights = {t: q * math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) for t, q in terms(text).items()}
        scores = [(-sum(w * (10**9 * c[t] // (1000 * c[t] + 12 * (75 + 25 * s * n // words))) for t, w in weights.items() if t in c), i) for i, c, s in held]
        out += [(item, rank + 1, i, -s) for rank, (s, i) in enumerate(sorted(x for x in scores if x[0] < 0)[:k])]
    return sorted(out)


@pytest.mark.parametrize("leaf", [32, 1])
def test_search_equals_scoring_every_document(spark, prose, monkeypatch, leaf):
    monkeypatch.setattr(lexical_search, "DOCS_PER_LEAF", leaf)
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 2000)
    docs = [(i, prose(i % 400, 5 + i % 90)) for i in range(900)] + [(1000, None), (1001, ""), (1002, "?!"), (1003, "W1 w1-W2 \x7fw3é")]
    queries = [(i, prose(i * 7, 20) + " w3é w3") for i in range(25)] + [(50, None), (51, "nowhere else"), (52, "w1 w1 w2")]
    found = lexical_search.search(
        spark.createDataFrame(docs, "doc_id int, text string").repartition(3), spark.createDataFrame(queries, "item_id int, text string"), k=9
    )
    assert sorted(map(tuple, found.collect())) == plain_search(docs, queries, 9)


def test_search_leaves_out_hopeless_branches(prose):
    draw = np.random.default_rng(1)
    terms = [np.unique(draw.integers(t, t + 12, 8)) for t in np.repeat([0, 40, 80, 120], 500)]
    tree = lexical_search.Tree(terms, [np.ones(len(t), np.int64) for t in terms], np.full(2000, 100), np.arange(140))
    seen = []

    class Children(dict):
        def __contains__(self, node):
            seen.append(node)
            return super().__contains__(node)

    tree.children = Children(tree.children)
    assert len(tree.best(np.arange(40, 44), np.full(4, 1000), 5, np.arange(2000))) == 5
    assert len(seen) < len(tree.ranges) / 4


def test_languages_of_held_out_texts(spark):
    """Made-up languages: words from syllables of their own and some that all share."""
    draw = random.Random(2)
    syllables = {lang: [a + b for a in own for b in "aeiou"] + ["la", "de", "ti"] for lang, own in {"aa": "bcdf", "bb": "ghjk", "cc": "mnpq"}.items()}
    text = lambda lang, n: " ".join("".join(draw.choices(syllables[lang], k=3)) for _ in range(n))
    rows = [(i, text(lang, 3 + i % 60), lang) for i in range(150) for lang in syllables]
    docs = spark.createDataFrame([*rows, (1, None, "aa"), (2, "no language", None)], "doc_id int, text string, lang string")
    filters = language_id.fit(docs.where("doc_id % 4 != 2"))
    assert filters.languages == ["aa", "bb", "cc"]
    found = language_id.identify(docs.where("doc_id % 4 = 2 and lang is not null").withColumn("doc_id", F.concat_ws("-", "lang", "doc_id")), filters).collect()
    assert np.mean([r.doc_id[:2] == r.lang_pred for r in found]) > 0.98
    assert all(0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 _ 34!"), (4, "BABECI")], "doc_id int, text string")
    assert [tuple(r) for r in language_id.identify(odd, filters).collect()][:3] == [(i, "und", 0.0) for i in (1, 2, 3)]


def test_chance_hits_are_taken_off():
    table = np.full((language_id.FILTER_BITS, 1), 1, np.uint8)
    table[::2] |= 2  # the second filter is half full and holds nothing in particular
    table[:] &= 2
    filters = language_id.Filters(["a", "b"], table, np.array([0.0, 0.5**language_id.HASHES]))
    hashed = language_id.mixed(np.arange(100_000, dtype=np.uint64))
    assert filters.containing(hashed)[1] < 1000

"""Operators that compare or count across documents, against brute force."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from askwell.llm import decontaminate, language_model, mixture, packing, shards, similarity_join


def edited(text: str, seed: int, share: float) -> str:
    draw = random.Random(seed)
    return " ".join(f"new{draw.random()}" if draw.random() < share else w for w in text.split())


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()


@pytest.mark.parametrize("large", [256, 8])  # 8: the way of large clusters
def test_similar_classes_equal_brute_force(spark, prose, monkeypatch, large):
    monkeypatch.setattr(similarity_join, "LARGE", large)
    monkeypatch.setattr(packing, "TEXT_BYTES_PER_RANGE", 5_000)  # several ranges, as in a large corpus
    texts = [prose(i, 100) for i in range(20)] + ["", None, "two words", "Two Words", "other"]
    texts += [edited(prose(k, 150), i, 0.03 * draw) for k in (100, 101) for i, draw in enumerate([0, 0.2, 0.5, 1, 1, 1.5] * 6)]
    sets = [shingle_set(t) for t in texts]
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and root[i] != root[j]:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    found = sorted(similarity_join.similar_classes(docs).collect())
    assert [(r.doc_id, r.n_shingles, r.component_id) for r in found] == [(i, len(s), root[i]) for i, s in enumerate(sets)]
    assert len(set(root)) < len(root) - 20


def test_hash_ranges_do_not_grow_with_the_corpus(spark, prose):
    docs = spark.createDataFrame([(prose(i, 100),) for i in range(40)] + [(None,)], "text string")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0]
    assert packing.ranges_for(docs) == 1 == packing.ranges_for(docs.limit(0))
    copies = docs.crossJoin(spark.range(3 * packing.TEXT_BYTES_PER_RANGE // size + 1))
    assert packing.ranges_for(copies) == 4


def test_large_clusters_meet_in_bounded_groups(spark, monkeypatch):
    monkeypatch.setattr(similarity_join, "LARGE", 20)
    members = spark.createDataFrame([(1, i, 9, [i], 300) for i in range(300)], "cluster int, id int, n int, keys array<bigint>, held bigint")
    known = spark.createDataFrame([(1, i, 0) for i in range(100)], "cluster int, id int, centre int")
    groups, met = defaultdict(list), Counter()
    for r in similarity_join.block_pairs(members, known).collect():
        groups[r.low, r.high].append((r.id, r.side))
    for rows in groups.values():
        assert len(rows) < 100
        met.update((a, b) for a, x in rows for b, y in rows if a < b and x == -y)
    # Every pair meets once, unless both texts are linked to a centre already.
    assert met == Counter((a, b) for b in range(100, 300) for a in range(b))


def test_language_model(spark, prose, monkeypatch):
    monkeypatch.setattr(packing, "TEXT_BYTES_PER_RANGE", 5_000)
    learned, learn = [], language_model.learn_weights
    monkeypatch.setattr(language_model, "learn_weights", lambda *args: learned.append(learn(*args)) or learned[0])
    texts = {i: prose(i, 50 + i) for i in range(80)} | {80: None, 81: "Unseen WORDS w1"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id int, text string")
    rows = language_model.score(docs, F.col("doc_id") % 4 != 0).collect()
    words = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, t in words.items() if i % 4 for w in t)
    n, v = sum(counts.values()), len(counts)
    pairs = Counter(p for i, t in words.items() if i % 4 for p in zip([None, *t], t))

    def probability(before: str | None, word: str | None) -> float:
        pair, single, equal = learned[0][int(math.log2(counts[before] + 1))]
        return pair * pairs[before, word] / max(counts[before], 1) + single * counts[word] / n + equal / (v + 1)

    for r in rows:
        own = words[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
        assert r.score == pytest.approx(sum(math.log10(probability(*p)) for p in zip([None, *own], own)))
    # Weights add up to one, and pairs help most where their first word is frequent.
    weights = learn([(3, -4, -20, 90), (3, None, -20, 10), (0, None, -20, 50)], 1e-6)
    assert weights.sum(axis=1) == pytest.approx(1) and weights[3][0] > 0.5 > weights[0][0]


def test_shards_have_near_equal_bytes(spark, prose):
    draw = random.Random(3)
    rows = [(i, prose(i % 150, draw.choice([5, 50, 90])), "en" if i % 3 else "de") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string")
    found = shards.shard_documents(docs, 7).collect()
    total, slots = Counter(), defaultdict(list)
    for r in found:
        total[r.shard] += r.size
        slots[r.shard].append(r.slot)
    assert sorted(total) == list(range(7))
    assert max(total.values()) - min(total.values()) < 4 * max(r.size for r in found)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sum(total.values()) == sum(len(t.encode()) + 8 for _, t, _ in rows)


def test_mixture_meets_all_targets(spark, prose):
    rows = [(i, prose(i, 50 + 37 * i % 400), "en" if i % 3 else "de", "hot" if i % 2 else f"s{i % 5}") for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    temper = {"source": 0.5, "lang": 0.0}
    found = mixture.sampling_probabilities(docs, temper).drop("doc").collect()
    assert max(r.probability for r in found) == pytest.approx(1)
    for name in mixture.MARGINALS:
        natural, mixed = Counter(), Counter()
        for r in found:
            natural[r[name]] += r.tokens
            mixed[r[name]] += r.tokens * r.probability
        wanted = {k: (n / sum(natural.values())) ** temper.get(name, 1.0) for k, n in natural.items()}
        for k, w in wanted.items():
            assert mixed[k] / sum(mixed.values()) == pytest.approx(w / sum(wanted.values()), rel=1e-3)


def test_a_rare_source_hardly_changes_the_mixture(spark, prose):
    rows = [(i, prose(i, 50 + 37 * i % 400), "en" if i % 3 else "de", "ab"[i % 2]) for i in range(400)]
    schema = "doc_id int, text string, lang string, source string"
    before = Counter(r.doc_id for r in mixture.mix(spark.createDataFrame(rows, schema)).collect())
    rare = spark.createDataFrame([*rows, (400, prose(400, 60), "en", "new")], schema)
    after = Counter(r.doc_id for r in mixture.mix(rare).collect())
    assert len(before) > 370 and len(before.keys() - after.keys()) < 10
    # The new source's document repeats, as often as its target share asks for.
    found = mixture.sampling_probabilities(rare).collect()
    assert sum(r.tokens * r.copies for r in found) == pytest.approx(sum(r.tokens for r in found))
    copies = next(r.copies for r in found if r.source == "new")
    assert copies > 2 and after[400] in (math.floor(copies), math.ceil(copies))


def test_stated_shares_are_met_and_repeats_are_limited(spark, prose):
    rows = [(i, prose(i, 50 + 37 * i % 400), "en" if i % 3 else "de", "abcd"[min(i % 10, 3)]) for i in range(400)]
    rows.append((400, prose(400, 60), "en", "tiny"))
    docs = spark.createDataFrame(rows, "doc_id int, text string, lang string, source string")
    targets = {"source": {"a": 0.25, "absent": 0.1}, "lang": {"de": 0.5}}
    cells = mixture.fit_cells(mixture.describe(docs), targets=targets)
    shares = {(r.marginal, r.value): r for r in mixture.reached_shares(cells).collect()}
    assert shares["lang", "de"].reached == pytest.approx(0.5, rel=1e-3)
    assert shares["source", "a"].reached == pytest.approx(0.25 / 0.9, rel=1e-2)
    for name in mixture.MARGINALS:
        assert sum(r.reached for (m, _), r in shares.items() if m == name) == pytest.approx(1)
        assert sum(r.target for (m, _), r in shares.items() if m == name) == pytest.approx(1)
    # A source of one short document can't fill a tenth of the mixture, and the report says so.
    greedy = {"source": {"tiny": 0.1}}
    cells = mixture.fit_cells(mixture.describe(docs), targets=greedy, max_copies=3)
    tiny = next(r for r in mixture.reached_shares(cells).collect() if r.value == "tiny")
    assert tiny.target == pytest.approx(0.1) and tiny.reached < 0.01
    drawn = Counter(r.doc_id for r in mixture.mix(docs, targets=greedy, max_copies=3).collect())
    assert drawn[400] == 3 == max(drawn.values())
    # A share of zero leaves a source out.
    assert {r.source for r in mixture.mix(docs, targets={"source": {"a": 0.0}}).collect()} == {"b", "c", "d", "tiny"}
    for wrong in ({"source": {"a": 0.7, "b": 0.4}}, {"lang": {"de": -0.1}}, {"author": {"x": 0.5}}):
        with pytest.raises(ValueError):
            mixture.mix(docs, targets=wrong)


def test_mixture_does_not_shuffle_texts(spark, prose):
    docs = spark.createDataFrame([(i, prose(i, 60), "en", "ab"[i % 2]) for i in range(20)], "doc_id int, text string, lang string, source string")
    plan = mixture.mix(docs)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_block_search_finds_all_entries_above_threshold(prose):
    items = [(i, prose(i, 40 + i % 9)) for i in range(120)]
    index = decontaminate.Index(items)
    for seed in range(30):
        words = prose(seed, 30).split() + prose(seed + 500, 60).split()
        terms = {index.terms.get(w, 0) for w in words}
        scores = Counter()
        for t in terms - {0}:
            for entry, score in index.postings[t]:
                scores[entry] += score
        expected = {e for e, s in scores.items() if s >= 0.4}
        assert {e for e, _ in index.search(terms, 0.4)} == expected and expected


def test_test_items_are_found_inside_documents(spark, prose):
    items = [(i, f"{prose(i, 25)}. {prose(i + 50, 12)}.") for i in range(20)]
    question_only = prose(3, 25)
    docs = [
        (1, f"{prose(200, 300)} {items[7][1].upper()} {prose(201, 300)}"), (2, prose(202, 500)), (3, f"{prose(203, 90)} {question_only} {prose(204, 90)}"),
        (4, items[2][1].replace(" ", "\n")), (5, None),
    ]
    docs = spark.createDataFrame(docs, "doc_id int, text string")
    items = spark.createDataFrame([*items, items[7], (99, None)], "item_id int, text string")
    assert sorted((r.doc_id, r.item_id) for r in decontaminate.find_test_items(docs, items).collect()) == [(1, 7), (4, 2)]
    assert sorted(r.doc_id for r in decontaminate.drop_contaminated(docs, items).collect()) == [2, 3, 5]


def test_items_with_any_one_word_changed_are_found(prose):
    items = [(i, f"{prose(i, 25)}. {prose(i + 50, 8)}.") for i in range(20)]
    find = decontaminate.finder(decontaminate.Index(items), 0.6, 0.7)
    for i, text in items[:5]:
        words = text.split()
        for at in range(len(words)):
            end = "." if words[at].endswith(".") else ""
            changed = " ".join([*words[:at], f"other{end}", *words[at + 1 :]])
            assert i in [k for k, *_ in find(f"{prose(200, 150)} {changed} {prose(201, 150)}".encode())]


def test_questions_without_their_answer_are_found_on_request(spark, prose):
    items = spark.createDataFrame([(i, f"{prose(i, 20)}. {prose(i + 50, 30)}.") for i in range(20)], "item_id int, text string")
    docs = spark.createDataFrame([(1, f"{prose(200, 90)} {prose(3, 20)} {prose(201, 90)}"), (2, prose(202, 300))], "doc_id int, text string")
    assert decontaminate.find_test_items(docs, items).collect() == []
    found = decontaminate.find_test_items(docs, items, question_only=True).collect()
    assert [(r.doc_id, r.item_id, r.question_overlap) for r in found] == [(1, 3, 1.0)] and found[0].answer_overlap < 0.7
    assert [r.doc_id for r in decontaminate.drop_contaminated(docs, items, question_only=True).collect()] == [2]


def test_edited_questions_do_not_hide_whole_items(spark, prose):
    """An item is found, however it is searched, whenever at most three in ten of its question's words are changed."""
    items = [(i, f"{prose(i, 20)}. {prose(i + 50, 30)}.") for i in range(40)] + [(99, f"{prose(99, 150)}. {prose(98, 40)}.")]
    docs, within = [], set()
    for i, text in items:
        question, answer = text.split(". ")
        changed = edited(question, i, 0.3)
        docs.append((i, f"{prose(200 + i, 60)}. {changed}. {answer} {prose(300 + i, 60)}"))
        edits = sum(a != b for a, b in zip(question.split(), changed.split(), strict=True))
        if edits <= 0.3 * len(question.split()):
            within.add((i, i))
    docs, items = spark.createDataFrame(docs, "doc_id int, text string"), spark.createDataFrame(items, "item_id int, text string")
    found = [{(r.doc_id, r.item_id) for r in decontaminate.find_test_items(docs, items, question_only=q).collect()} for q in (False, True)]
    assert len(within) > 15 and within <= found[0] <= found[1]


def test_long_items_are_indexed_to_their_end(prose):
    words = prose(1, 150).split()
    index = decontaminate.Index([(1, " ".join(words))])
    assert [w for _, w in index.entries][-1] == words[-decontaminate.SPAN :]
    assert {w for _, e in index.entries for w in e} == set(words)

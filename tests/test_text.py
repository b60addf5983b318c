"""Text expressions on hand-worked cases, and embeddings against brute force."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from askwell.functions import markup, text
from askwell.operators import index as idx
from askwell.operators.embedding import word_table
from askwell.operators.text import answer_sentiment, vocabulary_counts
from askwell.plans.inputs import Inputs

LEAD_TEXT_CASES = [
    ("<p>one</p><p>two</p>", "one"),
    ("<p>Use <code>len</code> here</p><pre><code>len(x)</code></pre>", "Use  herelen(x)"),
    ("<p>Try</p><pre><code>x=1</code></pre>", "Try"),
    ("plain title", "plain title"),
    ("  \tpadded title  ", "padded title  "),
    ("<p>a &amp;lt; b &lt; c</p>", "a &lt; b < c"),
    ("<ul><li>x</li></ul>", ""),
    ('<script>var t="<p>x</p>";</script><p><b>open<br><p>next</p>', "open"),
    ("<!-- <p>hidden</p> --><P>Shown</P>", "Shown"),
    ("<pre>z</pre><p>y</p>", "yz"),
    ("<p>unclosed paragraph", "unclosed paragraph"),
    ("", ""),
    (None, ""),
]

STOP = ["i", "do", "is", "a", "what", "it", "or", "how", "only", "the"]

TOKEN_CASES = [
    ("How do I reverse a list?", ["reverse", "list"]),
    ("I don't use os.path", ["nt", "use", "ospath"]),
    ("C++ or C#", ["c", "c"]),
    ("Café_x read-only", ["café_x", "read"]),
    ("list list", ["list", "list"]),
    ("What is it?", []),
    ("a—b–c/d e f", ["b", "c", "d", "e", "f"]),
    ("ÜBER Straße 東京 🙂", ["über", "straße", "東京"]),
    ("It’s the user’s", ["s", "user", "s"]),
    (None, []),
]

LEXICON = [("good", 0.65, 1.0), ("great", 0.8, 1.0), ("bad", -0.7, 1.0), ("very", 0.2, 1.3)]

SENTIMENT_CASES = [
    ("<p>Very good.</p>", 0.845),
    ("<p>Not very good.</p>", -0.4225),
    ("<p>It isn't good.</p>", -0.325),
    ("<p>great</p><p>bad</p>", 0.05),
    ("<p>See the docs.</p>", 0.0),
    ("very", 0.2),
    ("very very good", (0.2 + 0.845) / 2),
    ("<b>Good</b>-ish, never bad", (0.65 + 0.35) / 2),
    (None, 0.0),
]


def test_lead_text(spark):
    df = spark.createDataFrame(LEAD_TEXT_CASES, "x string, want string")
    for r in df.select("want", markup.lead_text(F.col("x")).alias("got")).collect():
        assert r.got == r.want


def test_tokens_and_idempotence(spark):
    df = spark.createDataFrame(TOKEN_CASES, "x string, want array<string>")
    df = df.withColumn("got", text.tokens(F.col("x"), STOP))
    df = df.withColumn("again", text.tokens(F.array_join("got", " "), STOP))
    for r in df.collect():
        assert r.got == r.want
        assert r.again == r.got


def test_code_tokens(spark):
    df = spark.createDataFrame(
        [("<p>x</p><pre><code>row_1 = df.groupBy(k)</code></pre> <code>a &lt; b</code>",), (None,)], "x string"
    )
    rows = df.select(markup.code_text(F.col("x")).alias("c")).select(
        "c", text.code_tokens(F.col("c")).alias("t")
    ).collect()
    assert rows[0].c == "row_1 = df.groupBy(k) a < b"
    assert rows[0].t == ["row_1", "df", "groupBy", "k", "a", "b"]
    assert rows[1].c == "" and rows[1].t == []


def test_sentiment(spark):
    answers = spark.createDataFrame([(i, x) for i, (x, _) in enumerate(SENTIMENT_CASES)], "id int, body string")
    table = spark.createDataFrame(LEXICON, "word string, polarity double, intensity double")
    for lexicon in (LEXICON, table):
        got = dict(answer_sentiment(answers, lexicon).collect())
        assert got == pytest.approx({i: want for i, (_, want) in enumerate(SENTIMENT_CASES)}, abs=1e-12)


def test_sentiment_with_empty_lexicon(spark):
    df = spark.createDataFrame([(1, "good")], "id int, body string")
    assert answer_sentiment(df, []).first().sentiment == 0.0


def test_title_vectors_match_brute_force(spark, odd_dir):
    inp = Inputs(spark, odd_dir)
    q = inp.current_questions
    vecs = idx.title_vectors(q, inp.stop_words, word_table(inp.word_embeddings), inp.vector_dim)
    toks = q.select("id", text.tokens(markup.lead_text(F.col("title")), inp.stop_words).alias("t"))
    words = {r.word: r.vector for r in inp.word_embeddings.collect()}
    dim = inp.vector_dim
    got = {r.id: r for r in vecs.collect()}
    rows = toks.collect()
    assert len(got) == len(rows)
    for r in rows:
        known = [words[t] for t in r.t if t in words]
        want = [0.0] * dim
        if known:
            want = [sum(v[i] for v in known) / len(r.t) for i in range(dim)]
        assert got[r.id].known_tokens == len(known)
        assert got[r.id].features == pytest.approx(want, abs=1e-9)


def test_token_steps_compose_to_tokens(spark):
    rows = [
        ("Don't use C++ / C# -- it's   'fine'",),
        ("  ÉCOLE  naïve café—résumé  ",),
        ("",),
        (None,),
        ("The the THE a an",),
    ]
    df = spark.createDataFrame(rows, "t string")
    stop = ["the", "a", "an", "it", "don't"]
    out = df.select(
        text.tokens(F.col("t"), stop).alias("one"),
        text.normalize_tokens(text.tokenize(F.col("t")), stop).alias("steps"),
        text.strip_punctuation(F.array(F.lit("c++"), F.lit("!!"), F.lit("c#"))).alias("punct"),
    ).collect()
    for r in out:
        assert r.one == r.steps
    assert out[0].punct == ["c", "c"]
    # Contractions split off before stop words apply: "don't" leaves "do" and "nt".
    assert out[0].one[:2] == ["do", "nt"]
    assert out[3].one == [] and out[2].one == []


def test_vocabulary_is_counted_without_the_documents(spark):
    docs = spark.createDataFrame([(["b", "a", "b"],), (["b"],), ([],), (None,)], "doc_tokens array<string>")
    counted = vocabulary_counts(docs, min_count=3)
    assert sorted(map(tuple, counted.collect())) == [("a", 1, 1, False), ("b", 3, 2, True)]

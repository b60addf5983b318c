"""Lexicon sentiment as Spark array expressions.

The score of a text is the mean value of its *hits*.  A token found in the
lexicon is a hit worth its polarity.  A lexicon word whose intensity is not
1 standing directly before a plain lexicon word (intensity 1) is not a hit;
it multiplies that word's value by its intensity, clamped to [-1, 1].  A
negation (``no``, ``not``, ``never``, ``nt``) directly before the hit, or
before its intensifier, multiplies the value by -0.5.  No hit gives 0.0.
This is the averaging scheme of pattern-based polarity lexicons (De Smedt
and Daelemans, 2012).
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from askwell.functions.text import NEGATIONS

NEGATION_FACTOR = -0.5


def lexicon_map(entries: Iterable[tuple[str, float, float]]) -> Column:
    """A map literal word -> struct(p: polarity, i: intensity)."""
    args = []
    for word, polarity, intensity in entries:
        args.append(F.lit(word))
        args.append(
            F.struct(F.lit(float(polarity)).alias("p"), F.lit(float(intensity)).alias("i"))
        )
    if not args:
        return F.create_map().cast("map<string,struct<p:double,i:double>>")
    return F.create_map(*args)


def lookup(tokens: Column, lexicon: Column) -> Column:
    """Per-token lexicon entry (NULL for words outside the lexicon)."""
    return F.transform(tokens, lambda t: F.element_at(lexicon, t))


def _clamp(x: Column) -> Column:
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), x))


def hit_values(tokens: Column, entries: Column) -> Column:
    """Value of each token as a hit, NULL where the token is not a hit.

    ``entries`` must be ``lookup(tokens, lexicon)`` materialised as a column.
    """

    def value(cur: Column, i: Column) -> Column:
        nxt = F.get(entries, i + 1)
        prv = F.get(entries, i - 1)
        is_intensifier = (cur["i"] != 1.0) & nxt.isNotNull() & (nxt["i"] == 1.0)
        intensified = prv.isNotNull() & (prv["i"] != 1.0) & (cur["i"] == 1.0)
        base = F.when(intensified, _clamp(cur["p"] * prv["i"])).otherwise(cur["p"])
        before = F.get(tokens, F.when(intensified, i - 2).otherwise(i - 1))
        signed = F.when(
            F.coalesce(before.isin(NEGATIONS), F.lit(False)), base * NEGATION_FACTOR
        ).otherwise(base)
        return F.when(cur.isNull() | is_intensifier, F.lit(None).cast("double")).otherwise(
            signed
        )

    return F.transform(entries, value)


def mean_of_hits(values: Column) -> Column:
    """Mean of the non-NULL values, 0.0 when there are none."""
    acc = F.aggregate(
        values,
        F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n")),
        lambda a, v: F.when(v.isNull(), a).otherwise(
            F.struct((a["s"] + v).alias("s"), (a["n"] + 1).alias("n"))
        ),
    )
    return F.when(acc["n"] == 0, F.lit(0.0)).otherwise(acc["s"] / acc["n"])

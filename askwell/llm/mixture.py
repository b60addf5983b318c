"""Mixing sources to target weights by iterative proportional fitting.

The corpus is summed into cells, one for each combination of source, language
and topic.  The cells' token weights are raked: scaled to the target share of
every source, then of every language, then of every topic, and again, until
all three hold at once.  A cell's weight over its tokens tells how often its
documents occur in the mixture.  The mixture is as large as the corpus:
documents of common cells occur about once and those of rare cells repeat, so
a rare source costs the others next to nothing.

Shares can be stated for any source, language or topic.  No document occurs
more than ``max_copies`` times; targets that would need more are met as far
as that allows, and ``reached_shares`` tells how far.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from askwell.session import ensure_checkpoint_dir, work_dir

MARGINALS = ("source", "lang", "topic")
WORDS = r"[^\x20\x09-\x0D]+"
TEMPER = {"source": 0.7, "lang": 0.8}  # powers that even out the natural shares a little
MAX_COPIES = 4.0  # about as often as text can repeat in training before it is worth less than new text


def topic_by_length(words: Column) -> Column:
    """The kind of a document as told by its length; stands in where no topic column exists."""
    return F.when(words < 150, "note").when(words < 1000, "article").otherwise("long read")


def describe(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows under ``doc``, with their source, language, topic and tokens (words) beside them.

    The original columns stay inside ``doc``, so none can clash with the new
    ones.  A missing column or null value counts as empty text.
    """
    words = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("bigint")
    kept = docs.select(F.struct("*").alias("doc"), words.alias("tokens"))
    value = lambda c: F.coalesce(F.col(f"doc.{c}").cast("string"), F.lit("")) if c in docs.columns else F.lit("")
    topic = value("topic") if "topic" in docs.columns else topic_by_length(F.col("tokens"))
    return kept.select("doc", "tokens", value("source").alias("source"), value("lang").alias("lang"), topic.alias("topic"))


def with_targets(cells: DataFrame, temper: dict[str, float], targets: dict[str, dict[str, float]]) -> DataFrame:
    """Add ``target_<marginal>``: the share of all tokens that each value should have.

    ``targets`` states shares by marginal and value.  The other values divide
    the rest by their own shares, raised to the marginal's power in
    ``temper``: 1 keeps the natural proportions, 0 makes all equal.  Stated
    values that no document has leave their share to the others.
    """
    if unknown := targets.keys() - set(MARGINALS):
        raise ValueError(f"targets can be stated for {MARGINALS}, not for {sorted(unknown)}")
    everywhere = Window.partitionBy(F.lit(0))
    for name in MARGINALS:
        stated = targets.get(name, {})
        rest = 1.0 - sum(stated.values())
        if rest < -1e-9 or min(stated.values(), default=0) < 0:
            raise ValueError(f"the shares stated for {name} must not be negative or add up to more than 1")
        share = reduce(lambda found, v: F.when(F.col(name) == v, F.lit(float(stated[v]))).otherwise(found), stated, F.lit(None).cast("double"))
        shares = cells.groupBy(name).agg(F.pow(F.sum("tokens").cast("double"), F.lit(temper.get(name, 1.0))).alias("natural"))
        shares = shares.withColumn("stated", share).withColumn("open", F.when(F.col("stated").isNull(), F.col("natural")))
        shares = shares.withColumn("share", F.coalesce("stated", F.col("open") / F.sum("open").over(everywhere) * max(rest, 0.0)))
        target = F.coalesce(F.try_divide("share", F.sum("share").over(everywhere)), F.lit(0.0))
        cells = cells.join(shares.select(name, target.alias(f"target_{name}")), name)
    return cells


def rake(cells: DataFrame, max_copies: float = MAX_COPIES, tolerance: float = 1e-4, max_sweeps: int = 50) -> DataFrame:
    """Add ``copies``: how often each cell's documents occur, fitted to all ``target_<marginal>`` columns.

    Sweeps end when no marginal is off by more than ``tolerance`` of its
    target, or when they no longer change anything because the targets
    contradict each other or ``max_copies``.
    """
    if max_copies < 1:
        raise ValueError("max_copies must be 1 or more, or the mixture could not be as large as the corpus")
    ensure_checkpoint_dir(cells.sparkSession)
    total = float(cells.agg(F.sum("tokens")).first()[0] or 0)
    most = F.col("tokens") * F.lit(float(max_copies))
    fitted = cells.withColumn("weight", F.col("tokens").cast("double"))
    for _ in range(max_sweeps):
        fitted, off = fitted.withColumn("before", F.col("weight")), []
        for name in MARGINALS:
            held, wanted = F.sum("weight").over(Window.partitionBy(name)), F.col(f"target_{name}") * total
            off.append(f"off_{name}")
            fitted = fitted.withColumn("held", held).withColumns({
                f"off_{name}": F.coalesce(F.abs(F.try_divide("held", wanted) - 1), F.lit(0.0)),
                "weight": F.least(most, F.coalesce(F.try_divide(F.col("weight") * wanted, "held"), F.lit(0.0))),
            })
        fitted = fitted.checkpoint()
        worst, moved = fitted.agg(F.max(F.greatest(*off)), F.max(F.abs(F.col("weight") - F.col("before")) / F.col("tokens"))).first()
        fitted = fitted.drop("before", "held", *off)
        if worst is None or worst <= tolerance or moved <= tolerance / 100:
            break
    # What the limit took from some cells in the last sweep goes to those below it.
    full = F.col("weight") >= most * (1 - 1e-9)
    at_limit, below = fitted.agg(F.sum(F.when(full, F.col("weight")).otherwise(0.0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
    scale = (total - at_limit) / below if below else 1.0
    copies = F.least(F.lit(float(max_copies)), F.col("weight") / F.col("tokens") * F.when(full, 1.0).otherwise(scale))
    return fitted.select(*cells.columns, copies.alias("copies"))


def fit_cells(
    described: DataFrame,
    temper: dict[str, float] | None = None,
    targets: dict[str, dict[str, float]] | None = None,
    max_copies: float = MAX_COPIES,
) -> DataFrame:
    """Store a row per source, language and topic with its tokens, target shares and ``copies``."""
    spark = described.sparkSession
    cells = described.where("tokens > 0").groupBy(*MARGINALS).agg(F.sum("tokens").alias("tokens"))
    ensure_checkpoint_dir(spark)
    fitted = rake(with_targets(cells.checkpoint(), TEMPER if temper is None else temper, targets or {}), max_copies)
    # Spark knows a stored table's size: it broadcasts a small one, and the texts are not shuffled.
    path = work_dir(spark, "mixture")
    fitted.write.parquet(path)
    return spark.read.schema(fitted.schema).parquet(path)


def reached_shares(cells: DataFrame) -> DataFrame:
    """``marginal, value, tokens, target, reached`` of fitted cells: the share of tokens wanted and met for each value."""
    mixed = F.col("tokens") * F.col("copies")
    total = cells.select(F.sum(mixed)).scalar()
    found = [
        cells.groupBy(F.lit(name).alias("marginal"), F.col(name).alias("value")).agg(
            F.sum("tokens").alias("tokens"), F.first(f"target_{name}").alias("target"), F.try_divide(F.sum(mixed), total).alias("reached")
        )
        for name in MARGINALS
    ]
    return reduce(DataFrame.unionByName, found)


def sampling_probabilities(
    docs: DataFrame,
    temper: dict[str, float] | None = None,
    text_col: str = "text",
    targets: dict[str, dict[str, float]] | None = None,
    max_copies: float = MAX_COPIES,
) -> DataFrame:
    """``describe(docs)`` with the ``copies`` of each document expected in a mixture as large as the corpus.

    ``probability`` is the same on a scale on which the largest is 1, for
    drawing a smaller mixture in which nothing repeats.  By default the shares
    of sources and languages are evened out a little and topics keep theirs.
    Documents without words carry no weight and get 1 for both; repeated rows
    count each; an empty table gives no rows.
    """
    described = describe(docs, text_col)
    rates = fit_cells(described, temper, targets, max_copies)
    largest = rates.agg(F.max("copies")).first()[0] or 1.0
    rates = rates.select(*MARGINALS, (F.col("copies") / F.lit(largest)).alias("probability"), "copies")
    return described.join(rates, list(MARGINALS), "left").withColumns(
        {c: F.when(F.col("tokens") > 0, F.col(c)).otherwise(1.0) for c in ("probability", "copies")}
    )


def times_drawn(id_column: Column, copies: Column, seed: int = 17) -> Column:
    """How often a document is in the mixture: ``copies``, rounded up where its id's hash, in [0, 1), lies below the fraction."""
    drawn = F.pmod(F.xxhash64(F.lit(seed), id_column), F.lit(1 << 40)) / F.lit(float(1 << 40))
    return (F.floor(copies) + (drawn < copies - F.floor(copies)).cast("int")).cast("int")


def mix(
    docs: DataFrame,
    temper: dict[str, float] | None = None,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    targets: dict[str, dict[str, float]] | None = None,
    max_copies: float = MAX_COPIES,
) -> DataFrame:
    """The rows of ``docs`` with their own columns, each as often as it is drawn.

    The draw is the same in every run.  Null and empty texts stay once;
    repeated rows are drawn alike; an empty table gives no rows.
    """
    times = times_drawn(F.col(f"doc.{id_col}"), F.col("copies"), seed)
    weighed = sampling_probabilities(docs, temper, text_col, targets, max_copies)
    return weighed.select("doc", F.explode(F.array_repeat(F.lit(0), times))).select("doc.*")

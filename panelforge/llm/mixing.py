"""Mix document sources to target weights by weighted fair queueing.

Each source is a queue of documents in a seeded random order.  A document's
virtual finish time is the number of its source's words up to and including it,
divided by the source's target.  Sorting all queues by finish time interleaves
them in proportion to their targets, and the mix ends where the total word
budget is used up.  A source whose target exceeds its size is queued again, so
its documents appear up to ``max_repeats`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelforge.llm.storage import stored, table

WORD = r"[^\x20\x09-\x0D]+"
#: Documents in one sorted slice of a queue; a queue of any length spans many slices.
SLICE_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...], budget_share: float, max_repeats: int
) -> DataFrame:
    """One row per source of ``sizes(source, size)`` with the words the mix should take from it.

    Sources in code-point order, null last, get ``weights`` in turn.  No target
    exceeds ``max_repeats`` times the source's size; what is cut off there goes
    to the other sources by weight.  All targets are ``min(cap, weight * level)``
    for one common level.  With the sources sorted by cap / weight, the level is
    the largest of (budget - caps before) / (weights from here on).
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "rank")
    everything = Window.partitionBy(F.lit(1))
    turn = F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int") + 1
    totals = sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("source_docs")
    )
    caps = totals.withColumn("rank", F.row_number().over(in_order)).select(
        "*",
        F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn).alias("weight"),
        (F.col("source_size") * float(max_repeats)).alias("cap"),
        (F.sum("source_size").over(everything) * float(budget_share)).alias("budget"),
    )
    before = F.coalesce(
        F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)
    )
    weights_left = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    levels = caps.withColumn("level", (F.col("budget") - before) / weights_left)
    level = F.max("level").over(everything)
    return levels.withColumn("target", F.least("cap", F.col("weight") * level)).select(
        "rank",
        "source",
        "source_size",
        "source_docs",
        "target",
        "budget",
        F.sum("source_docs").over(everything).alias("corpus_docs"),
    )


def _with_running_words(df: DataFrame, queue: list[str], order: list[str]) -> DataFrame:
    """``df`` with ``running``: the sum of ``size`` up to each row of its queue, in ``slice`` and ``order``.

    A queue is summed slice by slice, then the slices' totals are added in
    front, so no task sorts a whole queue.
    """
    along = Window.partitionBy(*queue).orderBy("slice")
    offsets = (
        df.groupBy(*queue, "slice")
        .agg(F.sum("size").alias("slice_words"))
        .withColumn("offset", F.sum("slice_words").over(along) - F.col("slice_words"))
        .drop("slice_words")
    )
    in_slice = Window.partitionBy(*queue, "slice").orderBy(*order)
    inside = F.sum("size").over(in_slice.rowsBetween(Window.unboundedPreceding, 0))
    return (
        df.withColumn("inside", inside)
        .join(offsets, [*queue, "slice"])
        .withColumn("running", F.col("inside") + F.col("offset"))
        .drop("inside", "offset")
    )


def _budget_end(queued: DataFrame) -> float | None:
    """Virtual time at which the merged queues have used up the word budget; None without words."""
    copies = queued.select(
        "corpus_docs", "budget", "size", "draw", "doc_id", F.explode("finishes").alias("finish")
    ).withColumn("slice", F.floor(F.col("finish") * F.ceil(F.col("corpus_docs") / SLICE_ROWS)))
    merged = _with_running_words(copies.withColumn("mix", F.lit(0)), ["mix"], ["finish", "draw", "doc_id"])
    return merged.filter(F.col("running") <= F.col("budget")).agg(F.max("finish")).first()[0]


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (3, 1, 2),
    budget_share: float = 1.5,
    max_repeats: int = 2,
    seed: int = 17,
) -> DataFrame:
    """How often the mix takes each document of ``docs(doc_id, text, source)``.

    Returns one row per input row: doc_id, source, size (words), source_size,
    target (words wanted from the source), copies (0 to ``max_repeats``), taken
    (size times copies) and finish (virtual finish time of the first copy, the
    order in which to read the mix).  Documents are taken whole, so a source
    falls short of its target by less than one document; words so left over in
    the budget go to whichever documents come next.  The order depends on ``seed``, ids and sizes
    only, so reruns agree.

    Null or empty texts have size 0 and are never taken.  A null source is a
    source of its own.  Repeated rows are documents of their own; other columns
    are ignored.  An empty table gives an empty result.
    """
    sizes = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "mix-sizes"
    )
    targets = stored(source_targets(sizes, weights, budget_share, max_repeats), "mix-targets")
    place = F.shiftrightunsigned(F.col("draw"), 11) / float(2**53)
    drawn = (
        sizes.withColumnRenamed("source", "of")
        .join(targets, F.col("of").eqNullSafe(F.col("source")))
        .withColumn("draw", F.xxhash64(F.lit(seed), "doc_id"))
        .withColumn("slice", F.floor(place * F.ceil(F.col("source_docs") / SLICE_ROWS)))
        .drop("of")
    )
    laps = F.array(*[F.lit(lap) for lap in range(max_repeats)])
    finishes = F.transform(
        laps, lambda lap: (F.col("running") + lap * F.col("source_size")) / F.col("target")
    )
    queued = stored(
        _with_running_words(drawn, ["rank"], ["draw", "doc_id"]).withColumn(
            "finishes", F.when(F.col("size") > 0, finishes)
        ),
        "mix-queues",
    )
    end = F.lit(_budget_end(queued)).cast("double")
    copies = F.when(F.col("size") > 0, F.size(F.filter("finishes", lambda t: t <= end))).otherwise(0)
    return queued.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        (F.col("size") * copies).alias("taken"),
        copies.alias("copies"),
        F.element_at("finishes", 1).alias("finish"),
    )


def mixed_documents(docs: DataFrame, **settings) -> DataFrame:
    """The rows of ``docs``, each repeated as often as :func:`mix_sources` takes it.

    Rows equal in doc_id, source and size share one number of copies.
    """
    plan = mix_sources(docs, **settings).filter("copies > 0")
    copies = plan.groupBy(
        F.col("doc_id").alias("mix id"), F.col("source").alias("mix source"), F.col("size").alias("mix size")
    ).agg(F.max("copies").alias("mix copies"))
    sized = docs.withColumn("words in text", word_count(docs["text"]))
    same = (
        sized["doc_id"].eqNullSafe(F.col("mix id"))
        & sized["source"].eqNullSafe(F.col("mix source"))
        & (F.col("words in text") == F.col("mix size"))
    )
    return (
        sized.join(copies, same)
        .withColumn("mix copy", F.explode(F.array_repeat(F.lit(0), F.col("mix copies"))))
        .select(*[sized[c] for c in docs.columns])
    )


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 1.5 times the corpus takes from each document, sources weighted 3, 1, 2 in turn."""
    return mix_sources(table(spark, root, "documents"))

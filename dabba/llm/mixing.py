"""Mixing sources to target weights by weighted fair queueing.

The shuffled documents of every source stand in one queue.  A document's
finish time is the number of its source's words up to its end, divided by the
source's target.  Sorted by finish time, the queue gives every source its
share of any stretch; at time 1 each has had its target, and with that the
total budget is spent.  There the queue is cut.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dabba.llm.rows import WORD, read_corpus_table, row_hash, spare_name, with_row_identity
from dabba.operators.ranking import global_rank
from dabba.session import shared_dir

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MAX_COPIES = 2
# A source's words are summed by slices of the shuffle first and then over the
# slices, so that no source has to pass through one task.
SLICE_SHIFT = 52
# A source that has had all but this share of its target is served.
TOLERANCE = 0.001
# The targets of up to so many sources are planned at once and broadcast.
MAX_SOURCES = 100_000


def word_count(text: str) -> Column:
    """The number of words in a text column; a null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def plan_targets(
    sizes: Sequence[tuple[str | None, int]], weights: Sequence[float] = WEIGHTS, share: float = SHARE
) -> list[tuple[str | None, int, float]]:
    """(source, size, target) for each (source, size).

    The sources, by code point and null last, get ``weights`` in turn and
    share ``share`` times the total size by them.  No target exceeds
    MAX_COPIES times its source; what is over goes to the others by weight.
    """
    ordered = sorted(sizes, key=lambda row: (row[0] is None, row[0] or ""))
    weighted = [(source, size, weights[i % len(weights)]) for i, (source, size) in enumerate(ordered)]
    budget, weight = share * sum(size for _, size in sizes), float(sum(w for *_, w in weighted))
    targets = []
    # The source with the least room for its weight fills up first.
    for source, size, w in sorted(weighted, key=lambda row: row[1] / row[2]):
        target = min(float(MAX_COPIES * size), budget * w / weight)
        targets.append((source, size, target))
        budget, weight = budget - target, weight - w
    return targets


def plan_many_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The targets of ``plan_targets`` for any number of rows with source and total."""
    turns = F.array(*[F.lit(float(weight)) for weight in weights])
    ranked = global_rank(totals, [F.col("source").isNull(), F.col("source")], "rank")
    sources = ranked.select(
        F.col("source").alias("of"), F.col("total").alias("source_size"),
        F.element_at(turns, (F.col("rank") - 1) % len(weights) + 1).alias("weight"),
    ).checkpoint()
    most = (MAX_COPIES * F.col("source_size")).cast("double")
    # Words for each unit of weight; sources that fill up leave more to the others.
    level, filled = -1.0, -1
    while True:
        full = most <= level * F.col("weight")
        sums = sources.agg(
            F.sum("source_size").alias("size"), F.count_if(full).alias("filled"),
            F.sum(F.when(full, most).otherwise(0.0)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("weight"),
        ).first()
        if sums.filled == filled:
            break
        filled = sums.filled
        level = (share * sums.size - sums.given) / sums.weight if sums.weight else float("inf")
    return sources.select("of", "source_size", F.least(most, level * F.col("weight")).alias("target"))


def _words_so_far(queue: DataFrame, size: Column) -> DataFrame:
    """Add ``so_far``: the words of a document's source up to its end, in shuffled order, counting ``size``."""
    sized = queue.withColumn("counted", size).withColumn("slice", F.shiftright("shuffle", SLICE_SHIFT))
    earlier = Window.partitionBy("of").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = sized.groupBy("of", "slice").agg(F.sum("counted").alias("words")).select(
        F.col("of").alias("sliced"), F.col("slice").alias("at"), F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before")
    )
    within = Window.partitionBy("of", "slice").orderBy("shuffle", "number")
    return (
        sized.withColumn("within", F.sum("counted").over(within))
        .join(slices, F.col("of").eqNullSafe(F.col("sliced")) & (F.col("slice") == F.col("at")))
        .withColumn("so_far", F.col("before") + F.col("within"))
        .drop("counted", "slice", "within", "sliced", "at", "before")
    )


def mix_sizes(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, tolerance: float = TOLERANCE
) -> DataFrame:
    """Add source_size, target and finish_times to rows with source, size, shuffle and number.

    Within its source a document's place is its ``shuffle`` number, a random
    long, whatever its length; ``number`` tells rows with the same one apart.
    All documents come as often as the target holds the whole source; the last
    time round the queue is cut at time 1.  ``finish_times`` has one time for
    each copy of a document that the mix takes.

    A document that would carry its source past the target steps aside, and
    those behind it that still fit move up.  That goes on while a source lacks
    more than the ``tolerance``, which only sources of few documents do.  Empty
    documents always fit.
    """
    spark = sizes.sparkSession
    totals = sizes.groupBy("source").agg(F.sum("size").alias("total"))
    few = totals.limit(MAX_SOURCES + 1).collect()
    hint: Callable[[DataFrame], DataFrame]
    if len(few) <= MAX_SOURCES:
        planned = plan_targets([(row.source, row.total) for row in few], weights, share)
        targets, hint = spark.createDataFrame(planned, "of string, source_size long, target double"), F.broadcast
    else:
        targets, hint = plan_many_targets(totals, weights, share), lambda sources: sources

    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    sources = targets.withColumn("whole", whole)
    per_word = 1 / F.greatest("target", F.lit(1.0))
    queue = sizes.join(hint(sources), F.col("source").eqNullSafe(F.col("of"))).withColumns({
        "room": F.floor(F.col("target") - F.col("whole") * F.col("source_size")), "last": F.lit(None).cast("double"),
    })
    served, waits = [], F.lit(True)
    while True:
        queue = _words_so_far(queue, F.when(waits, F.col("size")).otherwise(0))
        if not served:
            queue = queue.withColumn("place", F.col("so_far"))
        fits = waits & ((F.col("so_far") <= F.col("room")) | (F.col("size") == 0))
        end = F.least(1 - (F.col("room") - F.col("so_far")) * per_word, F.lit(1.0))
        queue = queue.withColumn("fits", fits).withColumn("last", F.when(F.col("fits"), end).otherwise(F.col("last"))).checkpoint()
        given = queue.groupBy(F.col("of").alias("served")).agg(
            F.max(F.when(F.col("fits") & (F.col("size") > 0), F.col("so_far")).otherwise(0)).alias("given")
        )
        queue = queue.join(hint(given), F.col("of").eqNullSafe(F.col("served"))).withColumn("room", F.col("room") - F.col("given"))
        lacks = F.col("room") > tolerance * F.col("target")
        if served:
            lacks &= F.col("given") > 0
        served.append(queue.where(~lacks).drop("so_far", "fits", "served", "given"))
        queue = queue.where(lacks).drop("so_far", "fits", "served", "given")
        if queue.isEmpty():
            break
        waits = F.col("last").isNull() & (F.col("size") <= F.col("room"))

    times = F.concat(
        F.transform(
            F.slice(F.array(*map(F.lit, range(MAX_COPIES))), F.lit(1), F.col("whole").cast("int")),
            lambda earlier: (earlier * F.col("source_size") + F.col("place")) * per_word,
        ),
        F.array_compact(F.array("last")),
    )
    return reduce(DataFrame.union, served).select(
        *sizes.columns, "source_size", "target", F.slice(times, 1, MAX_COPIES).alias("finish_times")
    )


def mix_documents(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per document: doc_id, size, source_size, target (its source's), taken and finish_times.

    ``size`` counts words and ``taken`` the words that the mix takes of the
    document: none, all, or all of them twice.  A null source is a source of
    its own; a null or empty text has size 0.  The shuffle is a hash of the
    row, so reruns agree; equal rows are as good as each other.
    """
    shared_dir(docs.sparkSession)
    sizes = docs.select(
        "doc_id", "source", word_count("text").alias("size"), row_hash(docs)["long"].alias("shuffle"),
        F.monotonically_increasing_id().alias("number"),
    ).checkpoint()
    return mix_sizes(sizes, weights, share).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("finish_times")).alias("taken"), "finish_times"
    )


def take_mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, in the order of their finish times.

    Any stretch of the result holds the sources in about the shares of the
    whole.
    """
    shared_dir(docs.sparkSession)
    identity, copy = spare_name(docs, "row_hash"), spare_name(docs, "row_copy")
    sized = docs.select("source", word_count("text").alias("size"), row_hash(docs).alias("name"))
    number = F.row_number().over(Window.partitionBy("name").orderBy("name")).cast("long")
    sizes = sized.select("*", number.alias("number"), F.col("name.long").alias("shuffle")).checkpoint()
    time = spare_name(docs, "finish_time")
    mixed = mix_sizes(sizes, weights, share).select(
        F.col("name").alias(identity), F.col("number").alias(copy), F.explode("finish_times").alias(time)
    )
    return (
        with_row_identity(docs, identity, copy)
        .join(mixed, [identity, copy])
        .orderBy(time)
        .select(*[F.col(f"`{name}`") for name in docs.columns])
    )


def run_mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """The mix of all documents by the default weights."""
    return mix_documents(read_corpus_table(spark, root, "documents"))

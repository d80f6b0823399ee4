"""Mixing sources to target weights by Pareto order sampling.

Every document gets an expected number of copies, more if its words are varied.  The whole copies in it are certain; the
fraction left over is an inclusion probability.  Documents are ranked by their random odds
divided by their inclusion odds, and each source takes documents in that order, skipping those
that no longer fit, until its target is full.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollbook.llm.common import WORD_PATTERN, stored
from rollbook.operators.relational import broadcast_if_small
from rollbook.sources.tables import read_table

WEIGHTS = (1.0, 2.0, 3.0)
MAX_COPIES = 3
# The order of a source is split into this many ranges, so that many tasks can add up its words.
RANGES = 4096
# Rows about sources are sent to the documents up to this many; more are joined by a shuffle.
MAX_BROADCAST_SOURCES = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def allocate_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn and share the total
    size by them.  A source whose share exceeds ``max_copies`` times its size stops there;
    the rest is shared again among the others until no share is too large.
    """
    spark = sizes.sparkSession
    names = sizes.orderBy(F.col("source").asc_nulls_last())
    ranked = names.rdd.zipWithIndex().map(lambda pair: (*pair[0], float(weights[pair[1] % len(weights)])))
    table = stored(spark.createDataFrame(ranked, "source string, source_size long, weight double"), "source-weights")
    cap = F.col("source_size") * float(max_copies)
    total = table.agg(F.sum("source_size")).first()[0] or 0
    level, capped_before = 0.0, -1
    while True:
        over = F.col("weight") * level >= cap
        full, weight, capped = table.agg(
            F.coalesce(F.sum(F.when(over, cap)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~over, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(over, 1)),
        ).first()
        if capped == capped_before or not weight:
            break
        level, capped_before = (total - full) / weight, capped
    return table.withColumn("target", F.least(F.col("weight") * level, cap)).drop("weight")


def source_name() -> Column:
    """The source as text that is never null: a null source gets a name that no other can have."""
    return F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))


def variety(text: Column) -> Column:
    """A document's weight in its source: half plus its share of distinct words, in sixteenths."""
    words = F.split(text, " ")
    return F.coalesce(F.round((F.size(F.array_distinct(words)) / F.size(words) + 0.5) * 16) / 16, F.lit(1.0))


def expected_copies(rows: DataFrame, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``expected`` copies to rows with ``of`` (their source), ``size``, ``weight`` and ``target``.

    Copies are in proportion to a document's weight, up to ``max_copies``, and the expected words of
    each source add up to its target.
    """
    levels = rows.groupBy("of", "weight").agg(F.sum("size").alias("size"), F.first("target").alias("target"))
    heavier = Window.partitionBy("of").orderBy(F.desc("weight"))
    full = F.coalesce(F.sum("size").over(heavier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) * max_copies
    open_words = F.sum(F.col("size") * F.col("weight")).over(heavier.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # Copies for each unit of weight if all heavier documents are already at their most.
    rates = levels.withColumn("rate", F.when(open_words > 0, (F.col("target") - full) / open_words))
    fits = F.col("rate") * F.col("weight") <= max_copies + 1e-9
    rates = rates.where(fits).groupBy("of").agg(F.max_by("rate", "weight").alias("rate"))
    found = rows.join(broadcast_if_small(rates, MAX_BROADCAST_SOURCES), "of", "left").drop("of")
    # Rounding may put a document that is at its most a hair below it.
    expected = F.round(F.least(F.col("rate") * F.col("weight"), F.lit(float(max_copies))), 9)
    return found.withColumn("expected", F.coalesce(expected, F.lit(0.0))).drop("rate", "weight")


def sample_copies(docs: DataFrame) -> DataFrame:
    """Add ``copies`` to rows with ``source``, ``size``, ``expected`` copies and a ``draw`` in (0, 1).

    Each source takes the fractional parts of ``expected`` as inclusion probabilities and
    fills the words they add up to, see :func:`fill_targets`.
    """
    whole = F.floor("expected").cast("long")
    chance = F.col("expected") - F.floor("expected")
    odds = (F.col("draw") / (1 - F.col("draw"))) / (chance / (1 - chance))
    ranked = docs.withColumns({"whole": whole, "chance": chance}).withColumn(
        "order", F.when((F.col("chance") > 0) & (F.col("size") > 0), odds / (1 + odds))
    )
    offered = ranked.where(F.col("order").isNotNull()).select(source_name().alias("of"), "row", "size", "chance", F.struct("order", "size", "row").alias("place"))
    # Against the odds of a typical document of the source, ranks spread evenly over the ranges.
    typical = offered.groupBy("of").agg(F.avg("chance").alias("typical"))
    odds = F.col("place.order") / (1 - F.col("place.order")) * F.col("typical") / (1 - F.col("typical"))
    offered = offered.join(broadcast_if_small(typical, MAX_BROADCAST_SOURCES), "of")
    offered = offered.withColumn("range", F.least(F.floor(odds / (1 + odds) * RANGES), F.lit(RANGES - 1)).cast("int")).drop("typical")
    taken = fill_targets(offered).withColumn("taken", F.lit(1))
    return ranked.join(taken, "row", "left").withColumn("copies", F.col("whole") + F.coalesce("taken", F.lit(0)))


def fill_targets(offered: DataFrame) -> DataFrame:
    """The ``row`` of every document taken when each source is filled in the order of ``place``.

    A document that does not fit into what its source still misses is skipped.  At the end one
    more document is taken if it brings the source closer to its target, the one that does so best.

    A pass follows the order up to the first small document (at most half of what was missing) that
    no longer fits or the first large one that does.  Less than half is then missing, so the number
    of passes grows with the logarithm of the sizes only.
    """
    wanted = offered.groupBy("of").agg(F.round(F.sum(F.col("size") * F.col("chance")), 6).alias("missing"))
    open_sources = stored(wanted, "mix-missing")
    left, passes, closed = offered.drop("chance").withColumn("after", F.lit(True)), [], []
    while True:
        here = broadcast_if_small(open_sources, MAX_BROADCAST_SOURCES)
        left = left.where("after").drop("after").join(here, "of").where("size <= missing")
        left = left.withColumn("small", F.col("size") * 2 <= F.col("missing"))
        words = F.when(F.col("small"), F.col("size")).otherwise(0)
        ranges = left.groupBy("of", "range").agg(F.sum(words).alias("words"))
        earlier = Window.partitionBy("of").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
        ranges = ranges.select("of", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
        order = Window.partitionBy("of", "range").orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
        filled = F.col("before") + F.coalesce(F.sum(words).over(order), F.lit(0))
        left = left.join(ranges, ["of", "range"]).withColumn("filled", filled).drop("before")
        left = stored(left.withColumn("fits", F.col("filled") + F.col("size") <= F.col("missing")).drop("missing"), "mix-pass")

        stop = F.min(F.when(F.col("small") != F.col("fits"), F.struct("place", "filled", "fits"))).alias("stop")
        stops = left.groupBy("of").agg(stop, F.sum(F.when(F.col("small"), F.col("size")).otherwise(0)).alias("all_small"))
        used = F.when(F.col("stop").isNull(), F.coalesce("all_small", F.lit(0))).otherwise(
            F.col("stop.filled") + F.when(F.col("stop.fits"), F.col("stop.place.size")).otherwise(0)
        )
        state = stored(open_sources.join(stops, "of", "left").select("of", (F.col("missing") - used).alias("missing"), "stop"), "mix-missing")
        closed.append(state.where("stop IS NULL").select("of", "missing"))
        open_sources = state.where("stop IS NOT NULL").select("of", "missing")

        reached = left.join(broadcast_if_small(state.select("of", "stop"), MAX_BROADCAST_SOURCES), "of")
        at_stop = F.col("place") == F.col("stop.place")
        before = F.col("stop").isNull() | (F.col("place") < F.col("stop.place"))
        passes.append(reached.where((F.col("small") & before) | (F.col("fits") & at_stop)).select("row"))
        if open_sources.isEmpty():
            break
        left = reached.withColumn("after", F.col("place") > F.col("stop.place")).where("stop IS NOT NULL")
        left = left.select("of", "row", "size", "place", "range", "after")

    taken = stored(reduce(DataFrame.union, passes), "mix-taken")
    missing = broadcast_if_small(stored(reduce(DataFrame.union, closed), "mix-missing"), MAX_BROADCAST_SOURCES)
    closer = offered.join(missing, "of").where("size < 2 * missing").join(taken, "row", "left_anti")
    last = closer.groupBy("of").agg(F.min(F.struct("size", "place", "row")).alias("last"))
    return taken.union(last.select("last.row"))


def mix_sources(
    docs: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source",
    weights: tuple[float, ...] = WEIGHTS, max_copies: int = MAX_COPIES, seed: int = 0,
) -> DataFrame:
    """How often the mix takes each document: key, source, size, source_size, target, copies, taken.

    A document's size is its number of words; null and empty texts have size 0 and are
    never repeated.  Varied documents have better chances.  A null source is a source of its own.  The draw of a document depends on its
    key, text and ``seed`` alone, so reruns agree; repeated rows draw alike and are ordered by
    an arbitrary row number, which leaves the result the same.  ``taken`` is size times copies.
    """
    hashed = F.xxhash64(F.col(key), F.col(text), F.lit(seed))
    rows = docs.select(
        F.col(key).alias("key"), F.col(source).cast("string").alias("source"), word_count(F.col(text)).alias("size"),
        ((F.pmod(hashed, F.lit(1 << 52)) + 0.5) / float(1 << 52)).alias("draw"),
        variety(F.col(text)).alias("weight"), F.monotonically_increasing_id().alias("row"),
    )
    rows = stored(rows, "mix-sizes")
    sizes = allocate_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    sized = rows.join(sizes.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).withColumn("of", source_name())
    copies = sample_copies(expected_copies(sized, max_copies))
    return copies.select(
        F.col("key").alias(key), "source", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken")
    )


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The share of the mix that each document contributes."""
    mixed = mix_sources(read_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")

"""Reply order of conversations from the passages that messages quote.

Lines that begin with ``>`` are quotes, one mark per level.  Passages, their paragraphs and their
lines are hashed after normalisation, and each piece of a quote is linked to the latest earlier
message that has the same piece in its own text.  The result has every message without its
quotes, what it replies to, and its thread.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from rollbook.llm.common import stored

QUOTE_MARKS = r"^((?:>[ \t]?)*+)"


def passage_pieces(text: Column) -> Column:
    """A passage, its paragraphs and its lines without blank ones: structs of hash, number of characters and ``whole``.

    They are hashed in lower case with white space collapsed.
    """
    none = F.array().cast("array<string>")
    paragraphs = F.when(F.regexp_like(text, F.lit(r"\n\s*\n")), F.split(text, r"\n\s*\n")).otherwise(none)
    lines = F.when(F.contains(text, F.lit("\n")), F.split(text, "\n")).otherwise(none)
    plain = F.transform(
        F.concat(F.array(text), paragraphs, lines),
        lambda part, i: F.struct(F.trim(F.lower(F.regexp_replace(part, r"\s+", " "))).alias("text"), (i == 0).alias("whole")),
    )
    return F.transform(
        F.filter(plain, lambda part: part["text"] != ""),
        lambda part: F.struct(F.xxhash64(part["text"], F.reverse(part["text"])).alias("hash"), F.char_length(part["text"]).alias("chars"), part["whole"].alias("whole")),
    )


def split_quotes(messages: DataFrame) -> DataFrame:
    """Passages of each message (``row``): number, level (0 for its own words) and text.

    A passage is a run of lines of one level; lines of a level are joined by line breaks.
    """
    lines = messages.select("row", F.posexplode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("place", "line"))
    marks = F.regexp_extract("line", QUOTE_MARKS, 1)
    lines = lines.select("row", "place", F.regexp_count(marks, F.lit(">")).alias("level"), F.substring("line", F.length(marks) + 1, F.length("line")).alias("line"))
    by_row = Window.partitionBy("row").orderBy("place")
    changed = F.coalesce((F.lag("level").over(by_row) != F.col("level")).cast("int"), F.lit(0))
    lines = lines.withColumn("changed", changed).withColumn("passage", F.sum("changed").over(by_row))
    passages = lines.groupBy("row", "passage").agg(F.first("level").alias("level"), F.array_sort(F.collect_list(F.struct("place", "line"))).alias("lines"))
    return passages.withColumn("text", F.array_join("lines.line", "\n")).drop("lines")


def link_quotations(messages: DataFrame, conversation: str = "conv_id", order: str = "turn", text: str = "text") -> DataFrame:
    """Messages without quotes, with ``reply_to``, ``thread`` and the number of quotes and linked quotes.

    ``reply_to`` is the order value of the message that the latest linked first-level quote
    comes from, ``thread`` that of the first message up the chain of replies.  Rows are sorted by
    conversation, thread and order, so replies follow what they answer.  Null and empty
    texts stay empty and start a thread; repeated rows are linked alike; rows without a
    conversation or order value are kept and never linked.  Other columns are kept, but those
    named as a result are replaced.
    """
    results = {"row", "own_text", "reply_to", "thread", "n_quotes", "n_linked"}
    base = stored(
        messages.select(*[F.col(f"`{c}`") for c in messages.columns if c not in results], F.monotonically_increasing_id().alias("row")), "messages"
    )
    keyed = base.select("row", F.col(conversation).alias("conv"), F.col(order).cast("long").alias("turn"), F.col(text).alias("text"))
    passages = stored(split_quotes(keyed), "message-passages")
    own = passages.where("level = 0").groupBy("row").agg(F.array_sort(F.collect_list(F.struct("passage", "text"))).alias("own"))
    own = own.select("row", F.trim(F.array_join("own.text", "\n"), F.lit("\n")).alias("own_text"))

    # A piece of a quote takes the last message before its own in which the same piece is not quoted.
    pieces = passages.select("row", "passage", "level", F.explode(passage_pieces(F.col("text"))).alias("piece"))
    pieces = pieces.select("row", "passage", "level", "piece.*").join(keyed.drop("text"), "row").where("conv IS NOT NULL AND turn IS NOT NULL")
    earlier = Window.partitionBy("conv", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    pieces = pieces.withColumn("source", F.last(F.when(F.col("level") == 0, F.col("turn")), ignorenulls=True).over(earlier))

    # A quote comes from the message that has all of it, or else the most of it.
    sources = pieces.where("level > 0").groupBy("row", "passage", "level", "source").agg(F.max("whole").alias("whole"), F.sum("chars").alias("chars"))
    best = F.max(F.when(F.col("source").isNotNull(), F.struct("whole", "chars", "source")))["source"]
    quotes = sources.groupBy("row", "passage", "level").agg(best.alias("source")).groupBy("row").agg(
        F.max(F.when(F.col("level") == 1, F.col("source"))).alias("reply_to"), F.count("*").alias("n_quotes"), F.count("source").alias("n_linked")
    )
    linked = stored(keyed.select("row", "conv", "turn").join(quotes, "row", "left"), "message-links")
    threads = reply_threads(linked.where("conv IS NOT NULL AND turn IS NOT NULL"))
    joined = base.drop(text).join(own, "row", "left").join(linked.drop("conv", "turn"), "row", "left")
    joined = joined.join(threads, F.col(conversation).eqNullSafe(F.col("conv")) & F.col(order).eqNullSafe(F.col("at")), "left")
    kept = [F.col(f"`{c}`") for c in base.columns if c not in ("row", text)]
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_quotes", "n_linked")]
    result = joined.select(*kept, F.coalesce("own_text", F.lit("")).alias(text), "reply_to", F.coalesce("top", F.col(order)).alias("thread"), *counts)
    return result.orderBy(conversation, "thread", order)


def reply_threads(linked: DataFrame) -> DataFrame:
    """``conv``, ``at`` and ``top``, the first message of the chain that each message replies to.

    Every round doubles the length of the chains that are followed.
    """
    chains = linked.groupBy("conv", F.col("turn").alias("at")).agg(F.coalesce(F.max("reply_to"), F.first("turn")).alias("top"))
    chains = stored(chains, "reply-chains")
    while True:
        above = chains.select(F.col("conv").alias("c"), F.col("at").alias("a"), F.col("top").alias("next"))
        longer = chains.join(above, (F.col("conv") == F.col("c")) & (F.col("top") == F.col("a")))
        longer = stored(longer.select("conv", "at", F.col("next").alias("top"), (F.col("next") != F.col("top")).alias("moved")), "reply-chains")
        chains = longer.drop("moved")
        if not longer.where("moved").limit(1).count():
            return chains

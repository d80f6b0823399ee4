"""Exact duplicates: sorted runs of text digests, merged along a tree.

Every task turns its documents into a run: one row per digest, sorted, with the document that
would stay and the number of copies.  The runs are then merged in rounds.  In each round,
groups of ``FAN`` partitions exchange parts of their runs by the next digit of the digest, and
every partition merges the parts that it gets.  So copies shrink to one row at every level, no
partition ever holds more than its share of the digests, and after the last round each digest is
in one place.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import stored
from rollbook.sources.tables import read_table

# Partitions that exchange runs in one round.
FAN = 8
# Digests that a partition should hold in the end.
RUN_ROWS = 2_000_000
MIN_ROUNDS = 2
# Groups with more than this share of all documents are joined apart from the others; there are fewer than its inverse.
LARGE_SHARE = 0.001

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def without_white_space(text: Column) -> Column:
    """The text that is compared: ASCII white space is deleted, null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def merge_runs(runs: DataFrame, rounds: int) -> DataFrame:
    """Merge rows of ``digest``, ``length``, ``best`` and ``copies`` in ``rounds`` exchanges between ``FAN ** rounds`` partitions.

    At every level copies are counted and the best document is kept.  The length of the compared
    text is part of the key, so it must agree as well.
    """
    partitions = FAN**rounds
    leading = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    home = F.floor(leading * partitions / 2**32)
    runs = runs.withColumn("place", F.pmod(F.spark_partition_id(), F.lit(partitions)))
    for level in range(rounds):
        weight = FAN**level
        move = F.floor(home / weight) % FAN - F.floor(F.col("place") / weight) % FAN
        runs = runs.withColumn("place", (F.col("place") + move * weight).cast("int"))
        if level:
            runs = runs.repartitionById(partitions, "place")
        # In the first round, tasks merge their own copies before they send them.
        runs = runs.groupBy("place", "digest", "length").agg(F.min("best").alias("best"), F.sum("copies").alias("copies"))
    return runs.drop("place")


def find_copies(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when they are identical without ASCII white space; null counts as empty.  Of
    equal texts the one with the most code points stays, then the one with the smallest key, rows
    without a key last.  If rows repeat a key too, exactly one of them is kept.
    """
    plain = without_white_space(F.col(text))
    read = docs.select(
        F.col(key).alias("key"),
        F.unhex(F.sha2(plain.cast("binary"), 256)).alias("digest"),
        F.octet_length(plain).alias("length"),
        F.coalesce(F.char_length(text), F.lit(0)).alias("chars"),
        F.monotonically_increasing_id().alias("row"),
    )
    digests = stored(read, "text-digests")
    best = F.struct((-F.col("chars")).alias("fewest"), F.col("key").isNull().alias("no_key"), "key", "row")
    total = digests.count()
    rounds = max(MIN_ROUNDS, math.ceil(math.log(max(total, 1) / RUN_ROWS, FAN)))
    runs = digests.select("digest", "length", best.alias("best"), F.lit(1).cast("long").alias("copies"))
    groups = stored(merge_runs(runs, rounds).where("copies > 1"), "copied-texts")

    # A text with very many copies must not gather its documents in one task.
    is_large = F.col("copies") > LARGE_SHARE * total
    large = F.broadcast(groups.where(is_large))
    on = ["digest", "length"]
    found = digests.join(large, on).unionByName(digests.join(large, on, "left_anti").join(groups.where(~is_large), on, "left"), allowMissingColumns=True)
    return found.select(
        F.col("key").alias(key),
        F.when(F.col("best").isNull(), F.col("key")).otherwise(F.col("best.key")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("best.row") == F.col("row"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def copied_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat the text of another, and which one stays."""
    return find_copies(read_table(spark, folder, "documents"))


COPIED_DOCUMENTS_SQL = r"""
WITH compared AS (
    SELECT doc_id, coalesce(length(text), 0) AS chars,
           sha256(regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', '', 'g')) AS text_sha256
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER best AS keep_id,
       count(*) OVER (PARTITION BY text_sha256) AS group_size,
       row_number() OVER best = 1 AS kept,
       text_sha256
FROM compared
WINDOW best AS (PARTITION BY text_sha256 ORDER BY chars DESC, doc_id)
"""

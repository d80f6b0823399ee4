"""Ranked lexical search by scanning the documents, without an index of them.

All terms of the search items form one Aho-Corasick automaton, each guarded by a boundary on
both sides, so only whole terms match.  One scan of the texts counts how often each document holds
each term.  Those counts give the terms' weights, and a second pass over the counts alone
maps terms to items and ranks the documents of every item.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollbook.llm.common import limit_batches, stored
from rollbook.sources.tables import read_table

BEST = 10
# Bytes of item texts whose automaton goes to the tasks at once; more are searched block by block.
BLOCK_BYTES = 4 << 20
# Documents times items that are scored together in a task.
SCORED_CELLS = 4_000_000
# Stands for a missing key.
NO_KEY = -(2**63)

# Terms are runs of ASCII letters, digits and all characters beyond ASCII.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def plain_terms(text: bytes | None) -> bytes:
    """A text in UTF-8 with A-Z lower-cased and a space for every character outside terms."""
    return (text or b"").translate(_TERM_BYTES)


def term_automaton(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds the position of each term in ``terms``, between spaces only."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def count_terms(docs: DataFrame, terms: list[bytes], key: str, text: str) -> DataFrame:
    """``doc``, its number of terms ``n``, and ``found`` and ``times``: which of ``terms`` it holds, and how often."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = term_automaton(terms) if terms else None
        for batch in batches:
            rows = []
            for doc, raw in zip(batch["doc"], batch["text"], strict=True):
                plain = plain_terms(raw)
                held = Counter(map(itemgetter(1), automaton.iter(f" {plain.decode('latin-1')} "))) if terms else {}
                rows.append((doc, len(plain.split()), list(held), list(held.values())))
            yield pd.DataFrame(rows, columns=["doc", "n", "found", "times"])

    read = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("binary").alias("text"))
    # Rows without a key count for the statistics but cannot be ranked.
    return read.withColumn("doc", F.coalesce("doc", F.lit(NO_KEY))).mapInPandas(scan, "doc long, n long, found array<int>, times array<long>")


def _best_of_each(scores: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and columns of the ``BEST`` highest positive scores in each column, ties by smaller document."""
    order = np.lexsort((np.broadcast_to(docs[:, None], scores.shape), -scores), axis=0)[:BEST]
    columns = np.broadcast_to(np.arange(scores.shape[1]), order.shape)
    positive = scores[order, columns] > 0
    return order[positive], columns[positive]


def rank_documents(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``BEST`` highest-scoring documents of each item: ``item_id``, ``rank``, ``key`` and ``score``.

    A term weighs more the fewer documents hold it, counts less with every repetition, and less in
    long documents; a score is the whole-number sum over an item's distinct terms.  Equal scores
    are ranked by key.  Null and empty texts hold no term, and an item without a match has no rows.
    Items that repeat an id are one item with all their terms; items without an id are one too.  Rows
    that repeat a document are ranked each on their own.  Keys are integers.  Items go to the tasks
    in blocks of about ``BLOCK_BYTES``; each block scans all documents.
    """
    limit_batches(docs.sparkSession)
    wanted = items.select(F.col(item_id).alias("item"), F.col(item_text).cast("binary").alias("text"))
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    found = None
    for block in range(blocks):
        part = wanted if blocks == 1 else wanted.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block)
        ranked = _rank_block(docs, part.collect(), key, text, wanted.schema["item"].dataType.simpleString())
        found = ranked if found is None else found.unionByName(ranked)
    return found.select(F.col("item").alias(item_id), "rank", F.col("doc").alias(key), "score")


def _rank_block(docs: DataFrame, items: list, key: str, text: str, item_type: str) -> DataFrame:
    terms_of: dict[object, set[bytes]] = {}
    for item, raw in items:
        terms_of.setdefault(item, set()).update(plain_terms(raw).split())
    terms = sorted(set().union(*terms_of.values()))
    number = {term: i for i, term in enumerate(terms)}
    names = list(terms_of)
    counts = stored(count_terms(docs, terms, key, text), "term-counts")

    documents, total = counts.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(terms), np.int64)
    for term, times in counts.select(F.explode("found").alias("term")).groupBy("term").count().collect():
        held[term] = times
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * held + 1))).astype(np.int64)
    # Which items each term belongs to, one after the other.
    holders = [[] for _ in terms]
    for column, item in enumerate(names):
        for term in terms_of[item]:
            holders[number[term]].append(column)
    widths = np.array([len(h) for h in holders], np.int64)
    starts = np.concatenate([[0], np.cumsum(widths)])
    columns = np.array([c for h in holders for c in h], np.int64)

    def score(batch: pd.DataFrame) -> pd.DataFrame:
        """The best documents of a few rows for every item."""
        sizes = batch["found"].map(len).to_numpy()
        row = np.repeat(np.arange(len(batch)), sizes)
        term = np.concatenate(batch["found"].to_list()).astype(np.int64)
        times = np.concatenate(batch["times"].to_list()).astype(np.int64)
        length = 100 - 90 + 90 * batch["n"].to_numpy()[row] * documents // total
        gain = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * length))
        wide = widths[term]
        within = np.arange(wide.sum()) - np.repeat(np.cumsum(wide) - wide, wide)
        column = columns[np.repeat(starts[term], wide) + within]
        scores = np.zeros((len(batch), len(names)), np.int64)
        np.add.at(scores, (np.repeat(row, wide), column), np.repeat(gain, wide))
        docs = batch["doc"].to_numpy()
        rows, best = _best_of_each(scores, docs)
        return pd.DataFrame({"column": best, "doc": docs[rows], "score": scores[rows, best]})

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """The best documents of a task for every item."""
        best = pd.DataFrame({"column": [], "doc": [], "score": []}, dtype=np.int64)
        step = max(1, SCORED_CELLS // max(len(names), 1))
        for batch in batches:
            for start in range(0, len(batch), step):
                best = pd.concat([best, score(batch.iloc[start : start + step])])
            best = best.sort_values(["score", "doc"], ascending=[False, True]).groupby("column").head(BEST)
        yield best

    usable = counts.where((F.size("found") > 0) & (F.col("doc") != NO_KEY))
    best = usable.mapInPandas(rank, "column int, doc long, score long")
    order = Window.partitionBy("column").orderBy(F.desc("score"), "doc")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= BEST)
    labels = counts.sparkSession.createDataFrame(list(enumerate(names)), f"column int, item {item_type}")
    return ranked.join(F.broadcast(labels), "column")


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))

"""Near-duplicate documents: a Jaccard join over word shingles with signature trees.

The corpus is first split into small sets of documents that may be similar: those that
share the smallest shingles under some group of random orders.  With 40 groups of five orders, two
documents of similarity 0.8 share none with a chance of one in eight million, and more similar
ones practically never.  Inside a set the comparison is exact.  Its documents form a tree whose
nodes hold the combined bitmap of their shingles and their range of sizes.  Two nodes are
compared at once: if bitmaps and sizes allow no pair with enough overlap, or all their
documents are already linked, nothing below them is looked at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import limit_batches, lower_words, per_text, stored
from rollbook.llm.components import connected_components
from rollbook.operators.relational import broadcast_if_small
from rollbook.sources.tables import read_table

SHINGLE_WORDS = 5
# Links need 100 * intersection >= PERCENT * union.
PERCENT = 80
# Similar documents share the smallest shingles of at least one band of random orders.
BANDS = 40
BAND_ROWS = 5
BITMAP_BITS = 8192
# Shingles in one block of a candidate set; larger sets are compared block by block.
BLOCK_SHINGLES = 2_000_000
# Candidates are sent to the documents up to this many; more are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000

_ORDERS = np.random.default_rng(0).integers(1 << 31, size=BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


def shingle_hashes(text: str | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the word shingles; a shorter text is one shingle."""
    words = lower_words(text)
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    joined = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        joined = _mixed(joined) + hashes[i : i + len(joined)]
    return np.unique(_mixed(joined))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One key per band: a hash of the smallest shingles under the band's ``BAND_ROWS`` random orders."""
    if not len(shingles):
        return shingles
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    smallest = np.concatenate([(part[:, None] * high).min(1) for part in np.split(_ORDERS, BANDS)]).reshape(BANDS, BAND_ROWS)
    keys = np.arange(BANDS, dtype=np.uint64)
    for row in smallest.T.astype(np.uint64):
        keys = _mixed(keys) + row
    return _mixed(keys)


@dataclass
class TreeNode:
    """Documents ``first`` and below: combined bitmap, size range and the most shingles hidden by shared bits."""

    bits: int
    smallest: int
    largest: int
    hidden: int
    first: int
    children: tuple[TreeNode, TreeNode] | None = None
    linked: bool = True
    searched: bool = False


class SignatureTree:
    """Finds the links of a set of documents, given as shingle arrays."""

    def __init__(self, sets: list[np.ndarray]) -> None:
        self.sets = sets
        self.parent = list(range(len(sets)))
        self.links: list[tuple[int, int]] = []
        self.compared = 0

    def find(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = self.parent[self.parent[x]]
            x = self.parent[x]
        return x

    def _leaf(self, i: int) -> TreeNode:
        shingles = self.sets[i]
        flags = np.zeros(BITMAP_BITS, np.uint8)
        flags[(shingles % np.uint64(BITMAP_BITS)).astype(np.int64)] = 1
        n = len(shingles)
        return TreeNode(int.from_bytes(np.packbits(flags).tobytes(), "big"), n, n, n - int(flags.sum()), i)

    def compare(self, i: int, j: int) -> None:
        """Link two documents of different components if they are similar enough."""
        a, b = self.find(i), self.find(j)
        if a == b:
            return
        self.compared += 1
        x, y = self.sets[i], self.sets[j]
        shared = len(np.intersect1d(x, y, assume_unique=True))
        if 100 * shared >= PERCENT * (len(x) + len(y) - shared):
            self.parent[max(a, b)] = min(a, b)
            self.links.append((i, j))

    def _all_linked(self, node: TreeNode) -> bool:
        if not node.linked:
            left, right = node.children
            node.linked = left.linked and right.linked and self.find(left.first) == self.find(right.first)
        return node.linked

    def _compare_nodes(self, left: TreeNode, right: TreeNode) -> None:
        waiting = [(left, right)]
        while waiting:
            a, b = waiting.pop()
            if self._all_linked(a) and self._all_linked(b) and self.find(a.first) == self.find(b.first):
                continue
            if 100 * a.largest < PERCENT * b.smallest or 100 * b.largest < PERCENT * a.smallest:
                continue
            most = (a.bits & b.bits).bit_count() + min(a.hidden, b.hidden)
            if (100 + PERCENT) * most < PERCENT * (a.smallest + b.smallest):
                continue
            if a.children is None and b.children is None:
                self.compare(a.first, b.first)
            elif b.children is None or (a.children is not None and a.largest - a.smallest >= b.largest - b.smallest):
                waiting += [(child, b) for child in a.children]
            else:
                waiting += [(a, child) for child in b.children]

    def link(self) -> list[tuple[int, int]]:
        """Links that connect all documents of each component; links inside a component are not repeated."""
        if len(self.sets) < 2:
            return []
        # Neighbours in this order share their smallest shingles, so similar documents meet low in the tree.
        order = sorted(range(len(self.sets)), key=lambda i: self.sets[i][:2].tolist())
        levels = [[self._leaf(i) for i in order]]
        while len(level := levels[-1]) > 1:
            above = [self._join(a, b) for a, b in zip(level[::2], level[1::2], strict=False)]
            levels.append(above + level[len(level) // 2 * 2 :])
        # Most documents of a set are often copies of one, so the tree is first searched for that one's.
        self._compare_nodes(self._leaf(self._centre()), levels[-1][0])
        for level in levels[1:]:
            for node in level:
                if node.children and not node.searched:
                    node.searched = True
                    self._compare_nodes(*node.children)
        return self.links

    @staticmethod
    def _join(a: TreeNode, b: TreeNode) -> TreeNode:
        return TreeNode(a.bits | b.bits, min(a.smallest, b.smallest), max(a.largest, b.largest), max(a.hidden, b.hidden), a.first, (a, b), False)

    def _centre(self) -> int:
        """The document whose shingles most others share, the likely original."""
        shingles, times = np.unique(np.concatenate(self.sets), return_counts=True)
        return int(np.argmax([times[np.searchsorted(shingles, own)].mean() for own in self.sets]))


def _link_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Links inside each candidate set; the rows of a set follow each other."""
    current, keys, sets = None, [], []

    def links() -> pd.DataFrame:
        pairs = SignatureTree(sets).link()
        return pd.DataFrame({"a": [keys[i] for i, _ in pairs], "b": [keys[j] for _, j in pairs]}, dtype="int64")

    for batch in batches:
        found = []
        for part, key, text in zip(batch["part"], batch["node"], batch["text"], strict=True):
            if part != current:
                found.append(links())
                current, keys, sets = part, [], []
            keys.append(key)
            sets.append(shingle_hashes(text))
        yield pd.concat(found) if found else pd.DataFrame({"a": [], "b": []}, dtype="int64")
    yield links()


def candidate_links(contents: DataFrame) -> DataFrame:
    """Edges from the first to every other node that shares one of its ``keys``, as ``a`` and ``b``."""
    postings = contents.select("node", F.explode("keys").alias("key"))
    shared = postings.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).where("first != last")
    return postings.join(shared.select("key", "first"), "key").select(F.col("first").alias("a"), F.col("node").alias("b"))


def candidate_sets(contents: DataFrame) -> DataFrame:
    """Documents that may be linked: ``node`` and ``part``, a row for each part it is compared in."""
    groups = connected_components(candidate_links(contents)).join(contents.select("node", "n_shingles"), "node")
    blocks = groups.groupBy("component").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    placed = groups.join(blocks, "component").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    # A set of several blocks is compared in every pair of blocks.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    )
    placed = placed.withColumn("other", F.explode(others))
    part = F.concat_ws("/", "component", F.least("block", "other"), F.greatest("block", "other"))
    return placed.select("node", part.alias("part"))


def near_duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``n_shingles`` and ``component_id``, the smallest key reachable by links, for each row.

    Documents with the same shingles are one node of the search.  Texts without words, null
    included, have no shingles and are linked with nothing; repeated rows each get a row in the
    result; a row without a key is linked with nothing and has no component.  Keys are integers.
    """
    limit_batches(docs.sparkSession)
    docs = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))

    def describe(value: str | None) -> tuple[int, str | None, np.ndarray]:
        shingles = shingle_hashes(value)
        content = xxhash.xxh3_128_hexdigest(shingles.tobytes()) if len(shingles) else None
        return len(shingles), content, band_keys(shingles).view(np.int64)

    schema = "n_shingles long, content string, keys array<long>"
    described = docs.select("key", per_text(lambda: describe, schema)(F.col("text")).alias("d"))
    described = stored(described.select("key", "d.*"), "shingle-keys")
    usable = described.where("key IS NOT NULL AND content IS NOT NULL")
    contents = usable.groupBy("content").agg(
        F.min("key").alias("node"), *[F.first(c).alias(c) for c in ("n_shingles", "keys")]
    )

    parts = broadcast_if_small(stored(candidate_sets(contents), "near-duplicate-parts"), MAX_BROADCAST_ROWS)
    texts = parts.join(docs, F.col("node") == F.col("key")).select("part", "node", "text")
    links = texts.repartition("part").sortWithinPartitions("part").mapInPandas(_link_sets, "a long, b long")
    groups = connected_components(links)

    labels = contents.select("content", "node").join(groups, "node", "left")
    labels = labels.select("content", F.coalesce("component", "node").alias("component_id"))
    return described.join(labels, "content", "left").select(
        F.col("key").alias(key), "n_shingles", F.coalesce("component_id", "key").alias("component_id")
    )


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, folder, "documents"))

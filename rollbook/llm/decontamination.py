"""Benchmark passages in documents, found by Wu-Manber search over words.

Every run of ten consecutive words of a benchmark item is a test string.  A table of
word pairs says how far the search may jump ahead, so most words are never looked at; where
the jump is zero, the strings ending in that pair are compared word by word.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import limit_batches, per_text, stored
from rollbook.sources.tables import read_table

WINDOW_WORDS = 10
# Benchmark text held by each task at a time; a larger benchmark is searched in several passes.
BLOCK_BYTES = 2 << 20

# A-Z become a-z; ASCII characters other than letters and digits separate words.
_FOLDED = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

FOUND = "n_words long, hits array<int>, items array<string>"


def search_words(text: str | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.encode("utf-8", "replace").translate(_FOLDED).split() if text else []


class WindowSearch:
    """Wu-Manber tables for strings of one length, over words as symbols."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple[bytes, ...], int] = {}
        # Last words of a string -> its first word -> (string, items that hold it).
        self.buckets: dict[tuple[bytes, ...], dict[bytes, dict[tuple[bytes, ...], set[str]]]] = defaultdict(dict)

    def add(self, window: tuple[bytes, ...], item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block, distance = window[end - self.block : end], self.length - end
            self.shift[block] = min(distance, self.shift.get(block, distance))
        holders = self.buckets[window[-self.block :]].setdefault(window[0], {}).setdefault(window, set())
        if item is not None:
            holders.add(item)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, set[str]]]:
        """Start position and items of each test string in ``words``."""
        length, block, shift, farthest = self.length, self.block, self.shift, self.length - self.block + 1
        end, n = length, len(words)
        while end <= n:
            key = tuple(words[end - block : end])
            if distance := shift.get(key, farthest):
                end += distance
                continue
            start = end - length
            if same_first := self.buckets[key].get(words[start]):
                if (items := same_first.get(tuple(words[start:end]))) is not None:
                    yield start, items
            end += 1


def build_searches(items: Iterable[tuple[str | None, str | None]], window: int = WINDOW_WORDS) -> list[WindowSearch]:
    """One search per string length; an item shorter than ``window`` is one string of its own length."""
    searches: dict[int, WindowSearch] = {}
    for item, text in items:
        words = search_words(text)
        if not words:
            continue
        length = min(window, len(words))
        search = searches.setdefault(length, WindowSearch(length))
        for start in range(len(words) - length + 1):
            search.add(tuple(words[start : start + length]), item)
    return list(searches.values())


def find_passages(text: str | None, searches: list[WindowSearch]) -> tuple[int, list[int], list[str]]:
    """Number of words, positions of the words inside test strings, and the items hit."""
    words = search_words(text)
    hits: set[int] = set()
    items: set[str] = set()
    for search in searches:
        for start, holders in search.find(words):
            hits.update(range(start, start + search.length))
            items |= holders
    return len(words), sorted(hits), sorted(items)


def _searcher(items: list[tuple[str | None, str | None]], window: int) -> Callable[[Column], Column]:
    def prepare() -> Callable[[str | None], tuple]:
        return partial(find_passages, searches=build_searches(items, window))

    return per_text(prepare, FOUND)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add ``found`` (n_words, hits, items) to each document.

    ``hits`` are the positions of words inside a benchmark string, ``items`` the ids of the
    items that hold one, as text in string order.  The benchmark goes to the tasks in
    blocks of about ``block_bytes``; each block is searched in all documents.  Null and
    empty texts have no words; an item without words matches nothing; an item without an id
    counts as a hit but is not listed; an empty benchmark hits nothing.
    """
    limit_batches(docs.sparkSession)
    wanted = benchmark.select(F.col(item_id).cast("string").alias("item"), F.col(item_text).alias("text"))
    size = wanted.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = size // block_bytes + 1
    for block in range(blocks):
        part = wanted if blocks == 1 else wanted.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block)
        found = _searcher([tuple(row) for row in part.collect()], window)(F.col(text))
        if not block:
            docs = docs.withColumn("found", found)
            continue
        both = stored(docs.withColumn("__more", found), "benchmark-passages")
        merged = F.struct(
            F.col("found.n_words").alias("n_words"),
            F.array_sort(F.array_union("found.hits", "__more.hits")).alias("hits"),
            F.array_sort(F.array_union("found.items", "__more.items")).alias("items"),
        )
        docs = both.withColumn("found", merged).drop("__more")
    return docs


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and of which items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "found.n_words",
        F.size("found.hits").cast("long").alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "found.items").cast("binary"), 256).alias("items_sha256"),
        (F.size("found.hits") > 0).alias("contaminated"),
    )

"""Secrets in documents: known shapes, and strings that pass for random.

A long run of letters and digits is compared with what a random string over its alphabet
would look like: how evenly it uses the alphabet (chi-squared), how often it changes between
digits and letters (runs) and whether neighbours go together as in the corpus's text (serial
correlation).  Ordinary identifiers of the same length, drawn from the corpus's own letter pairs,
give the distribution of that score for text, and the Benjamini-Hochberg rule keeps the share of
ordinary strings among the reported ones low.
"""

from __future__ import annotations

import math
import random
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import count_of, joined_spans, limit_batches, per_text, stored
from rollbook.sources.tables import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
RUN = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
KINDS = ("assign", "access", "hex", "random")

# Smallest alphabet first; a string is tested in the first one that has all its characters.
ALPHABETS = {
    "hex": "0123456789abcdef",
    "HEX": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "lower36": "0123456789abcdefghijklmnopqrstuvwxyz",
    "upper36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_",
}
_PLACES = {name: {c: i for i, c in enumerate(letters)} for name, letters in ALPHABETS.items()}
_SETS = {name: frozenset(letters) for name, letters in ALPHABETS.items()}
# How often neighbours in a random string differ in being a digit, lower case or upper case.
_CHANGE = {
    name: 1 - sum((sum(map(kind, letters)) / len(letters)) ** 2 for kind in (str.isdigit, str.islower, str.isupper))
    for name, letters in ALPHABETS.items()
}

# Null strings are drawn at these lengths; other lengths use the next shorter one.
LENGTHS = (16, 20, 24, 32, 40, 48, 64, 96, 128, 256)
DRAWS = 300
LETTERS = "abcdefghijklmnopqrstuvwxyz"
_LETTER = {c: i for i, c in enumerate(LETTERS)}

SPANS = "base array<struct<start:int,rank:int,end:int>>, runs array<struct<start:int,end:int,excess:double>>"


def infer_encoding(value: str) -> str | None:
    """The smallest alphabet of a string with a letter; None for others, as a number may well be random."""
    used = frozenset(value)
    if not any(c.isalpha() for c in used):
        return None
    return next((name for name, letters in _SETS.items() if used <= letters), None)


class LetterPairs:
    """How the letters of the corpus follow each other, from the counts of all pairs a-z by a-z."""

    def __init__(self, counts: np.ndarray) -> None:
        smooth = counts + max(counts.sum(), 1) * 1e-6
        self.first = smooth.sum(1) / smooth.sum()
        self.next = smooth / smooth.sum(1, keepdims=True)
        # How much likelier a pair is in text than in a random string.
        self.weights = np.log(smooth / smooth.sum() * len(LETTERS) ** 2)

    def relation(self, value: str) -> float:
        """Standard score of the pairs of letters in a string, against random letters."""
        places = np.fromiter((_LETTER.get(c, -1) for c in value.lower()), int, len(value))
        both = (places[1:] >= 0) & (places[:-1] >= 0)
        n = np.count_nonzero(both)
        if not n:
            return 0.0
        total = self.weights[places[:-1][both], places[1:][both]].sum()
        return float((total - n * self.weights.mean()) / (math.sqrt(n) * (self.weights.std() or 1.0)))


def randomness(value: str, encoding: str, pairs: LetterPairs) -> float:
    """Sum of the three tests as standard scores against a random string; near 0 or above is random."""
    places = _PLACES[encoding]
    n, k = len(value), len(places)
    counts = np.bincount([places[c] for c in value], minlength=k)
    chi = (((counts - n / k) ** 2).sum() * k / n - (k - 1)) / math.sqrt(2 * (k - 1))
    kinds = np.array([0 if c.isdigit() else 1 + c.isupper() for c in value])
    change = _CHANGE[encoding]
    runs = (np.count_nonzero(np.diff(kinds)) - (n - 1) * change) / math.sqrt((n - 1) * change * (1 - change))
    return -max(chi, 0.0) + min(runs, 0.0) - max(pairs.relation(value), 0.0)


def ordinary_text(encoding: str, pairs: LetterPairs, length: int, rng: random.Random) -> str:
    """Words of two to nine letters, each with a number of one to four digits after it, in an encoding's alphabet.

    Letters follow each other as in the corpus.
    """
    alphabet = ALPHABETS[encoding]
    usable = [i for i, c in enumerate(LETTERS) if c in alphabet.lower()]
    letters = [LETTERS[i] for i in usable]
    first = np.cumsum(pairs.first[usable]).tolist()
    following = {LETTERS[i]: np.cumsum(pairs.next[i, usable]).tolist() for i in usable}
    digits = [c for c in alphabet if c.isdigit()]
    has_upper, has_lower = any(map(str.isupper, alphabet)), any(map(str.islower, alphabet))
    made: list[str] = []
    size = 0
    while size < length:
        word = rng.choices(letters, cum_weights=first)[0]
        for _ in range(rng.randint(1, 8)):
            word += rng.choices(letters, cum_weights=following[word[-1]])[0]
        if has_upper and (not has_lower or rng.random() < 0.3):
            word = word.capitalize() if has_lower else word.upper()
        made.append(word + "".join(rng.choices(digits, k=rng.randint(1, 4))))
        size += len(made[-1])
    return "".join(made)


def text_scores(pairs: LetterPairs, draws: int = DRAWS) -> dict[tuple[str, int], tuple[float, float]]:
    """Mean and standard deviation of the score of ordinary identifiers, by encoding and length."""
    rng = random.Random(0)
    moments = {}
    for encoding in ALPHABETS:
        text = ordinary_text(encoding, pairs, 100 * draws, rng)
        for length in LENGTHS:
            starts = [rng.randrange(len(text) - length) for _ in range(draws)]
            scores = [randomness(text[i : i + length], encoding, pairs) for i in starts]
            moments[encoding, length] = (float(np.mean(scores)), float(np.std(scores)))
    return moments


def scan_text(text: str | None, pairs: LetterPairs, moments: dict[tuple[str, int], tuple[float, float]]) -> tuple[list[dict], list[dict]]:
    """Spans of the known shapes, and every run that could be an encoded secret.

    ``excess`` is how far the run's score lies above that of ordinary text of its encoding
    and length, in standard deviations.
    """
    base, runs = [], []
    if not text:
        return base, runs
    if ":" in text or "=" in text:
        base += [{"start": m.start(), "rank": 0, "end": m.end()} for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        base += [{"start": m.start(), "rank": 1, "end": m.end()} for m in ACCESS.finditer(text)]
    for run in RUN.finditer(text):
        value = run[0].rstrip("=")
        if len(value) >= 24:
            base += [{"start": run.start() + m.start(), "rank": 2, "end": run.start() + m.end()} for m in HEX.finditer(value)]
        if encoding := infer_encoding(value):
            length = max(size for size in LENGTHS if size <= len(value))
            mean, spread = moments[encoding, length]
            runs.append({"start": run.start(), "end": run.end(), "excess": (randomness(value, encoding, pairs) - mean) / spread})
    return sorted(base, key=lambda s: (s["start"], s["rank"])), runs


def letter_pairs(docs: DataFrame, text: str = "text") -> LetterPairs:
    """Counts of neighbouring ASCII letters in all texts, upper and lower case alike."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((256, 256), np.int64)
        for batch in batches:
            raw = np.frombuffer("\n".join(v or "" for v in batch.column(0).to_pylist()).encode("utf-8", "replace").lower(), np.uint8)
            total += np.bincount(raw[:-1].astype(np.int64) * 256 + raw[1:], minlength=65536).reshape(256, 256)
        letters = total[97:123, 97:123].ravel()
        yield pa.RecordBatch.from_pydict({"pair": np.arange(len(letters), dtype=np.int32), "n": letters})

    rows = docs.select(text).mapInArrow(count, "pair int, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(len(LETTERS) ** 2)
    for row in rows:
        counts[row["pair"]] = row["n"]
    return LetterPairs(counts.reshape(len(LETTERS), -1))


def find_secrets(docs: DataFrame, text: str = "text", false_share: float = 0.01) -> DataFrame:
    """Add ``secrets`` to each document: its spans as structs of start, rank in ``KINDS`` and end.

    Known shapes are always reported.  Runs of letters and digits are reported as
    ``random`` when their score is too high for ordinary text of their length; at most about
    ``false_share`` of the reported runs of the corpus are expected to be ordinary.  A run that
    overlaps a known shape is not reported again.  Positions are code points, ends exclusive.
    Null and empty texts have no spans; repeated rows are scanned alike.  The text column is
    not returned; a column of ``docs`` named ``secrets`` is replaced.
    """
    limit_batches(docs.sparkSession)
    pairs = letter_pairs(docs, text)
    moments = text_scores(pairs)
    scan = per_text(lambda: partial(scan_text, pairs=pairs, moments=moments), SPANS)
    others = [F.col(f"`{c}`") for c in docs.columns if c not in (text, "secrets")]
    found = stored(docs.select(*others, scan(F.col(text)).alias("__scan")), "secret-spans")

    excess = F.round(F.greatest(F.least("run.excess", F.lit(40.0)), F.lit(-5.0)), 2)
    tested = found.select(F.explode("__scan.runs").alias("run")).groupBy(excess.alias("excess")).agg(F.count("*").alias("n"))
    limit = discovery_limit([tuple(row) for row in tested.collect()], false_share)

    base = F.col("__scan.base")
    new = F.filter(
        "__scan.runs",
        lambda run: (run["excess"] >= limit)
        & ~F.exists(base, lambda known: (known["start"] < run["end"]) & (run["start"] < known["end"])),
    )
    new = F.transform(new, lambda run: F.struct(run["start"].alias("start"), F.lit(3).alias("rank"), run["end"].alias("end")))
    return found.withColumn("secrets", F.array_sort(F.concat(base, new))).drop("__scan")


def discovery_limit(tested: list[tuple[float, int]], false_share: float) -> float:
    """Benjamini-Hochberg: the lowest standard score reported, from counts of strings by score."""
    total, above, limit = sum(n for _, n in tested), 0, math.inf
    for score, n in sorted(tested, reverse=True):
        above += n
        if 0.5 * math.erfc(score / math.sqrt(2)) <= false_share * above / total:
            limit = score
    return limit


def documents_with_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by known shape, a digest of their spans, and all spans."""
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    found = found.withColumn("known", F.filter("secrets", lambda s: s["rank"] < 3))
    ranks = F.transform("known", lambda s: s["rank"])
    counts = [count_of(ranks, rank).alias(f"n_{kind}") for rank, kind in enumerate(KINDS[:3])]
    digest = F.sha2(joined_spans("known", KINDS).cast("binary"), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), joined_spans("secrets", KINDS).alias("spans"))

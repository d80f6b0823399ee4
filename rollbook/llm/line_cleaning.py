"""Line-first cleaning: remove bad lines, then reject documents that lose too much text."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import limit_batches, per_text, split_words
from rollbook.sources.tables import read_table

REPEAT_WINDOW = 8
# Latin, Chinese, Devanagari, Urdu, Arabic, Ethiopic, Armenian, Burmese and Khmer ends of sentences, and what may close a line after them.
TERMINAL_MARKS = tuple(".!?:;…。！？।॥۔؟؛።፧։။។\"'”’»)]")
SEPARATORS = "|»›•·"
PUNCTUATION = "!?.,:;…#*$%&|<>=~^_-+/\\"
BOILERPLATE = (
    "all rights reserved",
    "accept cookies",
    "click here",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "log in",
    "privacy policy",
    "sign up",
    "subscribe to",
    "terms of use",
    "©",
)

RESULT = (
    "clean_text string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
    " n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, lost_share double"
)


def line_fault(line: str, times_seen: int) -> str | None:
    """The first rule that a line with words breaks, or None.

    navigation: link separators between most words.  boilerplate: a stock phrase, or the
    third and later copies of a line.  punctuation: marks make up over a fifth of the
    characters of a line of five words or more, or such a line stops without an end mark.
    """
    n_words = len(line.split())
    if sum(map(line.count, SEPARATORS)) * 3 >= n_words and n_words >= 3:
        return "navigation"
    lowered = line.lower()
    if times_seen >= 2 or any(phrase in lowered for phrase in BOILERPLATE):
        return "boilerplate"
    if n_words >= 5:
        marks = sum(map(line.count, PUNCTUATION))
        if marks * 5 > len(line) - line.count(" ") or not line.rstrip().endswith(TERMINAL_MARKS):
            return "punctuation"
    return None


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """How many words lie in a window of words that occurs twice or more in the text."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.fromiter((seen.setdefault(w, len(seen)) for w in words), np.uint64, len(words))
    if len(seen) == len(words):
        return 0
    hashes = np.zeros(n, np.uint64)
    for i in range(window):
        hashes = (hashes ^ (hashes >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + ids[i : i + n] + np.uint64(1)
    order = np.sort(hashes)
    twice = order[1:][order[1:] == order[:-1]]
    if not len(twice):
        return 0
    starts = np.flatnonzero(np.isin(hashes, twice))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def clean_document(text: str | None) -> tuple:
    """One row of ``RESULT`` for a text; a null text has no words and a null clean text."""
    words = split_words(text)
    faults = {"punctuation": 0, "navigation": 0, "boilerplate": 0}
    times_seen: dict[str, int] = {}
    kept, lost, duplicates = [], 0, 0
    for line in (text or "").split("\n"):
        if not line.strip(" \t\n\r\x0b\x0c"):
            kept.append(line)
            continue
        times = times_seen.get(line, 0)
        times_seen[line] = times + 1
        duplicates += times > 0
        if fault := line_fault(line, times):
            faults[fault] += 1
            lost += len(line)
        else:
            kept.append(line)
    raw = (text or "").encode("utf-8", "replace")
    return (
        None if text is None else "\n".join(kept),
        len(words),
        len(text or "") - (len(raw) - sum(map(len, words))),
        len(raw) - len(raw.translate(None, b"#*$%&|<>")),
        duplicates,
        repeated_words(words),
        *faults.values(),
        lost / len(text) if text else 0.0,
    )


def clean_lines(docs: DataFrame, text: str = "text", max_lost: float = 0.5, min_words: int = 20, max_repeated: float = 0.3) -> DataFrame:
    """Add the cleaned text, its measures and the verdict to each document.

    ``clean_text`` is the text without the lines that break a rule of :func:`line_fault`.
    ``base_failed`` marks texts under ``min_words`` words and texts with more than
    ``max_repeated`` of their words in repeated windows.  ``kept`` is false for those and
    for documents that lose more than ``max_lost`` of their characters.  Null and empty
    texts fail for having no words; repeated rows each get their own result; columns of
    ``docs`` that share a name with a result are replaced.
    """
    limit_batches(docs.sparkSession)
    measured = docs.withColumn("__clean", per_text(lambda: clean_document, RESULT)(F.col(text)))
    fields = [field.split()[0] for field in RESULT.split(",")]
    clash = {*fields, "base_failed", "kept"} - {text}
    kept_columns = [F.col(f"`{c}`") for c in docs.columns if c not in clash]
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    return (
        measured.select(*kept_columns, "__clean.*")
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & (F.col("lost_share") <= max_lost))
    )


def quality_by_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition measures of every document, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return clean_lines(docs).select("doc_id", *columns, "lost_share")

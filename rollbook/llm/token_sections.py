"""Token counts per section of a document, from one encoding of the whole text.

Encoding sections one by one counts tokens that the whole text does not have.  Here the text is
encoded once, the byte span of every token is joined to the spans of the sections, and a token
that crosses a boundary goes to one section by a stated rule.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import limit_batches, per_text
from rollbook.sources.tables import read_table

VOCABULARY = "byte_bpe_50k.tiktoken"
# How the byte-level vocabulary splits text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A long run of white space, up to the last character if a word follows.  The pattern above makes one piece
# of it, but not without a step back for every character; the characters are those of its \s.
LONG_SPACE = re.compile("([\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}+)")
RULES = ("start", "most")
SECTIONS = "n_tokens long, sections array<struct<section:int,start:int,end:int,n_tokens:long,n_crossing:long>>"


def assign_tokens(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """Section of each token, and whether the token reaches into another; both sides cover the same bytes.

    ``start`` gives a token to the section of its first byte, ``most`` to the section that holds
    most of its bytes (the first of equals).
    """
    token_starts = np.concatenate([[0], token_ends[:-1]])
    section = np.searchsorted(section_ends, token_starts, side="right")
    last = np.searchsorted(section_ends, token_ends - 1, side="right")
    crossing = last > section
    if rule == "most":
        for i in np.flatnonzero(crossing):
            edges = np.clip(section_ends[section[i] : last[i] + 1], None, token_ends[i])
            section[i] += int(np.argmax(np.diff(edges, prepend=token_starts[i])))
    return section, crossing


def read_encoding(ranks_file: str) -> tiktoken.Encoding:
    """The byte-level encoding of a vocabulary file."""
    with open(ranks_file, "rb") as file:
        return _encoding(file.read())


def _encoding(content: bytes) -> tiktoken.Encoding:
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    return tiktoken.Encoding("sections", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encode_text(text: str, encoding: tiktoken.Encoding) -> list[int]:
    """Tokens of a text, the same as ``encode_ordinary`` gives, whatever the length of its runs of white space."""
    tokens: list[int] = []
    begin = 0
    for run in LONG_SPACE.finditer(text):
        end = run.end() if run.end() == len(text) else run.end() - 1
        tokens += encoding.encode_ordinary(text[begin : run.start()])
        tokens += encoding._encode_single_piece(text[run.start() : end])
        begin = end
    return tokens + encoding.encode_ordinary(text[begin:])


def count_sections(text: str | None, encoding: tiktoken.Encoding, sizes: np.ndarray, rule: str) -> tuple[int, list[dict]]:
    """Tokens of a text and of each of its lines; a line keeps its line break."""
    if not text:
        return 0, []
    lines = [line for line in re.split(r"(?<=\n)", text) if line]
    tokens = np.cumsum(sizes[encode_text(text, encoding)])
    section_ends = np.cumsum([len(line.encode("utf-8", "replace")) for line in lines])
    section, crossing = assign_tokens(tokens, section_ends, rule)
    counts, crossed = np.bincount(section, minlength=len(lines)), np.bincount(section[crossing], minlength=len(lines))
    ends = np.cumsum([len(line) for line in lines])
    return len(tokens), [
        {"section": i, "start": int(end) - len(line), "end": int(end), "n_tokens": int(n), "n_crossing": int(c)}
        for i, (line, end, n, c) in enumerate(zip(lines, ends, counts, crossed, strict=True))
    ]


def count_section_tokens(docs: DataFrame, ranks_file: str, text: str = "text", rule: str = "start") -> DataFrame:
    """Add ``tokens`` (n_tokens, sections) to each document; sections are its lines.

    Section spans are code points, ends exclusive, and their counts add up to ``n_tokens``.
    Null and empty texts have no tokens and no sections; repeated rows are counted alike; a
    column of ``docs`` named ``tokens`` is replaced.
    """
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; use one of {', '.join(RULES)}")
    limit_batches(docs.sparkSession)
    with open(ranks_file, "rb") as file:
        content = file.read()

    def prepare() -> Callable[[str | None], tuple]:
        encoding = _encoding(content)
        sizes = np.zeros(encoding.max_token_value + 1, np.int64)
        for token in encoding.token_byte_values():
            sizes[encoding.encode_single_token(token)] = len(token)
        return lambda value: count_sections(value, encoding, sizes, rule)

    return docs.withColumn("tokens", per_text(prepare, SECTIONS)(F.col(text)))


def tokens_by_line(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every line of every document; a document without text has one row without a section."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    counted = count_section_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)).drop("text")
    return counted.select("doc_id", F.col("tokens.n_tokens").alias("doc_tokens"), F.explode_outer("tokens.sections").alias("s")).select("doc_id", "doc_tokens", "s.*")

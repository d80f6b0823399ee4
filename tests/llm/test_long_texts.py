"""Texts of two million characters in awkward forms go through in seconds, and short ones give what they gave before."""

from __future__ import annotations

import os
import random
import time

import pytest
from pyspark.sql import functions as F

from rollbook.llm import personal_data, token_sections

LONG = {
    "spaces": " " * 2_000_000,
    "numbers": "1234567 " * 250_000,
    "word": "x" * 2_000_000,
}


@pytest.fixture(scope="module")
def long_docs(spark):
    return spark.createDataFrame(list(enumerate(LONG.values())), "doc_id long, text string")


def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], token_sections.VOCABULARY)


def test_tokens_of_long_texts(long_docs):
    found = token_sections.count_section_tokens(long_docs, ranks_file())
    assert found.where("tokens.n_tokens > 0 AND size(tokens.sections) = 1").count() == 3


def test_long_runs_of_white_space_give_the_same_tokens():
    encoding = token_sections.read_encoding(ranks_file())
    rng = random.Random(1)
    for length in (999, 1000, 1001, 4000):
        for after in ("", "x", "\n", "'s", "1", "\x1c"):
            for spaces in (" ", "\n ", " \t　"):
                text = "word " + "".join(rng.choices(spaces, k=length)) + after
                assert token_sections.encode_text(text, encoding) == encoding.encode_ordinary(text)


def test_personal_data_in_long_texts(spark, long_docs):
    mails = spark.createDataFrame([(9, "Ann <ann@mail.org>, " * 50_000)], "doc_id long, text string")
    began = time.monotonic()
    found = personal_data.find_personal_data(long_docs.unionByName(mails))
    masked = personal_data.mask_spans(F.col("text"), F.col("personal_data"))
    rows = {r[0]: tuple(r)[1:] for r in found.select("doc_id", F.size("personal_data"), F.md5(masked)).collect()}
    assert time.monotonic() - began < 120
    expected = spark.range(1).select(F.md5(F.repeat(F.lit("Ann <[EMAIL]>, "), 50_000))).first()[0]
    assert rows[9] == (50_000, expected)
    assert rows[1][0] == 0


def test_context_behind_a_long_link(spark):
    """The words before an identifier count however long they are; all identifiers are made up."""
    link = "https://" + "a" * 500
    rows = [(i, f"see {link} write {name}@mail.org") for i, name in enumerate(["ann", "bob", "cid", "dan", "eve", "fay"])]
    rows.append((10, f"see {link} write AB-1234-77"))
    found = personal_data.find_personal_data(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.where("doc_id = 10").select("personal_data.rank").first()[0] == [4]

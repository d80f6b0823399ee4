"""Exact copies, ranked search and whitening against plain definitions, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import exact_copies, lexical_search, whitening
from support import assert_matches_sql

DOCUMENTS = "doc_id long, text string, rank int, place string"


def texts() -> list[str | None]:
    rng = random.Random(3)
    words = [rng.choice(["Heron", "über", "x1", "the", "lake", "Ångström", "a", "_", "東京"]) for _ in range(4000)]
    made = [" ".join(words[i : i + n]) for i, n in enumerate([1, 2, 3, 8, 20, 20, 60, 300, 3000] * 3)]
    return [*made, None, "", " \n\t", "a b", "ab", "ab ", "A b", " ab", "a\x1cb", "the, the; THE", "no-match", "lake " * 200_000]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    found = [(i * 7 % 100, text, i, "here") for i, text in enumerate(texts())]
    return [*found, (5000, found[8][1], 0, None), (5001, found[8][1], 0, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCUMENTS)


def copies(rows: list[tuple]) -> dict:
    plain = {r[0]: re.sub(r"[\x20\x09-\x0D]", "", r[1] or "") for r in rows}
    size = Counter(plain.values())
    best = {p: min((-len(r[1] or ""), r[0]) for r in rows if plain[r[0]] == p)[1] for p in size}
    return {k: (best[p], size[p], best[p] == k, hashlib.sha256(p.encode()).hexdigest()) for k, p in plain.items()}


def test_copies(docs, rows):
    found = exact_copies.find_copies(docs)
    assert found.count() == len(rows)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == copies(rows)


def test_copies_over_many_rounds(spark):
    """Copies that lie in many partitions are merged to one row, whatever the number of rounds."""
    numbers = spark.range(0, 5000, 1, 13)
    digest = F.unhex(F.sha2((F.col("id") % 90).cast("string").cast("binary"), 256))
    best = F.struct("id")
    runs = numbers.select(digest.alias("digest"), F.lit(1).alias("length"), best.alias("best"), F.lit(1).cast("long").alias("copies"))
    for rounds in (1, 2, 3):
        merged = exact_copies.merge_runs(runs, rounds).select("best.id", "copies").collect()
        assert {tuple(r) for r in merged} == {(i, 5000 // 90 + (i < 5000 % 90)) for i in range(90)}


def test_repeated_rows_and_missing_keys_keep_one(spark):
    rows = [(None, "same"), (4, "same"), (4, "same"), (None, "alone"), (9, "s ame")]
    found = exact_copies.find_copies(spark.createDataFrame(rows, "doc_id long, text string"))
    kept = [(r.doc_id, r.keep_id, r.group_size) for r in found.where("kept").collect()]
    assert Counter(kept) == Counter([(9, 9, 4), (None, None, 1)])
    assert found.count() == 5


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_copies_match_sql(spark, data_root, name):
    folder = f"{data_root}/{name}"
    assert_matches_sql(exact_copies.copied_documents(spark, folder), exact_copies.COPIED_DOCUMENTS_SQL, folder)


TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranking(rows: list[tuple], items: list[tuple]) -> set[tuple]:
    """Every document is scored for every item, term by term."""
    counts = [(r[0], Counter(terms(r[1]))) for r in rows]
    filled = sum(bool(c) for _, c in counts)
    total = sum(c.total() for _, c in counts)
    found = set()
    for item, text in items:
        scores = []
        for key, held in counts:
            score = 0
            for term in set(terms(text)) & set(held):
                weight = math.floor(1000 * math.log((2 * filled + 2) / (2 * sum(term in c for _, c in counts) + 1)))
                length = 100 - 90 + 90 * held.total() * filled // total
                score += weight * (1_000_000_000 * held[term] // (1000 * held[term] + 8 * length))
            if score > 0:
                scores.append((-score, key))
        found |= {(item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:10], 1)}
    return found


ITEMS = [(1, "The heron, THE lake"), (2, "über-東京 x1"), (3, None), (4, "..."), (5, "unseen"), (6, "match"), (7, "matc ake")]


def test_ranked_documents(spark, docs, rows):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = lexical_search.rank_documents(docs, items)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(ranking(rows, ITEMS))


def test_items_in_blocks(spark, docs, rows, monkeypatch):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 20)
    monkeypatch.setattr(lexical_search, "SCORED_CELLS", 5)
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    assert set(map(tuple, lexical_search.rank_documents(docs, items).collect())) == ranking(rows, ITEMS)


def test_search_without_documents_items_or_keys(spark):
    docs = spark.createDataFrame([(None, "lake"), (1, "lake"), (2, None)], "doc_id long, text string")
    items = spark.createDataFrame([("q", "lake"), ("q", "pond"), (None, "lake")], "item_id string, text string")
    found = lexical_search.rank_documents(docs, items).drop("score").collect()
    assert {tuple(r) for r in found} == {("q", 1, 1), (None, 1, 1)}
    assert lexical_search.rank_documents(docs.limit(0), items).count() == 0
    assert lexical_search.rank_documents(docs, items.limit(0)).count() == 0


def made_vectors(rows: int = 700, size: int = 20) -> np.ndarray:
    rng = np.random.default_rng(5)
    return rng.standard_normal((rows, size)) * np.linspace(0.2, 0.1, size) + 3


def test_whitened_coordinates(spark):
    vectors = made_vectors().astype(np.float32)
    good = [(i, v.tolist(), 5) for i, v in enumerate(vectors)] + [(1000, vectors[0].tolist(), 5)]
    bad = [None, [], [None] * 20, [1.0] * 19 + [float("nan")], [float("inf")] * 20, [1.0] * 19, [1.0] * 19 + [None]]
    frame = spark.createDataFrame(good + [(2000 + i, v, 5) for i, v in enumerate(bad)], "vec_id long, embedding array<float>, n int")
    found = whitening.whiten(frame).drop("embedding").toPandas()
    assert set(found["vec_id"]) == {row[0] for row in good}

    x = np.floor(1024 * np.array([row[1] for row in good])).astype(np.int64) + 100_000
    apart = x - x.mean(0)
    values, directions = np.linalg.eigh(apart.T @ apart / len(x))
    values, directions = values[::-1], directions[:, ::-1]
    got = found.pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    expected = apart @ directions[:, :8] / np.sqrt(values[:8])
    np.testing.assert_allclose(got * np.sign((got * expected).sum(0)), expected, atol=1e-9)
    first = found[found["component"] == 1].sort_values("vec_id")
    assert first["deviation"].tolist() == ((len(x) * x - x.sum(0)) ** 2).sum(1).tolist()
    assert set(found["n"]) == {len(good)}
    np.testing.assert_allclose(found.groupby("component")["explained"].first(), values[:8] / values.sum(), rtol=1e-9)
    assert found["identity_error"].max() < 1e-9


@pytest.mark.parametrize(("rows", "components"), [([], 0), ([[1.0, 2.0]], 0), ([[1.0, 2.0]] * 3, 0), ([[1.0, 2.0], [2.0, 2.0], [None, 2.0]], 1), ([[1.0, 2.0], [2.0, 5.0], [3.0, 1.0]], 2)])
def test_whitening_without_variance(spark, rows, components):
    frame = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "vec_id long, embedding array<double>")
    assert whitening.whiten(frame).select("component").distinct().count() == components


def test_eigenpairs_of_a_larger_matrix():
    """More dimensions than the searched space may have, with close and repeated eigenvalues."""
    rng = np.random.default_rng(1)
    turn = np.linalg.qr(rng.standard_normal((300, 300)))[0]
    values = np.concatenate([[9, 9, 8.99, 8, 7, 6.5, 6.4, 6.3], np.linspace(6, 0, 292)])
    matrix = (turn * values) @ turn.T
    found, directions = whitening.leading_eigenpairs(lambda x: matrix @ x, 300, 8)
    np.testing.assert_allclose(found, values[:8], rtol=1e-12)
    np.testing.assert_allclose(matrix @ directions, directions * found, atol=1e-12)

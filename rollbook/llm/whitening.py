"""Whitening of embeddings along their leading principal components.

The components are found by Jacobi-Davidson without ever forming the covariance matrix.
Spark only multiplies the covariance with a few directions at a time: every task centres its
own vectors, projects them and adds up what it finds.  Corrections for all components that
have not converged are solved together by MINRES, so each inner step is one pass over the data.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.common import stored
from rollbook.sources.tables import read_table

COMPONENTS = 8
# Entries are used as whole numbers: floor(SCALE * entry) + OFFSET.
SCALE = 1024
OFFSET = 100_000
# Vectors that are stored and multiplied together.
BLOCK_ROWS = 4096
# Partial sums that the driver adds up; more are first added in tasks.
PARTIAL_SUMS = 256
# Steps of MINRES for one correction, and corrections until giving up.
INNER_STEPS = 8
MAX_CORRECTIONS = 500

WHITENED = "array<struct<component int, deviation long, whitened double>>"


def whole_numbers(vectors: list[np.ndarray]) -> np.ndarray:
    """Entries of vectors of one length as 64-bit whole numbers, a row for each vector."""
    scaled = np.floor(SCALE * np.stack(vectors).astype(np.float64)) + OFFSET
    return np.clip(scaled, -(2.0**62), 2.0**62).astype(np.int64)


def is_usable(vector: np.ndarray | None) -> bool:
    """True for a vector with entries, all of them finite."""
    return vector is not None and len(vector) > 0 and bool(np.isfinite(np.asarray(vector, np.float64)).all())


def _to_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        usable = [v for v in batch["vector"] if is_usable(v)]
        by_size = {size: [v for v in usable if len(v) == size] for size in {len(v) for v in usable}}
        rows = [
            (size, len(part := vectors[i : i + BLOCK_ROWS]), whole_numbers(part).tobytes())
            for size, vectors in by_size.items()
            for i in range(0, len(vectors), BLOCK_ROWS)
        ]
        yield pd.DataFrame(rows, columns=["size", "n", "numbers"])


def _added(batches: Iterator[pd.DataFrame], kind: type = np.float64) -> Iterator[pd.DataFrame]:
    """One row with the sum of all ``total`` arrays; none without rows."""
    total = None
    for batch in batches:
        for raw in batch["total"]:
            part = np.frombuffer(raw, kind)
            total = part if total is None else total + part
    yield pd.DataFrame({"total": [] if total is None else [total.tobytes()]})


class CentredVectors:
    """All usable vectors of the most common length, with sums over them.

    ``count`` is their number and ``sums`` holds the exact sum of each dimension.
    """

    def __init__(self, vectors: DataFrame) -> None:
        blocks = stored(vectors.mapInPandas(_to_blocks, "size int, n long, numbers binary"), "embedding-blocks")
        most = blocks.groupBy("size").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
        self.size, self.count = most or (0, 0)
        self.blocks = blocks.where(F.col("size") == self.size).select("numbers")
        self.sums = np.zeros(self.size, np.int64)
        if self.count:
            self.sums = self._sum(lambda x: x.sum(0), np.int64)

    def _sum(self, function: Callable[[np.ndarray], np.ndarray], kind: type = np.float64) -> np.ndarray:
        """The sum of ``function`` over all blocks of whole numbers, as numbers of ``kind``."""
        size, added = self.size, partial(_added, kind=kind)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals = ({"total": [function(np.frombuffer(raw, np.int64).reshape(-1, size)).tobytes() for raw in batch["numbers"]]} for batch in batches)
            yield from added(map(pd.DataFrame, totals))

        parts = self.blocks.mapInPandas(run, "total binary")
        if self.count > PARTIAL_SUMS * BLOCK_ROWS:
            parts = parts.repartition(PARTIAL_SUMS).mapInPandas(added, "total binary")
        return np.sum([np.frombuffer(row["total"], kind) for row in parts.collect()], axis=0)

    def sum_centred(self, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The sum of ``function`` over all blocks of vectors minus their mean."""
        count, sums = self.count, self.sums
        return self._sum(lambda x: function((count * x - sums) / count))

    def covariance_times(self, directions: np.ndarray) -> np.ndarray:
        """The covariance matrix times some directions, one in each column."""
        products = self.sum_centred(lambda x: (x.T @ (x @ directions)).ravel())
        return products.reshape(directions.shape) / self.count


def minres(multiply: Callable[[np.ndarray], np.ndarray], right: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions of one symmetric system for each column of ``right``."""
    tiny = np.finfo(float).tiny
    solution, direction, before = (np.zeros_like(right) for _ in range(3))
    previous, current = np.zeros_like(right), right
    norm = np.linalg.norm(current, axis=0)
    rest = norm.copy()
    cosines = cosines_before = np.ones(len(norm))
    sines = sines_before = np.zeros(len(norm))
    for _ in range(steps):
        current = current / np.maximum(norm, tiny)
        image = multiply(current)
        diagonal = (image * current).sum(0)
        following = image - diagonal * current - norm * previous
        next_norm = np.linalg.norm(following, axis=0)
        first = cosines * diagonal - cosines_before * sines * norm
        scale = np.maximum(np.hypot(first, next_norm), tiny)
        second = sines * diagonal + cosines_before * cosines * norm
        before, direction = direction, (current - sines_before * norm * before - second * direction) / scale
        cosines_before, cosines = cosines, first / scale
        sines_before, sines = sines, next_norm / scale
        solution = solution + cosines * rest * direction
        rest = -sines * rest
        previous, current, norm = current, following, next_norm
        if (np.abs(rest) <= 1e-3 * np.linalg.norm(right, axis=0)).all():
            break
    return solution


def _new_directions(basis: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Unit directions that ``found`` adds to the space of ``basis``."""
    for _ in range(2):
        found = found - basis @ (basis.T @ found)
        found = found / np.maximum(np.linalg.norm(found, axis=0), np.finfo(float).tiny)
    left, sizes, _ = np.linalg.svd(found, full_matrices=False)
    left = left[:, sizes > 1e-8]
    return left - basis @ (basis.T @ left)


def leading_eigenpairs(multiply: Callable[[np.ndarray], np.ndarray], size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest ``count`` eigenvalues, falling, and unit eigenvectors of a symmetric matrix.

    ``multiply`` gives the matrix times several columns.  A pair is done when its residual is
    at the rounding level of doubles.  It is then locked: it stays in the searched space and
    is projected out of further corrections.
    """
    count = min(count, size)
    widest = min(size, 8 * count)
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((size, min(size, 2 * count))))[0]
    images = multiply(basis)
    tolerance = 8 * np.sqrt(size) * np.finfo(float).eps
    for _ in range(MAX_CORRECTIONS):
        inner = basis.T @ images
        values, turns = np.linalg.eigh((inner + inner.T) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        basis, images = basis @ turns, images @ turns
        wanted, values_wanted = basis[:, :count], values[:count]
        residuals = images[:, :count] - wanted * values_wanted
        open_pairs = np.linalg.norm(residuals, axis=0) > tolerance * max(values[0], np.finfo(float).tiny)
        if not open_pairs.any() or basis.shape[1] == size:
            return values_wanted, wanted / np.linalg.norm(wanted, axis=0)

        def project(x: np.ndarray, space: np.ndarray = wanted) -> np.ndarray:
            return x - space @ (space.T @ x)

        shifts = values_wanted[open_pairs]
        corrections = minres(lambda x: project(multiply(project(x)) - shifts * project(x)), -project(residuals[:, open_pairs]), INNER_STEPS)
        if basis.shape[1] + corrections.shape[1] > widest and widest < size:
            basis = np.linalg.qr(basis[:, : 3 * count])[0]
            images = multiply(basis)
        added = _new_directions(basis, corrections)[:, : size - basis.shape[1]]
        if not added.shape[1]:
            return values_wanted, wanted
        basis, images = np.hstack([basis, added]), np.hstack([images, multiply(added)])
    raise ArithmeticError(f"principal components did not converge in {MAX_CORRECTIONS} corrections")


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """A row for each vector and component, with all other columns of ``vectors`` kept.

    Added are ``component`` (from 1, by falling variance), ``n`` (vectors used), ``deviation`` (the
    exact squared distance from the mean, times n squared), ``whitened`` (the coordinate on
    the component, scaled to variance 1), ``explained`` (the component's share of the total variance)
    and ``identity_error`` (how far the covariance of the coordinates is from the identity).
    A column of ``vectors`` with one of these names is replaced.

    Left out are null and empty vectors, those with a null or non-finite entry, and those whose
    length is not the most common one.  Repeated rows count and are returned each time.
    Directions without variance give no component, so a single vector, or equal ones, give no rows.
    ``deviation`` is null where it does not fit into 64 bits.
    """
    centred = CentredVectors(vectors.select(F.col(column).alias("vector")))
    values, directions = np.zeros(0), np.zeros((centred.size, 0))
    total = 0.0
    if centred.count:
        total = float(centred.sum_centred(lambda x: np.array([(x * x).sum()]))[0]) / centred.count
        values, directions = leading_eigenpairs(centred.covariance_times, centred.size, components)
        real = values > centred.size * np.finfo(float).eps * total
        values, directions = values[real], directions[:, real]
    scaled = directions / np.sqrt(values)
    k = len(values)
    error = 0.0
    if k:
        sums = centred.sum_centred(lambda x: np.vstack([(w := x @ scaled).sum(0), w.T @ w]).ravel()).reshape(k + 1, k) / centred.count
        error = float(np.abs(sums[1:] - np.outer(sums[0], sums[0]) - np.eye(k)).max())

    size, count, column_sums = centred.size, centred.count, centred.sums

    def coordinates(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found = pd.Series([[] for _ in range(len(batch))], dtype=object)
            rows = [i for i, v in enumerate(batch) if is_usable(v) and len(v) == size] if k else []
            if rows:
                apart = count * whole_numbers([batch.iloc[i] for i in rows]) - column_sums
                squares = (apart * apart).sum(1)
                fits = (apart.astype(np.float64) ** 2).sum(1) < 2.0**63
                whitened = (apart / count) @ scaled
                for i, square, fit, row in zip(rows, squares.tolist(), fits, whitened.tolist(), strict=True):
                    found[i] = [{"component": c, "deviation": square if fit else None, "whitened": w} for c, w in enumerate(row, 1)]
            yield found

    coordinates.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    added = ("component", "n", "deviation", "whitened", "explained", "identity_error")
    kept = [c for c in vectors.columns if c not in added]
    found = vectors.select(*[F.col(f"`{c}`") for c in kept], F.explode(F.pandas_udf(coordinates, WHITENED)(F.col(column))).alias("__found"))
    shares = F.array(*[F.lit(float(v / total)) for v in values]) if k else F.array(F.lit(0.0))
    return found.select(
        *[F.col(f"`{c}`") for c in kept],
        F.col("__found.component").alias("component"),
        F.lit(count).cast("long").alias("n"),
        F.col("__found.deviation").alias("deviation"),
        F.col("__found.whitened").alias("whitened"),
        F.element_at(shares, F.col("__found.component")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The coordinates of every embedding on the eight leading components."""
    return whiten(read_table(spark, folder, "embeddings").select("vec_id", "embedding")).drop("embedding")

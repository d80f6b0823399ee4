"""Exact quantiles of small and large groups against numpy."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.operators import quantiles

WANTED = {"low": 0.0, "q1": 0.25, "middle": 0.5, "p999": 0.999, "high": 1.0}


@pytest.fixture(scope="module")
def groups() -> dict[str | None, np.ndarray]:
    rng = np.random.default_rng(2)
    return {
        "many": rng.lognormal(7, 2, 60_001),
        "ties": rng.integers(0, 5, 30_000).astype(float),
        "skewed": np.concatenate([np.zeros(29_000), rng.random(1000)]),
        "few": np.array([3.0, 1.0, 2.0, 10.0]),
        "one": np.array([7.0]),
        "endless": np.array([1.0, np.inf, np.inf]),
        None: np.array([5.0, 6.0]),
    }


def test_quantiles_match_numpy(spark, groups):
    rows = [(key, float(v)) for key, values in groups.items() for v in values] + [("few", None), ("empty", None)]
    frame = spark.createDataFrame(rows, "k string, v double").repartition(8)
    found = {r["k"]: tuple(r)[1:] for r in quantiles.exact_quantiles(frame, "k", F.col("v"), WANTED).collect()}
    assert set(found) == set(groups)
    for key, values in groups.items():
        if key == "endless":
            assert found[key] == (1.0, np.inf, np.inf, np.inf, np.inf)
            continue
        np.testing.assert_allclose(found[key], np.quantile(values, list(WANTED.values())), rtol=1e-12, err_msg=str(key))


def test_only_values_near_a_quantile_are_put_in_order(spark):
    """Of 200,000 distinct values, fewer than one in a hundred reach the sort."""
    frame = spark.range(200_000).select(F.lit("k").alias("k"), F.col("id").cast("double").alias("v"))
    brackets = frame.groupBy("k").agg(quantiles.quantile_brackets(F.col("v"), [0.5]).alias("brackets"))
    bracket = brackets.first()["brackets"][0]
    assert bracket["high"] - bracket["low"] < 2000
    assert bracket["low"] < 99_999 < 100_000 < bracket["high"]

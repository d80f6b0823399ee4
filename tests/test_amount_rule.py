"""The Spark amount rule against a plain-Python statement of the same rule, on generated text."""

import math
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rollbook.functions.amounts import parse_amount

NUMBER = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
INFINITY = re.compile(r"[+-]?(?:inf|infinity)", re.IGNORECASE)
SPACE = " \t\n\r\f\x0b"


def python_amount(text):
    if text is None:
        return None
    t = text.replace(",", "").strip(SPACE)
    if NUMBER.fullmatch(t) or INFINITY.fullmatch(t):
        return float(t)
    return None


pieces = st.sampled_from(list("0123456789") + ["+", "-", ".", "e", "E", ",", " ", "\t", "$", "(", ")", "a", "inf", "Infinity", "nan", "x", "_", "٣"])
texts = st.one_of(st.none(), st.lists(pieces, max_size=8).map("".join))


@settings(max_examples=4, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=50, max_size=200))
def test_spark_rule_equals_python_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x string")
    got = {r[0]: r[1] for r in df.select("i", parse_amount(F.col("x"))).collect()}
    for i, v in enumerate(values):
        expected = python_amount(v)
        if expected is None:
            assert got[i] is None, (v, got[i])
        else:
            assert got[i] is not None and (got[i] == expected or math.isclose(got[i], expected)), (v, got[i], expected)

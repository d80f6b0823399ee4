"""Helpers shared by the text operators: word splitting, hashing and stored steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.session import fresh_folder

# A word is a run of anything but the six ASCII white-space characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def split_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8 bytes; none for null.  ``bytes.split`` cuts at ASCII white space only."""
    return text.encode("utf-8", "replace").split() if text else []


def lower_words(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased and every other character as it is."""
    return text.encode("utf-8", "replace").lower().split() if text else []


def limit_batches(spark: SparkSession, documents: int = 1000) -> None:
    """Send at most this many documents to a Python worker at a time, as each can be long.

    A smaller limit of the session stays.
    """
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= documents:
        spark.conf.set(setting, documents)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder and read back.

    Later steps then reuse the rows instead of computing them again, also after
    executors were lost.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(column: str, folds: int, fold: int) -> Column:
    """True where crc32 of the value as text leaves remainder ``fold``; a null value is in no fold."""
    return F.coalesce(F.crc32(F.col(column).cast("string")) % folds == fold, F.lit(False))


def per_text(prepare: Callable[[], Callable[[str | None], tuple]], schema: str) -> Callable[[Column], Column]:
    """A column function that turns each text into one struct of ``schema``.

    ``prepare`` runs once in each task and returns the function of a single text, so tables
    that the function needs are built there.
    """
    names = StructType.fromDDL(schema).names

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        function = prepare()
        for texts in batches:
            yield pd.DataFrame([function(t) for t in texts], columns=names)

    apply.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.DataFrame]}
    return F.pandas_udf(apply, schema)


def joined_spans(spans: str, kinds: tuple[str, ...]) -> Column:
    """Spans of start, rank and end as ``kind:start:end``, joined by commas."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["rank"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def count_of(values: Column, value: int) -> Column:
    return (F.size(values) - F.size(F.array_remove(values, value))).cast("long")

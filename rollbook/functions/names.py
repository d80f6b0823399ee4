"""Column-name normalisation and the spreadsheet null tokens shared by all readers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.amounts import quote

# Field values that spreadsheet-style readers treat as missing (the default
# null markers of common dataframe CSV readers), compared as exact text.
NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)


class NameCollisionError(ValueError):
    """Two column names coincide after normalisation (case ignored)."""


def normalize_name(name: str) -> str:
    """Replace each space and each ``/`` with ``_``; nothing else changes."""
    return name.replace(" ", "_").replace("/", "_")


def name_collisions(names: Iterable[str]) -> set[str]:
    """Names that equal another name of the list when case is ignored."""
    names = list(names)
    folded: dict[str, int] = {}
    for n in names:
        folded[n.lower()] = folded.get(n.lower(), 0) + 1
    return {n for n in names if folded[n.lower()] > 1}


def normalize_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Rename every column to its normalised name, optionally via a header map first.

    ``renames`` maps stored names to the header they stand for (for instance a
    lower-case table column to its export header).  Raises
    :class:`NameCollisionError` before any job runs when two resulting names
    coincide, also when they differ only in case.
    """
    renames = renames or {}
    new_names = [normalize_name(renames.get(c, c)) for c in df.columns]
    clashes = name_collisions(new_names)
    if clashes:
        raise NameCollisionError(f"column names collide after normalisation: {sorted(clashes)}")
    return df.select(*[F.col(quote(old)).alias(new) for old, new in zip(df.columns, new_names)])


def require_columns(df: DataFrame, columns: Iterable[str]) -> None:
    """Fail early, naming every absent column."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise KeyError(f"missing required columns: {missing}; present: {df.columns}")


def null_tokens_to_null(c: Column, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """NULL when the text is exactly one of the null tokens, else the text unchanged."""
    return F.when(~c.isin(list(tokens)), c)

"""Lenient reading of amounts typed as text.

Exports carry money as text: ``25``, ``25.00``, ``1,250.00``, `` 25 ``.  The
reports read such text under one rule: delete every comma, trim outer white
space, then accept a plain decimal number (optional sign, digits with an
optional point and fraction or a point and digits, optional exponent) or
``inf`` / ``infinity`` in any case.  Anything else is missing.  The result is
never NaN, so comparisons such as ``amount >= 25`` simply drop missing values.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen and runs on executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Plain decimal number or a spelled-out infinity (any case), after commas are
# deleted; outer white space is allowed around it and not captured.
NUMBER_PATTERN = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?i:inf|infinity))\s*$"

# The same number or infinity, whole text, with no white space allowed (type inference).
DECIMAL_OR_INFINITY_PATTERN = r"^[+-]?(?:(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|(?i:inf|infinity))\z"


def amount_text(c: Column) -> Column:
    """The text an amount is read from: every comma deleted."""
    return F.replace(c.cast("string"), F.lit(","), F.lit(""))


def parse_amount(c: Column) -> Column:
    """Read a text amount as a double under the lenient rule; NULL when unreadable.

    ``'1,250.00'`` is 1250, ``'1,5'`` 15, ``'2.5e1'`` 25, ``' 25 '`` 25 and a
    number too large for a double is infinity.  ``'$30'``, ``'(25.00)'``,
    ``'nan'``, ``'0x1p5'`` and ``''`` are NULL.

    One chain per row: delete commas, extract the number (empty when the text
    is not one), cast.  Spark's cast reads ``inf`` / ``infinity`` in any case.
    """
    number = F.regexp_extract(amount_text(c), NUMBER_PATTERN, 1)
    return number.try_cast(T.DoubleType())


def nan_to_null(c: Column) -> Column:
    """Floating NaN becomes NULL, so that it is missing rather than a value."""
    return F.when(~F.isnan(c), c)


def amount_column(df: DataFrame, column: str) -> Column:
    """Amount of ``column`` whatever its stored type.

    Text goes through :func:`parse_amount`; numbers pass as their value with
    NaN turned into NULL, skipping the round trip through text.
    """
    field = df.schema[column]
    c = F.col(quote(column))
    if isinstance(field.dataType, (T.FloatType, T.DoubleType)):
        return nan_to_null(c).cast(T.DoubleType())
    if isinstance(field.dataType, T.NumericType):
        return c.cast(T.DoubleType())
    return parse_amount(c)


def quote(name: str) -> str:
    """Backtick-quote a column name so dots and spaces are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def amount_sql(expr: str) -> str:
    """The lenient amount rule as DuckDB SQL over the text expression ``expr``.

    Used by the SQL statements that state what the reports return.
    """
    text = f"replace(CAST({expr} AS VARCHAR), ',', '')"
    pattern = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|[+-]?(?i:inf|infinity))\s*$"
    number = f"regexp_extract({text}, '{pattern}', 1)"
    return f"(CASE WHEN {number} <> '' THEN coalesce(TRY_CAST({number} AS DOUBLE), CASE WHEN starts_with({number}, '-') THEN -'inf'::DOUBLE ELSE 'inf'::DOUBLE END) END)"

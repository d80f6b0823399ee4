"""Column expressions shared by the operators and reports."""

from rollbook.functions.amounts import (
    amount_column,
    amount_text,
    nan_to_null,
    parse_amount,
    quote,
)
from rollbook.functions.names import (
    NULL_TOKENS,
    NameCollisionError,
    name_collisions,
    normalize_columns,
    normalize_name,
    null_tokens_to_null,
    require_columns,
)

__all__ = [
    "NULL_TOKENS",
    "NameCollisionError",
    "amount_column",
    "amount_text",
    "name_collisions",
    "nan_to_null",
    "normalize_columns",
    "normalize_name",
    "null_tokens_to_null",
    "parse_amount",
    "quote",
    "require_columns",
]

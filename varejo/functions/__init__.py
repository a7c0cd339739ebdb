"""Column expressions for the warehouse rules (all built-in, JVM-side)."""

from varejo.functions.columns import (
    DATE_KEY_PATTERN,
    clean_state,
    commission,
    date_key,
    date_parts,
    day_of_week,
    subtotal,
    trim_space,
    upper_text,
    uppercase_text,
)

__all__ = [
    "DATE_KEY_PATTERN",
    "clean_state",
    "commission",
    "date_key",
    "date_parts",
    "day_of_week",
    "subtotal",
    "trim_space",
    "upper_text",
    "uppercase_text",
]

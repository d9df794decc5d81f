"""Column expressions shared by the operators."""

from sylvan.functions.columns import (
    clean_double,
    height_class_index,
    height_class_label,
    qmd,
    rnd,
    safe_div,
    zero_if_null,
)

__all__ = [
    "clean_double",
    "height_class_index",
    "height_class_label",
    "qmd",
    "rnd",
    "safe_div",
    "zero_if_null",
]

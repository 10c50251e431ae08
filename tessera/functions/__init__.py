"""Column expressions shared by the operators; all are Spark built-ins."""

from tessera.functions.columns import (
    QUALITY_THRESHOLDS,
    SCORING_THRESHOLDS,
    bitmap_string,
    classify,
    clock_minutes,
    datelist_bits,
    first_of_month,
    id_text,
    mask_any,
    same_as,
    window_mask,
)

__all__ = [
    "QUALITY_THRESHOLDS", "SCORING_THRESHOLDS", "bitmap_string", "classify",
    "clock_minutes", "datelist_bits", "first_of_month", "id_text", "mask_any",
    "same_as", "window_mask",
]

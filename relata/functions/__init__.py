"""Column expressions shared by the jobs."""

from relata.functions.masking import mask, mask_columns, mask_when

__all__ = ["mask", "mask_columns", "mask_when"]

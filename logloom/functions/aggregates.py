"""Aggregate expressions shared by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def count_if(cond: Column) -> Column:
    """Number of rows for which ``cond`` is true (NULL counts as false)."""
    return F.count(F.when(cond, F.lit(1)))


def total_tokens(input_tokens: Column, output_tokens: Column) -> Column:
    """Input plus output tokens; NULL when either is NULL.

    Summed over calls, a call without output tokens therefore counts in the
    input sum but not in the total.
    """
    return input_tokens + output_tokens

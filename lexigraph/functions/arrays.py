"""Unnesting arrays into rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unnest(df: DataFrame, keep: list, array: Column, name: str) -> DataFrame:
    """``(*keep, name)``: one row per element of ``array``; rows with an empty or
    null array give none.

    Written as ``explode_outer`` plus a null filter rather than ``explode``.
    For a plain ``explode`` the optimizer infers a ``size(array) > 0`` filter
    and pushes it below projections and repartitions, so an expensive array
    expression such as a tokenizer would run twice per row, the first time
    before the input is spread over tasks. The arrays unnested here never hold
    null elements, so the filter only removes the rows of empty arrays.
    """
    return df.select(*keep, F.explode_outer(array).alias(name)).where(F.col(name).isNotNull())


def unnest_struct(df: DataFrame, keep: list, array: Column, first_field: str) -> DataFrame:
    """Like :func:`unnest` for an array of structs, one column per field
    (``inline_outer``); ``first_field`` is a field that is never null."""
    return df.select(*keep, F.inline_outer(array)).where(F.col(first_field).isNotNull())

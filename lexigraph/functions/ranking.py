"""Per-group top-k ranking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Scores are compared after rounding to this many decimals, so that the
#: order in which floating point sums were added cannot reorder equal scores.
SCORE_DECIMALS = 9


def rank_within(df: DataFrame, group: list[str], order: list[Column], k: int | None,
                rank_col: str = "rank") -> DataFrame:
    """Number the rows of each group 1, 2, ... by ``order`` and keep the first ``k``.

    ``row_number() <= k`` over a window is planned as a ``WindowGroupLimit``:
    each task keeps only its local top ``k`` per group before the shuffle, so
    even a very large group sends at most ``k`` rows per task.
    """
    window = Window.partitionBy(*group).orderBy(*order) if group else Window.orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(window))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def score_desc(col: str) -> Column:
    """Descending order on a score rounded to :data:`SCORE_DECIMALS`."""
    return F.round(F.col(col), SCORE_DECIMALS).desc()


def top_k_global(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of ``df`` by ``order``, numbered 1..k.

    The limit is applied before numbering, so Spark plans a
    ``TakeOrderedAndProject`` (a bounded heap per task) and the numbering
    runs over at most ``k`` rows.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))

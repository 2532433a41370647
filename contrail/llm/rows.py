"""Keeping a table's other columns out of an operator's way."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def set_aside(docs: DataFrame, *used: str) -> tuple[DataFrame, list[Column]]:
    """``docs`` with only the ``used`` columns and one struct of all others.

    Columns that an operator adds can then have any name. The second value
    selects the columns of ``docs`` again, in their order.
    """
    others = [F.col(f"`{c}`").alias(c) for c in docs.columns if c not in used]
    back = [F.col(f"`{c}`") if c in used else F.col(f"others.`{c}`").alias(c) for c in docs.columns]
    return docs.select(*[f"`{c}`" for c in used], F.struct(*others).alias("others")), back

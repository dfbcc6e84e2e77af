"""Numbering rows within groups of any size.

``row_number()`` over a group sorts all of it in one task, and one group may hold
most rows.  Here the rows are dealt to tasks by ranges of group and order, numbered
within each range, and moved on by what earlier ranges hold of the same group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.workspace import materialize


def numbered(rows: DataFrame, group: str, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """``rows`` with their place, from 1, within each ``group`` by ``order``.

    The order should tell all rows of a group apart.  NULL is a group of its own.
    """
    dealt = rows.repartitionByRange(F.col(group).asc(), *order)
    # Pinned, as another run could draw other ranges.
    dealt = materialize(dealt.withColumn("_range", F.spark_partition_id()))
    sizes = dealt.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_at")).count()
    earlier = Window.partitionBy("_group").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_group", "_at", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range", group).orderBy(*order))
    here = (F.col("_range") == F.col("_at")) & F.col(group).eqNullSafe(F.col("_group"))
    placed = dealt.withColumn("_within", within).join(sizes, here)
    return placed.select(*rows.columns, (F.col("_before") + F.col("_within")).cast("int").alias(name))

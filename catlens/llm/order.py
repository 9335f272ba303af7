"""Numbering the rows of a table of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catlens.sources.storage import materialize

#: Bits that ``monotonically_increasing_id`` gives to a row's place in its partition.
PLACE_BITS = 33


def numbered(rows: DataFrame, *order: Column, name: str = "position") -> DataFrame:
    """The rows with their place in the given order, from 0, in column ``name``.

    Spark sorts the table by ranges, so no task holds all rows. A row's place
    is its place in its partition after the rows of earlier partitions; only
    one count for each partition passes through the driver.
    """
    placed = materialize(rows.orderBy(*order).withColumn(name, F.monotonically_increasing_id()))
    task = F.shiftright(name, PLACE_BITS)
    held = sorted(placed.groupBy(task.alias("task")).count().collect())
    before, starts = 0, []
    for task_id, count in held:
        starts.append((task_id, before - (task_id << PLACE_BITS)))
        before += count
    shift = rows.sparkSession.createDataFrame(starts, "_task long, _shift long")
    return (placed.join(F.broadcast(shift), task == F.col("_task"))  # a row for each partition
            .withColumn(name, F.col(name) + F.col("_shift")).drop("_task", "_shift"))

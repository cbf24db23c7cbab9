"""Key salting to distribute the rows of a skewed key across tasks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NUM_SALTS = 128


def task_salt() -> Column:
    """Return a salt in ``[0, NUM_SALTS)`` derived from the row's partition ID.

    Unlike a hash, it can separate identical rows; unlike a random salt, it is stable on task retry.
    """
    return F.spark_partition_id() % NUM_SALTS

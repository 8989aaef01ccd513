"""Limit the size of the Arrow batches that Spark sends to Python workers.

Each batch has three copies outside the executor heap: the Arrow vectors, the send buffer, and the Python
worker's copy. With full documents as rows, Spark's default batches reach tens of megabytes, even though tasks
process less than a megabyte at a time. Batch size does not affect results.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
TRANSFER_BYTES = 2 * 2**20


@contextmanager
def small_transfers(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches to about ``TRANSFER_BYTES``, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_BYTES_KEY, TRANSFER_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)

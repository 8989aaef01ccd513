"""Test that Arrow batches are size-limited without losing rows, and that the session config is restored."""

import pyarrow as pa
import pytest

from caseload.llm.transfers import (
    ARROW_BATCH_BYTES_KEY,
    TRANSFER_BYTES,
    small_transfers,
)


def test_arrow_batches_are_size_limited_and_include_all_rows(spark):
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch({"rows": [len(batch)], "bytes": [batch.nbytes]})

    docs_df = spark.range(0, 100, 1, 1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    with small_transfers(spark):
        batch_stats = docs_df.mapInArrow(
            measure_batches, "rows long, bytes long"
        ).collect()
    assert sum(batch.rows for batch in batch_stats) == 100
    assert max(batch.bytes for batch in batch_stats) < 1.1 * TRANSFER_BYTES


def test_config_is_restored_after_exception(spark):
    with pytest.raises(ZeroDivisionError), small_transfers(spark):
        raise ZeroDivisionError
    assert spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None


def test_explicitly_configured_batch_size_is_preserved(spark):
    session = spark.newSession()
    session.conf.set(ARROW_BATCH_BYTES_KEY, "1000")
    with small_transfers(session):
        assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "1000"
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "1000"

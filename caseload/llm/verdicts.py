"""Filter documents by the keys that an operator returns."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseload.frames import join_lookup
from caseload.llm import texts
from caseload.scratch import spill


def exclude_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents whose (doc_id, row_key) is not in ``doc_keys``, preserving all columns."""
    return _join_on_document_key(docs, doc_keys, "left_anti")


def select_documents(docs: DataFrame, doc_keys: DataFrame) -> DataFrame:
    """Return the documents whose (doc_id, row_key) is in ``doc_keys``, preserving all columns."""
    return _join_on_document_key(docs, doc_keys, "left_semi")


def _join_on_document_key(docs: DataFrame, doc_keys: DataFrame, how: str) -> DataFrame:
    # Use a struct as the join key so that its fields are compared null-safely.
    key = f"key_{uuid4().hex}"
    keys = spill(
        doc_keys.select("doc_id", "row_key")
        .distinct()
        .select(F.struct("doc_id", "row_key").alias(key)),
        "keys",
    )
    return join_lookup(
        docs.withColumn(key, F.struct(texts.doc_id(), texts.row_key())), keys, key, how
    ).drop(key)

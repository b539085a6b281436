"""Keys that tell documents apart in joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Stands for a NULL ``doc_id`` in sorted keys: smaller than any real id.
NO_ID = -(2**63)


def text_key() -> Column:
    """Digest of a document's text, so that rows sharing a ``doc_id`` with other texts stay apart."""
    return F.xxhash64("text")


def whole_row() -> Column:
    """All columns as one, so that no column of the input can clash with those an operator works with."""
    return F.struct("*").alias("row")


def row_columns(df: DataFrame, *replaced: str) -> list[Column]:
    """The columns of ``df`` out of :func:`whole_row`, but for those that the result has anew."""
    return [F.col("row")[c].alias(c) for c in df.columns if c not in replaced]


def join_documents(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join on ``doc_id`` (NULL equals NULL) and ``text_key``; only the left side's keys stay."""
    other = right.withColumnsRenamed({"doc_id": "right_doc_id", "text_key": "right_text_key"})
    same = F.col("doc_id").eqNullSafe(F.col("right_doc_id")) & (F.col("text_key") == F.col("right_text_key"))
    return left.join(other, same, how).drop("right_doc_id", "right_text_key")

"""Removal of lines that many documents share, decided on line hashes alone."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.llm.keys import NO_ID, join_documents, row_columns, text_key, whole_row
from textyard.sources.tables import read_table

MIN_CHARS = 40
MIN_DOCS = 5

_HASHED = pa.schema(
    [("doc", pa.int64()), ("text_key", pa.int64()), ("h1", pa.int64()), ("h2", pa.int64()), ("lines", pa.list_(pa.int32()))]
)
_FOUND = _HASHED.append(pa.field("keeps", pa.bool_()))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def _hash_lines(min_chars: int):
    """One row per document and distinct long line: the line's 128-bit hash and its positions."""

    def keys(text: str | None) -> dict[bytes, list[int]]:
        found: dict[bytes, list[int]] = {}
        for i, line in enumerate((text or "").encode("utf-8").lower().split(b"\n")):
            line = line.strip()
            if len(line) >= 4 * min_chars or len(line) >= min_chars and len(line.decode("utf-8")) >= min_chars:
                found.setdefault(xxhash.xxh3_128_digest(line), []).append(i)
        return found

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, texts, digests, lines = [], [], [], []
            for doc, key, text in zip(batch["doc"].to_pylist(), batch["text_key"].to_pylist(), batch["text"]):
                found = keys(text.as_py())
                docs += [doc] * len(found)
                texts += [key] * len(found)
                digests += found
                lines += found.values()
            halves = np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)
            columns = [docs, texts, halves[:, 0].copy(), halves[:, 1].copy(), lines]
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _HASHED)], schema=_HASHED)

    return run


def _stream_runs(min_docs: int):
    """Read rows sorted by hash, then document from the largest down, and give out shared lines.

    Only the first document of a run ``keeps`` its line. The rows of a run are
    given out once it has ``min_docs`` documents, so no more than those are
    held. The first and the last run of a partition may go on in its
    neighbours: their rows are all given out, with a marker row (no lines).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, held, docs, top, last, at_edge = None, [], 0, None, None, True
        for batch in batches:
            out: list[tuple] = []
            for row in zip(*(batch[c].to_pylist() for c in _HASHED.names)):
                if row[2:4] != key:
                    if key is not None:
                        at_edge = False
                    else:
                        out.append((None, None, *row[2:4], None, None))
                    key, held, docs, top, last = row[2:4], [], 0, row[0], None
                if row[0] != last:
                    docs, last = docs + 1, row[0]
                held.append((*row, row[0] == top))
                if at_edge or docs >= min_docs:
                    out += held
                    held = []
            yield _batch(out, _FOUND)
        if key is not None:
            yield _batch([*held, (None, None, *key, None, None)], _FOUND)

    return run


def shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """Lines to drop: ``(doc, text_key, lines)``, one row per document and shared line.

    Line hashes are range-partitioned together with the document, so a line that
    a large share of all documents hold is spread over many partitions.
    """
    keyed = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("doc"), text_key().alias("text_key"), "text")
    ddl = "doc long, text_key long, h1 long, h2 long, lines array<int>"
    hashed = keyed.mapInArrow(_hash_lines(min_chars), ddl).checkpoint()
    found = (
        hashed.repartitionByRange("h1", "h2", F.desc("doc"))
        .sortWithinPartitions("h1", "h2", F.desc("doc"))
        .mapInArrow(_stream_runs(min_docs), f"{ddl}, keeps boolean")
        .checkpoint()
    )
    rows, edges = found.where("lines IS NOT NULL"), found.where("lines IS NULL").select("h1", "h2").distinct()
    totals = (
        rows.join(F.broadcast(edges), ["h1", "h2"], "left_semi")
        .groupBy("h1", "h2")
        .agg(F.count_distinct("doc").alias("docs"), F.max("doc").alias("largest"))
    )
    # Two hashes per partition at most, whatever the size of the corpus.
    settled = rows.join(F.broadcast(totals), ["h1", "h2"], "left")
    drops = F.when(F.col("docs").isNull(), ~F.col("keeps")).otherwise(
        (F.col("docs") >= min_docs) & (F.col("doc") != F.col("largest"))
    )
    return settled.where(drops).select("doc", "text_key", "lines")


def _bitmap(n_lines: pd.Series, dropped: pd.Series) -> pd.Series:
    def pack(n: int, lines: np.ndarray | None) -> bytes:
        keep = np.ones(n, bool)
        if lines is not None:
            keep[np.asarray(lines, np.int64)] = False
        return zlib.compress(np.packbits(keep).tobytes())

    return pd.Series([pack(n, lines) for n, lines in zip(n_lines, dropped)], dtype=object)


def line_keep_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``(doc_id, text_key, n_lines, n_dropped, keep)`` per row of ``docs(doc_id, text)``.

    Lines are compared without the ASCII white space around them and with A-Z
    lower-cased. A line of at least ``min_chars`` characters that at least
    ``min_docs`` documents hold is dropped everywhere but in the largest
    ``doc_id`` holding it, repeats within that document included. ``keep`` is a
    compressed bitmap of the lines that stay, read by :func:`kept_text`. NULL
    and empty texts have one empty line; rows with a NULL id count as one
    document, the smallest. Other columns of ``docs`` are not read.
    """
    drops = (
        shared_lines(docs, min_chars, min_docs)
        .groupBy("doc", "text_key")
        .agg(F.array_distinct(F.flatten(F.collect_list("lines"))).alias("dropped"))
    )
    n_lines = F.coalesce(F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))), F.lit(0)) + 1
    every = docs.select("doc_id", text_key().alias("text_key"), n_lines.cast("long").alias("n_lines"))
    matched = (F.coalesce(every["doc_id"], F.lit(NO_ID)) == drops["doc"]) & (every["text_key"] == drops["text_key"])
    return every.join(drops, matched, "left").select(
        "doc_id",
        every["text_key"],
        "n_lines",
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.pandas_udf(_bitmap, "binary")("n_lines", "dropped").alias("keep"),
    )


def _apply_bitmap(texts: pd.Series, keeps: pd.Series) -> pd.Series:
    def kept(text: str | None, keep: bytes) -> str:
        lines = (text or "").split("\n")
        bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), count=len(lines))
        return "\n".join([line for line, bit in zip(lines, bits.tolist()) if bit])

    return pd.Series([kept(t, k) for t, k in zip(texts, keeps)], dtype=object)


def kept_text(text: Column, keep: Column) -> Column:
    """The lines of ``text`` that the bitmap ``keep`` holds, joined by line feeds."""
    return F.pandas_udf(_apply_bitmap, "string")(text, keep)


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` and ``n_dropped``."""
    bitmaps = line_keep_bitmaps(docs.select("doc_id", "text"), min_chars, min_docs).dropDuplicates(["doc_id", "text_key"])
    keyed = docs.select(whole_row(), "doc_id", text_key().alias("text_key"))
    whole = F.col("row")["text"]
    text = F.when(F.col("n_dropped") > 0, kept_text(whole, F.col("keep"))).otherwise(whole)
    return (
        join_documents(keyed, bitmaps, "inner")
        .select(*row_columns(docs, "text", "n_lines", "n_dropped"), text.alias("text"), "n_lines", "n_dropped")
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
    )


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line counts of every document and a digest of its text without shared lines."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text"])
    return drop_shared_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256")
    )

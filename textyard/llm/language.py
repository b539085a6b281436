"""Language identification with a string kernel, Nyström landmarks and ridge regression."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textyard.llm.keys import row_columns, whole_row
from textyard.sources.tables import read_table

SAMPLE_ROWS = 2_000
LANDMARKS = 256
LONGEST_GRAM = 3
UNDETERMINED = "und"

_BUCKETS = 1 << 16
_BATCH = 64
_RIDGE = 1e-2
_DRAWS = 1 << 40
_MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    """Languages and the weight of every n-gram bucket for each of them."""

    languages: tuple[str, ...]
    weights: np.ndarray


def grams(text: str) -> np.ndarray:
    """Buckets of the character n-grams of length 1 to ``LONGEST_GRAM`` in the lower-cased text."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), "<u4")
    rolled, found = np.zeros(len(codes), np.uint32), []
    for length in range(1, min(LONGEST_GRAM, len(codes)) + 1):
        tail = codes[length - 1 :]
        rolled = (rolled[: len(tail)] + tail + np.uint32(length)) * _MIX[length - 1]
        found.append((rolled ^ rolled >> np.uint32(15)) & np.uint32(_BUCKETS - 1))
    return np.concatenate(found) if found else np.zeros(0, np.uint32)


def presence(texts: list[str]) -> np.ndarray:
    """0/1 matrix of texts by n-gram buckets."""
    present = np.zeros((len(texts), _BUCKETS), np.float32)
    for row, text in zip(present, texts):
        row[grams(text)] = 1
    return present


def _norm(present: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(present.sum(1, keepdims=True), 1))


def _batches(rows: list) -> Iterator[list]:
    for lo in range(0, len(rows), _BATCH):
        yield rows[lo : lo + _BATCH]


def fit(bitmaps: list[bytes], languages: list[str], landmarks: int = LANDMARKS) -> LanguageModel:
    """Fit one ridge regression per language on the kernel between texts and landmark texts.

    ``bitmaps`` are the packed rows of :func:`presence`, one per labelled text.
    The kernel is the share of n-grams two texts have in common,
    ``|A & B| / sqrt(|A| |B|)``. The first ``landmarks`` texts span the feature
    space. As the kernel is linear in the n-grams present, landmarks and
    regression coefficients multiply out to one weight per n-gram and language.
    """
    names = tuple(sorted(set(languages)))
    if not names:
        return LanguageModel((), np.zeros((_BUCKETS, 0), np.float32))

    def unit(rows: list[bytes]) -> np.ndarray:
        present = np.unpackbits(np.frombuffer(b"".join(rows), np.uint8).reshape(len(rows), -1), axis=1)
        return present / _norm(present.astype(np.float32))

    marks = np.concatenate([unit(rows) for rows in _batches(bitmaps[:landmarks])])
    near = np.concatenate([unit(rows) @ marks.T for rows in _batches(bitmaps)])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    used = values > 1e-6 * values.max()
    whiten = vectors[:, used] / np.sqrt(values[used])
    features = near @ whiten
    wanted = (np.array(languages)[:, None] == np.array(names)).astype(np.float64)
    share = wanted.mean(0)
    # Every language weighs alike, however many of the texts are in it.
    balance = (wanted / share).sum(1, keepdims=True)
    scale = _RIDGE * len(bitmaps)
    solved = np.linalg.solve(
        features.T @ (features * balance) + scale * np.eye(features.shape[1]), features.T @ (wanted * balance)
    )
    return LanguageModel(names, (marks.T @ (whiten @ solved)).astype(np.float32))


def predict(texts: list[str | None], model: LanguageModel) -> pd.DataFrame:
    """Language and score in [0, 1] of each text; ``und`` and 0 for a text without letters."""
    found = [(UNDETERMINED, 0.0)] * len(texts)
    told = [i for i, t in enumerate(texts) if t and model.languages and any(map(str.isalpha, t))]
    for rows in _batches(told):
        present = presence([texts[i] for i in rows])
        scores = present @ model.weights / _norm(present)
        for i, best, score in zip(rows, scores.argmax(1), scores.max(1)):
            found[i] = model.languages[best], float(min(max(score, 0), 1))
    return pd.DataFrame(found, columns=["lang_pred", "score"])


def held_out() -> Column:
    """True for the fifth of the documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def _bitmaps(texts: pd.Series) -> pd.Series:
    return pd.Series([np.packbits(presence([t])[0] > 0).tobytes() for t in texts], dtype=object)


def learn(docs: DataFrame, sample_rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Fit a model on labelled rows of ``docs(doc_id, text, lang)`` that are not held out.

    At most ``sample_rows`` rows with letters are used, chosen by a hash of id
    and text and evenly over the languages. Rows without an id count like any
    other, and copies of a row count once. Each is reduced to an 8 KB bitmap
    where it is read, so fitting takes the same memory for any corpus.
    """
    labelled = docs.where(F.col("lang").isNotNull() & ~held_out() & F.col("text").rlike(r"\p{L}")).select(
        "lang", "text", F.xxhash64("doc_id", "text").alias("document")
    )
    draw = F.pmod("document", F.lit(_DRAWS))
    # Only the lowest draws can be chosen; so a language with very many rows is thinned before it is ordered.
    # No more languages than rows fit into the sample, which bounds the counts that are sent to the rows.
    distinct = F.approx_count_distinct("document").alias("count")
    counts = labelled.groupBy("lang").agg(distinct).orderBy(F.desc("count"), "lang").limit(sample_rows)
    lowest = draw * F.col("count") <= F.lit(float(_DRAWS)) * (2 * sample_rows + 100)
    turn = F.row_number().over(Window.partitionBy("lang").orderBy(draw, "document"))
    chosen = (
        labelled.join(F.broadcast(counts), "lang")
        .where(lowest)
        .select("lang", "document")
        .distinct()
        .withColumn("turn", turn)
        .where(F.col("turn") <= sample_rows)
        .orderBy("turn", draw, "document", "lang")
        .limit(sample_rows)
    )
    sample = (
        labelled.join(F.broadcast(chosen), ["lang", "document"])
        .dropDuplicates(["lang", "document"])
        .select("turn", "document", "lang", F.pandas_udf(_bitmaps, "binary")("text").alias("bitmap"))
        .orderBy("turn", "document", "lang")
    )
    rows = sample.select("bitmap", "lang").toPandas()
    return fit(rows["bitmap"].tolist(), rows["lang"].tolist())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` from the whole ``text`` alone.

    NULL, empty and letterless texts are ``und`` with score 0, and so is every
    text if the model has no language.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def score(texts: pd.Series) -> pd.DataFrame:
        return predict(texts.tolist(), shared.value)

    found = docs.select(whole_row(), score("text").alias("found"))
    return found.select(*row_columns(docs, "lang_pred", "score"), "found.lang_pred", "found.score")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, with the held-out fifth marked."""
    docs = read_table(spark, data_dir, "documents", ["doc_id", "text", "lang"])
    return identify(docs.select("doc_id", "text"), learn(docs)).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )

"""Exact token counts of documents, by a byte-pair tokenizer compiled into a finite-state transducer."""

from __future__ import annotations

import json
import os
from collections.abc import Iterable
from functools import lru_cache, reduce
from typing import NamedTuple

import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textyard.sources.tables import read_table

TOKEN_LIMIT = 512
CHUNK_CHARS = 1 << 16
MAX_STATES = 1 << 18

# How byte-level vocabularies split texts before any merge.
_PIECE = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+", regex.VERSION1
)
_NEVER = 1 << 60
_FIRST_CUT = regex.compile(r"(?<=\S)(?=[ \n])")
_LAST_CUT = regex.compile(r"(?r)(?<=\S)(?=[ \n])")

# Vocabulary files write printable Latin-1 characters as they are, and all other bytes from U+0100 on.
_SHOWN = [*range(33, 127), *range(161, 173), *range(174, 256)]
_HIDDEN = [b for b in range(256) if b not in _SHOWN]
_BYTES = {chr(b): b for b in _SHOWN} | {chr(256 + i): b for i, b in enumerate(_HIDDEN)}


class Vocabulary(NamedTuple):
    """What a tokenizer file says: one merge per line, most important first, and the special tokens."""

    merges: str
    special: tuple[str, ...]


def read_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE file in the JSON format of the ``tokenizers`` library."""
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    model, before = content["model"], content["pre_tokenizer"] or {}
    plain = model["type"] == "BPE" and before.get("type") == "ByteLevel" and not before.get("add_prefix_space")
    added = content["added_tokens"]
    if not plain or content["normalizer"] or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
        raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
    if any(c.isspace() for t in added for c in t["content"]):
        raise ValueError(f"{path} has special tokens with white space")
    merges = (m if isinstance(m, str) else " ".join(m) for m in model["merges"])
    return Vocabulary("\n".join(merges), tuple(t["content"] for t in added))


class State(dict):
    """A state of the transducer: byte → (next state, change of the number of tokens).

    ``open`` tells the state apart: for every place where a later token may
    still begin, the bytes since then, the token before it, and the number of
    tokens up to there, counted from the present one.
    """

    __slots__ = ("transducer", "open")

    def __init__(self, transducer: Transducer, open: tuple):
        super().__init__()
        self.transducer, self.open = transducer, open

    def __missing__(self, byte: int) -> tuple[State, int]:
        self[byte] = step = self.transducer.compile_step(self, byte)
        return step


class Edges(NamedTuple):
    """Parts that stand at the left and the right end of a token while it is merged, with the merge that ends each."""

    left: tuple[tuple[bytes, int], ...]
    right: tuple[tuple[bytes, int], ...]


class Transducer:
    """Counts the tokens of a piece byte by byte, without merging anything.

    All tokens but the last of a piece's beginning are those of a shorter
    beginning, and a token may follow another if merging the two leaves them as
    they are. So the places where a token may still begin decide all that comes
    later, and they are bounded by the longest token. States and transitions are
    compiled when a text first needs them; beyond ``max_states`` they are
    forgotten and compiled anew.
    """

    def __init__(self, vocabulary: Vocabulary, max_states: int = MAX_STATES):
        pairs = [tuple(bytes(map(_BYTES.__getitem__, x)) for x in m.split(" ")) for m in vocabulary.merges.splitlines()]
        self.ranks = {pair: i for i, pair in enumerate(pairs)}
        self.tokens: dict[bytes, Edges] = {bytes([b]): Edges(((bytes([b]), _NEVER),), ((bytes([b]), _NEVER),)) for b in range(256)}
        for rank, (a, b) in enumerate(pairs):
            if self.merged(a + b) == [a + b]:
                whole, left, right = (a + b, _NEVER), self.tokens[a].left, self.tokens[b].right
                self.tokens[a + b] = Edges((*left[:-1], (a, rank), whole), (*right[:-1], (b, rank), whole))
        self.beginnings = {t[:i] for t in self.tokens for i in range(1, len(t))}
        self.special = regex.compile("|".join(map(regex.escape, vocabulary.special))) if vocabulary.special else None
        self.max_states = max_states
        self.piece_tokens = lru_cache(max_states)(self._piece_tokens)
        self._restart()

    def _restart(self) -> None:
        start = ((b"", b"", 0),)
        self.states = {start: State(self, start)}
        self.start = self.states[start]

    def merged(self, piece: bytes) -> list[bytes]:
        """Tokens of ``piece`` by merging its best pair again and again."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while len(parts) > 1:
            ranks = [self.ranks.get(pair, _NEVER) for pair in zip(parts, parts[1:])]
            best = min(ranks)
            if best == _NEVER:
                break
            i = ranks.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def may_follow(self, last: bytes, token: bytes) -> bool:
        """Whether no part at the end of ``last`` merges with one at the start of ``token`` before its own next merge.

        Equal merges happen from left to right, so those within ``last`` come first.
        """
        return not last or not any(
            self.ranks.get((x, y), _NEVER) < x_ends and self.ranks[x, y] <= y_ends
            for x, x_ends in self.tokens[last].right
            for y, y_ends in self.tokens[token].left
        )

    def compile_step(self, state: State, byte: int) -> tuple[State, int]:
        grown = [(begun + bytes([byte]), last, n) for begun, last, n in state.open]
        token, change = next((t, n + 1) for t, last, n in grown if t in self.tokens and self.may_follow(last, t))
        still_open = [(begun, last, n - change) for begun, last, n in grown if begun in self.beginnings]
        key = (*still_open, (b"", token, 0))
        if key not in self.states:
            self.states[key] = State(self, key)
        return self.states[key], change

    def _piece_tokens(self, piece: str) -> int:
        if len(self.states) > self.max_states:
            self._restart()
        state, total = self.start, 0
        for byte in piece.encode("utf-8"):
            state, change = state[byte]
            total += change
        return total

    def count(self, text: str) -> int:
        """Tokens of a whole text; each special token in it is one. Frequent pieces are remembered."""
        texts = self.special.split(text) if self.special else [text]
        return len(texts) - 1 + sum(sum(map(self.piece_tokens, _PIECE.findall(part))) for part in texts)


@lru_cache(2)
def compiled(vocabulary: Vocabulary) -> Transducer:
    """The transducer of a vocabulary, kept for all tasks of a Python process."""
    return Transducer(vocabulary)


class StateMap(NamedTuple):
    """What a chunk of text does to whatever state the transducer enters it in.

    White space after anything else starts a new piece in every state. From the
    first such place on, a chunk therefore has the same ``count`` for all states.
    The ``head`` before it and the ``tail`` after the last one wait for their
    neighbours. A chunk without such a place is all head, and has no tail.
    """

    head: str
    count: int = 0
    tail: str | None = None


def state_map(transducer: Transducer, chunk: str) -> StateMap:
    first = _FIRST_CUT.search(chunk)
    if not first:
        return StateMap(chunk)
    last = _LAST_CUT.search(chunk)
    inner = chunk[first.start() : last.start()]
    return StateMap(chunk[: first.start()], transducer.count(inner), chunk[last.start() :])


def compose(transducer: Transducer, maps: Iterable[StateMap]) -> StateMap:
    """The state map of neighbouring chunks together; associative, so any grouping gives the same."""

    def both(a: StateMap, b: StateMap) -> StateMap:
        if a.tail is None:
            return StateMap(a.head + b.head, b.count, b.tail)
        if b.tail is None:
            return StateMap(a.head, a.count, a.tail + b.head)
        return StateMap(a.head, a.count + transducer.count(a.tail + b.head) + b.count, b.tail)

    return reduce(both, maps)


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``(doc_id, n_bytes, n_tokens)`` for every row of ``docs(doc_id, text)``.

    Texts are counted where they are read. Those of more than ``chunk_chars``
    characters are cut into chunks that all tasks share; the chunks' state maps
    are composed to the count of the whole text, once for all its copies. NULL
    and empty texts have no bytes and no tokens. Rows that repeat an id are
    counted each. Other columns of ``docs`` are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        transducer = compiled(shared.value)
        return pd.Series([transducer.count(t) if t else 0 for t in texts], dtype="int64")

    @F.pandas_udf("head string, count long, tail string")
    def mapped(chunks: pd.Series) -> pd.DataFrame:
        transducer = compiled(shared.value)
        return pd.DataFrame([state_map(transducer, c) for c in chunks], columns=StateMap._fields)

    def composed(maps: pd.DataFrame) -> pd.DataFrame:
        transducer = compiled(shared.value)
        maps = maps.sort_values("at")
        tails = (None if pd.isna(t) else t for t in maps["tail"])
        whole = compose(transducer, map(StateMap, maps["head"], maps["count"].tolist(), tails))
        ends = transducer.count(whole.head) + transducer.count(whole.tail or "")
        return pd.DataFrame({"long_text": maps["long_text"].iloc[:1], "n_long": whole.count + ends})

    is_long = F.length("text") > chunk_chars
    starts = F.sequence(F.lit(0), F.length("text") - 1, F.lit(chunk_chars))
    chunks = (
        docs.where(is_long)
        .select(F.md5("text").alias("long_text"), "text", F.explode(starts).alias("at"))
        .select("long_text", "at", F.substring("text", F.col("at") + 1, F.lit(chunk_chars)).alias("chunk"))
        .dropDuplicates(["long_text", "at"])
    )
    long_counts = (
        chunks.select("long_text", "at", mapped("chunk").alias("map"))
        .select("long_text", "at", "map.*")
        .groupBy("long_text")
        .applyInPandas(composed, "long_text string, n_long long")
    )
    short = docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        counted(F.when(~is_long, F.col("text"))).alias("n_short"),
        F.when(is_long, F.md5("text")).alias("key"),
    )
    return short.join(long_counts, F.col("key") == F.col("long_text"), "left").select(
        "doc_id", "n_bytes", F.coalesce("n_long", "n_short").alias("n_tokens")
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they are more than a model with a short context takes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    vocabulary = read_vocabulary(os.path.join(folder, "byte_bpe_50k.json"))
    counts = count_tokens(read_table(spark, data_dir, "documents", ["doc_id", "text"]), vocabulary)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

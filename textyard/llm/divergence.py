"""How much the word use of document sources differs within a language, and which words set a source apart."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textyard.sources.tables import read_table

MIN_DOCS = 10
TOP_TERMS = 10
SCALE = 1_000_000_000
BROADCAST_GROUPS = 100_000
_HELD_TERMS = 250_000

# Bytes of terms, A-Z as a-z; every other ASCII character separates terms.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()
_COUNTED = pa.schema(
    [(x, pa.string()) for x in ("lang", "source", "term")] + [(x, pa.int64()) for x in ("n", "n_docs")]
)
_COUNTED_DDL = "lang string, source string, term string, n long, n_docs long"


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences and documents per language, source and term, summed over as many texts as memory is set aside for."""
    occurring: dict[tuple[str, str], Counter] = defaultdict(Counter)
    holding: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def give() -> pa.RecordBatch:
        rows = [(*group, t.decode(), n, holding[group][t]) for group, of in occurring.items() for t, n in of.items()]
        occurring.clear()
        holding.clear()
        columns = zip(*rows) if rows else [()] * len(_COUNTED)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _COUNTED)], schema=_COUNTED)

    for batch in batches:
        for lang, text, sources in zip(batch["lang"].to_pylist(), batch["text"], batch["sources"].to_pylist()):
            terms = Counter(text.as_py().encode("utf-8").translate(_TERM_BYTES).split())
            for source in sources:
                group, copies = (lang, source["source"]), source["copies"]
                weighted = terms if copies == 1 else {t: n * copies for t, n in terms.items()}
                occurring[group].update(weighted)
                holding[group].update(terms.keys() if copies == 1 else dict.fromkeys(terms, copies))
            if sum(map(len, occurring.values())) >= _HELD_TERMS:
                yield give()
    yield give()


def common_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """``(lang, term, n_lang, source, n)``: occurrences of the terms that ``min_docs`` documents of a language hold.

    Identical texts of ``docs(text, lang, source)`` are folded per language into
    one with its number of copies per source, and split into terms once; copies
    then add to documents and occurrences as often as they occur. Counts of part
    of the texts are shuffled by term once, summed per source and then per
    language, so that rare terms go before anything else is done with them.
    """
    keyed = docs.where(F.col("text") != "").select("lang", "source", "text", F.md5("text").alias("digest"))
    copies = keyed.groupBy("lang", "digest", "source").agg(F.count("*").alias("copies"))
    sources = copies.groupBy("lang", "digest").agg(F.collect_list(F.struct("source", "copies")).alias("sources"))
    texts = keyed.groupBy("lang", "digest").agg(F.first("text").alias("text"))
    folded = texts.join(sources, ["lang", "digest"]).select("lang", "text", "sources")
    by_source = (
        folded.mapInArrow(_count_terms, _COUNTED_DDL)
        .repartition("lang", "term")
        .groupBy("lang", "term", "source")
        .agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    )
    return (
        by_source.groupBy("lang", "term")
        .agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n_lang"), F.collect_list(F.struct("source", "n")).alias("of"))
        .where(F.col("n_docs") >= min_docs)
        .select("lang", "term", "n_lang", F.inline("of"))
    )


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _share(n: Column | int, size: Column, n_terms: Column) -> Column:
    """Smoothed share of a term in whole billionths, at least 1; decimals hold the product for any size."""
    n = F.lit(n) if isinstance(n, int) else n
    part, whole = (n + 2).cast("decimal(20,0)"), F.greatest(size + 2 * n_terms, F.lit(1)).cast("decimal(20,0)")
    return _div(part * F.lit(SCALE), whole) + 1


def _gap(p: Column, q: Column) -> Column:
    return _div((p - q) * (p - q), p + q)


def _side(groups: DataFrame, side: str) -> DataFrame:
    return groups.withColumnsRenamed({c: f"{c}_{side}" for c in groups.columns if c not in ("lang", "term")})


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how far sources of ``docs(text, lang, source)`` are apart.

    A language keeps the terms that at least ``min_docs`` of its documents hold.
    Every source gives each of them a smoothed share ``p`` of its words, and the
    gap between two shares is ``(p - q)^2 / (p + q)``, all in whole numbers.
    Part ``pair`` has the sum of the gaps to every other source of the language,
    part ``term`` the ``top_terms`` terms with the widest gap among those that
    the source uses more than its language does. Ranks fall with the value, ties
    go by item. NULL texts, languages and sources count as empty strings, and
    repeated rows as documents of their own.

    Pairs are evaluated sparsely: a source's terms count against the share of an
    absent term first, once per distinct number of occurrences; only terms that
    both sources have are then corrected.
    """
    filled = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")])
    kept = common_terms(filled, min_docs).checkpoint()
    in_lang = kept.groupBy("lang", "term").agg(F.first("n_lang").alias("n_lang"))
    langs = in_lang.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("n_lang").alias("lang_size"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.count("*").alias("n_own"))
    groups = (
        filled.select("lang", "source")
        .distinct()
        .join(sizes, ["lang", "source"], "left")
        .join(langs, "lang", "left")
        .fillna(0)
        .withColumn("absent", _share(0, F.col("size"), F.col("n_terms")))
        .checkpoint()
    )
    few = groups.count() <= BROADCAST_GROUPS
    known = F.broadcast(groups) if few else groups

    shares = kept.join(known, ["lang", "source"]).withColumn("p", _share(F.col("n"), F.col("size"), F.col("n_terms")))
    a, b = (_side(groups.select("lang", "source", "absent", "n_own", "n_terms"), x) for x in "ab")
    b = F.broadcast(b) if few else b
    p_a, p_b, absent_a, absent_b = map(F.col, ("p_a", "p_b", "absent_a", "absent_b"))
    pair = ["lang", "source_a", "source_b"]

    # Terms of one source against their absence in the other.
    levels = shares.groupBy("lang", F.col("source").alias("source_a"), F.col("p").alias("p_a")).agg(
        F.count("*").alias("times")
    )
    alone = levels.join(b, "lang").where(F.col("source_a") != F.col("source_b"))
    alone = alone.select(*pair, (F.col("times") * _gap(p_a, absent_b)).alias("value"))
    # Terms that neither has. Those that both have are taken off twice here, and one is put back below.
    neither = a.join(b, "lang").where(F.col("source_a") < F.col("source_b"))
    n_neither = F.col("n_terms_a") - F.col("n_own_a") - F.col("n_own_b")
    neither = neither.select(*pair, (n_neither * _gap(absent_a, absent_b)).alias("value"))
    own = shares.select("lang", "term", "source", "p", "absent")
    both = _side(own, "a").join(_side(own, "b"), ["lang", "term"]).where(F.col("source_a") < F.col("source_b"))
    corrected = _gap(p_a, p_b) - _gap(p_a, absent_b) - _gap(absent_a, p_b) + _gap(absent_a, absent_b)
    both = both.select(*pair, corrected.alias("value"))

    first, second = F.least("source_a", "source_b"), F.greatest("source_a", "source_b")
    apart = (
        alone.unionByName(neither)
        .unionByName(both)
        .groupBy("lang", first.alias("first"), second.alias("second"))
        .agg(F.sum("value").alias("value"))
    )
    ways = F.array(
        F.struct(F.col("first").alias("source"), F.col("second").alias("item")),
        F.struct(F.col("second").alias("source"), F.col("first").alias("item")),
    )
    ranked = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    pairs = apart.select("lang", F.inline(ways), "value").withColumn("rank", ranked)

    q = _share(F.col("n_lang"), F.col("lang_size"), F.col("n_terms"))
    typical = shares.where(F.col("p") > q).select(
        "lang", "source", F.col("term").alias("item"), _gap(F.col("p"), q).alias("value")
    )
    typical = typical.withColumn("rank", ranked).where(F.col("rank") <= top_terms)
    parts = pairs.withColumn("part", F.lit("pair")).unionByName(typical.withColumn("part", F.lit("term")))
    return parts.select("lang", "source", "part", "item", "value", "rank")


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of the documents differ in each language."""
    return source_divergence(read_table(spark, data_dir, "documents", ["text", "lang", "source"]))

"""Audit how far the sources of a language differ: smoothed term shares, compared exactly.

Equal texts are collapsed first: each is read once, with the number of its copies in each source,
which weighs its terms and its documents. The shares of two sources are then compared only at the
terms that one of them holds; at all others they differ by the same known amount.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.llm.stages import arrow_schema, saved

#: ASCII letters, in lower case, and all bytes beyond ASCII make terms; every other byte is a space.
_TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalpha() else 32 for b in range(256))
#: Terms that a task counts before it hands them on.
_COUNTED = 500_000
_BITS = 44
_ONE, _LOW = 1 << _BITS, (1 << _BITS) - 1
#: Terms that a task compares, on average over the languages, and those that it compares at once.
_DEALT, _COMPARED = 20_000, 2_000
#: Added to each count, and the scale of the shares.
SMOOTHING, SCALE = 5, 1_000_000_000


def source_terms(docs: DataFrame) -> DataFrame:
    """How often each term occurs in each `lang` and `source`, and in how many documents.

    The columns `lang`, `source` and `text` hold no nulls.
    """
    named = docs.withColumn("text_key", F.unhex(F.md5("text")))
    copies = named.groupBy("lang", "text_key", "source").agg(F.count("*").alias("n"))
    # A text has at most one entry for each source of its language. Both sides of the join are dealt by
    # its keys, so texts are shuffled once, and copies in one partition before that become one.
    copies = copies.groupBy("lang", "text_key").agg(F.collect_list(F.struct("source", "n")).alias("copies"))
    once = named.groupBy("lang", "text_key").agg(F.any_value("text").alias("text")).join(copies, ["lang", "text_key"])
    schema = "lang string, source string, term string, count long, docs long"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per language and source, the occurrences of each term and, in the high bits, its documents.
        counts: dict[tuple, dict[bytes, int]] = {}

        def made() -> pa.RecordBatch:
            rows = [(*group, term.decode(), n & _LOW, n >> _BITS) for group, own in counts.items() for term, n in own.items()]
            counts.clear()
            columns = zip(*rows, strict=True) if rows else [()] * len(arrow)
            return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(columns, arrow, strict=True)], schema=arrow)

        for batch in batches:
            for lang, text, sources in zip(*(batch.column(c) for c in ("lang", "text", "copies")), strict=True):
                found = Counter(text.as_py().encode().translate(_TERM_BYTES).split())
                for source in sources.as_py():
                    own, n = counts.setdefault((lang.as_py(), source["source"]), {}), source["n"]
                    for term, times in found.items():
                        own[term] = own.get(term, 0) + n * (times + _ONE)
                if sum(map(len, counts.values())) > _COUNTED:
                    yield made()
        yield made()

    return once.select("lang", "text", "copies").mapInArrow(run, schema).groupBy("lang", "source", "term").agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs")
    )


def _share(count: F.Column | int) -> F.Column:
    """The smoothed share of a count among `total`, over `kept` terms; exact for counts of any size."""
    above = (F.lit(count) if isinstance(count, int) else count).cast("decimal(20,0)") + SMOOTHING
    below = F.col("total").cast("decimal(20,0)") + F.lit(SMOOTHING) * F.col("kept")
    return 1 + F.call_function("div", above * F.lit(SCALE).cast("decimal(10,0)"), below)


def _compare(key: tuple, terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Twice the amount by which the differences of each two sources exceed that at terms which neither holds."""
    names, absent = sources["source"].to_numpy(), sources["absent"].to_numpy()
    at = pd.Index(names)
    excess = np.zeros((len(names), len(names)), np.int64)
    number, _ = pd.factorize(terms["term"])
    order = np.argsort(number, kind="stable")
    number, column, share = number[order], at.get_indexer(terms["source"])[order], terms["share"].to_numpy()[order]
    for low in range(0, int(number.max(initial=-1)) + 1, _COMPARED):
        part = slice(*np.searchsorted(number, (low, low + _COMPARED)))
        row, own, value = number[part] - low, column[part], share[part]
        shares, holds = np.tile(absent, (_COMPARED, 1)), np.zeros((_COMPARED, len(names)), bool)
        shares[row, own], holds[row, own] = value, True
        for k in np.unique(own):
            held = row[own == k]
            more = np.abs(shares[held] - shares[held, k][:, None]) - np.abs(absent - absent[k])
            # A term that both hold comes up for each of them, any other only once.
            excess[k] += (more * (2 - holds[held])).sum(0)
    excess += excess.T
    left, right = np.nonzero(excess)
    return pd.DataFrame({"lang": key[0], "source": names[left], "item": names[right], "excess": excess[left, right]})


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", min_docs: int = 30, top: int = 50) -> DataFrame:
    """Per source of a language: its distance to each other source, and its `top` overused terms.

    Rows of part `pair` have another source as `item` and the summed difference of both shares over all
    terms that `min_docs` documents of the language hold. Rows of part `term` have a term and by how much
    its share exceeds that in the whole language. `rank` goes by value, then item. Nulls count as empty
    strings. Repeated rows count each time; other columns are ignored.
    """
    named = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    terms = saved(source_terms(named), "source-terms")
    kept = saved(terms.groupBy("lang", "term").agg(F.sum("count").alias("lang_count"), F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs).drop("docs"), "kept-terms")
    langs = kept.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("lang_count").alias("lang_total"))
    counts = saved(terms.drop("docs").join(kept, ["lang", "term"]), "kept-counts")
    groups = named.select("lang", "source").distinct().join(counts.groupBy("lang", "source").agg(F.sum("count").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
    groups = saved(groups.na.fill(0).withColumn("absent", F.when(F.col("kept") > 0, _share(0)).otherwise(0)), "sources")
    shares = saved(counts.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("count")).alias("share"), "kept", "lang_count", F.col("lang_total").alias("total"),
    ), "shares")

    parts = 1 + kept.count() // _DEALT
    dealt = shares.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), F.lit(parts)).alias("part"))
    beside = groups.filter("kept > 0").select("lang", "source", "absent", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))).alias("part"))
    excess = dealt.groupBy("lang", "part").cogroup(beside.groupBy("lang", "part")).applyInPandas(
        _compare, "lang string, source string, item string, excess long"
    ).groupBy("lang", "source", "item").agg(F.sum("excess").alias("excess"))
    other = groups.select("lang", F.col("source").alias("item"), F.col("absent").alias("item_absent"))
    pairs = groups.join(other, "lang").filter("source <> item").join(excess, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item",
        (F.expr("coalesce(excess, 0L) div 2") + F.col("kept") * F.abs(F.col("absent") - F.col("item_absent"))).alias("value"),
    )
    overused = shares.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), (F.col("share") - _share(F.col("lang_count"))).alias("value")).filter("value > 0")

    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), F.asc("item"))
    return pairs.withColumn("rank", F.row_number().over(order)).union(
        overused.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    )


def document_source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of the documents differ in each language."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))

"""Draw training texts that resemble a target: importance weights from hashed word runs.

Most lines of a large corpus are seen again and again. So texts are cut at their newlines, and the
features of each distinct line are computed once: its occurrences multiply them in the corpus counts,
and its weight goes to every document that holds it. Word runs that reach across lines are added from
the whole texts. The draw adds Gumbel noise to the weights and takes the highest sums, which samples
without replacement in proportion to the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwright.llm.stages import arrow_schema, map_columns, saved

#: Lower-case letters, digits and all bytes beyond ASCII make words; every other byte is a space.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_REMEMBERED = 500_000
#: A line with more than this share of all occurrences is a common one; so there are at most a thousand.
_COMMON = 0.001


class FeatureBuckets(dict):
    """The bucket of each feature, remembered for features seen before."""

    def __init__(self, buckets: int):
        self.buckets = buckets

    def __missing__(self, feature: bytes) -> int:
        if len(self) > _REMEMBERED:
            self.clear()
        self[feature] = found = crc32(feature) % self.buckets
        return found

    def of_line(self, line: str, longest: int) -> tuple[int, np.ndarray]:
        """The number of words of a line and the bucket of each run of up to `longest` of them."""
        words = line.encode().translate(_WORD_BYTES).split()
        runs = words if longest == 1 else [b" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), np.fromiter(map(self.__getitem__, runs), "<u4", len(runs))

    def across_lines(self, text: str, longest: int) -> np.ndarray:
        """The bucket of each run of up to `longest` words that isn't within one line."""
        words, line = [], []
        for k, part in enumerate(text.split("\n")):
            own = part.encode().translate(_WORD_BYTES).split()
            words += own
            line += [k] * len(own)
        return np.array([
            self[b" ".join(words[k : k + n])]
            for n in range(2, longest + 1) for k in range(len(words) - n + 1) if line[k] != line[k + n - 1]
        ], "<u4")


def distinct_lines(docs: DataFrame, text_col: str, longest: int, buckets: int) -> DataFrame:
    """Each distinct line once: its digest, how often it occurs, its number of words and its features."""
    lines = docs.select(F.explode(F.split(F.coalesce(text_col, F.lit("")), "\n")).alias("line")).groupBy("line").agg(F.count("*").alias("n"))

    def rows(keys: list, occurrences: list, texts: list) -> Iterable[tuple]:
        found = FeatureBuckets(buckets)
        for key, n, text in zip(keys, occurrences, texts, strict=True):
            words, features = found.of_line(text, longest)
            yield key, n, words, features.tobytes()

    return map_columns(lines.select(_digest("line").alias("line_key"), "n", "line"), ["line_key", "n", "line"], rows,
                       "line_key binary, n long, n_words long, features binary")


def runs_across_lines(docs: DataFrame, id_col: str, text_col: str, longest: int, buckets: int) -> DataFrame:
    """For each document the features that reach from one line into another."""

    def rows(ids: list, keys: list, texts: list) -> Iterable[tuple]:
        found = FeatureBuckets(buckets)
        for i, key, text in zip(ids, keys, texts, strict=True):
            yield i, key, 1, found.across_lines(text or "", longest).tobytes()

    named = docs.select(F.col(id_col).alias("id"), _digest(text_col).alias("text_key"), F.col(text_col).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(named, ["id", "text_key", "text"], rows, f"id {kind}, text_key binary, n long, features binary")


def _digest(column: str) -> F.Column:
    return F.unhex(F.md5(F.coalesce(column, F.lit(""))))


def bucket_counts(features: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs, over rows of features and their occurrences `n`; one row per bucket reaches the driver."""
    schema = "bucket long, total long"
    arrow = arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            own = batch.column("features").to_pylist()
            times = np.repeat(batch.column("n").to_numpy(), [len(found) // 4 for found in own])
            total += np.bincount(np.frombuffer(b"".join(own), "<u4"), times, buckets).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(buckets)), pa.array(total)], schema=arrow)

    found = features.select("n", "features").mapInArrow(run, schema).groupBy("bucket").agg(F.sum("total").alias("total")).collect()
    counts = np.zeros(buckets, np.int64)
    for row in found:
        counts[row.bucket] = row.total
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, a thousand times the logarithm of how much more frequent it is in the target, rounded down."""
    n, s_all, t_all = len(corpus), float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((target[k] + 1) * s_all / ((corpus[k] + 1) * t_all))) for k in range(n)])


def _weighed(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """Rows with `weight` and `n_features` in place of their features."""
    others = [c for c in features.columns if c != "features"]
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in features.schema if f.name != "features")

    def rows(*columns: list) -> Iterable[tuple]:
        for *own, found in zip(*columns, strict=True):
            yield *own, int(gains[np.frombuffer(found, "<u4")].sum()), len(found) // 4

    return map_columns(features, [*others, "features"], rows, f"{kinds}, weight long, n_features long")


def document_weights(docs: DataFrame, target: DataFrame, id_col: str, text_col: str, longest: int, buckets: int) -> DataFrame:
    """Each row's id with its number of words and features and its weight; equal rows each have their own."""
    lines = saved(distinct_lines(docs, text_col, longest, buckets), "lines")
    corpus = bucket_counts(lines, buckets)
    wanted = bucket_counts(distinct_lines(target, "text", longest, buckets), buckets)
    across = None
    if longest > 1:
        across = saved(runs_across_lines(docs, id_col, text_col, longest, buckets), "across")
        corpus += bucket_counts(across, buckets)
        wanted += bucket_counts(runs_across_lines(target.select(F.lit(0).alias("id"), "text"), "id", "text", longest, buckets), buckets)
    gains = bucket_gains(corpus, wanted)

    weights = saved(_weighed(lines, gains), "line-weights")
    # Rows that agree in id and text are told apart only by their number, so their sums are divided by it.
    held = docs.select(F.col(id_col).alias("id"), _digest(text_col).alias("text_key"), F.posexplode(F.split(F.coalesce(text_col, F.lit("")), "\n")).alias("at", "line")).select(
        "id", "text_key", (F.col("at") == 0).cast("long").alias("copies"), _digest("line").alias("line_key")
    )
    # Common lines are few by their definition and go to every task; the rest meet by shuffle, with no hot key left.
    common = F.broadcast(weights.filter(F.col("n") > F.lit(_COMMON) * weights.agg(F.sum("n")).scalar()))
    columns = ["id", "text_key", "copies", "n_words", "n_features", "weight"]
    parts = held.join(common, "line_key").select(*columns).union(
        held.join(common, "line_key", "left_anti").join(weights, "line_key").select(*columns)
    )
    if across is not None:
        parts = parts.union(_weighed(across, gains).select("id", "text_key", F.lit(0), F.lit(0), "n_features", "weight"))
    summed = parts.groupBy("id", "text_key").agg(*(F.sum(c).alias(c) for c in columns[2:]))
    once = [F.expr(f"{c} div copies").alias(c) for c in columns[3:]]
    return summed.select("id", *once, F.explode(F.expr("array_repeat(0, int(copies))"))).drop("col")


def ranked(rows: DataFrame, n: int) -> DataFrame:
    """The rows with their `rank` by highest `score`, ties by smaller `id`; null beyond rank `n`.

    Approximate quantiles cut the scores into ranges that are sorted apart; exact counts of the
    ranges give the rank at which each begins. So no task sorts all rows.
    """
    ranges = max(2, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.agg(F.percentile_approx("score", [k / ranges for k in range(1, ranges)])).first()[0] or [0]
    splits = [-math.inf, *map(float, sorted(set(cuts))), math.inf]
    placed = Bucketizer(splits=splits, inputCol="amount", outputCol="range").transform(rows.withColumn("amount", F.col("score").cast("double")))
    sizes = dict(placed.groupBy(F.col("range").cast("int")).count().collect())
    # How many rows are in the ranges above each.
    above = list(accumulate((sizes.get(k, 0) for k in reversed(range(1, len(splits) - 1))), initial=0))[::-1]
    start = F.array(*map(F.lit, above))[F.col("range").cast("int")].cast("long")
    place = start + F.row_number().over(Window.partitionBy("range").orderBy(F.desc("score"), F.asc("id")))
    near = placed.filter(start < n).withColumn("rank", place).withColumn("rank", F.when(F.col("rank") <= n, F.col("rank")))
    return near.union(placed.filter(start >= n).withColumn("rank", F.lit(None).cast("long"))).drop("range", "amount")


def importance_resample(
    docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = 10_000, seed: int = 2024,
) -> DataFrame:
    """Weigh each document by its likeness to the target's `text`s and draw `percent` of those with `min_words`.

    Features are runs of up to `longest` words in `buckets` hash buckets. One row per input row: the
    id, `n_features`, `weight`, `score` (the weight with noise that only `seed` and the id decide) and
    `rank` in the draw, null if not drawn. A null text is an empty one and has weight 0. Rows without
    id aren't drawn. Rows that repeat an id have equal noise. Other columns are ignored.
    """
    weights = document_weights(docs, target, id_col, text_col, longest, buckets)
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / 4294967296)))
    scored = saved(weights.withColumn("score", F.col("weight") + noise), "scores")
    able = (F.col("n_words") >= min_words) & F.col("id").isNotNull()
    placed = ranked(scored.filter(able), scored.filter(able).count() * percent // 100)
    return placed.union(scored.filter(~able).withColumn("rank", F.lit(None).cast("long"))).select(
        F.col("id").alias(id_col), "n_features", "weight", "score", "rank"
    )


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's weight for a draw that resembles the benchmark texts, and its rank in the draw."""
    return importance_resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))

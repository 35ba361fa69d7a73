"""Resampling and the source audit against plain counts over the same rows."""

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tillwright.llm.divergence import source_divergence
from tillwright.llm.resampling import importance_resample


def lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def plain_resample(docs, target, longest, percent, min_words, buckets=10_000):
    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))
        runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(run.encode()) % buckets for run in runs]

    own = [(i, *features(text)) for i, text in docs]
    s, t = Counter(b for _, _, f in own for b in f), Counter(b for text in target for b in features(text)[1])
    s_all, t_all = sum(s.values()) + buckets, sum(t.values()) + buckets
    rows = []
    for i, n_words, found in own:
        weight = sum(math.floor(1000 * math.log((t[b] + 1) * s_all / ((s[b] + 1) * t_all))) for b in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = None if i is None else weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows.append([i, len(found), weight, score, None, n_words])
    able = sorted((r for r in rows if r[5] >= min_words and r[0] is not None), key=lambda r: (-r[3], r[0]))
    for rank, row in enumerate(able[: len(able) * percent // 100], 1):
        row[4] = rank
    return sorted((tuple(r[:5]) for r in rows), key=repr)


@pytest.mark.parametrize("longest", [1, 3])
def test_weights_and_draw_equal_a_plain_count(spark, data_root, longest):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("doc_id", "text", F.lit("x").alias("weight"), F.lit(1).alias("line"))
    more = spark.createDataFrame([(None, "a b c\nA b"), (-1, "same line\nsame line\n"), (-1, "same line\nsame line\n"), (-2, None), (-3, "")], "doc_id long, text string")
    docs = docs.unionByName(more, allowMissingColumns=True)
    target = spark.read.parquet(f"{data_root}/odd/benchmark.parquet")
    got = importance_resample(docs, target, longest=longest).collect()
    want = plain_resample([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()], longest, 10, 20)
    assert sorted(map(tuple, got), key=repr) == want


def test_nothing_to_draw_from(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance_resample(none, none).count() == 0
    few = spark.createDataFrame([(1, "too few words")], "doc_id long, text string")
    assert [(r.n_features, r.rank) for r in importance_resample(few, none).collect()] == [(3, None)]


def plain_divergence(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text or "")))
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(terms.keys())
    made = []
    for lang in docs:
        kept = [term for term, n in docs[lang].items() if n >= min_docs]

        def shares(own):
            total = sum(own[term] for term in kept) + 5 * len(kept)
            return {term: 1 + 1_000_000_000 * (own[term] + 5) // total for term in kept}

        sources = {s: own for (at, s), own in counts.items() if at == lang}
        whole = shares(sum(sources.values(), Counter()))
        own = {s: shares(c) for s, c in sources.items()}
        for s, p in own.items():
            pairs = [(sum(abs(p[term] - q[term]) for term in kept), other) for other, q in own.items() if other != s]
            terms = [(p[term] - whole[term], term) for term in kept if sources[s][term] and p[term] > whole[term]]
            for part, items, last in (("pair", pairs, None), ("term", terms, top)):
                ordered = sorted(items, key=lambda x: (-x[0], x[1].encode()))[:last]
                made += [(lang, s, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)]
    return sorted(made)


def test_differences_equal_a_plain_count(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("lang", "source", "text", F.lit(1).alias("count"), F.lit("x").alias("term"))
    more = spark.createDataFrame([("xx", "a", "no kept term"), ("xx", None, None), ("en", "bare", "123"), ("en", "bare", None)], "lang string, source string, text string")
    docs = docs.unionByName(more, allowMissingColumns=True)
    want = plain_divergence([(r.lang, r.source, r.text) for r in docs.collect()], 30, 50)
    assert sorted(map(tuple, source_divergence(docs).collect())) == want
    assert source_divergence(docs.limit(0)).count() == 0

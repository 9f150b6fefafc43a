import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from cinebias.llm.importance import _kth_largest, examples, fit, importance_report, sample_by_importance

SCHEMA = "doc_id LONG, text STRING, weight STRING, key INT"


def made_up(n):
    """Invented documents: every fourth one is made of another vocabulary."""
    rng = random.Random(5)
    good, bad = [f"good{i}" for i in range(300)], [f"bad{i}" for i in range(300)]
    return [(i, " ".join(rng.choices(bad if i % 4 == 0 else good, k=rng.randrange(20, 200))), "w", 1) for i in range(n)]


def test_held_out_documents(spark):
    docs = spark.createDataFrame(made_up(1200), SCHEMA)
    wanted = docs.where("doc_id < 600 and doc_id % 4 <> 0").select("doc_id")
    kept = {r.doc_id: r.kept for r in importance_report(docs, wanted).collect()}
    held_out = [kept[i] == (i % 4 > 0) for i in range(600, 1200)]
    assert sum(held_out) >= 0.97 * len(held_out)
    sample = sample_by_importance(docs, wanted)
    assert sample.columns == docs.columns
    assert {r.doc_id for r in sample.collect()} == {i for i, k in kept.items() if k}


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a", 1), (2, "", None, None), (None, "x y", "b", 2), (3, "x y", "b", 2), (3, "x y", "b", 2)], SCHEMA)
    assert sample_by_importance(docs, docs.select("doc_id").limit(0)).count() == 5
    assert importance_report(docs, docs.select("doc_id")).count() == 5
    assert sample_by_importance(docs.limit(0), docs.select("doc_id")).count() == 0


def test_kth_largest(spark):
    values = spark.range(500).select(F.pow(F.lit(1.1), F.col("id") % 100).alias("key"))
    ordered = sorted((r.key for r in values.collect()), reverse=True)
    for k in (1, 5, 6, 250, 500):
        assert _kth_largest(values, k, bins=7) == ordered[k - 1]


def test_weights_match_brute_force(spark):
    """Ratios of n-grams counted one by one; the vocabulary is small, so that hardly any share a bucket."""
    docs = [(i, text) for i, text, *_ in made_up(240)] + [(900, "good1 bad1, good2!? " * 60_000), (901, None)]
    frame = spark.createDataFrame(docs, "doc_id LONG, text STRING")
    chosen = examples(frame.where("doc_id < 200 and doc_id % 4 <> 0"), 1000)
    counted = {r.example: r.counted for r in chosen.collect()}

    def ngrams(text):
        tokens = re.findall(r"\w+|[^\w\s]+", text or "")
        return tokens + list(zip(tokens, tokens[1:]))

    raw = Counter(g for _, t in docs for g in ngrams(t))
    good = Counter(g for d, t in docs if counted.get(d) for g in ngrams(t))
    ratio = {g: math.log((good[g] + 10) / (n * good.total() / raw.total() + 10)) for g, n in raw.items()}
    others = [g for d, t in docs if counted.get(d) is False for g in ngrams(t)]
    usual = sum(map(ratio.get, others)) / len(others)
    weights = {r.doc_id: r.weight for r in frame.select("doc_id", fit(frame, chosen).weight(F.col("text")).alias("weight")).collect()}
    close = [math.isclose(weights[d], sum(ratio[g] - usual for g in ngrams(t)) / max(1, len(ngrams(t))) ** 0.7 / 0.02, rel_tol=0.02, abs_tol=0.5) for d, t in docs]
    assert sum(close) >= 0.95 * len(close)

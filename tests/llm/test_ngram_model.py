import random
from collections import Counter
from math import isclose, log10

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cinebias.llm import tokens
from cinebias.llm.ngram_model import GROWTH, backoff_scale, ngrams, score

SCHEMA = "doc_id LONG, text STRING, held_out STRING, score INT"


def words(text):
    return [*(text or "").encode().lower().split(), None]


def trained(rows):
    return [words(t) for d, t in rows if d is None or d % 5 != 1]


def model(train):
    """The probability of a token after a tuple of tokens, by plain counting."""
    counts = [Counter(tuple(t[i:i + k]) for t in train for i in range(len(t) - k + 1)) for k in (1, 2, 3)]
    n, types = sum(counts[0].values()), len(counts[0])
    scales = []
    for shorter, longer in zip(counts, counts[1:]):
        size = [[c for c in shorter.values() if c.bit_length() == b + 1] for b in range(64)]
        scales.append(backoff_scale(np.array([len(x) for x in size]), np.array([sum(x) for x in size]), sum(c == 1 for c in longer.values())))

    def probability(before, word):
        if not before:
            return (counts[0][word,] - 0.5 if counts[0][word,] else 0.5 * types) / n
        state = counts[len(before) - 1][before]
        prior = scales[len(before) - 1] * max(state, 1) ** GROWTH
        return (counts[len(before)][*before, word] + prior * probability(before[1:], word)) / (state + prior)

    return counts[0], n, types, probability


def brute(rows):
    one, n, types, probability = model(trained(rows))
    out = []
    for d, t in rows:
        text = words(t)
        total = sum(log10(probability(tuple(text[max(0, i - 2):i]), w)) for i, w in enumerate(text))
        out.append((d, len(text), sum(one[w,] > 0 for w in text), n, sum(log10((one[w,] + 0.5) / (n + 0.5 * (types + 1))) for w in text), total))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = [f"{'wW'[i % 2]}ord{i}" for i in range(60)]
    rows = [(i * 3, " ".join(rng.choices(vocabulary[:20 + i % 41], k=rng.randrange(60)))) for i in range(150)]
    return rows + [(9001, "never seen WORDS here"), (9002, None), (9003, ""), (9004, " \n"), (9006, "word1 " * 300000), (None, "word2 été"), (3, rows[1][1])]


def test_same_as_plain_counting(spark, rows):
    docs = spark.createDataFrame([(d, t, "x", 1) for d, t in rows], SCHEMA).repartition(5)
    got = sorted((tuple(r) for r in score(docs, F.col("doc_id") % 5 == 1, docs_per_group=20, docs_per_slot=30).drop("held_out").collect()), key=str)
    assert len(got) == len(rows)
    for a, b in zip(got, brute(rows)):
        assert a[:4] == b[:4] and isclose(a[4], b[4], rel_tol=1e-9) and isclose(a[5], b[5], rel_tol=1e-9), (a, b)


def test_probabilities_add_up_to_one(rows):
    one, _, _, probability = model(trained(rows))
    for before in [(), (b"word1",), (b"word1", b"word2"), (b"word1", b"new"), (b"new", b"word3")]:
        assert isclose(sum(probability(before, w) for w, in [*one, (b"unknown",)]), 1, rel_tol=1e-9)


def test_pieces_of_long_texts_know_the_words_before(monkeypatch):
    texts = pa.array(["a b", "c d e f g " * 40, None, "", "h", "i j " * 50])
    whole = [np.concatenate(x) for x in zip(*((*found, rows) for found, rows in ngrams(texts)))]
    monkeypatch.setattr(tokens.token_pieces, "__defaults__", (16,))
    pieces = list(ngrams(texts))
    assert len(pieces) > 20
    for a, b in zip(whole, (np.concatenate(x) for x in zip(*((*found, rows) for found, rows in pieces)))):
        assert (a == b).all()


def test_context_helps_on_unseen_texts(spark):
    """Made-up text in which each word mostly decides the next but one."""
    rng = random.Random(1)

    def text():
        out = [rng.randrange(30), rng.randrange(30)]
        while len(out) < 80:
            out.append((out[-2] * 7 + out[-1]) % 30 if rng.random() < 0.9 else rng.randrange(30))
        return " ".join(f"w{x}" for x in out)

    docs = spark.createDataFrame([(i, text(), "x", 1) for i in range(300)], SCHEMA)
    sums = score(docs, F.col("doc_id") % 5 == 1).where("held_out").agg(F.sum("n_tokens"), F.sum("base_score"), F.sum("score")).first()
    assert sums[2] / sums[0] > -0.7 and sums[1] / sums[0] < -1.4


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a b", "x", 1)], SCHEMA)
    only = score(docs, F.lit(True)).first()
    assert (only.n_tokens, only.n_known, only.train_tokens, only.score) == (3, 0, 0, 0)
    assert score(docs.limit(0), F.lit(True)).count() == 0

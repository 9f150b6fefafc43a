import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from cinebias.llm import ranked_search
from cinebias.llm.ranked_search import TERMS, search
from cinebias.llm.tokens import hashed_tokens, token_pieces

WORDS = ["the", "The", "Été", "été", "x1", "naïve", "ab", "12", "日本", "rare", *(f"w{i}" for i in range(60))]


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower().decode())


def brute(docs, items, k):
    """(item_id, rank, doc_id, score), every document scored for every item."""
    counted = [(d, Counter(terms(t))) for d, t in docs if d is not None and terms(t)]
    n, total = len(counted), sum(c.total() for _, c in counted)
    holders = Counter(t for _, c in counted for t in c)
    out = []
    for item, text in items:
        scores = []
        for d, c in counted:
            m = 75 + 25 * c.total() * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holders[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text))
            scores.append((-score, d))
        out += [(item, rank, d, -s) for rank, (s, d) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return out


def rows():
    rng = random.Random(5)
    text = lambda n: " ".join(rng.choices(WORDS, range(len(WORDS), 0, -1), k=n))
    docs = [(i * 7 % 301, text(rng.choice([1, 3, 20, 200]))) for i in range(300)]
    docs += [(400 + i, "rare naïve words_w3-w4") for i in range(40)]  # ties
    docs += [(500, None), (501, ""), (502, " .,\n"), (None, "rare"), (503, text(60_000)), docs[0], docs[0]]
    items = [(i, text(n)) for i, n in enumerate([1, 2, 5, 30, 30])] + [(10, "rare rare w3"), (11, None), (12, "nowhere"), (None, "Rare"), (10, "w5")]
    return docs, items


@pytest.mark.parametrize("block_terms", [20_000, 30])
def test_matches_brute_force(spark, monkeypatch, block_terms):
    monkeypatch.setattr(ranked_search, "_QUERY_TERMS", block_terms)
    docs, items = rows()
    found = search(spark.createDataFrame([(d, t, 1) for d, t in docs], "doc_id LONG, text STRING, score INT"), spark.createDataFrame([(*i, 2) for i in items], "item_id LONG, text STRING, doc_id INT"), 10)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(brute(docs, items, 10), key=str)


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b")], "doc_id LONG, text STRING"), spark.createDataFrame([(1, "a b")], "item_id LONG, text STRING")
    assert search(docs.limit(0), items).count() == search(docs, items.limit(0)).count() == 0


def test_long_texts_are_cut_between_tokens():
    texts = ["short one", "word, " * 500 + "x" * 700 + " end", None, "", "last"]
    whole = [hashed_tokens(np.frombuffer((t or "").encode(), np.uint8), np.array([0, len(t or "")]), TERMS)[0] for t in texts]
    pieces = list(token_pieces(pa.array(texts), TERMS, block_bytes=100))
    assert max(len(h) for h, _ in pieces) < 30
    hashes, rows = np.concatenate([h for h, _ in pieces]), np.concatenate([r for _, r in pieces])
    assert all(np.array_equal(hashes[rows == i], w) for i, w in enumerate(whole))

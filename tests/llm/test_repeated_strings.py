import random
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from cinebias.llm import repeated_strings
from cinebias.llm.repeated_strings import COVER, PERIOD, remove_repeated


def brute(rows, length):
    texts = [(t or "").encode() for _, t in rows]
    seen = Counter(t[i:i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for (doc, _), text in zip(rows, texts):
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        out.append((doc, len(text), sum(gone), sum(gone[i] and not gone[i - 1] for i in range(1, len(gone))) + sum(gone[:1]), bytes(b for b, g in zip(text, gone) if not g)))
    return sorted(out, key=str)


def test_cover_has_every_difference():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@pytest.mark.parametrize("length", [140, 400])
def test_same_as_counting_all_strings(spark, length):
    rng = random.Random(length)
    noise = lambda n: "".join(rng.choices("abcé ", k=n))
    shared = [noise(n) for n in (length - 80, length, length + 1, 2 * length, 1500)]
    rows = [(i * 7, "".join(rng.choice([noise(rng.randrange(300)), rng.choice(shared), rng.choice(shared)[rng.randrange(60):]]) for _ in range(rng.randrange(5)))) for i in range(60)]
    rows += [(1001, None), (1002, ""), (1003, "a" * 3000), (None, shared[-1]), (7, rows[1][1]), (1004, noise(length) * 2), (1005, noise(length - 1))]
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id LONG, text STRING, n_bytes INT").repartition(4)
    got = [(*r[:4], bytes(r[4])) for r in remove_repeated(docs, length, docs_per_group=10, docs_per_slot=15).collect()]
    assert sorted(got, key=str) == brute(rows, length)
    assert remove_repeated(docs.limit(0), length).count() == 0


def test_names_of_a_slot_are_looked_up_together(monkeypatch):
    calls = []
    monkeypatch.setattr(repeated_strings, "_among", lambda names, known: calls.append(1) or np.isin(names, known))
    messages = [repeated_strings._messages(g, [np.array([g, 7 << 40, 9 << 40], np.uint64)], 1).to_pandas() for g in range(1, 50)]
    assert len(repeated_strings._shared(pd.concat(messages), True)) == 49
    assert len(calls) == 1

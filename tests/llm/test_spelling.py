import random
from collections import Counter

import pytest

from cinebias.llm import spelling
from cinebias.llm.spelling import acceptor, one_edit_pairs, spelling_forms, words_of


def near(u, v):
    """One letter replaced, or missing in the shorter word."""
    u, v = sorted((u, v), key=len)
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v)) == 1
    return any(v[:i] + v[i + 1:] == u for i in range(len(v)))


def brute(words, factor=10):
    n = {w: c for w, c in Counter(w for w in words if w and len(w) >= 7).items() if c >= 2}
    others = {w: sorted((v for v in n if v != w and abs(len(v) - len(w)) < 2 and near(w, v)), key=lambda v: (-n[v], v)) for w in n}
    form = {w: vs[0] for w, vs in others.items() if vs and n[vs[0]] >= factor * n[w]}
    out = []
    for w in n:
        root = w
        while root in form:
            root = form[root]
        out.append((w, form.get(w), root, n[w], len(others[w]), n.get(form.get(w))))
    return out


def some_words():
    """Made-up words: a few stems with random edits, chains of forms, ties, and very long ones."""
    rng = random.Random(2)
    stems = ["".join(rng.choices("abé", k=k)) for k in (7, 7, 8, 12, 20)]
    words = []
    for _ in range(250):
        w = rng.choice(stems)
        for _ in range(rng.randint(0, 2)):
            i = rng.randrange(len(w))
            w = w[:i] + rng.choice(["", "a", "b", "é", w[i] + "a"]) + w[i + 1:]
        words += [w] * rng.choice([1, 2, 3, 30, 400])
    for k, n in enumerate([2, 20, 200, 2000, 20000]):  # each the form of the one before
        words += ["chained" + "x" * k + "end"] * n
    long = "y" * 900
    return words + [long, long, long[:450] + "z" + long[450:], long[:450] + "z" + long[450:]] + [long + "q"] * 30 + [None, "", "short", "short"]


@pytest.mark.parametrize("group", [2000, 3])
def test_matches_brute_force(spark, monkeypatch, group):
    monkeypatch.setattr(spelling, "_GROUP", group)
    words = some_words()
    got = spelling_forms(spark.createDataFrame([(w, 1) for w in words], "word STRING, n INT")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(brute(words), key=str)


def test_words_of_texts(spark):
    docs = spark.createDataFrame([(1, "ÀÉTÉÿabc été-Wonderful123wonderful_x", "w"), (None, "letters", "w"), (3, None, "w"), (4, "", "w")], "doc_id LONG, text STRING, word STRING")
    assert sorted(map(tuple, words_of(docs).collect()), key=str) == [(1, "wonderful"), (1, "wonderful"), (1, "ÀÉtÉÿabc"), (None, "letters")]
    assert spelling_forms(words_of(docs.limit(0))).count() == 0


def test_acceptor_shares_word_ends():
    first, arcs = acceptor(["talking", "walking", "walked", "talked"])
    assert len(arcs) == 9 and arcs[first].keys() == {"t", "w"}
    assert set(one_edit_pairs(first, arcs)) == {("talking", "walking"), ("talked", "walked")}
    assert set(one_edit_pairs(*acceptor(["aa", "aaa", "ab", ""]))) == {("aa", "aaa"), ("aa", "ab")}

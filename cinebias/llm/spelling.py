"""Group spelling variants: words one edit apart, led by the much more frequent form.

Each group of words is a minimised acceptor: equal word ends share their states.
It is composed with a transducer that makes exactly one edit, and with itself. A
path through the composition reads two words that differ by one inserted, deleted
or replaced letter.

Words meet by the state in which the edit begins. The place of the edit lies in
one half of the word, and the two words agree in the other, so each half that may
hold the edit is a partition of its own, named by the letters around it. Where
too many words share these letters, the place is narrowed to a half of the half,
and so on; at a single letter a group is no larger than twice the alphabet.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructType

from cinebias.llm.scratch import written

_KEYS = ["length", "low", "high", "around"]
_GROUP = 2000  # words that are composed at once
_SPAN = 64  # letters of a word that a composition reads


def words_of(docs: DataFrame, min_chars: int = 7) -> DataFrame:
    """(doc_id, word) for each longest run of at least ``min_chars`` letters, A-Z lower-cased.

    Letters are A-Z, a-z and U+00C0 to U+00FF. Null texts have none.
    """
    runs = F.regexp_extract_all("text", F.lit(f"[A-Za-zÀ-ÿ]{{{min_chars},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", string.ascii_uppercase, string.ascii_lowercase).alias("word"))


def acceptor(words: list[str]) -> tuple[int, list[dict[str, int]]]:
    """The minimised acceptor of some words: its first state, and each state's arcs; an arc '' ends a word."""
    known, arcs = {}, []

    def state(ends: list[str]) -> int:
        following = {}
        for end in ends:
            following.setdefault(end[:1], []).append(end[1:])
        own = tuple(sorted((letter, state(rest) if letter else -1) for letter, rest in following.items()))
        if own not in known:
            known[own] = len(arcs)
            arcs.append(dict(own))
        return known[own]

    return state(words), arcs


def one_edit_pairs(first: int, arcs: list[dict[str, int]]) -> Iterator[tuple[str, str]]:
    """Every two accepted words that differ by one replaced or, in the second, one inserted letter; each pair once."""
    def equal(p: int, q: int, u: str, v: str, without: str | None = None) -> Iterator[tuple[str, str]]:
        for letter, state in arcs[p].items():
            if letter != without and letter in arcs[q]:
                if letter:
                    yield from equal(state, arcs[q][letter], u + letter, v + letter)
                else:
                    yield u, v

    open_ = [(first, "")]
    while open_:
        p, read = open_.pop()
        for letter, q in arcs[p].items():
            if letter:
                yield from equal(p, q, read, read + letter, letter)
                for other, r in arcs[p].items():
                    if other > letter:
                        yield from equal(q, r, read + letter, read + other)
                open_.append((q, read + letter))


_PAIRS = ArrayType(StructType().add("word", StringType()).add("n", LongType()).add("other", StringType()).add("other_n", LongType()))


@F.pandas_udf(_PAIRS)
def _pairs(words: pd.Series, counts: pd.Series, length: pd.Series, low: pd.Series, high: pd.Series) -> pd.Series:
    """The one-edit pairs in each group of words whose edit lies between ``low`` and ``high``."""
    def pairs(own, numbers, length, low, high):
        middles = {w[low:len(w) - length + high]: (w, n) for w, n in zip(own, numbers)}
        for u, v in one_edit_pairs(*acceptor(list(middles))):
            # Longer pairs belong to groups of that length, and an edit at the very end to the next range.
            if len(u) == high - low and (high == length or not v.startswith(u)):
                yield (*middles[u], *middles[v])
                yield (*middles[v], *middles[u])

    return pd.Series([list(pairs(*row)) for row in zip(words, counts, length, low, high)], dtype=object)


def _keyed(rows: DataFrame, *places: Column) -> DataFrame:
    """A row for each range (length, low, high) in which a word may be edited, with the letters around it."""
    return (rows.select("word", "n", F.explode(F.array(*places)).alias("place")).select("word", "n", "place.*").where("low < high")
            .withColumn("around", F.expr("concat(left(word, low), '\\n', right(word, length - high))")))


def near_words(words: DataFrame, min_chars: int = 7) -> DataFrame:
    """(word, n, other, other_n) for every two words one edit apart, in both directions.

    ``words`` (word, n) are distinct and have at least ``min_chars`` letters.
    """
    def place(length, low, high):
        return F.struct(length.cast("int").alias("length"), low.cast("int").alias("low"), high.cast("int").alias("high"))

    size, none = F.char_length("word"), F.lit(0)
    half = [[place(n, none, F.floor(n / 2)), place(n, F.floor(n / 2), n)] for n in (size, size - 1)]
    rows = _keyed(words.where(size == min_chars), *half[0]).unionAll(_keyed(words.where(size > min_chars), *half[0], *half[1]))
    found = None
    while True:
        rows = written(rows, "edit-places")
        shared = written(rows.groupBy(*_KEYS).agg(F.count("*").alias("words"), F.min(F.char_length("word") - F.col("length")).alias("longer"))
                         .where("words > 1 and longer = 0").drop("longer"), "shared-places")
        small = (F.col("high") - F.col("low") == 1) | ((F.col("words") <= _GROUP) & (F.col("high") - F.col("low") <= _SPAN))
        groups = (rows.join(shared.where(small), _KEYS).groupBy(*_KEYS).agg(F.collect_list(F.struct("word", "n")).alias("of"))
                  .select(F.explode(_pairs("of.word", "of.n", "length", "low", "high")).alias("pair")).select("pair.*"))
        found = groups if found is None else found.unionAll(groups)
        large = shared.where(~small)
        if large.isEmpty():
            return found
        length, low, high = F.col("length"), F.col("low"), F.col("high")
        middle = F.floor((low + high) / 2)
        rows = _keyed(rows.join(large, _KEYS).drop("around"), place(length, low, middle), place(length, middle, high))


def spelling_forms(words: DataFrame, min_chars: int = 7, min_count: int = 2, factor: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n of every word that occurs often enough.

    ``words`` has a row for each occurrence of a ``word``; null and shorter ones don't
    count, and further columns are ignored. n is how often the word occurs and n_near
    how many words are one edit away. The most frequent of them (of equally frequent
    ones the first in code-point order) is the word's form if it occurs at least
    ``factor`` times as often. root follows forms to the last one, and is the word
    itself if it has none.
    """
    if factor < 2:
        raise ValueError("factor must be at least 2, so that forms don't lead in a circle")
    counted = written(words.where(F.char_length("word") >= min_chars).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count), "words")
    best = (near_words(counted, min_chars).groupBy("word", "n").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("best")))
    leads = -F.col("best.less") >= factor * F.col("n")
    near = written(best.select("word", "n_near", F.when(leads, F.col("best.other")).alias("form"), F.when(leads, -F.col("best.less")).alias("form_n")), "near-words")
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each round doubles the steps that a root is away
        roots = written(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        if roots.join(further, "root", "left_semi").isEmpty():
            break
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return (counted.join(near, "word", "left").join(roots, "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))

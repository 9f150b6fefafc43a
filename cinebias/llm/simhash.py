"""Near-duplicate groups by SimHash fingerprints that differ in a few bits.

A 64-bit fingerprint is read as a ring of eight bytes. If two fingerprints
differ in at most ``max_bits`` bits, then from some byte on, every run of l
consecutive bytes differs in at most ``max_bits * l / 8`` bits (the pigeonring
principle). The first bytes of that run allow no difference, the next ones a
single one, and together they give the join keys. Pairs must then pass the whole
chain of budgets and the full distance.

Equal fingerprints are merged first, so copies never meet each other. A key that
very many different fingerprints share isn't paired at all: its fingerprints are
linked through the bit patterns between them, whose number grows with the
fingerprints and not with their square.
"""

from __future__ import annotations

from itertools import combinations
from math import ceil

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinebias.llm.components import components
from cinebias.llm.scratch import written

BYTES = 8
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_SHINGLES_AT_ONCE = 1 << 17


def fingerprint(text: str | None, words: int = 3, seed: int = 42) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit integer; 0 if it has no words."""
    tokens = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not tokens:
        return 0
    if len(tokens) < words:
        tokens = [b" ".join(tokens)]
        words = 1
    n = len(tokens) - words + 1
    counts = np.zeros((BYTES, 256), np.int64)
    columns = np.arange(BYTES) * 256
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, _SHINGLES_AT_ONCE):
        parts = tokens[at:at + _SHINGLES_AT_ONCE + words - 1]
        shingles = map(b" ".join, zip(*(parts[i:] for i in range(words))))
        hashes = np.array([digest(s, seed) for s in shingles], np.uint64)
        cells = hashes.view(np.uint8).reshape(-1, BYTES) + columns
        counts += np.bincount(cells.ravel(), minlength=BYTES * 256).reshape(BYTES, 256)
    bits = (2 * (counts @ _BITS) > n).ravel()
    return int(np.packbits(bits, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int = 3, seed: int = 42) -> DataFrame:
    """(doc_id, fingerprint) of every row, whole texts."""
    @F.pandas_udf("long")
    def of(text: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words, seed) for t in text], dtype="int64")

    return docs.select("doc_id", of("text").alias("fingerprint"))


def _byte(value: Column, at: int) -> Column:
    return F.shiftrightunsigned(value, 8 * (at % BYTES)).bitwiseAND(F.lit(255))


def _keys(value: Column, max_bits: int) -> Column:
    """One long per start of the ring and choice of the byte that may differ."""
    exact = min(BYTES, ceil(BYTES / max_bits) - 1)
    single = min(BYTES, ceil(2 * BYTES / max_bits) - 1)
    keys = []
    for start in range(BYTES):
        for choice, tail in enumerate(combinations(range(exact, single), max(0, single - exact - 1))):
            key = F.lit(start * BYTES + choice).cast("long")
            for at in (*range(exact), *tail):
                key = F.shiftleft(key, 8).bitwiseOR(_byte(value, start + at))
            keys.append(key)
    return F.array(*keys)


def _chain(a: Column, b: Column, max_bits: int) -> Column:
    """True if some run of bytes stays within its share of the budget at every length."""
    differ = a.bitwiseXOR(b)
    starts = F.lit(False)
    for start in range(BYTES):
        total, fits = F.lit(0), F.lit(True)
        for length in range(1, BYTES + 1):
            total = total + F.bit_count(_byte(differ, start + length - 1))
            if max_bits * length // BYTES < max_bits * (length + 1) // BYTES or length == BYTES:
                fits = fits & (total <= max_bits * length // BYTES)
        starts = starts | fits
    return starts


def _flips(bits: int) -> list[int]:
    """All patterns of at most so many set bits, as signed 64-bit integers."""
    masks = [sum(1 << i for i in c) for n in range(bits + 1) for c in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _between(crowd: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all fingerprints of ``crowd`` within max_bits of each other.

    Two such fingerprints have a pattern between them that is half the distance
    from one. At each pattern, the smallest near fingerprint is linked to all
    others there, which are within max_bits of it.
    """
    def reach(bits):
        flips = F.explode(F.array(*map(F.lit, _flips(bits)))) if bits < 2 else F.explode(F.from_json(F.lit(str(_flips(bits))), "array<long>"))
        return crowd.select("f", flips.alias("flip")).select("f", F.col("f").bitwiseXOR(F.col("flip")).alias("z"))

    near = reach(max_bits // 2).groupBy("z").agg(F.min("f").alias("a"))
    return reach(max_bits - max_bits // 2).join(near, "z").where("f <> a").select("a", F.col("f").alias("b")).distinct()


def links(prints: DataFrame, max_bits: int = 3, crowd: int = 500) -> DataFrame:
    """Links (a, b) that connect all fingerprints ``f`` (distinct) within ``max_bits`` bits.

    Pairs are compared for keys with at most ``crowd`` fingerprints; those of
    larger keys are linked through the patterns between them. Either way two
    fingerprints end up connected exactly if steps of at most max_bits join them.
    """
    if not 0 <= max_bits <= 4:
        raise ValueError("max_bits must be from 0 to 4")
    if max_bits == 0:
        return prints.select(F.col("f").alias("a"), F.col("f").alias("b")).where("false")
    keyed = written(prints.select("f", F.explode(_keys(F.col("f"), max_bits)).alias("key")), "keys")
    sizes = keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    shared = written(sizes, "shared")
    some = keyed.join(shared.where(F.col("n") <= crowd), "key")
    left, right = some.select("key", F.col("f").alias("a")), some.select("key", F.col("f").alias("b"))
    a, b = F.col("a"), F.col("b")
    near = (a < b) & (F.bit_count(a.bitwiseXOR(b)) <= max_bits) & _chain(a, b, max_bits)
    found = left.join(right, "key").where(near).select("a", "b")
    crowded = shared.where(F.col("n") > crowd)
    if not crowded.isEmpty():
        found = found.unionAll(_between(written(keyed.join(crowded, "key").select("f").distinct(), "crowd"), max_bits))
    return found


def near_duplicates(docs: DataFrame, words: int = 3, max_bits: int = 3, seed: int = 42) -> DataFrame:
    """doc_id, fingerprint (long) and component_id of every document.

    component_id is the smallest doc_id that steps of at most ``max_bits``
    differing bits reach. Null, empty and blank texts have fingerprint 0 and are
    linked like all others. Rows without a doc_id are left out; repeated rows are
    each returned. Further columns of ``docs`` are ignored.
    """
    marked = written(fingerprints(docs.where(F.col("doc_id").isNotNull()), words, seed), "fingerprints")
    heads = written(marked.groupBy(F.col("fingerprint").alias("f")).agg(F.min("doc_id").alias("head")), "heads")
    roots = written(components(links(heads.select("f"), max_bits)), "roots")
    placed = heads.join(roots, heads["f"] == roots["node"], "left").select("f", "head", F.coalesce("root", "f").alias("root"))
    joined = roots.select("root").distinct().join(placed, "root").groupBy("root").agg(F.min("head").alias("first"))
    groups = placed.join(joined, "root", "left").select("f", F.coalesce("first", "head").alias("component_id"))
    return marked.join(groups, marked["fingerprint"] == groups["f"]).select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, words: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` without the near-copies: the document with the smallest id of each group stays.

    Rows without a doc_id stay, as they can't be compared by id.
    """
    copies = near_duplicates(docs, words, max_bits).where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The fingerprint and near-duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")

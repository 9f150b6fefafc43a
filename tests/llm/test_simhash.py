import random

import pytest
import xxhash
from pyspark.sql import functions as F

from cinebias.llm.components import components
from cinebias.llm.simhash import fingerprint, keep_one_per_group, links, near_duplicates


def roots(nodes, near):
    """Smallest reachable node of each node, by plain search."""
    root = {}
    for start in sorted(nodes):
        if start not in root:
            stack = [start]
            while stack:
                x = stack.pop()
                if x not in root:
                    root[x] = start
                    stack += [y for y in nodes if y not in root and near(x, y)]
    return root


def signed(x):
    return x - (1 << 64) if x >> 63 else x


def crowd_of(n, seed):
    """Random fingerprints and some a few flipped bits away from each."""
    rng = random.Random(seed)
    out = set()
    for _ in range(n):
        x = rng.getrandbits(64)
        for _ in range(rng.randrange(6)):
            out.add(signed(x))
            for bit in rng.sample(range(64), rng.randrange(1, 6)):
                x ^= 1 << bit
    return out


@pytest.mark.parametrize("max_bits,crowd", [(0, 500), (1, 500), (2, 500), (3, 500), (4, 500), (3, 1), (2, 1)])
def test_links_connect_what_brute_force_connects(spark, max_bits, crowd):
    prints = crowd_of(60, max_bits)
    frame = spark.createDataFrame([(x,) for x in prints], "f LONG")
    near = lambda a, b: ((a ^ b) & (2**64 - 1)).bit_count() <= max_bits
    found = {(r.a, r.b) for r in links(frame, max_bits, crowd).collect()}
    assert all(near(a, b) for a, b in found)
    got = {r.node: r.root for r in components(spark.createDataFrame(list(found), "a LONG, b LONG")).collect()}
    assert {x: got.get(x, x) for x in prints} == roots(prints, near)


def test_components_of_a_long_path(spark):
    path = spark.range(300).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r.root for r in components(path).collect()} == {0}


def test_fingerprint_follows_its_definition():
    text = "The  cat\tsat on\nthe mat the cat sat É"
    words = text.encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(len(words) - 2)]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert fingerprint(text) == signed(expected)
    assert fingerprint("Two words") == signed(xxhash.xxh64_intdigest(b"two words", 42))
    assert fingerprint(None) == fingerprint(" \n ") == 0


def test_groups_and_odd_rows(spark):
    words = [f"w{i * i}" for i in range(400)]
    near = words[:200] + ["other"] + words[201:]
    rows = [(5, " ".join(words)), (3, " ".join(near)), (9, " ".join(words)), (7, None), (6, ""), (8, "quite different text here"), (None, "x")]
    docs = spark.createDataFrame([(d, t, "c", 1) for d, t in rows], "doc_id LONG, text STRING, root STRING, f LONG")
    groups = {r.doc_id: r.component_id for r in near_duplicates(docs).collect()}
    apart = (fingerprint(rows[0][1]) ^ fingerprint(rows[1][1])) & (2**64 - 1)
    assert groups == {5: 3 if apart.bit_count() <= 3 else 5, 3: 3, 9: 3 if apart.bit_count() <= 3 else 5, 7: 6, 6: 6, 8: 8}
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {None, 8, 6} | {groups[5], 3}
    assert near_duplicates(docs.limit(0)).count() == 0

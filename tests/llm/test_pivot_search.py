import random
from math import floor, inf, nan

import pytest
from pyspark.sql import functions as F

from cinebias.llm.pivot_search import top_products, whole_steps


def brute(vectors, k):
    out = []
    for q, a in vectors.items():
        if q % 3 == 0:
            scored = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in vectors.items() if i != q)
            out += [(q, rank, i, -s) for rank, (s, i) in enumerate(scored[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("size,k,block", [(1, 5, 16), (400, 5, 64), (30, 40, 16), (2**20, 3, 64), (2**29, 4, 32)])
def test_same_as_comparing_all(spark, size, k, block):
    rng = random.Random(size)
    vectors = {i: [rng.randrange(-size, size + 1) + (i % 7) * (j < 2) for j in range(5)] for i in rng.sample(range(1000), 150 if k < 40 else 20)}
    vectors |= {2000 + i: [1, 1, 1, 1, 1] for i in range(30)} if k < 40 else {}
    frame = spark.createDataFrame(list(vectors.items()), "vec_id LONG, vector ARRAY<LONG>")
    got = top_products(frame, F.col("vec_id") % 3 == 0, k=k, block=block).collect()
    assert sorted(map(tuple, got)) == brute(vectors, k)


def test_odd_rows(spark):
    rows = [(0, [0.5, -0.01]), (1, [1.0, 1.0]), (1, [1.0, 1.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [inf, 1.0]), (6, [2.0]), (None, [1.0, 1.0]), (7, [])]
    frame = spark.createDataFrame(rows, "vec_id LONG, x ARRAY<FLOAT>").select("vec_id", whole_steps(F.col("x")).alias("vector"), F.lit(1).alias("score"))
    got = sorted(map(tuple, top_products(frame, F.col("vec_id") == 0).collect()))
    assert got == [(0, 1, 6, 32 * 128), (0, 2, 1, 32 * 64 + floor(-0.64) * 64), (0, 3, 7, 0)]
    assert top_products(frame.limit(0), F.lit(True)).count() == 0


def test_large_components(spark):
    rows = [(0, [5_000_000.0, 1.0]), (1, [5_000_000.0, -1.0]), (2, [-4e6, 0.0])]
    steps = lambda rows: spark.createDataFrame(rows, "vec_id LONG, x ARRAY<DOUBLE>").select("vec_id", whole_steps(F.col("x")).alias("vector"))
    got = sorted(map(tuple, top_products(steps(rows), F.col("vec_id") == 0).collect()))
    assert got == [(0, 1, 1, 320_000_000**2 - 64**2), (0, 2, 2, -320_000_000 * 256_000_000)]
    with pytest.raises(ValueError, match="too large"):
        top_products(steps([*rows, (3, [1e30, 0.0])]), F.col("vec_id") == 0)

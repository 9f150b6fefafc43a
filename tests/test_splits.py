"""Laws of the stratified splits."""

import math
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cinebias.operators import splits
from cinebias.plans.common import Inputs


def exact_ceil(fraction, n):
    return math.ceil(Decimal(str(fraction)) * n)


@pytest.fixture(scope="module")
def usable(spark, sf_small):
    return Inputs(spark, sf_small, "split-tests").usable_ratings()


def test_quota_per_stratum(usable):
    flagged = splits.stratified_sample(usable, 0.1, 1)
    counts = flagged.groupBy("stratum").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum(F.col("sampled").cast("int")).alias("k")).collect()
    assert sum(r["n"] for r in counts) == usable.count()
    for r in counts:
        assert r["k"] == exact_ceil(0.1, r["n"])


def test_sample_ignores_order_and_partitioning(usable):
    def sampled(frame):
        rows = splits.stratified_sample(frame, 0.2, 7).where("sampled").drop("sampled").collect()
        return Counter(tuple(r) for r in rows)

    assert sampled(usable) == sampled(usable.repartition(5).orderBy(F.rand(3)))


def test_hot_group_of_copies(spark, monkeypatch):
    # Made-up ratings: one rating repeated 50 times next to 10 distinct ones.
    monkeypatch.setattr(splits, "EXPAND_CHUNK", 7)
    rows = [(1, 1, 4.0, 100)] * 50 + [(i, 2, 4.0, 100 + i) for i in range(10)]
    frame = spark.createDataFrame(rows, "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT")
    for fraction in (0.05, 0.3, 0.5, 0.77, 0.95):
        out = splits.stratified_sample(frame, fraction, 3, digits=1).collect()
        assert Counter(tuple(r)[:4] for r in out) == Counter(rows)
        assert sum(r["sampled"] for r in out) == exact_ceil(fraction, 60)


def test_one_row_stratum_is_sampled(spark):
    # Ratings 1..5 cut at 1, 2, 3, 4, 5: strata 2, 3 and 4 hold one row each.
    frame = spark.createDataFrame([(i, i, float(i), i) for i in range(1, 6)],
                                  "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT")
    out = splits.stratified_sample(frame, 0.1, 1).collect()
    assert sorted(r["rating"] for r in out if r["sampled"] and r["stratum"] > 1) == [3.0, 4.0, 5.0]
    assert sum(r["sampled"] for r in out if r["stratum"] == 1) == 1


def test_rating_strata(spark, usable):
    strata = splits.rating_strata(usable).orderBy("stratum").collect()
    assert sum(r["n"] for r in strata) == usable.count()
    assert all(a["upper"] == b["lower"] for a, b in zip(strata, strata[1:]))


def test_holdout_laws(spark, sf_small):
    job = Inputs(spark, sf_small, "split-laws")
    rows = job.usable_rated()
    split = job.holdout()
    key = ["user_id", "movie_id", "rating", "ts"]
    assert Counter(tuple(r) for r in split.select(*key).collect()) == \
        Counter(tuple(r) for r in rows.select(*key).collect())
    dev, val = job.dev(), job.validation()
    assert val.join(dev.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert val.join(dev.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0
    inner = job.train_test()
    assert inner.count() == dev.count()
    train, test = job.train(), job.test()
    assert test.join(train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert test.join(train.select("movie_id").distinct(), "movie_id", "left_anti").count() == 0


def test_approx_holdout(spark, data_dir):
    rows = Inputs(spark, f"{data_dir}/sf0.01", "approx-split").usable_ratings()
    n, k = (splits.approx_sample(rows, 0.1, 1).agg(F.count("*"), F.sum(F.col("sampled").cast("int"))).first())
    assert abs(k - 0.1 * n) <= 5 * math.sqrt(0.09 * n) + 1
    split = splits.approx_holdout(rows).cache()
    dev, validation = (split.where(F.col("split") == name) for name in ("dev", "validation"))
    assert split.count() == n
    for key in ("user_id", "movie_id"):
        assert validation.join(dev.select(key), key, "left_anti").count() == 0
    again = splits.approx_holdout(rows.repartition(7, "ts"))
    assert again.exceptAll(split).count() == 0


def test_replaced_ratings_get_a_new_split(spark, sf_small, tmp_path):
    for name in ("ratings", "movies"):
        spark.read.parquet(f"{sf_small}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    before = Inputs(spark, str(tmp_path), "replaced").holdout().count()
    fewer = spark.read.parquet(f"{sf_small}/ratings.parquet").where("rating is not null").limit(500)
    fewer.write.mode("overwrite").parquet(f"{tmp_path}/ratings.parquet")
    spark.catalog.refreshByPath(str(tmp_path))
    assert before > 500 and Inputs(spark, str(tmp_path), "replaced").holdout().count() == 500


def test_digests_are_not_worked_out_again_in_filters(spark, tmp_path):
    def keep(name, frame):
        frame.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    rows = spark.range(1000).selectExpr("id % 50 AS user_id", "id % 7 AS movie_id", "(id % 10 + 1) / 2D AS rating", "id AS ts")
    plan = splits.stratified_sample(rows, 0.1, 1, materialize=keep)._jdf.queryExecution().optimizedPlan().toString()
    assert "md5(" in plan
    assert not [line for line in plan.splitlines() if "Filter" in line and "md5(" in line]


def test_only_boundary_rows_need_their_digest_again(spark, tmp_path):
    plans = {}

    def keep(name, frame):
        plans[name] = frame._jdf.queryExecution().optimizedPlan().toString()
        frame.write.parquet(f"{tmp_path}/{name}")
        return spark.read.parquet(f"{tmp_path}/{name}")

    rows = spark.range(1000).selectExpr("id % 50 AS user_id", "id % 7 AS movie_id", "(id % 10 + 1) / 2D AS rating", "id AS ts")
    plans["flagged"] = splits.stratified_sample(rows, 0.1, 1, materialize=keep)._jdf.queryExecution().optimizedPlan().toString()
    assert [name for name, text in plans.items() if "md5(" in text] == ["sample_rows", "flagged"]
    assert sum("md5(" in line for line in plans["flagged"].splitlines()) == 1

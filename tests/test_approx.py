"""The approximate queries stay within their stated error bounds."""

import os

from pyspark.sql import functions as F

from cinebias.operators.quality import approx_distinct_counts
from cinebias.plans import jobs


def test_distinct_counts_within_two_percent(spark, data_dir):
    ratings = spark.read.parquet(os.path.join(data_dir, "sf0.01", "ratings.parquet"))
    est = {r["measure"]: r["estimate"] for r in approx_distinct_counts(ratings).collect()}
    exact = ratings.agg(F.countDistinct("user_id").alias("users"), F.countDistinct("movie_id").alias("movies"),
                        F.countDistinct("user_id", "movie_id").alias("pairs")).first().asDict()
    for name, value in exact.items():
        assert abs(est[name] - value) <= 0.02 * value


def test_quartiles_within_rank_error(spark, data_dir):
    base = os.path.join(data_dir, "sf0.01")
    ratings = spark.read.parquet(os.path.join(base, "ratings.parquet")).where("rating IS NOT NULL")
    n = ratings.count()
    rows = sorted(jobs.approx_rating_quartiles(spark, base).collect(), key=lambda r: r["q"])
    assert [r["q"] for r in rows] == [0.25, 0.5, 0.75]
    assert rows[0]["value"] <= rows[1]["value"] <= rows[2]["value"]
    for r in rows:
        below = ratings.where(F.col("rating") < r["value"]).count()
        at_or_below = ratings.where(F.col("rating") <= r["value"]).count()
        assert below <= r["q"] * n + 0.001 * n
        assert at_or_below >= r["q"] * n - 0.001 * n
        assert ratings.where(F.col("rating") == r["value"]).count() > 0

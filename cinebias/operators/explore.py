"""Profiles of the ratings and of fitted effects.

These are the tables behind the exploratory charts: the distribution of
movie effects, the deviation of each release year from the overall mean, and
the mean rating of each genre string.  Each one is a grouped aggregate; the
ordered outputs rank an aggregated table that is as large as the number of
groups (movies, years or genre strings), never the ratings themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scores are compared after rounding to 9 places, so summation noise in the
# last bits cannot reorder ties.
RANK_DIGITS = 9
# An effect within this distance of a bin edge counts as on the edge.
EDGE_TOLERANCE = 1e-9


def effect_histogram(effects: DataFrame, width: float = 0.1, value: str = "effect") -> DataFrame:
    """bin, centre and n for bins centred on multiples of ``width``, closed on the right.

    Bin b holds width*(b - 0.5) < x <= width*(b + 0.5).  Every bin from the
    lowest to the highest occupied one appears, empty ones with n = 0.
    """
    shift = 0.5 + EDGE_TOLERANCE / width
    binned = effects.where(F.col(value).isNotNull()).select(
        F.ceil(F.col(value) / F.lit(width) - F.lit(shift)).cast("bigint").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    span = counts.agg(F.min("bin").alias("lo"), F.max("bin").alias("hi"))
    bins = span.where(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("bin"))
    return (bins.join(counts, "bin", "left")
            .select("bin", (F.col("bin") * F.lit(width)).alias("centre"),
                    F.coalesce("n", F.lit(0)).cast("bigint").alias("n")))


def effect_summary(effects: DataFrame, value: str = "effect") -> DataFrame:
    """n_movies, the unweighted mean effect and its sample standard deviation."""
    return effects.agg(F.count(F.lit(1)).alias("n_movies"),
                       F.avg(value).alias("mean_effect"),
                       F.stddev_samp(value).alias("sd_effect"))


def _mean_ratings(rows: DataFrame, key: str, catalog: DataFrame | None) -> DataFrame:
    """n and mean_rating per value of a movie attribute.

    With ``catalog`` the ratings are summed per movie first, so that it joins
    one row per movie; otherwise ``rows`` hold the attribute themselves.
    """
    by = key if catalog is None else "movie_id"
    sums = rows.groupBy(by).agg(F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n"))
    if catalog is not None:
        sums = sums.join(catalog.select("movie_id", key), "movie_id", "left").groupBy(key).agg(
            F.sum("_sum").alias("_sum"), F.sum("_n").alias("_n"))
    return sums.select(key, F.col("_n").alias("n"), (F.col("_sum") / F.col("_n")).alias("mean_rating"))


def year_deviation(rated: DataFrame, mu: float | None = None, catalog: DataFrame | None = None) -> DataFrame:
    """Per release year: n, mean rating and its deviation from ``mu``.

    ``mu`` defaults to the mean of all input ratings; a NULL year is one group.
    """
    rows = rated.where(F.col("rating").isNotNull())
    per_year = _mean_ratings(rows, "year", catalog)
    if mu is None:
        mu = rows.agg(F.avg("rating")).first()[0]
    deviation = F.col("mean_rating") - F.lit(mu)
    return per_year.select("year", "n", "mean_rating", deviation.alias("deviation"))


def genre_profile(rated: DataFrame, catalog: DataFrame | None = None) -> DataFrame:
    """Per genre string: mean rating, n and rank (1 = best), the NULL group last on ties.

    Genre strings are compared whole: case, order and spaces count.
    """
    groups = _mean_ratings(rated.where(F.col("rating").isNotNull()), "genres", catalog)
    order = Window.orderBy(F.desc(F.round("mean_rating", RANK_DIGITS)),
                           F.asc_nulls_last("genres"))
    return groups.select("genres", "mean_rating", "n",
                         F.row_number().over(order).cast("int").alias("rank"))


def top_ranked(profile: DataFrame, k: int = 5) -> DataFrame:
    """The first ``k`` ranks of a ranked table."""
    return profile.where(F.col("rank") <= k).orderBy("rank")


def bottom_ranked(profile: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` highest rank numbers of a ranked table, in rank order."""
    last = F.max("rank").over(Window.partitionBy())
    return (profile.withColumn("_last", last)
            .where(F.col("rank") > F.col("_last") - k).drop("_last").orderBy("rank"))


def top_by_effect(effects: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` movies with the largest effect, ties to the smaller movie_id, with titles.

    The ordering runs as a distributed top-k (each task keeps its best ``k``),
    so only ``k`` rows ever meet in one place.
    """
    best = effects.orderBy(F.desc(F.round("effect", RANK_DIGITS)), "movie_id").limit(k)
    ranked = best.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc(F.round("effect", RANK_DIGITS)), "movie_id")).cast("int"))
    return (ranked.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select("rank", "movie_id", "title", F.col("n").cast("bigint"), "effect")
            .orderBy("rank"))

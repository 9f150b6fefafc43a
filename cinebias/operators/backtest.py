"""Testing the full model year by year: fitted on everything earlier, scored on that year.

The training sets grow from year to year, so a rating belongs to many of them.  It
is still read once per stage: every stage keeps one sum per test year, side by side,
and a rating adds to the sums of all later years.  The effects of all test years are
thus fitted together, in as many passes as a single fit takes.  Very many test years
are done in groups of ``YEARS_AT_ONCE``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinebias.functions.text import utc_day
from cinebias.operators.effects import Materialize, _keep, full_stages

YEARS_AT_ONCE = 24
_FIRST_SECOND, _LAST_SECOND = -62135596800, 253402300799  # of the years 1 and 9999
RESULT = "test_year INT, n_train BIGINT, n_test BIGINT, n_scored BIGINT, rmse DOUBLE, rmse_mean DOUBLE"


def dated(ratings: DataFrame) -> DataFrame:
    """user_id, movie_id, rating and the UTC year of every rating that has a value and a time in years 1 to 9999."""
    return (ratings.where(F.col("rating").isNotNull() & F.col("ts").between(_FIRST_SECOND, _LAST_SECOND))
            .select("user_id", "movie_id", "rating", F.year(utc_day(F.col("ts"))).alias("test_year")))


def _grouped_effects(rows: DataFrame, key: str, penalty: float) -> DataFrame:
    """``rows`` with the effect of their ``key`` in their test year taken off ``rest`` and added to ``part``."""
    effects = rows.groupBy("i", key).agg((F.sum("rest") / (F.sum("n") + penalty)).alias("_e")).select(F.col("i").alias("_i"), F.col(key).alias("_k"), "_e")
    joined = rows.join(effects, (rows["i"] == effects["_i"]) & rows[key].eqNullSafe(effects["_k"]))
    return joined.withColumns({"rest": F.col("rest") - F.col("n") * F.col("_e"), "part": F.col("part") + F.col("_e")}).drop("_i", "_k", "_e")


def _tested(rows: DataFrame, movie_sums: DataFrame, catalog: DataFrame, years: list[int], means: list[float],
            penalties: list[float], materialize: Materialize) -> DataFrame:
    """test_year, n_scored and the two errors of each of ``years``; ``means`` are those of all earlier ratings."""
    def per_year(value) -> Column:
        return F.array(*[value(i, F.col("test_year") < year, F.lit(mean)) for i, (year, mean) in enumerate(zip(years, means))])

    n, total = F.col("n"), F.col("total")
    # Rows are shuffled by key before they meet the wide sums, so a task holds those of its own keys only.
    movies = movie_sums.repartition("movie_id").groupBy("movie_id").agg(
        per_year(lambda i, earlier, mean: F.sum(F.when(earlier, n))).alias("n"),
        per_year(lambda i, earlier, mean: F.sum(F.when(earlier, total - n * mean))).alias("rest"))
    movies = materialize("backtest_movies", movies.withColumn("effects", F.zip_with("rest", "n", lambda r, m: r / (m + penalties[0]))))
    rating, own = F.col("rating"), F.col("effects")
    users = rows.repartition("user_id").join(F.broadcast(movies.select("movie_id", "effects")), "movie_id").groupBy("user_id").agg(
        per_year(lambda i, earlier, mean: F.sum(F.when(earlier, rating - mean - own[i])) / (F.count(F.when(earlier, 1)) + penalties[1])).alias("effects"))
    users = materialize("backtest_users", users)
    taken = rows.join(users, "user_id").groupBy("movie_id").agg(
        per_year(lambda i, earlier, mean: F.sum(F.when(earlier, own[i]))).alias("taken"))

    # From here on one row per movie and test year: year and genres depend on the movie alone.
    zipped = F.posexplode(F.arrays_zip("n", "rest", "effects", "taken")).alias("i", "of")
    parts = (movies.join(taken, "movie_id").select("movie_id", zipped).select("movie_id", "i", "of.*").where("n > 0")
             .select("movie_id", "i", "n", (F.col("rest") - F.col("n") * own - F.col("taken")).alias("rest"), own.alias("part"))
             .join(catalog.select("movie_id", "year", "genres"), "movie_id", "left"))
    parts = materialize("backtest_years", _grouped_effects(materialize("backtest_parts", parts), "year", penalties[2]))
    parts = materialize("backtest_genres", _grouped_effects(parts, "genres", penalties[3]).select("movie_id", "i", "part"))

    place = F.array_position(F.array(*map(F.lit, years)), F.col("test_year")).cast("int") - 1
    tests = rows.where(F.col("test_year").between(years[0], years[-1])).withColumn("i", place).withColumn("mean", F.get(F.array(*map(F.lit, means)), F.col("i")))
    scored = tests.join(parts, ["movie_id", "i"]).join(users, "user_id").withColumn("prediction", F.col("mean") + F.col("part") + F.get("effects", F.col("i"))).where("prediction is not null")
    error = lambda guess: F.sqrt(F.avg(F.pow(rating - F.col(guess), 2)))
    return scored.groupBy("test_year").agg(F.count(F.lit(1)).alias("n_scored"), error("prediction").alias("rmse"), error("mean").alias("rmse_mean"))


def backtest_by_year(ratings: DataFrame, catalog: DataFrame, materialize: Materialize = _keep) -> DataFrame:
    """One row per calendar year with ratings but the first: the full model of all earlier ratings, scored on it.

    A rating whose movie or user has no earlier rating has no prediction.
    """
    rows = dated(ratings)
    sums = materialize("backtest_sums", rows.groupBy("movie_id", "test_year").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    by_year = sums.groupBy("test_year").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("test_year").collect()
    years, n, total = [], 0, 0.0
    for year in by_year:
        if n:
            years.append((year["test_year"], n, year["n"], total / n))
        n, total = n + year["n"], total + year["total"]
    spark = ratings.sparkSession
    if not years:
        return spark.createDataFrame([], RESULT)
    found, penalties = None, [stage.penalty for stage in full_stages()]
    for at in range(0, len(years), YEARS_AT_ONCE):
        names, _, _, means = map(list, zip(*years[at:at + YEARS_AT_ONCE]))
        tested = materialize("backtest_errors", _tested(rows, sums, catalog, names, means, penalties, materialize))
        found = tested if found is None else found.unionByName(tested)
    counted = spark.createDataFrame([y[:3] for y in years], "test_year INT, n_train BIGINT, n_test BIGINT")
    return (counted.join(found, "test_year", "left")
            .select("test_year", "n_train", "n_test", F.coalesce("n_scored", F.lit(0)).cast("long").alias("n_scored"), "rmse", "rmse_mean"))

"""Checks on the ratings table and on catalog dumps, run before any model is fitted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinebias.functions.text import is_half_star
from cinebias.sources.lines import RATING_FIELDS, scan_movie_lines

QUALITY_CHECKS = ["rows", "null_rating", "null_ts", "off_scale", "exact_repeat", "repeat_pair",
                  "orphan", "users", "movies"]


def rating_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """(check, n) for each kind of defect in the ratings table; all nine checks appear.

    Repeats are counted from grouped counts (rows beyond the first of each
    group), so equal rows are collapsed map-side and never ranked.
    """
    r = F.col("rating")
    basic = ratings.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(r.isNull(), 1)).alias("null_rating"),
        F.count(F.when(F.col("ts").isNull(), 1)).alias("null_ts"),
        F.count(F.when(r.isNotNull() & ~is_half_star(r), 1)).alias("off_scale"))
    exact = (ratings.groupBy(*RATING_FIELDS).agg(F.count(F.lit(1)).alias("c"))
             .agg(F.sum(F.col("c") - 1).alias("exact_repeat")))
    pairs = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("c"))
    pair_stats = pairs.agg(F.sum(F.col("c") - 1).alias("repeat_pair"))
    users = pairs.select("user_id").distinct().agg(F.count(F.lit(1)).alias("users"))
    per_movie = pairs.groupBy("movie_id").agg(F.sum("c").alias("c"))
    movie_stats = (per_movie.join(movies.select("movie_id", F.lit(True).alias("_in")), "movie_id", "left")
                   .agg(F.count(F.lit(1)).alias("movies"),
                        F.sum(F.when(F.col("_in").isNull(), F.col("c")).otherwise(0)).alias("orphan")))
    report = None
    for frame in (basic, exact, pair_stats, users, movie_stats):
        entries = F.array(*[F.struct(F.lit(name).alias("check"),
                                     F.coalesce(F.col(name), F.lit(0)).cast("bigint").alias("n"))
                            for name in frame.columns])
        part = frame.select(F.inline(entries))
        report = part if report is None else report.unionByName(part)
    return report


def resolve_repeat_ratings(ratings: DataFrame) -> DataFrame:
    """One current rating per (user, movie): greatest ts (NULL earliest), then greatest rating."""
    latest = F.max(F.struct(F.col("ts").isNotNull().alias("_has"), F.col("ts").alias("_ts"),
                            F.col("rating").alias("_r")))
    return (ratings.where(F.col("rating").isNotNull())
            .groupBy("user_id", "movie_id")
            .agg(latest.alias("_w"), F.count(F.lit(1)).alias("n_rows"))
            .select("user_id", "movie_id", F.col("_w._r").alias("rating"),
                    F.col("_w._ts").alias("ts"), "n_rows"))


def orphan_ratings(ratings: DataFrame, movies: DataFrame, movie_lines: DataFrame) -> DataFrame:
    """Rated movie ids missing from the catalog: volume, raters, time span and dump presence."""
    # Summed per movie before the catalog is met, so a popular movie is one row there.
    rated = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("user_id").alias("n_users"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    stats = rated.join(movies.select("movie_id"), "movie_id", "left_anti")
    dumped = (scan_movie_lines(movie_lines).where(F.col("movie_id").isNotNull())
              .select("movie_id").distinct().withColumn("_d", F.lit(True)))
    return (stats.join(dumped, "movie_id", "left")
            .select("movie_id", "n_rows", "n_users", "first_ts", "last_ts",
                    F.coalesce("_d", F.lit(False)).alias("in_dump")))


def catalog_duplicate_ids(movie_lines: DataFrame, movies: DataFrame) -> DataFrame:
    """Movie ids on two or more dump lines, with how many versions and whether cataloged."""
    parsed = scan_movie_lines(movie_lines).where(F.col("movie_id").isNotNull())
    dups = (parsed.groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.countDistinct(F.struct("title", "genres")).alias("n_versions"),
                 F.min("line_no").alias("first_line_no"), F.max("line_no").alias("last_line_no"))
            .where(F.col("n_lines") >= 2))
    known = movies.select("movie_id", F.lit(True).alias("_c"))
    return (dups.join(known, "movie_id", "left")
            .select("movie_id", "n_lines", "n_versions", "first_line_no", "last_line_no",
                    F.coalesce("_c", F.lit(False)).alias("in_catalog")))


def approx_distinct_counts(ratings: DataFrame, rsd: float = 0.0075) -> DataFrame:
    """HyperLogLog estimates of distinct users, movies and (user, movie) pairs.

    The relative standard error ``rsd`` of 0.75% puts a 2% error at more
    than three standard errors.  A pair is counted through one 64-bit hash
    of both ids (collisions are negligible at any realistic count), which is
    cheaper to sketch than the pair itself.  The sketches merge map-side, so
    only one small buffer per task is shuffled.
    """
    est = ratings.agg(
        F.approx_count_distinct("user_id", rsd).alias("users"),
        F.approx_count_distinct("movie_id", rsd).alias("movies"),
        F.approx_count_distinct(F.xxhash64("user_id", "movie_id"), rsd).alias("pairs"))
    entries = [F.struct(F.lit(name).alias("measure"), F.col(name).cast("bigint").alias("estimate"))
               for name in ("users", "movies", "pairs")]
    return est.select(F.explode(F.array(*entries)).alias("e")).select("e.*")

"""Releases, zipped or unpacked: each holds its own ratings and catalog.

A release is self-contained: its ids mean something only inside it, so
ratings are joined to the catalog of the same archive and each archive is
split on its own (its own strata, quotas and coverage).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinebias.functions.text import extract_year
from cinebias.operators.splits import (RATING_KEYS, Materialize, _keep, coverage_split,
                                       stratified_sample)
from cinebias.sources.archives import scan_member
from cinebias.sources.lines import RATING_FIELDS, parse_catalog_text, parse_rating_text
from cinebias.sources.release_files import release_lines, release_names

RELEASE_COLUMNS = ["archive_id", "user_id", "movie_id", "rating", "ts", "title", "genres", "year"]


def typed_ratings(rating_lines: DataFrame, movie_lines: DataFrame, key: str = "archive_id",
                  place: str = "line_no") -> tuple[DataFrame, DataFrame]:
    """(typed rating rows with their release's titles, quarantined lines).

    ``key`` names the release that a line belongs to, ``place`` orders its lines.
    A ratings line loads when it has four fields that all parse.  Its title and
    genres come from the same release's catalog line with that movie_id, the last
    one if several.  Catalog lines without a readable id are quarantined too.
    """
    parsed = parse_rating_text(rating_lines.where(F.col("found")))
    ok = (F.col("n_fields") == 4) & F.col("user_id").isNotNull() & F.col("movie_id").isNotNull() \
        & F.col("rating").isNotNull() & F.col("ts").isNotNull()
    titles = parse_catalog_text(movie_lines.where(F.col("found")))
    catalog = (titles.where(F.col("movie_id").isNotNull())
               .groupBy(key, "movie_id")
               .agg(F.max(F.struct(place, "title", "genres")).alias("_w"))
               .select(key, "movie_id", F.col("_w.title").alias("title"),
                       F.col("_w.genres").alias("genres")))
    rows = (parsed.where(ok).select(key, *RATING_FIELDS)
            .join(catalog, [key, "movie_id"], "left")
            .withColumn("year", extract_year(F.col("title")))
            .select(key, *RELEASE_COLUMNS[1:]))
    quarantine = (parsed.where(~ok).select(
        key, "path", place, "line",
        F.when(F.col("n_fields") != 4, F.lit("expected 4 fields"))
         .otherwise(F.lit("unparsable field")).alias("reason")))
    no_id = titles.where(F.col("movie_id").isNull()).select(
        key, "path", place, "line", F.lit("catalog line without an id").alias("reason"))
    return rows, quarantine.unionByName(no_id)


def release_ratings(archives: DataFrame, materialize: Materialize = _keep
                    ) -> tuple[DataFrame, DataFrame]:
    """:func:`typed_ratings` of archives stored as rows, from their ratings.dat and movies.dat."""
    return typed_ratings(materialize("release_rating_lines", scan_member(archives, "ratings.dat")),
                         materialize("release_movie_lines", scan_member(archives, "movies.dat")))


def stored_ratings(spark: SparkSession, folder: str, materialize: Materialize = _keep
                   ) -> tuple[DataFrame, DataFrame, DataFrame]:
    """(rating rows, quarantined lines, releases without readable ratings) of the releases in a folder.

    A release whose ratings end in damage gives no rows and is reported, so that
    it never loads in part; a damaged catalog counts as none.
    """
    def intact(member: str) -> DataFrame:
        lines = materialize(f"stored_{member}", release_lines(spark, folder, member))
        damaged = lines.where(~F.col("found")).select("release").distinct()
        return lines.join(damaged, "release", "left_anti")

    ratings = intact("ratings.dat")
    rows, quarantine = typed_ratings(ratings, intact("movies.dat"), key="release", place="place")
    missing = release_names(spark, folder).join(ratings.select("release").distinct(), "release", "left_anti")
    return rows, quarantine, missing


def release_holdout(rows: DataFrame, fraction: float = 0.1, seed: int = 1,
                    materialize: Materialize = _keep) -> DataFrame:
    """Split every release alone into 'dev' and 'validation' with add-back."""
    flagged = stratified_sample(rows, fraction, seed, RATING_KEYS, group=["archive_id"],
                                materialize=materialize)
    return coverage_split(flagged, "dev", "validation", "dev",
                          covered_by=[("archive_id", "movie_id"), ("archive_id", "user_id")])

"""Enrichment of ratings with catalog attributes.

Every model and exploration reads the enriched ratings: each rating with its
movie's title, genres and release year.  The catalog is joined on its key,
so a rating of a movie the catalog lacks keeps NULL attributes and the join
never adds or drops rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinebias.functions.text import extract_year

RATED_COLUMNS = ["user_id", "movie_id", "rating", "ts", "title", "genres", "year"]


def movie_years(movies: DataFrame) -> DataFrame:
    """Each catalog movie with the release year taken from its title."""
    return movies.select("movie_id", "title", extract_year(F.col("title")).alias("year"))


def catalog_attributes(movies: DataFrame) -> DataFrame:
    """(movie_id, title, genres, year): the attributes ratings are enriched with."""
    return movies.select("movie_id", "title", "genres", extract_year(F.col("title")).alias("year"))


def build_rated(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every rating with title, genres and year; NULL attributes for unknown movies.

    The catalog is unique on movie_id, so this left join keeps the row count.
    Spark broadcasts the catalog when its runtime size is under the broadcast
    threshold and otherwise shuffles both sides on movie_id; popular movies
    are split by the adaptive skew-join rule.
    """
    return ratings.join(catalog_attributes(movies), "movie_id", "left").select(*RATED_COLUMNS)


def usable(frame: DataFrame) -> DataFrame:
    """Rows that can train or test a model: the rating is known."""
    return frame.where(F.col("rating").isNotNull())

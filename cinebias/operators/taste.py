"""Recommendations by each user's own taste in genres.

On top of the full model, a user has a taste for every genre string they have
rated: the shrunken mean of what the model leaves unexplained there.  It shifts
all movies of one genre string alike, so within a genre string every user still
ranks movies in the same order.  A user's best unseen movie of a genre string is
therefore the first one in that order they have not seen, and bounds the rest of
it.  Only the genre strings with the ``k`` best first movies can hold the answer.

Genre strings that a user has never rated keep their common order too: the first
``k`` of them are enough.  So each user meets the genre strings in their own
history and ``k`` others, never all movies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinebias.operators.effects import EffectsModel, Materialize, _keep
from cinebias.operators.recommend import RANK_DIGITS, REC_COLUMNS, movie_order, movie_parts, user_effects

TASTE_PENALTY = 35.0


def ordered_movies(model: EffectsModel, movies: DataFrame) -> DataFrame:
    """movie_id, part, and the movie's place: ``shelf`` numbers its genre string, ``pos`` its rank in it.

    Shelves are numbered by their best movie.
    """
    parts = movie_parts(model, movies).join(movies.select("movie_id", "genres"), "movie_id", "left")
    ranked = parts.withColumn("pos", F.row_number().over(Window.partitionBy("genres").orderBy(*movie_order())))
    shelves = (ranked.where("pos = 1").withColumn("shelf", F.row_number().over(Window.orderBy(*movie_order())))
               .select(F.col("genres").alias("_genres"), "shelf"))
    sizes = ranked.groupBy("genres").agg(F.count(F.lit(1)).cast("int").alias("size"))
    shelves = sizes.join(shelves, sizes["genres"].eqNullSafe(shelves["_genres"])).select("_genres", "shelf", "size")
    return ranked.join(shelves, ranked["genres"].eqNullSafe(shelves["_genres"])).select("movie_id", "part", "shelf", "pos", "size")


def _free(taken: Column, size: Column, k: int) -> Column:
    """The first ``k`` numbers from 1 to ``size`` that are not taken."""
    return F.slice(F.array_except(F.sequence(F.lit(1), F.least(size, F.size(taken) + k)), taken), 1, k)


def tastes(ordered: DataFrame, users: DataFrame, ratings: DataFrame, penalty: float = TASTE_PENALTY) -> DataFrame:
    """user_id, effect, shelf, size, taste and the positions seen, for every shelf in a user's history.

    Ratings without a value count as seen, not as taste.  They are shuffled once, by user, as plain
    rows: a user has few ratings per shelf, so sums and sets made before would take more room.
    """
    by_user = ratings.select("user_id", "movie_id", "rating").repartition("user_id")
    known = by_user.join(F.broadcast(ordered), "movie_id").groupBy("user_id", "shelf", "size").agg(
        F.count("rating").alias("n"), F.sum(F.col("rating") - F.col("part")).alias("total"), F.collect_set("pos").alias("seen"))
    taste = (F.coalesce("total", F.lit(0.0)) - F.col("n") * F.col("effect")) / (F.col("n") + penalty)
    return known.join(users, "user_id").select("user_id", "effect", "shelf", "size", taste.alias("taste"), "seen")


def recommend_by_taste(model: EffectsModel, ratings: DataFrame, movies: DataFrame, k: int = 5,
                       materialize: Materialize = _keep) -> DataFrame:
    """Every user's ``k`` best unseen movies: user_id, rank, movie_id, title, prediction.

    Predictions are compared after rounding to 9 places, ties go to the smaller movie_id.
    """
    ordered = materialize("ordered_movies", ordered_movies(model, movies))
    shelves = materialize("shelves", ordered.where("pos = 1").select("shelf", "size"))
    known = materialize("tastes", tastes(ordered, user_effects(model), ratings))
    others = (known.groupBy("user_id", "effect").agg(F.collect_set("shelf").alias("rated"))
              .select("user_id", "effect", F.explode(_free(F.col("rated"), F.lit(shelves.count()), k)).alias("shelf"))
              .join(shelves, "shelf")
              .select("user_id", "effect", "shelf", "size", F.lit(0.0).alias("taste"), F.array().cast("array<int>").alias("seen")))
    free = known.unionByName(others).select("user_id", "shelf", (F.col("effect") + F.col("taste")).alias("shift"), _free(F.col("seen"), F.col("size"), k).alias("free"))

    def best(places: DataFrame) -> DataFrame:
        """The k best of each user's places (shelf, pos)."""
        scored = places.join(F.broadcast(ordered.drop("size")), ["shelf", "pos"]).withColumn("prediction", F.col("part") + F.col("shift"))
        order = Window.partitionBy("user_id").orderBy(F.desc(F.round("prediction", RANK_DIGITS)), "movie_id")
        return scored.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= k)

    firsts = best(free.where(F.size("free") > 0).withColumn("pos", F.get("free", F.lit(0))))
    chosen = best(firsts.select("user_id", "shelf", "shift", F.explode("free").alias("pos")))
    return chosen.join(movies.select("movie_id", "title"), "movie_id", "left").select(*REC_COLUMNS)

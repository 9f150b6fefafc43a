"""Recommending unseen movies from an additive model.

A prediction is ``movie part + user effect``, where the movie part is
``mu + movie effect`` (plus the movie's year and genre effects for the full
model).  The user effect is constant for a user, so every user ranks movies
in the same order: by the movie part, compared after rounding to 9 places,
ties to the smaller movie_id.  A user's top ``k`` are the first ``k`` movies
of that shared order the user has not seen.

For all users at once the shared order is computed once.  A user who has
seen ``s`` of the first ``L`` movies finds the answer within them whenever
``L - s >= k``.  So the first ``L`` movies (a bounded table, broadcast) are
joined to the rating history, each user's seen positions among them are
collected (at most ``L`` per user), and the first ``k`` free positions are
picked.  The few users who have seen nearly all of the first ``L`` go on to
a deeper round with ``8 * L``.  No users x movies product is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinebias.operators.effects import EffectsModel, Materialize, _keep, join_effect
from cinebias.operators.enrich import catalog_attributes

RANK_DIGITS = 9
FIRST_DEPTH = 1024
# Largest prefix of the movie order that is broadcast; deeper rounds shuffle.
BROADCAST_ROWS = 1 << 20
REC_COLUMNS = ["user_id", "rank", "movie_id", "title", "prediction"]


def movie_order() -> list:
    return [F.desc(F.round("part", RANK_DIGITS)), F.asc("movie_id")]


def movie_parts(model: EffectsModel, movies: DataFrame | None = None) -> DataFrame:
    """(movie_id, part): everything in a prediction except the user effect.

    Only movies with a movie effect are scored.  For a model with year or
    genre stages, the movie's catalog year and genres pick those effects; a
    movie missing from the catalog takes the NULL groups.
    """
    kinds = [s.kind for s in model.stages]
    movie_table = model.tables[kinds.index("movie")]
    parts = movie_table.select("movie_id", F.col("effect").alias("_pm"))
    terms = [F.col("_pm")]
    extra = [k for k in kinds if k in ("year", "genres")]
    if extra:
        attrs = catalog_attributes(movies).select("movie_id", "year", "genres")
        parts = parts.join(attrs, "movie_id", "left")
        for kind in extra:
            parts = join_effect(parts, model.tables[kinds.index(kind)], kind, f"_p{kind}")
            terms.append(F.col(f"_p{kind}"))
    part = F.lit(model.mu)
    for term in terms:
        part = part + term
    return parts.select("movie_id", part.alias("part")).where(F.col("part").isNotNull())


def user_effects(model: EffectsModel) -> DataFrame:
    """(user_id, effect) of every user the model has an effect for."""
    kinds = [s.kind for s in model.stages]
    return model.tables[kinds.index("user")].select("user_id", "effect")


def user_effect(model: EffectsModel, user_id: int) -> float | None:
    """One user's effect, or None when the model has none for the user."""
    row = user_effects(model).where(F.col("user_id") == F.lit(user_id)).select("effect").first()
    return None if row is None else row["effect"]


def score_movies_for_user(model: EffectsModel, user_id: int,
                          movies: DataFrame | None = None) -> DataFrame:
    """(movie_id, prediction) for every movie with an effect; no rows for an unknown user."""
    effect = user_effect(model, user_id)
    parts = movie_parts(model, movies)
    if effect is None:
        return parts.where(F.lit(False)).select("movie_id", F.col("part").alias("prediction"))
    return parts.select("movie_id", (F.col("part") + F.lit(effect)).alias("prediction"))


def unseen_movies_for_user(model: EffectsModel, history: DataFrame, user_id: int,
                           movies: DataFrame | None = None) -> DataFrame:
    """The scored movies that ``history`` has no row for with this user."""
    seen = history.where(F.col("user_id") == F.lit(user_id)).select("movie_id")
    return score_movies_for_user(model, user_id, movies).join(seen, "movie_id", "left_anti")


def recommend_for_user(model: EffectsModel, history: DataFrame, movies: DataFrame, user_id: int,
                       k: int = 5) -> DataFrame:
    """The user's ``k`` best unseen movies: user_id, rank, movie_id, title, prediction."""
    effect = user_effect(model, user_id)
    parts = movie_parts(model, movies)
    if effect is None:
        parts = parts.where(F.lit(False))
        effect = 0.0
    seen = history.where(F.col("user_id") == F.lit(user_id)).select("movie_id")
    best = parts.join(seen, "movie_id", "left_anti").orderBy(*movie_order()).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*movie_order())).cast("int"))
    return (ranked.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select(F.lit(user_id).cast("bigint").alias("user_id"), "rank", "movie_id", "title",
                    (F.col("part") + F.lit(effect)).alias("prediction")))


def recommend_all(parts: DataFrame, users: DataFrame, history: DataFrame, movies: DataFrame,
                  k: int = 5, depth: int = FIRST_DEPTH, materialize: Materialize = _keep) -> DataFrame:
    """Top ``k`` unseen movies for every user in ``users`` (user_id, effect)."""
    seen_pairs = history.select("user_id", "movie_id")
    pending = users.select("user_id", "effect")
    answers = []
    level = 0
    while True:
        top = parts.orderBy(*movie_order()).limit(depth)
        top = top.withColumn("pos", F.row_number().over(Window.orderBy(*movie_order())))
        top = materialize(f"rec_top_{level}", top)
        # Fewer rows than asked for means the whole movie order is in hand.
        limit = top.count()
        top_side = F.broadcast(top) if limit <= BROADCAST_ROWS else top
        seen = seen_pairs if level == 0 else seen_pairs.join(pending.select("user_id"), "user_id",
                                                              "left_semi")
        seen_pos = (seen.join(top_side.select("movie_id", "pos"), "movie_id")
                    .groupBy("user_id").agg(F.array_sort(F.collect_set("pos")).alias("seen")))
        cand = (pending.join(seen_pos, "user_id", "left")
                .withColumn("seen", F.coalesce("seen", F.array().cast("array<int>"))))
        complete = limit < depth
        n_seen = F.size("seen")
        resolved = F.lit(True) if complete else (F.lit(limit) - n_seen >= k)
        free = F.slice(F.array_except(F.sequence(F.lit(1), F.least(F.lit(limit), n_seen + k)),
                                      F.col("seen")), 1, k)
        picks = (cand.where(resolved)
                 .select("user_id", "effect", F.posexplode(free).alias("r", "pos"))
                 .join(top_side.select("pos", "movie_id", "part"), "pos")
                 .select("user_id", (F.col("r") + 1).cast("int").alias("rank"), "movie_id",
                         (F.col("part") + F.col("effect")).alias("prediction")))
        answers.append(materialize(f"rec_picks_{level}", picks))
        if complete:
            break
        pending = materialize(f"rec_pending_{level}", cand.where(~resolved).select("user_id", "effect"))
        if pending.isEmpty():
            break
        depth *= 8
        level += 1
    out = answers[0]
    for more in answers[1:]:
        out = out.unionByName(more)
    return (out.join(movies.select("movie_id", "title"), "movie_id", "left")
            .select(*REC_COLUMNS))


def serve_requests(requests: DataFrame, recommendations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(answers, unanswered): each request joined to its user's recommendations.

    A request with a NULL user, or a user with no recommendations, is
    returned in ``unanswered`` with a reason.
    """
    known = recommendations.select("user_id").distinct()
    answers = (requests.where(F.col("user_id").isNotNull())
               .join(recommendations, "user_id")
               .select("request_id", "requested_at", "user_id", "rank", "movie_id", "title", "prediction"))
    unknown = (requests.where(F.col("user_id").isNotNull()).join(known, "user_id", "left_anti")
               .withColumn("reason", F.lit("user has no recommendations")))
    missing = requests.where(F.col("user_id").isNull()).withColumn("reason", F.lit("no user_id"))
    unanswered = unknown.select("request_id", "requested_at", "user_id", "reason").unionByName(
        missing.select("request_id", "requested_at", "user_id", "reason"))
    return answers, unanswered


def serve_newcomers(requests: DataFrame, parts: DataFrame, known: DataFrame, history: DataFrame, movies: DataFrame,
                    k: int = 5, materialize: Materialize = _keep) -> DataFrame:
    """Each request of a user outside ``known`` (user_id) with the ``k`` best movies by the movie part alone.

    A NULL user has seen nothing; others may still have history without a
    rating, and those movies are left out.
    """
    asking = requests.join(known.select("user_id"), "user_id", "left_anti")
    users = materialize("newcomers", asking.select("user_id").distinct().withColumn("effect", F.lit(0.0)))
    picks = recommend_all(parts, users, history.join(users.select("user_id"), "user_id", "left_semi"), movies, k,
                          materialize=materialize).withColumnRenamed("user_id", "_user")
    return (asking.join(picks, asking["user_id"].eqNullSafe(picks["_user"]))
            .select("request_id", "requested_at", "user_id", "rank", "movie_id", "title", "prediction"))


def hit_rates(recommendations: DataFrame, delivered: DataFrame) -> DataFrame:
    """Per rank: how many recommended movies their users then rated, and how well.

    ``delivered`` holds later ratings (user_id, movie_id, rating). Only users who
    delivered any rating count in ``hit_rate``; the means weigh every delivered
    rating of a recommended movie.
    """
    pairs = delivered.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("_n"), F.sum("rating").alias("_sum"))
    active = delivered.select("user_id").distinct().withColumn("_active", F.lit(True))
    n_active, n_hit, lines = F.count("_active"), F.count("_n"), F.sum("_n")
    return (recommendations.select("user_id", "movie_id", "rank", "prediction")
            .join(active, "user_id", "left").join(pairs, ["user_id", "movie_id"], "left")
            .groupBy("rank")
            .agg(F.count(F.lit(1)).alias("n_recommended"), n_active.alias("n_active"), n_hit.alias("n_hit"),
                 F.when(n_active > 0, n_hit / n_active).alias("hit_rate"),
                 (F.sum("_sum") / lines).alias("mean_rating"),
                 (F.sum(F.col("prediction") * F.col("_n")) / lines).alias("mean_prediction")))


def sample_user(ratings: DataFrame, min_ratings: int = 50) -> int | None:
    """A user to demonstrate single-user recommendations: the smallest id with at least
    ``min_ratings`` usable ratings, else the most active user (ties to the smaller id)."""
    counts = (ratings.where(F.col("rating").isNotNull()).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("n")))
    row = counts.where(F.col("n") >= min_ratings).agg(F.min("user_id").alias("u")).first()
    if row is not None and row["u"] is not None:
        return int(row["u"])
    row = counts.orderBy(F.desc("n"), "user_id").first()
    return None if row is None else int(row["user_id"])

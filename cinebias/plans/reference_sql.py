"""Reference SQL for the jobs in :mod:`cinebias.plans.jobs`, written for DuckDB.

Each constant states in plain SQL what one job returns, over views named
after the delivered tables (``ratings``, ``movies``, ``rating_lines``, ...).
The tests run them on DuckDB and compare the rows with the Spark job.  The
SQL ranks whole strata with window functions, which is fine for a check on a
small table and is exactly what the Spark jobs avoid.

The splits are reproduced exactly: rows are ordered within their stratum by
``md5('<seed>:<user_id>:<movie_id>:<rating>:<ts>')`` and the first
``ceil(p * n)`` are held out, as in :mod:`cinebias.operators.splits`.
"""

# Ratings enriched with title, genres and the first '(dddd)' year of the title.
RATED_CTE = r"""
rated AS (
  SELECT r.user_id, r.movie_id, r.rating, r.ts, m.title, m.genres,
         nullif(regexp_extract(m.title, '\(([0-9]{4})\)', 1), '') AS year
  FROM ratings r LEFT JOIN movies m ON r.movie_id = m.movie_id
),
usable AS (SELECT * FROM rated WHERE rating IS NOT NULL)
"""


def _strata_cte(name: str, source: str) -> str:
    """Quantile cut points and stratum bounds of ``source``'s ratings."""
    return f"""
{name}_cuts AS (
  SELECT list_sort(list_distinct(quantile_cont(rating, [0, 0.25, 0.5, 0.75, 1]))) AS cuts
  FROM {source}
),
{name}_bounds AS (
  SELECT i::INTEGER AS stratum, cuts[i] AS lower, coalesce(cuts[i + 1], cuts[i]) AS upper
  FROM {name}_cuts, generate_series(1, greatest(len(cuts) - 1, 1)) t(i)
)"""


def _sample_cte(name: str, source: str, fraction: str, seed: int) -> str:
    """``source`` rows with stratum and the exact-quota ``sampled`` flag."""
    return _strata_cte(name, source) + f""",
{name}_keyed AS (
  SELECT s.*, b.stratum,
         md5(concat_ws(':', '{seed}', s.user_id, s.movie_id, s.rating, s.ts)) AS h
  FROM {source} s JOIN {name}_bounds b
    ON s.rating <= b.upper AND (s.rating > b.lower OR (b.stratum = 1 AND s.rating >= b.lower))
),
{name}_flagged AS (
  SELECT * EXCLUDE (h, rn, n), rn <= ceil({fraction} * n) AS sampled
  FROM (SELECT *, row_number() OVER (PARTITION BY stratum ORDER BY h) AS rn,
               count(*) OVER (PARTITION BY stratum) AS n
        FROM {name}_keyed)
)"""


def _coverage_cte(name: str, keep: str, held: str, uncovered: str) -> str:
    return f""",
{name}_split AS (
  SELECT * EXCLUDE (sampled, stratum), '{keep}' AS split FROM {name}_flagged WHERE NOT sampled
  UNION ALL
  SELECT * EXCLUDE (sampled, stratum),
         CASE WHEN movie_id IN (SELECT movie_id FROM {name}_flagged WHERE NOT sampled)
               AND user_id IN (SELECT user_id FROM {name}_flagged WHERE NOT sampled)
              THEN '{held}' ELSE '{uncovered}' END AS split
  FROM {name}_flagged WHERE sampled
)"""


# The outer split (dev / validation, seed 1, 10%, add-back) and the inner one
# (train / test / dropped, seed 1974, 20% of dev, drop).
SPLITS_CTE = (
    RATED_CTE + ","
    + _sample_cte("outer", "usable", "0.1", 1)
    + _coverage_cte("outer", "dev", "validation", "dev") + ","
    + "\ndev AS (SELECT * EXCLUDE (split) FROM outer_split WHERE split = 'dev'),"
    + "\nvalidation AS (SELECT * EXCLUDE (split) FROM outer_split WHERE split = 'validation'),"
    + _sample_cte("inner", "dev", "0.2", 1974)
    + _coverage_cte("inner", "train", "test", "dropped") + ","
    + "\ntrain AS (SELECT * EXCLUDE (split) FROM inner_split WHERE split = 'train'),"
    + "\ntest AS (SELECT * EXCLUDE (split) FROM inner_split WHERE split = 'test')"
)


def _effects_cte(source: str, penalties: tuple[float, ...], mu: str | None = None,
                 prefix: str = "fx") -> str:
    """mu and up to four sequential effect tables fitted on ``source``."""
    kinds = ["movie_id", "user_id", "year", "genres"][:len(penalties)]
    mu_sql = mu or f"(SELECT avg(rating) FROM {source})"
    parts = [f"{prefix}_mu AS (SELECT {mu_sql} AS mu, (SELECT count(*) FROM {source}) AS n)"]
    for i, (key, pen) in enumerate(zip(kinds, penalties), start=1):
        joins = "".join(
            f" LEFT JOIN {prefix}_{j} e{j} ON r.{kinds[j - 1]} IS NOT DISTINCT FROM e{j}.k"
            for j in range(1, i))
        resid = "r.rating - m.mu" + "".join(f" - e{j}.e" for j in range(1, i))
        parts.append(
            f"{prefix}_{i} AS (SELECT r.{key} AS k, count(*) AS n, "
            f"sum({resid}) / (count(*) + {float(pen)}::DOUBLE) AS e "
            f"FROM {source} r CROSS JOIN {prefix}_mu m{joins} GROUP BY r.{key})")
    return ",\n".join(parts)


def _effect_rows(n_stages: int, prefix: str = "fx") -> str:
    names = ["movie", "user", "year", "genres"]
    rows = [f"SELECT 0 AS stage, 'mu' AS kind, NULL::VARCHAR AS key, n, mu AS effect FROM {prefix}_mu"]
    for i in range(1, n_stages + 1):
        rows.append(f"SELECT {i}, '{names[i - 1]}', CAST(k AS VARCHAR), n, e FROM {prefix}_{i}")
    return "\nUNION ALL ".join(rows)


def _effects_query(penalties: tuple[float, ...]) -> str:
    return ("WITH " + RATED_CTE + ",\n" + _effects_cte("usable", penalties) + "\n"
            + _effect_rows(len(penalties)))


BUILD_RATED = "WITH " + RATED_CTE + " SELECT user_id, movie_id, rating, ts, title, genres, year FROM rated"

EXTRACT_YEAR = r"""
SELECT movie_id, title, nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS year FROM movies
"""

RATING_QUARTILES = ("WITH usable AS (SELECT * FROM ratings WHERE rating IS NOT NULL),"
                    + _strata_cte("q", "usable") + """
SELECT b.stratum, b.lower, b.upper, count(u.rating) AS n
FROM q_bounds b LEFT JOIN usable u
  ON u.rating <= b.upper AND (u.rating > b.lower OR (b.stratum = 1 AND u.rating >= b.lower))
GROUP BY ALL
""")

STRATIFIED_SPLIT = ("WITH usable AS (SELECT * FROM ratings WHERE rating IS NOT NULL),"
                    + _sample_cte("s", "usable", "0.1", 1) + """
SELECT user_id, movie_id, rating, ts, stratum, sampled FROM s_flagged
""")

HOLDOUT_WITH_ADD_BACK = "WITH " + SPLITS_CTE + """
SELECT user_id, movie_id, rating, ts, title, genres, year, split FROM outer_split
"""

TRAIN_TEST_WITH_DROP = "WITH " + SPLITS_CTE + """
SELECT user_id, movie_id, rating, ts, title, genres, year, split FROM inner_split
"""

MODEL_GLOBAL_MEAN = "SELECT avg(rating) AS mu, count(*) AS n FROM ratings WHERE rating IS NOT NULL"

MOVIE_EFFECTS = ("WITH usable AS (SELECT * FROM ratings WHERE rating IS NOT NULL),\n"
                 + _effects_cte("usable", (0.0,))
                 + "\nSELECT k AS movie_id, n, e AS effect FROM fx_1")

MODEL_ITEM_USER_EFFECTS = _effects_query((0.0, 0.0))
MODEL_REGULARIZED_EFFECTS = _effects_query((4.9, 4.9))
MODEL_YEAR_EFFECTS = _effects_query((4.9, 4.9, 0.0))
MODEL_GENRE_EFFECTS = _effects_query((4.9, 4.9, 0.0, 35.0))
FIT_FULL_MODEL = MODEL_GENRE_EFFECTS

_MOVIE_EFFECTS_CTE = ("usable_ratings AS (SELECT * FROM ratings WHERE rating IS NOT NULL),\n"
                      + _effects_cte("usable_ratings", (0.0,)))

ITEM_EFFECT_HISTOGRAM = "WITH " + _MOVIE_EFFECTS_CTE + """,
binned AS (SELECT CAST(ceil(e / 0.1 - 0.5 - 1e-8) AS BIGINT) AS bin FROM fx_1),
counts AS (SELECT bin, count(*) AS n FROM binned GROUP BY bin),
bins AS (SELECT unnest(range((SELECT min(bin) FROM counts), (SELECT max(bin) FROM counts) + 1)) AS bin)
SELECT b.bin, b.bin * 0.1 AS centre, coalesce(c.n, 0) AS n FROM bins b LEFT JOIN counts c USING (bin)
"""

ITEM_EFFECT_SUMMARY = "WITH " + _MOVIE_EFFECTS_CTE + """
SELECT count(*) AS n_movies, avg(e) AS mean_effect, stddev_samp(e) AS sd_effect FROM fx_1
"""

YEAR_DEVIATION = "WITH " + RATED_CTE + """
SELECT year, count(*) AS n, avg(rating) AS mean_rating,
       avg(rating) - (SELECT avg(rating) FROM usable) AS deviation
FROM usable GROUP BY year
"""

GENRE_PROFILE = "WITH " + RATED_CTE + """,
g AS (SELECT genres, avg(rating) AS mean_rating, count(*) AS n FROM usable GROUP BY genres)
SELECT genres, mean_rating, n,
       CAST(row_number() OVER (ORDER BY round(mean_rating, 9) DESC, genres ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""

TOP_GENRES = "SELECT * FROM (" + GENRE_PROFILE + ") WHERE rank <= 5"

BOTTOM_GENRES = ("SELECT * FROM (" + GENRE_PROFILE + ") p WHERE rank > (SELECT max(rank) FROM ("
                 + GENRE_PROFILE + ")) - 5")

TOP_MOVIES_BY_EFFECT = "WITH " + _MOVIE_EFFECTS_CTE + """,
ranked AS (SELECT k AS movie_id, n, e AS effect,
                  CAST(row_number() OVER (ORDER BY round(e, 9) DESC, k) AS INTEGER) AS rank FROM fx_1)
SELECT r.rank, r.movie_id, m.title, r.n, r.effect
FROM ranked r LEFT JOIN movies m ON r.movie_id = m.movie_id WHERE r.rank <= 10
"""


def _score_cte(name: str, source: str, prefix: str, n_stages: int) -> str:
    """``source`` rows with ``pred``: mu plus the first ``n_stages`` effects of ``prefix``."""
    kinds = ["movie_id", "user_id", "year", "genres"]
    joins = "".join(f" LEFT JOIN {prefix}_{j} e{j} ON s.{kinds[j - 1]} IS NOT DISTINCT FROM e{j}.k"
                    for j in range(1, n_stages + 1))
    pred = "m.mu" + "".join(f" + e{j}.e" for j in range(1, n_stages + 1))
    return f"{name} AS (SELECT s.*, {pred} AS pred FROM {source} s CROSS JOIN {prefix}_mu m{joins})"


# RMSE that is NULL when any prediction is missing.
def _rmse(pred: str = "pred") -> str:
    return f"CASE WHEN count({pred}) = count(*) THEN sqrt(avg(power(rating - {pred}, 2))) END"


_LADDER = [("Global Mean", "a", 0), ("Movie Mean Model", "a", 1),
           ("Movie Mean with User Effect Model", "a", 2),
           ("Regularized Movie Mean and User Effects", "b", 2),
           ("Regularized Movie Mean and User Effects, with Year Effect", "b", 3),
           ("Regularized Movie Mean and User Effects, with Year and Genre Effects", "b", 4)]

MODEL_LEADERBOARD = ("WITH " + SPLITS_CTE + ",\n" + _effects_cte("train", (0.0, 0.0), prefix="a")
                     + ",\n" + _effects_cte("train", (4.9, 4.9, 0.0, 35.0), prefix="b") + ",\n"
                     + ",\n".join(_score_cte(f"s{i}", "test", p, k) for i, (_, p, k) in enumerate(_LADDER, 1))
                     + "\n" + "\nUNION ALL ".join(
                         f"SELECT {i} AS model_no, '{label}' AS method, {_rmse()} AS rmse FROM s{i}"
                         for i, (label, _, _) in enumerate(_LADDER, 1)))

VALIDATE_FULL_MODEL = ("WITH " + SPLITS_CTE + ",\n" + _effects_cte("dev", (4.9, 4.9, 0.0, 35.0))
                       + ",\n" + _score_cte("scored", "validation", "fx", 4)
                       + f"\nSELECT (SELECT mu FROM fx_mu) AS mu, count(*) AS n, {_rmse()} AS rmse FROM scored")

VALIDATE_ITEM_USER_MODEL = ("WITH " + SPLITS_CTE + ",\n" + _effects_cte("dev", (4.9, 4.9))
                            + ",\n" + _score_cte("scored", "validation", "fx", 2)
                            + f"\nSELECT (SELECT mu FROM fx_mu) AS mu, count(*) AS n, {_rmse()} AS rmse FROM scored")

# Rating lines cut at '::' or tab, after one trailing carriage return is removed.
PARSED_LINES_CTE = r"""
pieces AS (
  SELECT *, regexp_split_to_array(regexp_replace(line, '\r$', ''), '::|\t') AS f FROM rating_lines
),
parsed AS (
  SELECT source_file, line_no, received_at, len(f)::INTEGER AS n_fields,
    CASE WHEN regexp_full_match(trim(f[1], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[1], ' ') AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(trim(f[2], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[2], ' ') AS BIGINT) END AS movie_id,
    CASE WHEN regexp_full_match(trim(f[3], ' '), '[+-]?[0-9]+(\.[0-9]+)?') THEN TRY_CAST(trim(f[3], ' ') AS DOUBLE) END AS rating,
    CASE WHEN regexp_full_match(trim(f[4], ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f[4], ' ') AS BIGINT) END AS ts
  FROM pieces
),
reasons AS (
  SELECT *, CASE
    WHEN n_fields <> 4 THEN 'expected 4 fields'
    WHEN user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR ts IS NULL THEN 'unparsable field'
    WHEN user_id <= 0 THEN 'user_id not positive'
    WHEN movie_id <= 0 THEN 'movie_id not positive'
    WHEN NOT (rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2) THEN 'rating off the half-star scale'
    WHEN ts < 0 OR ts > epoch(received_at) + 604800 THEN 'ts outside 0 .. arrival + 7 days'
  END AS reason
  FROM parsed
),
judged AS (SELECT *, reason IS NULL AS valid FROM reasons)
"""

SCAN_RATINGS = ("WITH " + PARSED_LINES_CTE
                + "SELECT source_file, line_no, received_at, n_fields, user_id, movie_id, rating, ts FROM parsed")

SCAN_MOVIES = r"""
WITH cut AS (
  SELECT line_no, regexp_replace(line, '\r$', '') AS l FROM movie_lines
), parts AS (
  SELECT line_no,
         CASE WHEN strpos(l, '::') = 0 THEN l ELSE l[1:strpos(l, '::') - 1] END AS f1,
         CASE WHEN strpos(l, '::') = 0 THEN NULL ELSE l[strpos(l, '::') + 2:] END AS rest
  FROM cut
)
SELECT line_no,
       CASE WHEN regexp_full_match(trim(f1, ' '), '[+-]?[0-9]+') THEN TRY_CAST(trim(f1, ' ') AS BIGINT) END AS movie_id,
       coalesce(CASE WHEN strpos(rest, '::') = 0 THEN rest ELSE rest[1:strpos(rest, '::') - 1] END, '') AS title,
       coalesce(CASE WHEN strpos(rest, '::') = 0 THEN NULL ELSE rest[strpos(rest, '::') + 2:] END, '') AS genres
FROM parts
"""

_FULL_MODEL_CTE = RATED_CTE + ",\n" + _effects_cte("usable", (4.9, 4.9, 0.0, 35.0))

PREDICT_RATINGS = ("WITH " + PARSED_LINES_CTE + "," + _FULL_MODEL_CTE + r""",
lines AS (
  SELECT j.source_file, j.line_no, j.received_at, j.user_id, j.movie_id, j.rating, m.genres,
         nullif(regexp_extract(m.title, '\(([0-9]{4})\)', 1), '') AS year
  FROM judged j LEFT JOIN movies m ON j.movie_id = m.movie_id WHERE j.valid
),
""" + _score_cte("scored", "lines", "fx", 4) + """
SELECT source_file, line_no, user_id, movie_id, rating, pred AS prediction FROM scored
""")

SCORE_NEW_RATINGS = ("SELECT CAST(received_at AS DATE) AS day, count(*) AS n_lines, count(prediction) AS n_scored,"
                     " sqrt(avg(power(rating - prediction, 2))) AS rmse FROM ("
                     + PREDICT_RATINGS.replace(
                         "SELECT source_file, line_no, user_id, movie_id, rating, pred AS prediction FROM scored",
                         "SELECT received_at, rating, pred AS prediction FROM scored")
                     + ") GROUP BY ROLLUP (CAST(received_at AS DATE))")


def _sweep_query(stage_pens: list[str], grid_sql: str, score_stages: int, year_added: bool = False) -> str:
    """Test RMSE per grid value ``p`` of a model whose stage penalties may reference ``p``."""
    kinds = ["movie_id", "user_id", "year", "genres"][:len(stage_pens)]
    parts = [f"grid AS (SELECT unnest({grid_sql}) AS p)",
             "tmu AS (SELECT avg(rating) AS mu FROM train)"]
    for i, (key, pen) in enumerate(zip(kinds, stage_pens), start=1):
        joins = "".join(f" LEFT JOIN t{j} ON t{j}.p = g.p AND r.{kinds[j - 1]} IS NOT DISTINCT FROM t{j}.k"
                        for j in range(1, i))
        resid = "r.rating - tmu.mu" + "".join(f" - t{j}.e" for j in range(1, i))
        if year_added and key == "genres":
            resid += " + 2 * t3.e"
        parts.append(f"t{i} AS (SELECT g.p, r.{key} AS k, sum({resid}) / (count(*) + {pen}) AS e "
                     f"FROM train r CROSS JOIN grid g CROSS JOIN tmu{joins} GROUP BY g.p, r.{key})")
    joins = "".join(f" LEFT JOIN t{j} ON t{j}.p = g.p AND s.{kinds[j - 1]} IS NOT DISTINCT FROM t{j}.k"
                    for j in range(1, score_stages + 1))
    pred = "tmu.mu" + "".join(f" + t{j}.e" for j in range(1, score_stages + 1))
    parts.append(f"scored AS (SELECT g.p, s.user_id, s.rating, {pred} AS pred FROM test s CROSS JOIN grid g "
                 f"CROSS JOIN tmu{joins})")
    return ("WITH " + SPLITS_CTE + ",\n" + ",\n".join(parts) + f"""
SELECT p AS penalty, rmse,
       row_number() OVER (ORDER BY rmse ASC NULLS LAST, p) = 1 AND rmse IS NOT NULL AS is_best
FROM (SELECT p, {_rmse()} AS rmse FROM scored GROUP BY p)
""")


TUNE_ITEM_USER_PENALTY = _sweep_query(["g.p", "g.p"], "range(0, 101)::DOUBLE[]", 2).replace(
    "unnest(range(0, 101)::DOUBLE[])", "unnest(range(0, 101)) / 10.0")
PENALTY_CURVE_BY_ACTIVITY = TUNE_ITEM_USER_PENALTY.split("\nSELECT p AS penalty")[0] + f""",
activity AS (SELECT user_id, CAST(2 ** (length(bin(count(*))) - 1) AS BIGINT) AS min_ratings FROM train GROUP BY user_id),
banded AS (SELECT min_ratings, p AS penalty, count(*) AS n, {_rmse()} AS rmse
           FROM scored JOIN activity USING (user_id) GROUP BY min_ratings, p)
SELECT *, row_number() OVER (PARTITION BY min_ratings ORDER BY rmse, penalty) = 1 AS is_best FROM banded
"""
TUNE_GENRE_PENALTY = _sweep_query(["4.9", "4.9", "0.0", "g.p"], "[33, 33.5, 34, 34.5, 35, 35.5, 36, 36.5, 37]::DOUBLE[]", 4)
TUNE_GENRE_PENALTY_AS_WRITTEN = _sweep_query(
    ["4.9", "4.9", "0.0", "g.p"], "[33, 33.5, 34, 34.5, 35, 35.5, 36, 36.5, 37]::DOUBLE[]", 4, year_added=True)
TUNE_YEAR_PENALTY = _sweep_query(["4.9", "4.9", "g.p"], "range(0, 105, 5)::DOUBLE[]", 3)

TUNE_ITEM_USER_PENALTIES_SEPARATELY = "WITH " + SPLITS_CTE + """,
grid AS (SELECT a.x / 2.0 AS a, b.x / 2.0 AS b FROM range(0, 21) a(x), range(0, 21) b(x)),
tmu AS (SELECT avg(rating) AS mu FROM train),
tm AS (SELECT g.a, r.movie_id AS k, sum(r.rating - tmu.mu) / (count(*) + g.a) AS e
       FROM train r CROSS JOIN (SELECT DISTINCT a FROM grid) g CROSS JOIN tmu GROUP BY g.a, r.movie_id),
tu AS (SELECT g.a, g.b, r.user_id AS k, sum(r.rating - tmu.mu - tm.e) / (count(*) + g.b) AS e
       FROM train r CROSS JOIN grid g CROSS JOIN tmu
       JOIN tm ON tm.a = g.a AND tm.k = r.movie_id GROUP BY g.a, g.b, r.user_id),
scored AS (SELECT g.a, g.b, s.rating, tmu.mu + tm.e + tu.e AS pred
           FROM test s CROSS JOIN grid g CROSS JOIN tmu
           LEFT JOIN tm ON tm.a = g.a AND tm.k = s.movie_id
           LEFT JOIN tu ON tu.a = g.a AND tu.b = g.b AND tu.k = s.user_id)
SELECT a AS penalty_movie, b AS penalty_user, rmse,
       row_number() OVER (ORDER BY rmse ASC NULLS LAST, a, b) = 1 AND rmse IS NOT NULL AS is_best
FROM (SELECT a, b, """ + _rmse() + """ AS rmse FROM scored GROUP BY a, b)
"""

# The demonstration user: the smallest id with at least 50 usable ratings,
# else the most active user.
SAMPLE_USER_CTE = """
user_counts AS (SELECT user_id, count(*) AS n FROM ratings WHERE rating IS NOT NULL GROUP BY user_id),
sample_user AS (
  SELECT coalesce((SELECT min(user_id) FROM user_counts WHERE n >= 50),
                  (SELECT user_id FROM user_counts ORDER BY n DESC, user_id LIMIT 1)) AS u
)"""

_REG_MODEL_CTE = RATED_CTE + ",\n" + _effects_cte("usable", (4.9, 4.9)) + "," + SAMPLE_USER_CTE

SCORE_MOVIES_FOR_USER = "WITH " + _REG_MODEL_CTE + """
SELECT m.k AS movie_id, mu.mu + m.e + u.e AS prediction
FROM fx_1 m CROSS JOIN fx_mu mu JOIN fx_2 u ON u.k = (SELECT u FROM sample_user)
"""

UNSEEN_MOVIES_FOR_USER = ("SELECT * FROM (" + SCORE_MOVIES_FOR_USER + ") s WHERE movie_id NOT IN "
                          "(SELECT movie_id FROM ratings WHERE user_id = (" + "WITH " + SAMPLE_USER_CTE
                          + " SELECT u FROM sample_user))")


def _recommend_one(model_cte: str, history: str, extra_cte: str = "") -> str:
    return ("WITH " + model_cte + extra_cte + """,
cand AS (
  SELECT m.k AS movie_id, mu.mu + m.e AS part, u.e AS ue, u.k AS user_id
  FROM fx_1 m CROSS JOIN fx_mu mu JOIN fx_2 u ON u.k = (SELECT u FROM sample_user)
  WHERE m.k NOT IN (SELECT movie_id FROM """ + history + """ WHERE user_id = (SELECT u FROM sample_user))
),
ranked AS (SELECT *, CAST(row_number() OVER (ORDER BY round(part, 9) DESC, movie_id) AS INTEGER) AS rank FROM cand)
SELECT r.user_id, r.rank, r.movie_id, mv.title, r.part + r.ue AS prediction
FROM ranked r LEFT JOIN movies mv ON mv.movie_id = r.movie_id WHERE r.rank <= 5
""")


RECOMMEND_FOR_USER = _recommend_one(_REG_MODEL_CTE, "ratings")
RECOMMEND_FOR_USER_AS_WRITTEN = _recommend_one(
    SPLITS_CTE + ",\n" + _effects_cte("train", (4.9, 4.9)) + "," + SAMPLE_USER_CTE, "dev")


def _recommend_all(model_cte: str, part_sql: str, part_joins: str) -> str:
    return ("WITH " + model_cte + f""",
parts AS (SELECT m.k AS movie_id, {part_sql} AS part FROM fx_1 m CROSS JOIN fx_mu mu {part_joins}),
cand AS (
  SELECT u.k AS user_id, u.e AS ue, p.movie_id, p.part FROM fx_2 u CROSS JOIN parts p
  WHERE p.part IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.k AND r.movie_id = p.movie_id)
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(part, 9) DESC, movie_id)
                          AS INTEGER) AS rank FROM cand)
SELECT r.user_id, r.rank, r.movie_id, mv.title, r.part + r.ue AS prediction
FROM ranked r LEFT JOIN movies mv ON mv.movie_id = r.movie_id WHERE r.rank <= 5
""")


RECOMMEND_ALL_USERS = _recommend_all(RATED_CTE + ",\n" + _effects_cte("usable", (4.9, 4.9)),
                                     "mu.mu + m.e", "")

RECOMMEND_ALL_USERS_FULL_MODEL = _recommend_all(
    _FULL_MODEL_CTE + r""",
attrs AS (SELECT movie_id, genres, nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS year FROM movies)""",
    "mu.mu + m.e + y.e + g.e",
    """LEFT JOIN attrs a ON a.movie_id = m.k
       LEFT JOIN fx_3 y ON y.k IS NOT DISTINCT FROM a.year
       LEFT JOIN fx_4 g ON g.k IS NOT DISTINCT FROM a.genres""")

RECOMMEND_BY_USER_TASTE = "WITH " + _FULL_MODEL_CTE + r""",
attrs AS (SELECT movie_id, genres, nullif(regexp_extract(title, '\(([0-9]{4})\)', 1), '') AS year FROM movies),
parts AS (
  SELECT m.k AS movie_id, a.genres, mu.mu + m.e + y.e + g.e AS part
  FROM fx_1 m CROSS JOIN fx_mu mu LEFT JOIN attrs a ON a.movie_id = m.k
  JOIN fx_3 y ON y.k IS NOT DISTINCT FROM a.year JOIN fx_4 g ON g.k IS NOT DISTINCT FROM a.genres
),
tastes AS (
  SELECT r.user_id, r.genres, sum(r.rating - p.part - u.e) / (count(*) + 35) AS taste
  FROM usable r JOIN parts p ON p.movie_id = r.movie_id JOIN fx_2 u ON u.k = r.user_id GROUP BY r.user_id, r.genres
),
cand AS (
  SELECT u.k AS user_id, p.movie_id, p.part + u.e + coalesce(t.taste, 0) AS prediction
  FROM fx_2 u CROSS JOIN parts p LEFT JOIN tastes t ON t.user_id = u.k AND t.genres IS NOT DISTINCT FROM p.genres
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = u.k AND r.movie_id = p.movie_id)
),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY round(prediction, 9) DESC, movie_id) AS INTEGER) AS rank FROM cand)
SELECT r.user_id, r.rank, r.movie_id, mv.title, r.prediction
FROM ranked r LEFT JOIN movies mv ON mv.movie_id = r.movie_id WHERE r.rank <= 5
"""

BACKTEST_BY_YEAR = "WITH " + RATED_CTE + """,
dated AS (SELECT *, year(make_timestamp(ts * 1000000)) AS y FROM usable WHERE ts BETWEEN -62135596800 AND 253402300799),
tests AS (SELECT DISTINCT y AS t FROM dated WHERE y > (SELECT min(y) FROM dated)),
earlier AS (SELECT t, d.* FROM tests JOIN dated d ON d.y < t),
mu AS (SELECT t, avg(rating) AS mu, count(*) AS n FROM earlier GROUP BY t),
e1 AS (SELECT t, movie_id, sum(rating - mu) / (count(*) + 4.9) AS e FROM earlier JOIN mu USING (t) GROUP BY t, movie_id),
r1 AS (SELECT d.*, rating - mu - e AS x FROM earlier d JOIN mu USING (t) JOIN e1 USING (t, movie_id)),
e2 AS (SELECT t, user_id, sum(x) / (count(*) + 4.9) AS e FROM r1 GROUP BY t, user_id),
r2 AS (SELECT d.* EXCLUDE (x), x - e AS x FROM r1 d JOIN e2 USING (t, user_id)),
e3 AS (SELECT t, year, avg(x) AS e FROM r2 GROUP BY t, year),
r3 AS (SELECT d.* EXCLUDE (x), x - e AS x FROM r2 d JOIN e3 ON e3.t = d.t AND e3.year IS NOT DISTINCT FROM d.year),
e4 AS (SELECT t, genres, sum(x) / (count(*) + 35) AS e FROM r3 GROUP BY t, genres),
scored AS (
  SELECT d.y, d.rating, mu.mu, mu.mu + e1.e + e2.e + e3.e + e4.e AS p
  FROM dated d JOIN mu ON mu.t = d.y
  LEFT JOIN e1 ON e1.t = d.y AND e1.movie_id = d.movie_id LEFT JOIN e2 ON e2.t = d.y AND e2.user_id = d.user_id
  LEFT JOIN e3 ON e3.t = d.y AND e3.year IS NOT DISTINCT FROM d.year
  LEFT JOIN e4 ON e4.t = d.y AND e4.genres IS NOT DISTINCT FROM d.genres
)
SELECT CAST(s.y AS INTEGER) AS test_year, any_value(mu.n) AS n_train, count(*) AS n_test, count(p) AS n_scored,
       sqrt(avg((rating - p) ** 2)) AS rmse, sqrt(avg((rating - s.mu) ** 2) FILTER (p IS NOT NULL)) AS rmse_mean
FROM scored s JOIN mu ON mu.t = s.y GROUP BY s.y
"""

SERVE_REC_REQUESTS = ("WITH recs AS (" + RECOMMEND_ALL_USERS + """)
SELECT q.request_id, q.requested_at, q.user_id, r.rank, r.movie_id, r.title, r.prediction
FROM rec_requests q JOIN recs r ON r.user_id = q.user_id
""")

RECOMMEND_FOR_NEW_USERS = "WITH " + RATED_CTE + ",\n" + _effects_cte("usable", (4.9, 4.9)) + """,
asking AS (SELECT * FROM rec_requests q WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.user_id = q.user_id)),
ranked AS (
  SELECT q.request_id, q.requested_at, q.user_id, m.k AS movie_id, mu.mu + m.e AS prediction,
         CAST(row_number() OVER (PARTITION BY q.request_id ORDER BY round(mu.mu + m.e, 9) DESC, m.k) AS INTEGER) AS rank
  FROM asking q CROSS JOIN fx_1 m CROSS JOIN fx_mu mu
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = q.user_id AND r.movie_id = m.k)
)
SELECT r.request_id, r.requested_at, r.user_id, r.rank, r.movie_id, mv.title, r.prediction
FROM ranked r LEFT JOIN movies mv ON mv.movie_id = r.movie_id WHERE r.rank <= 5
"""

INGEST_RATING_LINES = ("WITH " + PARSED_LINES_CTE + """,
firsts AS (
  SELECT user_id, movie_id, rating, ts,
         arg_min(source_file, (received_at, source_file, line_no)) AS source_file,
         arg_min(line_no, (received_at, source_file, line_no)) AS line_no
  FROM judged WHERE valid GROUP BY ALL
),
loads AS (
  SELECT f.source_file, f.line_no FROM firsts f
  WHERE NOT EXISTS (SELECT 1 FROM ratings r WHERE r.user_id = f.user_id AND r.movie_id = f.movie_id
                                             AND r.rating = f.rating AND r.ts = f.ts)
)
SELECT j.source_file, j.line_no,
       CASE WHEN NOT j.valid THEN 'invalid' WHEN l.line_no IS NOT NULL THEN 'loaded' ELSE 'repeat' END AS status,
       j.reason,
       CASE WHEN j.valid THEN j.user_id END AS user_id, CASE WHEN j.valid THEN j.movie_id END AS movie_id,
       CASE WHEN j.valid THEN j.rating END AS rating, CASE WHEN j.valid THEN j.ts END AS ts
FROM judged j LEFT JOIN loads l ON l.source_file = j.source_file AND l.line_no = j.line_no
""")

INCREMENTAL_EFFECTS_REFRESH = ("WITH statuses AS (" + INGEST_RATING_LINES + """),
all_ratings AS (
  SELECT user_id, movie_id, rating, ts FROM ratings
  UNION ALL SELECT user_id, movie_id, rating, ts FROM statuses WHERE status = 'loaded'
),""" + RATED_CTE.replace("FROM ratings r", "FROM all_ratings r") + ",\n" + _effects_cte("usable", (4.9, 4.9, 0.0, 35.0)) + "\n" + _effect_rows(4))

RECOMMENDATION_HIT_RATE = ("WITH recs AS (" + RECOMMEND_ALL_USERS + "), statuses AS (" + INGEST_RATING_LINES + """),
loaded AS (SELECT * FROM statuses WHERE status = 'loaded'),
per_rank AS (
  SELECT rank, count(*) AS n_recommended,
         count(*) FILTER (user_id IN (SELECT user_id FROM loaded)) AS n_active,
         count(*) FILTER ((user_id, movie_id) IN (SELECT (user_id, movie_id) FROM loaded)) AS n_hit
  FROM recs GROUP BY rank
),
lines AS (
  SELECT r.rank, avg(l.rating) AS mean_rating, avg(r.prediction) AS mean_prediction
  FROM recs r JOIN loaded l ON l.user_id = r.user_id AND l.movie_id = r.movie_id GROUP BY r.rank
)
SELECT p.*, CASE WHEN n_active > 0 THEN n_hit / n_active END AS hit_rate, mean_rating, mean_prediction
FROM per_rank p LEFT JOIN lines USING (rank)
""")

INGEST_MOVIE_LINES = ("WITH scanned AS (" + SCAN_MOVIES + """),
winners AS (SELECT movie_id, arg_max(title, line_no) AS title, arg_max(genres, line_no) AS genres
            FROM scanned WHERE movie_id IS NOT NULL GROUP BY movie_id)
SELECT coalesce(w.movie_id, m.movie_id) AS movie_id,
       CASE WHEN w.movie_id IS NOT NULL THEN w.title ELSE m.title END AS title,
       CASE WHEN w.movie_id IS NOT NULL THEN w.genres ELSE m.genres END AS genres,
       CASE WHEN m.movie_id IS NULL THEN 'inserted'
            WHEN w.movie_id IS NOT NULL AND (w.title IS DISTINCT FROM m.title OR w.genres IS DISTINCT FROM m.genres)
            THEN 'updated' ELSE 'unchanged' END AS change
FROM movies m FULL JOIN winners w ON w.movie_id = m.movie_id
""")

RATING_QUALITY_REPORT = r"""
WITH exact AS (SELECT count(*) AS c FROM ratings GROUP BY user_id, movie_id, rating, ts),
pairs AS (SELECT count(*) AS c FROM ratings GROUP BY user_id, movie_id)
SELECT 'rows' AS "check", count(*) AS n FROM ratings
UNION ALL SELECT 'null_rating', count(*) FILTER (WHERE rating IS NULL) FROM ratings
UNION ALL SELECT 'null_ts', count(*) FILTER (WHERE ts IS NULL) FROM ratings
UNION ALL SELECT 'off_scale', count(*) FILTER (WHERE rating IS NOT NULL AND NOT (rating BETWEEN 0.5 AND 5.0 AND floor(rating * 2) = rating * 2)) FROM ratings
UNION ALL SELECT 'exact_repeat', coalesce(sum(c - 1), 0)::BIGINT FROM exact
UNION ALL SELECT 'repeat_pair', coalesce(sum(c - 1), 0)::BIGINT FROM pairs
UNION ALL SELECT 'orphan', count(*) FROM ratings r WHERE NOT EXISTS (SELECT 1 FROM movies m WHERE m.movie_id = r.movie_id)
UNION ALL SELECT 'users', count(DISTINCT user_id) FROM ratings
UNION ALL SELECT 'movies', count(DISTINCT movie_id) FROM ratings
"""

RESOLVE_REPEAT_RATINGS = """
SELECT user_id, movie_id,
       arg_max(rating, (ts IS NOT NULL, coalesce(ts, 0), rating)) AS rating,
       arg_max(ts, (ts IS NOT NULL, coalesce(ts, 0), rating)) AS ts,
       count(*) AS n_rows
FROM ratings WHERE rating IS NOT NULL GROUP BY user_id, movie_id
"""

ORPHAN_RATINGS = ("WITH scanned AS (" + SCAN_MOVIES + """)
SELECT r.movie_id, count(*) AS n_rows, count(DISTINCT r.user_id) AS n_users, min(r.ts) AS first_ts,
       max(r.ts) AS last_ts,
       r.movie_id IN (SELECT movie_id FROM scanned WHERE movie_id IS NOT NULL) AS in_dump
FROM ratings r WHERE r.movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY r.movie_id
""")

CATALOG_DUPLICATE_IDS = ("WITH scanned AS (" + SCAN_MOVIES + """)
SELECT movie_id, count(*) AS n_lines, count(DISTINCT (title, genres)) AS n_versions,
       min(line_no) AS first_line_no, max(line_no) AS last_line_no,
       movie_id IN (SELECT movie_id FROM movies) AS in_catalog
FROM scanned WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) >= 2
""")

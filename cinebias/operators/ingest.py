"""Validating deliveries and folding them into the ratings and movies tables.

Rating lines are judged one by one: a line is valid when it has exactly four
fields that all parse, positive ids, a rating on the half-star scale and a
time between 0 and a week after the line arrived.  A valid line is a
'repeat' when its (user, movie, rating, ts) is already in the ratings table
or on an earlier valid line of the delivery (earlier by received_at, then
file, then line number); otherwise it is 'loaded' and appended.

Repeat detection needs no window over a group of equal ratings: the first
line of each group is found with a ``min`` aggregate, which combines
map-side however hot the group, and is joined back on the line's unique
(source_file, line_no).

Both jobs keep a journal in the store: statuses are written before rows are
appended, and a batch counts only once the store's log names it.  A rerun
returns the written statuses and appends nothing; a run stopped between the
steps finishes the missing ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinebias.functions.text import is_half_star
from cinebias.sources.lines import RATING_FIELDS, parse_rating_text, scan_movie_lines
from cinebias.store import Store, fingerprint

# Seconds a rating's time may run ahead of its arrival.
MAX_AHEAD = 7 * 24 * 3600
# Deliveries up to this many distinct new ratings are broadcast to probe the ratings table.
BROADCAST_PROBE_ROWS = 2_000_000
STATUS_COLUMNS = ["source_file", "line_no", "status", "reason", *RATING_FIELDS]


def judge_lines(lines: DataFrame) -> DataFrame:
    """Parsed rating lines with ``reason``: NULL for a valid line, else why it is invalid."""
    parsed = parse_rating_text(lines)
    u, m, r, ts = (F.col(c) for c in RATING_FIELDS)
    reason = (F.when(F.col("n_fields") != 4, F.lit("expected 4 fields"))
              .when(u.isNull() | m.isNull() | r.isNull() | ts.isNull(), F.lit("unparsable field"))
              .when(u <= 0, F.lit("user_id not positive"))
              .when(m <= 0, F.lit("movie_id not positive"))
              .when(~is_half_star(r), F.lit("rating off the half-star scale"))
              .when((ts < 0) | (ts > F.unix_seconds("received_at") + MAX_AHEAD),
                    F.lit("ts outside 0 .. arrival + 7 days")))
    return parsed.withColumn("reason", reason)


def valid_lines(lines: DataFrame) -> DataFrame:
    """The lines that pass validation, with their typed fields."""
    return judge_lines(lines).where(F.col("reason").isNull()).drop("reason")


def line_statuses(lines: DataFrame, ratings: DataFrame) -> DataFrame:
    """One row per line: source_file, line_no, status, reason and typed fields."""
    judged = judge_lines(lines)
    valid = judged.where(F.col("reason").isNull())
    firsts = (valid.groupBy(*RATING_FIELDS)
              .agg(F.min(F.struct("received_at", "source_file", "line_no")).alias("_f"))
              .select(*RATING_FIELDS, "_f.source_file", "_f.line_no"))
    probe = firsts.select(*RATING_FIELDS)
    size = probe.agg(F.count(F.lit(1)).alias("n"), F.min("ts").alias("lo"), F.max("ts").alias("hi")).first()
    if size["n"] <= BROADCAST_PROBE_ROWS:
        probe = F.broadcast(probe)
    # A repeat has the same ts, so only history rows inside the delivery's ts
    # range can match; the range filter reaches the Parquet scan, and since
    # ratings arrive roughly in ts order it skips most row groups.
    history = ratings.select(*RATING_FIELDS)
    if size["n"]:
        history = history.where(F.col("ts").between(size["lo"], size["hi"]))
    existing = history.join(probe, RATING_FIELDS, "left_semi").distinct()
    loads = (firsts.join(existing, RATING_FIELDS, "left_anti")
             .select("source_file", "line_no", F.lit(True).alias("_load")))
    out = judged.join(loads, ["source_file", "line_no"], "left")
    invalid = F.col("reason").isNotNull()
    status = (F.when(invalid, F.lit("invalid"))
              .when(F.col("_load"), F.lit("loaded")).otherwise(F.lit("repeat")))
    typed = [F.when(~invalid, F.col(c)).alias(c) for c in RATING_FIELDS]
    return out.select("source_file", "line_no", status.alias("status"), "reason", *typed)


def ingest_rating_lines(store: Store, lines: DataFrame, batch_id: str | None = None, by_file: bool = False) -> DataFrame:
    """Judge a delivery, write its statuses, append its loaded rows; idempotent per batch.

    With ``by_file``, the rows of each delivered file are a batch of their own.
    """
    if batch_id is None:
        batch_id = "delivery-" + fingerprint(lines, "source_file", "line_no", "line")
    journal = f"ingest/{batch_id}"
    if not store.has(journal):
        store.write(journal, line_statuses(lines, store.ratings()))
    statuses = store.read(journal)
    quarantine = f"quarantine/{batch_id}"
    if not store.has(quarantine):
        invalid = statuses.where(F.col("status") == "invalid").select("source_file", "line_no", "reason")
        store.write(quarantine, invalid.join(lines.select("source_file", "line_no", "line"),
                                             ["source_file", "line_no"], "left"))
    loaded = statuses.where(F.col("status") == "loaded")
    if by_file:
        name = F.concat(F.lit(f"{batch_id}-"), F.substring(F.sha1("source_file"), 1, 16))
        store.append_rating_batches(batch_id, loaded.select(*RATING_FIELDS, name.alias("batch")), "batch")
    elif not store.has_batch("ratings", batch_id):
        store.append_ratings(batch_id, loaded.select(*RATING_FIELDS))
    return statuses.select(*STATUS_COLUMNS)


def catalog_upsert(movie_lines: DataFrame, movies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(new catalog with change, quarantined lines) for a catalog dump.

    For each parsable movie_id the line with the largest line_no wins and
    replaces that id's row, or adds it.  ``change`` is 'inserted' for a new
    id, 'updated' if title or genres differ (compared exactly), else
    'unchanged'.
    """
    parsed = scan_movie_lines(movie_lines)
    quarantine = (parsed.where(F.col("movie_id").isNull())
                  .select("line_no", F.lit("no parsable movie_id").alias("reason")))
    winners = (parsed.where(F.col("movie_id").isNotNull()).groupBy("movie_id")
               .agg(F.max(F.struct("line_no", "title", "genres")).alias("_w"))
               .select("movie_id", F.col("_w.title").alias("_nt"), F.col("_w.genres").alias("_ng"),
                       F.lit(True).alias("_new")))
    old = movies.select("movie_id", F.col("title").alias("_ot"), F.col("genres").alias("_og"),
                        F.lit(True).alias("_old"))
    merged = old.join(winners, "movie_id", "full")
    has_new = F.coalesce("_new", F.lit(False))
    title = F.when(has_new, F.col("_nt")).otherwise(F.col("_ot"))
    genres = F.when(has_new, F.col("_ng")).otherwise(F.col("_og"))
    changed = ~F.col("_nt").eqNullSafe(F.col("_ot")) | ~F.col("_ng").eqNullSafe(F.col("_og"))
    change = (F.when(F.col("_old").isNull(), F.lit("inserted"))
              .when(has_new & changed, F.lit("updated")).otherwise(F.lit("unchanged")))
    catalog = merged.select("movie_id", title.alias("title"), genres.alias("genres"),
                            change.alias("change"))
    return catalog, quarantine


def changes_against(catalog: DataFrame, baseline: DataFrame) -> DataFrame:
    """Label each row of ``catalog`` against ``baseline``: inserted, updated or unchanged."""
    old = baseline.select("movie_id", F.col("title").alias("_ot"), F.col("genres").alias("_og"),
                          F.lit(True).alias("_old"))
    joined = catalog.select("movie_id", "title", "genres").join(old, "movie_id", "left")
    changed = ~F.col("title").eqNullSafe(F.col("_ot")) | ~F.col("genres").eqNullSafe(F.col("_og"))
    change = (F.when(F.col("_old").isNull(), F.lit("inserted"))
              .when(changed, F.lit("updated")).otherwise(F.lit("unchanged")))
    return joined.select("movie_id", "title", "genres", change.alias("change"))


def ingest_movie_lines(store: Store, movie_lines: DataFrame, batch_id: str | None = None) -> DataFrame:
    """Quarantine id-less lines and upsert the catalog once per dump; returns the change table."""
    if batch_id is None:
        batch_id = "dump-" + fingerprint(movie_lines, "line_no", "line")
    journal = f"catalog/{batch_id}"
    if not store.has(journal):
        catalog, quarantine = catalog_upsert(movie_lines, store.movies())
        store.write(f"quarantine/{batch_id}", quarantine)
        store.write(journal, catalog)
    result = store.read(journal)
    if not store.has_batch("catalog", batch_id):
        store.put_catalog(batch_id, result.select("movie_id", "title", "genres"))
    return result.select("movie_id", "title", "genres", "change")

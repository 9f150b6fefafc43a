"""Structured Streaming jobs over landing folders of Parquet files.

Each job reads a landing folder as a stream, one file per micro-batch by
default, in the order the files arrived, and runs until everything that has
landed is processed (``availableNow``).  Progress and state live in a
checkpoint folder under the store, so a stopped job restarts where it left
off:

* running movie statistics keep their state in Spark's state store and rewrite a
  complete result table every batch; daily figures are written per micro-batch and added up;
* ingest-style jobs hand each micro-batch to the batch ingest with the batch
  id ``epoch-<n>``; a replayed epoch finds its journal and changes nothing,
  so every line is handled exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinebias.functions.text import utc_day
from cinebias.operators import ingest, monitor
from cinebias.operators.effects import EffectsModel
from cinebias.operators.enrich import catalog_attributes
from cinebias.operators.recommend import serve_requests
from cinebias.sources.lines import RATING_FIELDS
from cinebias.sources.tables import SCHEMAS
from cinebias.store import Store


def read_landing(spark: SparkSession, landing: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of the Parquet files landing in ``landing``, oldest first."""
    return (spark.readStream.schema(SCHEMAS[table])
            .option("maxFilesPerTrigger", files_per_batch).parquet(landing))


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _epoch(epoch_id: int) -> str:
    return f"epoch-{epoch_id:010d}"


def _read_epochs(store: Store, name: str, empty: DataFrame) -> DataFrame:
    """Union of a job's per-epoch tables ``<name>/epoch-*``; ``empty`` when there are none."""
    try:
        return store.spark.read.parquet(f"{store.path(name)}/epoch-*").select(empty.columns)
    except AnalysisException:
        return empty


# --------------------------------------------------------------------- ingest
def stream_ingest_rating_lines(store: Store, landing: str) -> DataFrame:
    """Judge rating lines as they land and append the new ratings, exactly once per line."""
    spark = store.spark

    def handle(batch: DataFrame, epoch_id: int) -> None:
        batch.persist()
        try:
            ingest.ingest_rating_lines(store, batch, batch_id=_epoch(epoch_id))
        finally:
            batch.unpersist()

    _run(read_landing(spark, landing, "rating_lines").writeStream.foreachBatch(handle),
         f"{store.root}/checkpoints/ingest_rating_lines")
    empty = spark.createDataFrame([], "source_file STRING, line_no BIGINT, status STRING, reason STRING, "
                                      "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT")
    return _read_epochs(store, "ingest", empty)


def stream_ingest_movie_lines(store: Store, landing: str) -> DataFrame:
    """Upsert the catalog from dump lines as they land; changes judged against the first catalog."""
    spark = store.spark
    baseline = store.write_once("catalog_before_stream", store.movies())

    def handle(batch: DataFrame, epoch_id: int) -> None:
        ingest.ingest_movie_lines(store, batch, batch_id=_epoch(epoch_id))

    _run(read_landing(spark, landing, "movie_lines").writeStream.foreachBatch(handle),
         f"{store.root}/checkpoints/ingest_movie_lines")
    return ingest.changes_against(store.movies(), baseline)


# --------------------------------------------------------------- aggregations
def stream_movie_rating_stats(store: Store, landing: str) -> DataFrame:
    """Running per-movie count, sum and mean of ratings, kept in the state store."""
    spark = store.spark
    ratings = read_landing(spark, landing, "ratings").where(F.col("rating").isNotNull())
    stats = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.sum("rating").alias("rating_sum"))
    out = store.path("movie_rating_stats")

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(stats.writeStream.outputMode("complete").foreachBatch(publish),
         f"{store.root}/checkpoints/movie_rating_stats")
    return (store.read("movie_rating_stats")
            .select("movie_id", "n", "rating_sum", (F.col("rating_sum") / F.col("n")).alias("mean_rating")))


def stream_daily_rating_counts(store: Store, landing: str) -> DataFrame:
    """Loaded ratings per UTC day of their own time, however late they arrive.

    A line counts when the batch ingest would load it: it is valid, and its rating is
    neither in the ratings table nor on an earlier line.  Every epoch writes its new
    ratings to a folder of its own, which later epochs check too; a replayed epoch
    overwrites its folder.  A late rating still lands in its true day.
    """
    spark = store.spark
    history = store.ratings().select(*RATING_FIELDS)
    out = store.path("new_ratings")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        earlier = [f"{out}/{_epoch(i)}" for i in range(epoch_id)]
        known = history.unionByName(spark.read.parquet(*earlier)) if earlier else history
        new = ingest.line_statuses(batch, known).where("status = 'loaded'")
        new.select(*RATING_FIELDS).write.mode("overwrite").parquet(f"{out}/{_epoch(epoch_id)}")

    _run(read_landing(spark, landing, "rating_lines").writeStream.foreachBatch(handle),
         f"{store.root}/checkpoints/daily_rating_counts")
    new = _read_epochs(store, "new_ratings", history.limit(0))
    return (new.groupBy(utc_day(F.col("ts")).alias("day"))
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("mean_rating")))


def stream_model_rmse(store: Store, landing: str, model: EffectsModel) -> DataFrame:
    """A fixed model's error on rating lines as they land, per UTC day of arrival and overall.

    Every epoch writes its lines' error sums per day to a folder of its own, which a
    replayed epoch overwrites; the result adds them up.
    """
    spark = store.spark
    attrs = catalog_attributes(store.movies()).select("movie_id", "year", "genres")
    out = store.path("epoch_error_sums")

    def handle(batch: DataFrame, epoch_id: int) -> None:
        lines = ingest.valid_lines(batch).select("received_at", *RATING_FIELDS)
        scored = model.transform(lines.join(attrs, "movie_id", "left"))
        monitor.error_sums(scored).write.mode("overwrite").parquet(f"{out}/{_epoch(epoch_id)}")

    _run(read_landing(spark, landing, "rating_lines").writeStream.foreachBatch(handle),
         f"{store.root}/checkpoints/epoch_error_sums")
    empty = spark.createDataFrame([], "day DATE, n_lines BIGINT, n_scored BIGINT, sse DOUBLE")
    return monitor.error_from_sums(_read_epochs(store, "epoch_error_sums", empty))


# ------------------------------------------------------------------- requests
def stream_rec_requests(store: Store, landing: str, recommendations: DataFrame) -> DataFrame:
    """Answer requests as they land from recommendations computed before the stream started.

    Every epoch writes its answers and its unanswerable requests to folders
    named after the epoch, so a replayed epoch overwrites its own output and
    each request is answered exactly once.
    """
    spark = store.spark

    def handle(batch: DataFrame, epoch_id: int) -> None:
        answers, unanswered = serve_requests(batch, recommendations)
        unanswered.write.mode("overwrite").parquet(f"{store.path('unanswered')}/{_epoch(epoch_id)}")
        answers.write.mode("overwrite").parquet(f"{store.path('answers')}/{_epoch(epoch_id)}")

    _run(read_landing(spark, landing, "rec_requests").writeStream.foreachBatch(handle),
         f"{store.root}/checkpoints/rec_requests")
    empty = spark.createDataFrame([], "request_id BIGINT, requested_at TIMESTAMP, user_id BIGINT, rank INT, "
                                      "movie_id BIGINT, title STRING, prediction DOUBLE")
    return _read_epochs(store, "answers", empty)

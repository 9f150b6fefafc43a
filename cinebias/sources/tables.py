"""Delivered tables and their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Declared schemas of the delivered tables, so no read infers types.
SCHEMAS = {
    "ratings": "user_id BIGINT, movie_id BIGINT, rating DOUBLE, ts BIGINT",
    "movies": "movie_id BIGINT, title STRING, genres STRING",
    "rating_lines": "source_file STRING, line_no BIGINT, line STRING, received_at TIMESTAMP",
    "movie_lines": "line_no BIGINT, line STRING",
    "rec_requests": "request_id BIGINT, user_id BIGINT, requested_at TIMESTAMP",
    "archives": "archive_id BIGINT, path STRING, content BINARY",
}


def table_path(base: str, name: str) -> str:
    """Location of a delivered table: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a delivered Parquet table with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base, name))

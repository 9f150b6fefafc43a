"""Parsing of delivered ``::`` text lines into typed rows.

Rating lines are ``user::movie::rating::ts``; tabs count as separators too.
Catalog lines are ``movie_id::title::genres``, where only the first two
``::`` separate fields and any later one stays inside genres.  Parsing never
fails: a missing or unparsable field becomes NULL (or '' for catalog text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinebias.functions.text import (CATALOG_SEPARATOR, RATING_SEPARATOR, parse_decimal,
                                     parse_long, split_fixed, strip_cr, with_values)

RATING_FIELDS = ["user_id", "movie_id", "rating", "ts"]


def parse_rating_text(frame: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``n_fields`` and the four typed rating fields parsed from ``line_col``."""
    parts = F.col("_parts")
    cut = with_values(frame, {"_parts": F.split(strip_cr(F.col(line_col)), RATING_SEPARATOR, -1)})
    return with_values(cut, {
        "n_fields": F.size(parts).cast("int"),
        "user_id": parse_long(F.get(parts, 0)),
        "movie_id": parse_long(F.get(parts, 1)),
        "rating": parse_decimal(F.get(parts, 2)),
        "ts": parse_long(F.get(parts, 3)),
    }).drop("_parts")


def scan_rating_lines(rating_lines: DataFrame) -> DataFrame:
    """Every delivered rating line with its provenance and typed fields, unvalidated."""
    parsed = parse_rating_text(rating_lines)
    return parsed.select("source_file", "line_no", "received_at", "n_fields", *RATING_FIELDS)


def parse_catalog_text(frame: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``movie_id``, ``title`` and ``genres`` cut from a catalog line."""
    line = strip_cr(F.col(line_col))
    return frame.withColumns({
        "movie_id": parse_long(split_fixed(line, CATALOG_SEPARATOR, 3, 0)),
        "title": split_fixed(line, CATALOG_SEPARATOR, 3, 1),
        "genres": split_fixed(line, CATALOG_SEPARATOR, 3, 2),
    })


def scan_movie_lines(movie_lines: DataFrame) -> DataFrame:
    """Every catalog dump line as (line_no, movie_id, title, genres)."""
    return parse_catalog_text(movie_lines).select("line_no", "movie_id", "title", "genres")

"""Reading releases from files in storage: zip files and unpacked folders.

A release is a zip file directly in the given folder, or a folder in it; its
members lie at any depth.  Everything is read by Spark's own file readers, so
any store that Spark reaches will do.  Unpacked members are text files that
many tasks can share, whatever their size.  A zip file is read by one task
and must be smaller than 2 GiB; its members are decompressed piece by piece.
"""

from __future__ import annotations

import posixpath
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinebias.sources.archives import scan_member

ZIP_FILES = "*.[zZ][iI][pP]"
MAX_ZIP_BYTES = (1 << 31) - 1


def _parts(folder: str) -> Column:
    """The components of a file's path below ``folder``."""
    within = posixpath.normpath(re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", posixpath.join(folder, "")))
    names = F.split(F.regexp_replace("_metadata.file_path", r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", ""), "/")
    below = F.slice(names, len(within.rstrip("/").split("/")) + 1, F.size(names))
    return F.transform(below, lambda name: F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))))


def _files(spark: SparkSession, folder: str, pattern: str, kind: str = "binaryFile", **options: str) -> DataFrame:
    found = spark.read.format(kind).options(recursiveFileLookup="true", pathGlobFilter=pattern, **options).load(folder)
    return found.withColumn("parts", _parts(folder)).withColumn("release", F.col("parts")[0])


def release_names(spark: SparkSession, folder: str) -> DataFrame:
    """Every release in ``folder``: the names of its zip files and of its folders that hold files."""
    parts = F.col("parts")
    return _files(spark, folder, "*").where((F.size(parts) > 1) | F.lower(parts[0]).endswith(".zip")).select("release").distinct()


def release_lines(spark: SparkSession, folder: str, member: str) -> DataFrame:
    """(release, path, place, line, found): the lines of ``member`` in every release that has it.

    ``place`` orders the lines of a member.  If a release holds the member more
    than once, the first counts.  A zip file that lacks it or can't be read to the
    end has a row with ``found`` false.
    """
    zips = _files(spark, folder, ZIP_FILES).where((F.size("parts") == 1) & (F.col("length") <= MAX_ZIP_BYTES))
    zipped = scan_member(zips, member, key="release", skip_damaged=True)
    zipped = zipped.select("release", "path", F.struct(F.lit(0).cast("long").alias("block"), F.col("line_no").alias("row")).alias("place"), "line", "found")
    # A file's blocks start where they start, and a task numbers the lines of its blocks in order.
    path, inside = F.array_join("parts", "/"), F.size("parts") > 1
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    text = (_files(spark, folder, member, "text", lineSep="\n")
            .select("release", path.alias("path"), place.alias("place"), F.make_valid_utf8(F.regexp_replace("value", r"\r\z", "")).alias("line"), inside.alias("found")).where("found"))
    first = _files(spark, folder, member).where(inside).groupBy("release").agg(F.min(path).alias("path"))
    return zipped.unionByName(text.join(first, ["release", "path"], "left_semi"))

"""Where jobs read source tables and write their results.

A :class:`Store` pairs a read-only folder of delivered tables (``base``) with
a writable folder (``root``) on shared storage.  Everything a job writes goes
under ``root`` as Parquet:

* ``tables/<name>``         result tables (leaderboard, splits, recommendations, ...)
* ``ratings_batches/<id>``  rating rows appended by an ingest, one folder per delivery
* ``catalog/<id>``          full catalog versions written by a catalog upsert
* ``models/<version>/...``  fitted models: mu, one table per effect kind, penalties
* ``log/<kind>``            append-only logs naming committed batches and versions

A folder counts as written once Spark's commit marker (``_SUCCESS``) is in
it, and appended batches and versions only count once a log row names them.
A rerun can therefore skip finished steps and never sees half-written data.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Collection, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinebias import __version__
from cinebias.session import shared_dir
from cinebias.sources.tables import read_source, table_path


def location(path: str) -> str:
    """One name for a folder: absolute if it is local, unchanged if it is an address with a scheme."""
    return path.rstrip("/") if re.match(r"[A-Za-z][A-Za-z0-9+.-]*:", path) else os.path.abspath(path)


class Store:
    """Source tables plus a writable folder for a job's results."""

    def __init__(self, spark: SparkSession, base: str, root: str, tables: str = "tables"):
        self.spark = spark
        self.base = base.rstrip("/")
        self.root = root.rstrip("/")
        self._tables = tables
        self._scratch = f"{self.root}/scratch/{uuid.uuid4().hex}"
        self._scratch_seq = 0

    @classmethod
    def for_job(cls, spark: SparkSession, base: str, job: str, workspace: str | None = None) -> "Store":
        """A store for one job over one source folder, under the shared folder.

        Jobs in one ``workspace`` see the ratings and catalogs that any of them
        commits; each keeps its own result tables.  Without one, a job is alone.

        The library version is part of the path, so a new version never
        reads tables, journals or models written by an older one.
        """
        digest = hashlib.sha1(location(base).encode()).hexdigest()[:12]
        root = f"{shared_dir(spark)}/cinebias/v{__version__}/{digest}"
        if workspace:
            return cls(spark, base, f"{root}/workspaces/{workspace}", f"tables/{job}")
        return cls(spark, base, f"{root}/{job}")

    # ----------------------------------------------------------- sources
    def source(self, name: str) -> DataFrame:
        """A delivered table exactly as stored."""
        return read_source(self.spark, self.base, name)

    def ratings(self, batches: Collection[str] | None = None) -> DataFrame:
        """The ratings table: delivered rows plus every committed appended batch, or only the named ones."""
        frame = self.source("ratings")
        paths = [path for name, path in self._logged("ratings").items() if batches is None or name in batches]
        if paths:
            frame = frame.unionByName(self.spark.read.parquet(*paths).select(frame.columns))
        return frame

    def movies(self) -> DataFrame:
        """The catalog: the latest committed version, else the delivered table."""
        paths = self._logged_paths("catalog")
        if paths:
            return self.spark.read.parquet(paths[-1])
        return self.source("movies")

    def version(self) -> str:
        """A name for the current ratings and catalog: delivered files plus committed batches.

        Files count with name, size and modification time, so tables replaced
        under the same path get a new version.
        """
        parts = [location(self.base), *self._files("ratings"), *self._files("movies"),
                 *self._logged("ratings"), "|", *self._logged("catalog")]
        return hashlib.sha1("\n".join(parts).encode()).hexdigest()[:16]

    def _files(self, name: str) -> list[str]:
        """Name, size and modification time of each file of a delivered table."""
        files = (self.spark.read.format("binaryFile").load(table_path(self.base, name))
                 .select("path", "length", F.unix_micros("modificationTime").alias("changed")))
        return [f"{r['path'].rsplit('/', 1)[-1]} {r['length']} {r['changed']}" for r in files.orderBy("path").toLocalIterator()]

    # ----------------------------------------------------------- writing
    def path(self, name: str) -> str:
        return f"{self.root}/{self._tables}/{name}"

    def written(self, path: str) -> bool:
        """True when Spark committed a write to ``path``."""
        try:
            self.spark.read.text(f"{path}/_SUCCESS").schema
            return True
        except AnalysisException:
            return False

    def has(self, name: str) -> bool:
        return self.written(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def write(self, name: str, frame: DataFrame) -> DataFrame:
        """Write a result table (replacing an earlier one) and return it re-read."""
        frame.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def write_once(self, name: str, frame: DataFrame) -> DataFrame:
        """Write a table unless a committed copy exists; return the stored rows."""
        if not self.has(name):
            frame.write.mode("overwrite").parquet(self.path(name))
        return self.read(name)

    def scratch(self, name: str, frame: DataFrame) -> DataFrame:
        """Materialise an intermediate result to cut its lineage (each call a new folder)."""
        self._scratch_seq += 1
        path = f"{self._scratch}/{self._scratch_seq:05d}-{name}"
        frame.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    # ----------------------------------------------------------- batches
    def append_ratings(self, batch_id: str, rows: DataFrame) -> None:
        """Append rows to the ratings table once per batch id."""
        self.commit("ratings", f"{self.root}/ratings_batches/{batch_id}", [batch_id], rows)

    def append_rating_batches(self, delivery: str, rows: DataFrame, batch: str) -> None:
        """Append rows in one write, those with the same value of column ``batch`` as a batch of that name."""
        path = f"{self.root}/ratings_batches/{delivery}"
        if not self.written(path):
            rows.repartition(batch).write.mode("overwrite").partitionBy(batch).parquet(path)
        names = [row[0] for row in rows.select(batch).distinct().orderBy(batch).toLocalIterator()]
        self._log("ratings", {name: f"{path}/{batch}={name}" for name in names})

    def put_catalog(self, version: str, catalog: DataFrame) -> None:
        """Make ``catalog`` the current movies table, once per version id."""
        self.commit("catalog", f"{self.root}/catalog/{version}", [version], catalog)

    def has_batch(self, kind: str, batch_id: str) -> bool:
        return batch_id in self._logged(kind)

    def batches(self, kind: str) -> dict[str, str]:
        """The committed batches or versions of a kind, oldest first, and where each is."""
        return self._logged(kind)

    def commit(self, kind: str, path: str, batch_ids: Sequence[str], rows: DataFrame) -> None:
        """Write ``rows`` to ``path`` and log it under every one of ``batch_ids``, once per id."""
        if set(batch_ids) <= set(self._logged(kind)):
            return
        if not self.written(path):
            rows.write.mode("overwrite").parquet(path)
        self._log(kind, {batch_id: path for batch_id in batch_ids})

    def _log(self, kind: str, paths: dict[str, str]) -> None:
        known = self._logged(kind)
        new = [(batch_id, path) for batch_id, path in paths.items() if batch_id not in known]
        if new:
            entries = self.spark.createDataFrame([(len(known) + i, *entry) for i, entry in enumerate(new)], "seq INT, id STRING, path STRING")
            entries.coalesce(1).write.mode("append").parquet(f"{self.root}/log/{kind}")

    def _logged(self, kind: str) -> dict[str, str]:
        try:
            rows = self.spark.read.parquet(f"{self.root}/log/{kind}").orderBy("seq").collect()
        except AnalysisException:
            return {}
        return {row["id"]: row["path"] for row in rows}

    def _logged_paths(self, kind: str) -> list[str]:
        return list(self._logged(kind).values())


def fingerprint(frame: DataFrame, *columns: str) -> str:
    """A content digest of a table that ignores row order and partitioning."""
    cols = list(columns) or frame.columns
    row_hash = F.xxhash64(*[F.col(c) for c in cols])
    agg = frame.agg(F.count(F.lit(1)).alias("n"),
                    F.sum(F.pmod(row_hash, F.lit(2305843009213693951)).cast("decimal(38,0)")).alias("s"),
                    F.bit_xor(row_hash).alias("x")).first()
    return hashlib.sha1(f"{agg['n']}:{agg['s']}:{agg['x']}".encode()).hexdigest()[:16]

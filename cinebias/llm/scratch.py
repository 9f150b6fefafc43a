"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from cinebias.session import shared_dir


def written(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to a new folder of the shared directory and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation,
    and later joins plan with the table's real size.
    """
    path = f"{shared_dir(frame.sparkSession)}/corpus-scratch/{uuid.uuid4().hex}-{name}"
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)

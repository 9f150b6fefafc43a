"""Groups of about equally many documents, with neighbouring ids together."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NO_ID = -(1 << 63)  # rows without an id come first


def id_groups(docs: DataFrame, n: int, docs_per_group: int) -> Column:
    """The group of each of the ``n`` rows of ``docs`` (doc_id, text), of about ``docs_per_group`` rows each.

    The cuts between groups are quantiles of the ids, so gaps and clumps in their
    range don't matter. An id that fills several groups, or a lack of ids, is
    spread over them by text; only rows equal in both always stay together.
    """
    groups = n // docs_per_group + 1
    if groups == 1:
        return F.lit(0).cast("long")
    key = F.coalesce("doc_id", F.lit(_NO_ID))
    shares = ",".join(f"{i / groups!r}D" for i in range(1, groups))
    found = docs.select(key.alias("key")).agg(F.expr(f"percentile_approx(key, array({shares}), {max(10000, 8 * groups)})")).first()[0]
    cuts = np.sort(np.array(found, np.int64))

    @F.arrow_udf("long")
    def place(ids: pa.Array, texts: pa.Array) -> pa.Array:
        ids = ids.to_numpy(zero_copy_only=False)
        first, last = np.searchsorted(cuts, ids, "left"), np.searchsorted(cuts, ids, "right")
        return pa.array(first + texts.to_numpy(zero_copy_only=False) % (last - first + 1), pa.int64())

    return place(key, F.xxhash64("text"))

"""Keyed upserts of stored tables, expressed as joins.

Plain files cannot be updated in place, so an upsert computes the complete
merged table; the caller writes it as a new version (see
``pitchpulse.sources.snapshots.VersionedTable``).  Stale keys are never
deleted, and merging the same batch twice gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def upsert_replace(store: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys in ``new`` take all their columns from it; others stay as stored."""
    kept = store.join(new.select(*keys), list(keys), "left_anti")
    return kept.unionByName(new.select(*store.columns))


def upsert_columns(store: DataFrame, new: DataFrame, keys: Sequence[str],
                   keep: Sequence[str], update: Sequence[str]) -> DataFrame:
    """Merge by key with per-column rules.

    Rows only in the store are kept and rows only in ``new`` inserted.  For a
    key in both, ``keep`` columns retain the stored value and ``update``
    columns take the new one, a new null replacing an old value.  A presence
    flag, not ``coalesce``, decides which side a value comes from.
    """
    s = store.select(*keys, *[F.col(c).alias(f"_s_{c}") for c in (*keep, *update)],
                     F.lit(True).alias("_in_store"))
    n = new.select(*keys, *[F.col(c).alias(f"_n_{c}") for c in (*keep, *update)],
                   F.lit(True).alias("_in_new"))
    j = s.join(n, list(keys), "full_outer")
    in_store = F.coalesce(F.col("_in_store"), F.lit(False))
    in_new = F.coalesce(F.col("_in_new"), F.lit(False))
    cols = [F.col(k) for k in keys]
    cols += [F.when(in_store, F.col(f"_s_{c}")).otherwise(F.col(f"_n_{c}")).alias(c) for c in keep]
    cols += [F.when(in_new, F.col(f"_n_{c}")).otherwise(F.col(f"_s_{c}")).alias(c) for c in update]
    return j.select(*cols)

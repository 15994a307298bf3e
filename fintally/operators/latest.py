"""Current state of versioned rows: one row per key, the latest loaded.

Loads deliver exact repeats and corrections of earlier rows. The current state
keeps, per key, the row with the greatest load time (ties broken by further
ordering columns). It is a single aggregation: partial aggregation on the map
side collapses repeats before the shuffle, so a key with many versions costs one
row per partition, and no window sort over whole partitions is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Per ``keys``, the row that is greatest by ``order`` (lexicographic).

    Columns keep their names and order. Ties on all of ``order`` keep one of the
    tied rows; callers include enough columns in ``order`` to make that choice
    irrelevant (identical rows, or an explicit tie-breaker such as the price).
    With a single ordering column, rows tied on it must be copies.
    """
    rest = [c for c in df.columns if c not in keys]
    if len(order) == 1:
        # One ordering column: a max_by per column keeps fixed-width buffers, so
        # Spark can use a hash aggregate; ties on the ordering are copies.
        by = F.col(order[0])
        picked = df.groupBy(*keys).agg(*[(F.max(c) if c == order[0] else F.max_by(c, by)).alias(c)
                                         for c in rest])
        return picked.select(*df.columns)
    ordering = F.struct(*[F.col(c) for c in order])
    picked = (df.groupBy(*keys)
              .agg(F.max_by(F.struct(*[F.col(c) for c in rest]), ordering).alias("_row")))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest]).select(*df.columns)

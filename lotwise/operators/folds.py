"""Ordered folds: the one pattern that needs Python on executors.

A few ledger rules are sequential by definition -- "accept if what is left
covers it", "keep if 60 minutes passed since the last kept one" -- so each
step depends on the previous decision.  ``sorted_fold`` runs such a rule
the way Spark runs a secondary sort: rows are hash-partitioned by the group
key, sorted within each partition (an external sort that spills), and a
``mapInPandas`` function streams through the sorted rows in Arrow batches
carrying only the small state of the current group.  No group is ever held
in memory as a whole, and the output keeps the input's partitioning, so
later per-group steps need no new shuffle.

Integer columns handed to a fold must hold no nulls: Arrow converts an
integer column with nulls to floating point in pandas, which would round
64-bit ids.  Callers fill such columns with sentinels first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

Fold = Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]


def sorted_fold(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    fold: Fold,
    schema: StructType | str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply ``fold`` to rows clustered by ``group_cols`` in ``order_cols`` order."""
    parted = df.repartition(num_partitions, *group_cols) if num_partitions else df.repartition(*group_cols)
    ordered = parted.sortWithinPartitions(*group_cols, *order_cols)
    return ordered.mapInPandas(fold, schema)

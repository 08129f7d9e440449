"""Type-2 slowly changing history for any keyed entity.

A snapshot is a set of rows, one per key, stamped with the instant it was
taken. The history has one row per version: the key, the checked columns,
``valid_from``, ``valid_to`` (NULL while open), ``is_current`` and a stable
surrogate key. A version opens when a key first appears and whenever a
later snapshot carries different checked values (NULL equals NULL; NULL
against a value is a change). The closed version's ``valid_to`` is the new
version's ``valid_from``. Unchanged rows add nothing and keys missing from a
snapshot keep their open version: snapshots never delete.

Two snapshots rows for one key at one stamp that disagree make the job fail,
since no rule can choose between them.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.calendar import wall_clock


# Rows of a keyed table that one task sorts or groups. A fixed number of tasks would need more memory
# with every row more.
ROWS_PER_TASK = 250_000


def tasks_for(rows: DataFrame) -> int:
    """Number of tasks that get about :data:`ROWS_PER_TASK` rows each."""
    return max(1, math.ceil(rows.count() / ROWS_PER_TASK))


def gathered(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """Rows partitioned by the keys, with about :data:`ROWS_PER_TASK` rows in a task where the table is large.

    The number of tasks is given. Adaptive execution would merge partitions up to a size in compressed
    bytes, and sorting such rows takes many times that in memory. It is left to do so with tables that
    one task could hold. ``tasks`` saves the count where it is known.
    """
    tasks = tasks or tasks_for(rows)
    return rows.repartition(tasks, *keys) if tasks > 1 else rows.repartition(*keys)


def version_key(key: Column, valid_from: Column) -> Column:
    """Stable surrogate key of a version: md5 of the natural key and the version start."""
    return F.md5(F.concat_ws("|", key.cast("string"), F.date_format(valid_from, "yyyy-MM-dd HH:mm:ss.SSSSSS")))


def changed(a: Sequence[Column], b: Sequence[Column]) -> Column:
    """True when any pair differs, NULL-safely."""
    same = F.lit(True)
    for x, y in zip(a, b):
        same = same & x.eqNullSafe(y)
    return ~same


def checked_rows(rows: DataFrame, key: str, check_cols: Sequence[str], stamp_col: str | None = None) -> DataFrame:
    """Distinct snapshot rows; a NULL key or two different rows per key and stamp fail the job.

    Rows are hash-partitioned by the key once; that layout serves the
    distinct, the conflict count and every later per-key window or join. The
    checks ride on the first checked column, so the key column itself stays
    the partitioning column.
    """
    if not check_cols:
        raise ValueError("a history needs at least one checked column")
    keys = [key] + ([stamp_col] if stamp_col else [])
    distinct = gathered(rows.select(*keys, *check_cols), key).distinct()
    conflict = F.raise_error(F.concat(F.lit(f"conflicting rows for {key} "), F.col(key).cast("string")))
    null_key = F.raise_error(F.lit(f"snapshot row without {key}"))
    first = check_cols[0]
    guarded = (
        F.when(F.col(key).isNull(), null_key.cast(rows.schema[first].dataType))
        .when(F.col("_rows") > 1, conflict.cast(rows.schema[first].dataType))
        .otherwise(F.col(first))
    )
    counted = distinct.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy(*keys)))
    return counted.select(*keys, guarded.alias(first), *check_cols[1:])


def finish(versions: DataFrame, key: str, check_cols: Sequence[str], sk_name: str) -> DataFrame:
    """History columns in order, with the surrogate key and ``is_current``."""
    return versions.select(
        version_key(F.col(key), F.col("valid_from")).alias(sk_name),
        key,
        *check_cols,
        "valid_from",
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def history_from_snapshots(
    rows: DataFrame, key: str, check_cols: Sequence[str], stamp_col: str, sk_name: str, checked: bool = False
) -> DataFrame:
    """The whole history from every snapshot at once.

    Per key, rows ordered by stamp open a version when they are the first or
    differ from the row before, which is exactly the open version at that
    point; ``valid_to`` is the next opened version's start. One shuffle by key;
    a key has at most one row per snapshot, so no partition can be hot.
    ``checked`` says the rows already went through :func:`checked_rows`.
    """
    distinct = rows if checked else checked_rows(rows, key, check_cols, stamp_col)
    ordered = Window.partitionBy(key).orderBy(stamp_col)
    prev = [F.lag(c).over(ordered) for c in check_cols]
    first = F.row_number().over(ordered) == 1
    opens = distinct.withColumn("_opens", first | changed([F.col(c) for c in check_cols], prev)).filter("_opens")
    versions = opens.select(
        key,
        *check_cols,
        F.col(stamp_col).alias("valid_from"),
        F.lead(stamp_col).over(ordered).alias("valid_to"),
    )
    return finish(versions, key, check_cols, sk_name)


def merge_snapshot(
    history: DataFrame | None,
    batch: DataFrame,
    key: str,
    check_cols: Sequence[str],
    as_of: dt.datetime,
    sk_name: str,
    checked: bool = False,
) -> DataFrame:
    """Apply one snapshot stamped ``as_of`` to a history; ``None`` is the first load.

    Only open versions meet the snapshot, in one full outer join on the key:
    new keys open a version, changed ones close theirs at ``as_of`` and open a
    new one, unchanged and absent keys keep theirs, closed versions pass
    through untouched. The caller guarantees ``as_of`` is later than every
    version start. ``checked`` says the batch already went through
    :func:`checked_rows`, so its rows are distinct and conflict-free.
    """
    stamp = wall_clock(as_of)
    no_end = F.lit(None).cast("timestamp_ntz")
    rows = batch if checked else checked_rows(batch, key, check_cols)
    b = rows.select(key, *[F.col(c).alias(f"_b_{c}") for c in check_cols])
    new_values = [F.col(f"_b_{c}").alias(c) for c in check_cols]
    if history is None:
        return finish(b.select(key, *new_values, stamp.alias("valid_from"), no_end.alias("valid_to")), key, check_cols, sk_name)

    base = history.select(key, *check_cols, "valid_from", "valid_to")
    closed = base.filter(F.col("valid_to").isNotNull())
    open_now = base.filter(F.col("valid_to").isNull())
    # A marker column tells a snapshot row apart from one whose values are all NULL.
    met = open_now.join(b.withColumn("_in_batch", F.lit(True)), key, "full_outer")
    return finish(closed.unionByName(merge_met(met, key, check_cols, as_of)), key, check_cols, sk_name)


def merge_met(met: DataFrame, key: str, check_cols: Sequence[str], as_of: dt.datetime) -> DataFrame:
    """Versions that follow where open versions met the rows of a snapshot stamped ``as_of``.

    A row of ``met`` has the open version (``valid_from`` is NULL without one) and the snapshot's values
    as ``_b_<column>`` (``_in_batch`` is NULL without any).
    """
    stamp = wall_clock(as_of)
    no_end = F.lit(None).cast("timestamp_ntz")
    new_values = [F.col(f"_b_{c}").alias(c) for c in check_cols]
    has_open = F.col("valid_from").isNotNull()
    in_batch = F.coalesce(F.col("_in_batch"), F.lit(False))
    change = in_batch & has_open & changed([F.col(c) for c in check_cols], [F.col(f"_b_{c}") for c in check_cols])
    # Each row of the join gives the version that was open, the one that opens now, or both.
    old = F.struct(*check_cols, "valid_from", F.when(change, stamp).otherwise(no_end).alias("valid_to"))
    new = F.struct(*new_values, stamp.alias("valid_from"), no_end.alias("valid_to"))
    versions = F.array_compact(F.array(F.when(has_open, old), F.when(change | (in_batch & ~has_open), new)))
    return met.select(key, F.inline(versions))


def versions_covering(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """Versions whose half-open range ``[valid_from, valid_to)`` holds ``instant``."""
    t = wall_clock(instant)
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))

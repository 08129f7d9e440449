"""Type-2 customer history of geography and acquisition channel.

A version opens when a customer first appears in an extract and whenever a
later extract carries a different ``geo_id`` or ``acquisition_channel_id``
(NULL equals NULL; NULL against a value is a change). The closed version's
``valid_to`` equals the new version's ``valid_from``, the extract stamp.
Unchanged rows add nothing and customers missing from an extract keep their
open version: extracts never delete.

Two ways build the same table:

* :class:`HistoryStore` keeps the history in storage and applies extracts one at
  a time. It resumes after a stop, replays from a late or corrected extract on,
  and switches readers only to complete histories. :func:`replay_extracts` is
  its short form.
* :func:`history_from_extracts` rebuilds the whole history in one shuffle with
  windows over each customer's extract rows. Jobs that only read the history
  use it.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.calendar import wall_clock
from kpiforge.functions import sqltext as _q
from kpiforge.operators import scd2
from kpiforge.operators.staging import stage_customer_extracts
from kpiforge.sources.tables import append_row, new_work_dir, read_if_exists

TRACKED = ["geo_id", "acquisition_channel_id"]
HISTORY_COLUMNS = [
    "customer_sk",
    "customer_id",
    "geo_id",
    "acquisition_channel_id",
    "valid_from",
    "valid_to",
    "is_current",
]
HISTORY_SCHEMA = (
    "customer_sk string, customer_id bigint, geo_id bigint, acquisition_channel_id bigint, "
    "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
)


class HistoryError(ValueError):
    """An extract cannot be applied to the history."""


def surrogate_key(customer_id: Column, valid_from: Column) -> Column:
    """Stable version key: md5 of the natural key and the version start."""
    return scd2.version_key(customer_id, valid_from)


def _changed(a_geo: Column, a_chan: Column, b_geo: Column, b_chan: Column) -> Column:
    return scd2.changed([a_geo, a_chan], [b_geo, b_chan])


def _checked_batch(rows: DataFrame, stamp_col: str | None = None) -> DataFrame:
    """Distinct extract rows; two different rows for one customer and stamp fail the job."""
    # The signup date isn't tracked, but rows that differ in it contradict each other, too.
    more = [c for c in ("signup_date",) if c in rows.columns]
    return scd2.checked_rows(rows, "customer_id", [*TRACKED, *more], stamp_col).drop(*more)


def history_from_extracts(extracts: DataFrame) -> DataFrame:
    """Whole type-2 history from all extracts, in one pass per customer.

    Equal to applying the extracts one at a time (see :mod:`kpiforge.operators.scd2`).
    """
    rows = _checked_batch(extracts, "extracted_at")
    return scd2.history_from_snapshots(rows, "customer_id", TRACKED, "extracted_at", "customer_sk", checked=True)


def merge_extract(history: DataFrame | None, batch: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Apply one extract, stamped ``as_of``, to a history; ``None`` is the first load.

    The caller guarantees ``as_of`` is later than every version start (see
    :func:`apply_extract`).
    """
    return scd2.merge_snapshot(history, batch, "customer_id", TRACKED, as_of, "customer_sk")


def apply_extract(history: DataFrame | None, batch: DataFrame, as_of: dt.datetime) -> DataFrame:
    """:func:`merge_extract` with the ordering rules of a stored history.

    A batch stamped after every version start is merged. A batch stamped
    exactly at the latest start is accepted only when it changes nothing (the
    same batch merged twice), and the history is returned as it is. Any other
    batch not later than the history is refused.
    """
    if history is None:
        return merge_extract(None, batch, as_of)
    latest = history.agg(F.max("valid_from")).first()[0]
    if latest is None or as_of > latest:
        return merge_extract(history, batch, as_of)
    if as_of == latest:
        b = _checked_batch(batch)
        covering = history.filter(
            (F.col("valid_from") <= wall_clock(as_of)) & (F.col("valid_to").isNull() | (wall_clock(as_of) < F.col("valid_to")))
        )
        mismatched = (
            b.alias("b")
            .join(covering.alias("h"), "customer_id", "left")
            .filter(
                F.col("h.valid_from").isNull()
                | _changed(F.col("b.geo_id"), F.col("b.acquisition_channel_id"), F.col("h.geo_id"), F.col("h.acquisition_channel_id"))
            )
            .limit(1)
            .count()
        )
        if mismatched == 0:
            return history.select(*HISTORY_COLUMNS)
    raise HistoryError(f"extract stamped {as_of} is not later than the history's latest version start {latest}")


@dataclass(frozen=True)
class Step:
    """One applied extract: its place in the history and the folder holding its versions."""

    step_id: str
    parent_id: str | None
    applied_at: dt.datetime
    content: str
    folder: str


class HistoryStore:
    """The customer history kept in a folder, one step per applied extract.

    A step's folder holds only the versions that its extract opened (``state=opened``) and closed
    (``state=closed``). The history after a step is therefore all versions opened up to it, with the ends
    of those closed since. What a step writes grows with its changes, not with the customers. The versions
    that new extracts meet are found for all of them at once, so a step doesn't read the earlier ones.

    A row of the step log makes a step valid, and it is written after the step's files, so a step cut
    short by a crash is never read. A step's id is a digest of the step before, the extract's stamp and
    its rows. Extracts already applied are thus found again and skipped, while a late or corrected
    extract gives new ids from its place on: the history is replayed from there. Earlier steps stay,
    and readers of :meth:`current` move to the new ones only with :meth:`make_current`.

    One job at a time may write to a store. Folders of replaced steps are kept.
    """

    _LOG_SCHEMA = (
        "number bigint, step_id string, parent_id string, applied_at timestamp_ntz, content string, "
        "folder string, is_current boolean"
    )

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        log = read_if_exists(spark, self._log_path, self._LOG_SCHEMA)
        # One row per applied extract or switch: grows with calendar time, not with customers.
        entries = [] if log is None else log.orderBy("number").collect()
        self._steps = {e.step_id: Step(e.step_id, e.parent_id, e.applied_at, e.content, e.folder) for e in entries}
        self._next_number = entries[-1].number + 1 if entries else 1
        switched = [e.step_id for e in entries if e.is_current]
        self._current = switched[-1] if switched else None

    @property
    def _log_path(self) -> str:
        return os.path.join(self.path, "_changes")

    def _log(self, step: Step, is_current: bool) -> None:
        append_row(self.spark, self._log_path, self._LOG_SCHEMA, (
            self._next_number, step.step_id, step.parent_id, step.applied_at, step.content, step.folder, is_current))
        self._next_number += 1

    def read(self, step_id: str | None) -> DataFrame:
        """The history after a step; empty for ``None``."""
        if step_id is None:
            return self.spark.createDataFrame([], HISTORY_SCHEMA)
        # A version's key follows from its customer and start, so it isn't stored or moved.
        versions = scd2.gathered(self._versions(step_id), "customer_id")
        end = F.max("valid_to").over(Window.partitionBy("customer_id", "valid_from"))
        ended = versions.withColumn("_end", end).filter("valid_to IS NULL").withColumn("valid_to", F.col("_end"))
        return scd2.finish(ended, "customer_id", TRACKED, "customer_sk")

    def _versions(self, step_id: str) -> DataFrame:
        """What a step and those before it stored: a version closed since it opened has two rows, one without an end."""
        folders, at = [], step_id
        while at is not None:
            folders.append(self._steps[at].folder)
            at = self._steps[at].parent_id
        return (
            self.spark.read.schema(f"{HISTORY_SCHEMA}, step string, state string")
            .option("basePath", self.path)
            .parquet(*[os.path.join(self.path, f"step={f}") for f in folders])
            .select("customer_id", *TRACKED, "valid_from", "valid_to")
        )

    def current(self) -> DataFrame:
        """The history that readers see."""
        return self.read(self._current)

    def make_current(self, step_id: str | None) -> None:
        """Let readers of :meth:`current` see the history after ``step_id``."""
        if step_id is not None and step_id != self._current:
            self._log(self._steps[step_id], True)
            self._current = step_id

    def apply(self, extracts: DataFrame) -> str | None:
        """Bring the history of exactly these extracts into the store; returns its last step's id.

        Extracts are applied in stamp order, from the first that isn't stored in its place. An extract
        with two different rows for one customer fails the job before anything is written.
        """
        # Rid of their repeats, a customer's rows lie together, and they alone tell which version each one meets.
        met = self._stored_by_extract(_with_open_versions(None, _all_checked(extracts)))
        rows = met.drop(*TRACKED).withColumnsRenamed({f"_b_{c}": c for c in TRACKED})
        pending, tip = self._planned(None, _extract_contents(rows))
        self._append(pending, met)
        return tip

    def merge(self, batch: DataFrame) -> str | None:
        """Apply one newer extract to the current history; returns the new last step's id.

        The extract merged last may come again and changes nothing. Any other that isn't newer is
        refused: :meth:`apply` with all extracts takes late and corrected ones.
        """
        path = new_work_dir(self.spark, "customer_extract")
        _all_checked(batch).write.option("compression", "zstd").parquet(path)
        rows = self.spark.read.parquet(path)
        arrived = _extract_contents(rows)
        if not arrived:
            return self._current
        if len(arrived) > 1:
            raise HistoryError(f"a batch is one extract, but these rows carry {len(arrived)} stamps")
        last = self._steps.get(self._current)
        if last is not None:
            if arrived == [(last.applied_at, last.content)]:
                return self._current
            if arrived[0][0] <= last.applied_at:
                raise HistoryError(f"extract stamped {arrived[0][0]} is not later than the last one, {last.applied_at}")
        pending, tip = self._planned(self._current, arrived)
        if pending:
            before = None if last is None else self._versions(last.step_id)
            self._append(pending, self._stored_by_extract(_with_open_versions(before, rows)))
        return tip

    def _stored_by_extract(self, met: DataFrame) -> DataFrame:
        """Extract rows and the versions they meet, stored so that a step reads just its own extract."""
        path = new_work_dir(self.spark, "customer_extracts")
        label = F.concat(F.lit("s"), F.date_format("extracted_at", "yyyyMMddHHmmssSSSSSS"))
        met.withColumn("stamp", label).write.option("compression", "zstd").partitionBy("stamp").parquet(path)
        return self.spark.read.parquet(path)

    def _planned(self, parent: str | None, contents: list[tuple[dt.datetime, str]]) -> tuple[list[Step], str | None]:
        """The steps that extracts of these contents add after ``parent``, and the last step's id."""
        planned = []
        tip = parent
        for stamp, content in contents:
            step_id = hashlib.md5(f"{tip}|{stamp}|{content}".encode()).hexdigest()
            planned.append(Step(step_id, tip, stamp, content, f"s{uuid.uuid4().hex}"))
            tip = step_id
        return [s for s in planned if s.step_id not in self._steps], tip

    def _append(self, pending: list[Step], met: DataFrame) -> None:
        for step in pending:
            batch = met.filter(F.col("stamp") == f"s{step.applied_at:%Y%m%d%H%M%S%f}")
            merged = scd2.merge_met(batch, "customer_id", TRACKED, step.applied_at)
            at = wall_clock(step.applied_at)
            changed = merged.filter((F.col("valid_from") == at) | (F.col("valid_to") == at))
            state = F.when(F.col("valid_to").isNull(), F.lit("opened")).otherwise(F.lit("closed"))
            changed.withColumn("state", state).write.option("compression", "zstd").partitionBy("state").parquet(
                os.path.join(self.path, f"step={step.folder}"))
            self._log(step, False)
            self._steps[step.step_id] = step


def _all_checked(extracts: DataFrame) -> DataFrame:
    """The extracts' distinct rows, gathered by customer; conflicts in any of them fail the job."""
    more = [c for c in ("signup_date",) if c in extracts.columns]
    return scd2.checked_rows(extracts, "customer_id", [*TRACKED, *more], "extracted_at")


def _with_open_versions(versions: DataFrame | None, rows: DataFrame) -> DataFrame:
    """Extract rows beside the version that is open when their extract is applied, for :func:`scd2.merge_met`.

    ``versions`` are those stored before the extracts; without any, the rows must lie together by customer.
    A customer's open version is the one opened last.
    """
    more = [c for c in ("signup_date",) if c in rows.columns]
    listed = rows.select("customer_id", "extracted_at", *TRACKED, *more, F.lit(True).alias("_in_batch"))
    if versions is not None:
        opened = versions.filter("valid_to IS NULL").select(
            "customer_id", F.col("valid_from").alias("extracted_at"), *TRACKED, F.lit(False).alias("_in_batch"))
        listed = scd2.gathered(listed.drop(*more).unionByName(opened), "customer_id")
        more = []
    ordered = Window.partitionBy("customer_id").orderBy("extracted_at")
    previous = [F.lag(c).over(ordered) for c in TRACKED]
    opens = (F.row_number().over(ordered) == 1) | scd2.changed([F.col(c) for c in TRACKED], previous)
    version = F.when(opens, F.struct(*TRACKED, F.col("extracted_at").alias("valid_from")))
    earlier = ordered.rowsBetween(Window.unboundedPreceding, -1)
    met = listed.withColumn("_version", version)
    met = met.withColumn("_open", F.last("_version", ignorenulls=True).over(earlier)).filter("_in_batch")
    return met.select(
        "customer_id", "extracted_at", *more, "_in_batch", *[F.col(c).alias(f"_b_{c}") for c in TRACKED], "_open.*")


def _extract_contents(extracts: DataFrame) -> list[tuple[dt.datetime, str]]:
    """Each extract's stamp and a digest of its rows, which are distinct, in stamp order."""
    columns = [c for c in ("customer_id", "signup_date", *TRACKED) if c in extracts.columns]
    # The hash functions skip NULLs, so each value goes with its own NULL flag.
    values = [v for c in columns for v in (F.col(c), F.col(c).isNull())]
    hashes = extracts.select("extracted_at", F.xxhash64(*values).alias("a"), F.xxhash64(F.lit(1), *values).alias("b"))
    total = [F.sum(F.col(c).cast("decimal(20,0)")).cast("string") for c in ("a", "b")]
    digests = hashes.groupBy("extracted_at").agg(
        F.concat_ws("/", F.count(F.lit(1)).cast("string"), *total).alias("content")).collect()
    if any(d.extracted_at is None for d in digests):
        raise HistoryError("extract rows without a stamp")
    return sorted((d.extracted_at, d.content) for d in digests)


def replay_extracts(spark: SparkSession, extracts: DataFrame, store_dir: str) -> DataFrame:
    """Apply every extract in stamp order to the history stored at ``store_dir`` and return the latest history."""
    store = HistoryStore(spark, store_dir)
    tip = store.apply(extracts)
    store.make_current(tip)
    return store.read(tip)


def history_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Versions at which two histories differ: ``added``, ``removed`` or ``changed``.

    Values are those of ``after``, for removed versions those of ``before``.
    """
    values = ["geo_id", "acquisition_channel_id", "valid_to"]
    key = ["customer_id", "valid_from"]
    old = before.select(*key, F.struct(*values).alias("old"))
    both = old.join(after.select(*key, F.struct(*values).alias("new")), key, "full_outer")
    change = (
        F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed")
        .when(~F.col("old").eqNullSafe(F.col("new")), "changed")
    )
    shown = F.coalesce("new", "old")
    return both.withColumn("change", change).filter("change IS NOT NULL").select(
        "customer_id", "valid_from", "change", *[shown[v].alias(v) for v in values])


def earliest_versions(history: DataFrame) -> DataFrame:
    """Start of each customer's first version: ``customer_id`` and ``valid_from``.

    One row per customer, so joining it to a fact never fans out. The version's key follows from both
    (:func:`surrogate_key`), so the long text needn't be moved.
    """
    return history.groupBy("customer_id").agg(F.min("valid_from").alias("valid_from"))


def customers_as_of(history: DataFrame, instant: dt.datetime) -> DataFrame:
    """Each customer's version valid at ``instant`` (half-open ranges)."""
    t = wall_clock(instant)
    return history.filter((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))).select(
        "customer_id", "customer_sk", "geo_id", "acquisition_channel_id", "valid_from"
    )


def changes_by_extract(extracts: DataFrame) -> DataFrame:
    """Per extract stamp: distinct rows, and customers it opened, changed or re-sent.

    A customer's open version just before an extract always carries the
    values of its previous extract row, so comparing each row with the one
    before it gives the history's verdict without replaying.
    """
    staged = stage_customer_extracts(extracts)
    distinct_rows = staged.groupBy("extracted_at").agg(F.count(F.lit(1)).alias("distinct_rows"))
    rows = _checked_batch(staged, "extracted_at")
    ordered = Window.partitionBy("customer_id").orderBy("extracted_at")
    has_prev = F.lag("extracted_at").over(ordered).isNotNull()
    changed = _changed(
        F.col("geo_id"),
        F.col("acquisition_channel_id"),
        F.lag("geo_id").over(ordered),
        F.lag("acquisition_channel_id").over(ordered),
    )
    flagged = rows.select(
        "extracted_at",
        (~has_prev).alias("_new"),
        (has_prev & changed).alias("_changed"),
    )
    counts = flagged.groupBy("extracted_at").agg(
        F.count_if("_new").alias("new_customers"),
        F.count_if("_changed").alias("changed_customers"),
        F.count_if(~F.col("_new") & ~F.col("_changed")).alias("unchanged_customers"),
    )
    return distinct_rows.join(counts, "extracted_at").select(
        "extracted_at", "distinct_rows", "new_customers", "changed_customers", "unchanged_customers"
    )


def history_violations(history: DataFrame) -> DataFrame:
    """Rows ``(customer_id, problem)`` for every broken history invariant.

    ``open_versions``: other than one open version. ``overlap``: two versions
    share an instant (an inverted version covers none). ``inverted``:
    ``valid_to <= valid_from``. ``duplicate_sk``: a key on two rows. ``gap``: a
    closed version whose end is no later version's start. A correct history gives no rows.
    """
    h = history.select("customer_sk", "customer_id", "valid_from", "valid_to")
    by_start = Window.partitionBy("customer_id").orderBy("valid_from", F.col("valid_to").asc_nulls_last())
    nxt = F.lead("valid_from").over(by_start)
    is_inverted = F.coalesce(F.col("valid_to") <= F.col("valid_from"), F.lit(False))
    inverted = h.filter(is_inverted).select("customer_id", F.lit("inverted").alias("problem"))
    overlap = (
        h.filter(~is_inverted)
        .withColumn("_next", nxt)
        .filter(F.col("_next").isNotNull() & (F.col("valid_to").isNull() | (F.col("_next") < F.col("valid_to"))))
        .select("customer_id", F.lit("overlap").alias("problem"))
    )
    open_versions = (
        h.groupBy("customer_id")
        .agg(F.count_if(F.col("valid_to").isNull()).alias("_open"))
        .filter(F.col("_open") != 1)
        .select("customer_id", F.lit("open_versions").alias("problem"))
    )
    on_rows = F.count(F.lit(1)).over(Window.partitionBy("customer_sk"))
    duplicate_sk = h.filter(F.col("customer_sk").isNotNull()).withColumn("_rows", on_rows).filter("_rows > 1").select(
        "customer_id", F.lit("duplicate_sk").alias("problem"))
    # A customer has at most one version per extract, so its starts are few.
    starts = F.collect_list("valid_from").over(Window.partitionBy("customer_id"))
    here = F.size(F.filter("_all_starts", lambda start: start == F.col("valid_to")))
    followed = F.when(F.col("valid_to") > F.col("valid_from"), here >= 1).otherwise(
        # An empty version itself starts where it ends, so another one must start there, too.
        (F.col("valid_to") == F.col("valid_from")) & (here >= 2)
    )
    gap = (
        h.withColumn("_all_starts", starts)
        .filter(F.col("valid_to").isNotNull() & ~F.coalesce(followed, F.lit(False)))
        .select("customer_id", F.lit("gap").alias("problem"))
    )
    return overlap.unionByName(inverted).unionByName(open_versions).unionByName(duplicate_sk).unionByName(gap).distinct()


# Plain-SQL restatements of the history over the raw tables.
CUSTOMER_HISTORY_SQL = f"""
WITH {_q.HISTORY}
SELECT customer_sk, customer_id, geo_id, acquisition_channel_id, valid_from, valid_to,
       valid_to IS NULL AS is_current
FROM history
"""

CUSTOMERS_AS_OF_SQL = f"""
WITH {_q.HISTORY}
SELECT customer_id, customer_sk, geo_id, acquisition_channel_id, valid_from
FROM history
WHERE valid_from <= TIMESTAMP '2025-06-30 23:59:59'
  AND (valid_to IS NULL OR TIMESTAMP '2025-06-30 23:59:59' < valid_to)
"""

CUSTOMER_CHANGES_BY_EXTRACT_SQL = """
WITH full_rows AS (SELECT DISTINCT * FROM customer_extracts),
dr AS (SELECT extracted_at, count(*) AS distinct_rows FROM full_rows GROUP BY 1),
ext AS (SELECT DISTINCT customer_id, geo_id, acquisition_channel_id, extracted_at FROM customer_extracts),
f AS (
    SELECT *, lag(extracted_at) OVER w AS prev_at, lag(geo_id) OVER w AS pg,
           lag(acquisition_channel_id) OVER w AS pc
    FROM ext WINDOW w AS (PARTITION BY customer_id ORDER BY extracted_at)
),
c AS (
    SELECT extracted_at,
           count(*) FILTER (WHERE prev_at IS NULL) AS n_new,
           count(*) FILTER (WHERE prev_at IS NOT NULL
                            AND (geo_id IS DISTINCT FROM pg OR acquisition_channel_id IS DISTINCT FROM pc)) AS n_changed,
           count(*) FILTER (WHERE prev_at IS NOT NULL
                            AND geo_id IS NOT DISTINCT FROM pg AND acquisition_channel_id IS NOT DISTINCT FROM pc) AS n_same
    FROM f GROUP BY 1
)
SELECT dr.extracted_at, CAST(distinct_rows AS BIGINT) AS distinct_rows, CAST(n_new AS BIGINT) AS new_customers,
       CAST(n_changed AS BIGINT) AS changed_customers, CAST(n_same AS BIGINT) AS unchanged_customers
FROM dr JOIN c USING (extracted_at)
"""

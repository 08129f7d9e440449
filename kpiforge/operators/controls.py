"""Data controls: queries whose rows are violations, and the control report.

Each check returns the violating rows; no rows is a pass. Severity ``error``
blocks publishing, ``warn`` is reported only. :func:`run_controls` evaluates
many controls together: the row rules of one table (not-null and predicate
checks) are fused into a single aggregate pass over it, the uniqueness of a key
and the relationships to it are told from one count of its values, the
independent control jobs run side by side, and only one failure count per
control comes back.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kpiforge.functions.money import MONEY


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL."""
    return df.filter(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Each non-NULL value of ``column`` found on two or more rows, with ``n_rows``."""
    return (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
        .filter(F.col("n_rows") > 1)
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL ``column`` matches no parent ``field_name``."""
    keys = parent.select(F.col(field_name).alias("_parent_key"))
    return child.filter(F.col(column).isNotNull()).join(
        keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Each non-NULL value outside ``values`` (exact match) with ``n_rows``."""
    return (
        df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("n_rows"))
    )


def check_predicate(df: DataFrame, violation: Column) -> DataFrame:
    """Rows for which ``violation`` is true (NULL does not match)."""
    return df.filter(F.coalesce(violation, F.lit(False)))


def positive_values_violation() -> Column:
    """Order lines whose quantity or unit price is zero or below."""
    return (F.col("quantity") <= 0) | (F.col("unit_price") <= 0)


def reconcile_totals(
    left: DataFrame, right: DataFrame, measure: str, tolerance: str = "0.01",
    left_name: str = "mart_total", right_name: str = "fact_total",
) -> DataFrame:
    """Both totals and their difference, as one row when they disagree.

    A gap larger than ``tolerance`` fails, compared as exact decimals; so does
    a NULL total on exactly one side. Both sides are one-row aggregates.
    """
    none = F.lit(None).cast(MONEY)
    lt = left.agg(F.sum(measure).cast(MONEY).alias(left_name)).withColumn(right_name, none)
    rt = right.agg(F.sum(measure).cast(MONEY).alias(right_name)).withColumn(left_name, none)
    # Each side is one row holding its own total; stacking them and taking the
    # maximum per column puts both totals on one row and keeps a NULL total NULL.
    both = lt.unionByName(rt).agg(
        F.max(left_name).alias(left_name), F.max(right_name).alias(right_name)
    ).withColumn("difference", (F.col(left_name) - F.col(right_name)).cast(MONEY))
    tol = F.lit(tolerance).cast(MONEY)
    one_null = F.col(left_name).isNull() != F.col(right_name).isNull()
    return both.filter((F.abs(F.col("difference")) > tol) | one_null)


def check_tie_out(df: DataFrame, actual: str, expected: Column, tolerance: str = "0.01",
                  keep: Sequence[str] = (), expected_name: str = "expected") -> DataFrame:
    """Rows where ``actual`` and ``expected`` differ by more than ``tolerance``."""
    tol = F.lit(tolerance).cast(MONEY)
    with_expected = df.withColumn(expected_name, expected)
    return with_expected.filter(F.abs(F.col(actual) - F.col(expected_name)) > tol).select(
        *keep, actual, expected_name
    )


def reconcile_tables(
    left: DataFrame, right: DataFrame, keys: Sequence[str], measures: Sequence[str], tolerance: str = "0"
) -> DataFrame:
    """Compare two builds of one table key by key.

    One row per key that is missing on a side (``missing_left`` or
    ``missing_right``) or whose measures differ by more than ``tolerance``
    (``differs``; NULL equals NULL). Measures come back as ``left_*`` and
    ``right_*``. Agreeing keys are absent.
    """
    lsel = left.select(*keys, *[F.col(m).alias(f"left_{m}") for m in measures], F.lit(True).alias("_l"))
    rsel = right.select(*keys, *[F.col(m).alias(f"right_{m}") for m in measures], F.lit(True).alias("_r"))
    cond = [lsel[k].eqNullSafe(rsel[k]) for k in keys]
    joined = lsel.join(rsel, cond, "full_outer").select(
        *[F.coalesce(lsel[k], rsel[k]).alias(k) for k in keys],
        *[F.col(f"left_{m}") for m in measures],
        *[F.col(f"right_{m}") for m in measures],
        "_l",
        "_r",
    )
    tol = F.lit(tolerance).cast("decimal(38,10)")

    def differs(m: str) -> Column:
        lc, rc = F.col(f"left_{m}"), F.col(f"right_{m}")
        null_mismatch = lc.isNull() != rc.isNull()
        gap = F.abs(lc.cast("decimal(38,10)") - rc.cast("decimal(38,10)")) > tol
        return null_mismatch | F.coalesce(gap, F.lit(False))

    any_diff = F.lit(False)
    for m in measures:
        any_diff = any_diff | differs(m)
    status = (
        F.when(F.col("_l").isNull(), F.lit("missing_left"))
        .when(F.col("_r").isNull(), F.lit("missing_right"))
        .when(any_diff, F.lit("differs"))
    )
    return joined.withColumn("status", status).filter(F.col("status").isNotNull()).drop("_l", "_r")


@dataclass(frozen=True)
class Control:
    """One declared control.

    ``kind`` is ``not_null``, ``unique``, ``relationship``, ``accepted_values``,
    ``predicate`` or ``custom``. Row rules (``not_null`` and ``predicate``)
    are fused per table, ``unique`` and ``relationship`` per key; the others are
    evaluated from their violation query.
    """

    name: str
    table: str
    kind: str
    column: str | None = None
    severity: str = "error"
    parent: str | None = None
    parent_field: str | None = None
    values: tuple[str, ...] = ()
    rule: Column | None = field(default=None, compare=False, hash=False)
    violations: DataFrame | None = field(default=None, compare=False, hash=False)


def not_null(table: str, column: str, severity: str = "error") -> Control:
    return Control(f"not_null_{table}_{column}", table, "not_null", column, severity)


def unique(table: str, column: str, severity: str = "error") -> Control:
    return Control(f"unique_{table}_{column}", table, "unique", column, severity)


def key(table: str, column: str) -> list[Control]:
    """Not-null plus unique on a key column."""
    return [not_null(table, column), unique(table, column)]


def relationship(table: str, column: str, parent: str, parent_field: str, severity: str = "error") -> Control:
    return Control(
        f"relationships_{table}_{column}__{parent}_{parent_field}", table, "relationship", column, severity,
        parent, parent_field,
    )


def accepted_values(table: str, column: str, values: Sequence[str], severity: str = "error") -> Control:
    return Control(f"accepted_values_{table}_{column}", table, "accepted_values", column, severity, values=tuple(values))


def predicate(name: str, table: str, rule: Column, severity: str = "error") -> Control:
    return Control(name, table, "predicate", severity=severity, rule=rule)


def custom(name: str, table: str, violations: DataFrame, severity: str = "error") -> Control:
    return Control(name, table, "custom", severity=severity, violations=violations)


def _failures(control: Control, tables: dict[str, DataFrame]) -> DataFrame:
    df = tables.get(control.table)
    if control.kind == "accepted_values":
        v = check_accepted_values(df, control.column, control.values)
        return v.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).cast("bigint").alias("failures"))
    if control.kind == "custom":
        return control.violations.agg(F.count(F.lit(1)).cast("bigint").alias("failures"))
    raise ValueError(control.kind)


def _packed(value: Column) -> Column:
    """Text as bytes, different for different texts; hexadecimal digests take half their length."""
    digest = value.rlike("^([0-9a-f]{2})+$")
    return F.when(digest, F.concat(F.lit(b"\x00"), F.unhex(value))).otherwise(
        F.concat(F.lit(b"\x01"), value.cast("binary")))


def _key_failures(controls: Sequence[Control], tables: dict[str, DataFrame]) -> list[int]:
    """Failures of ``unique`` controls of one key column and of ``relationship`` controls to it.

    The key's rows and those that refer to it are counted per value in one aggregate, so the key is
    moved once for all of them, and a value on many rows is counted before it is moved.
    """
    parent, key_column = _key_of(controls[0])
    columns = [(parent, key_column), *[(c.table, c.column) for c in controls if c.kind == "relationship"]]
    is_text = all(isinstance(tables[t].schema[c].dataType, StringType) for t, c in columns)
    values = None
    for side, (table, column) in enumerate(columns):
        value = _packed(F.col(column)) if is_text else F.col(column)
        here = tables[table].filter(F.col(column).isNotNull()).select(value.alias("value"), F.lit(side).alias("side"))
        values = here if values is None else values.union(here)
    counts = values.groupBy("value").agg(*[F.count_if(F.col("side") == i).alias(f"n{i}") for i in range(len(columns))])
    repeated = F.sum(F.when(F.col("n0") > 1, F.col("n0")))
    orphans = [F.sum(F.when(F.col("n0") == 0, F.col(f"n{i}"))) for i in range(1, len(columns))]
    found = [n or 0 for n in counts.agg(repeated, *orphans).first()]
    of_relationships = iter(found[1:])
    return [found[0] if c.kind == "unique" else next(of_relationships) for c in controls]


def _key_of(control: Control) -> tuple[str, str]:
    """Table and column of the key that a ``unique`` or ``relationship`` control is about."""
    if control.kind == "unique":
        return control.table, control.column
    return control.parent, control.parent_field


REPORT_SCHEMA = "control_name string, table_name string, column_name string, severity string, failures bigint, status string"


def run_controls(
    spark: SparkSession, tables: dict[str, DataFrame], controls: Sequence[Control], workers: int = 8
) -> DataFrame:
    """Evaluate ``controls`` over named ``tables``; one report row per control.

    The row rules of each table (not-null and predicate checks) are counted
    in one aggregate pass over it, as are the uniqueness of each key and the
    relationships to it; every other control is one small job that
    returns its failure count. These jobs are independent, so they are
    submitted together from ``workers`` threads and the scheduler runs them
    side by side. Only the counts come back, one number per control, and the
    report is built from them. ``status`` is ``pass`` with no failures, else
    the control's severity (``warn`` or ``error``). A uniqueness control
    counts the rows that share a repeated value.
    """
    from concurrent.futures import ThreadPoolExecutor

    row_rules: dict[str, list[Control]] = {}
    keys: dict[tuple[str, str], list[Control]] = {}
    others: list[Control] = []
    for c in controls:
        if c.kind in ("not_null", "predicate"):
            row_rules.setdefault(c.table, []).append(c)
        elif c.kind in ("unique", "relationship"):
            keys.setdefault(_key_of(c), []).append(c)
        else:
            others.append(c)

    def fused(table: str) -> list[tuple[Control, int]]:
        rules = row_rules[table]
        aggs = [
            F.count_if(F.col(c.column).isNull() if c.kind == "not_null" else F.coalesce(c.rule, F.lit(False)))
            for c in rules
        ]
        counts = tables[table].agg(*aggs).first()
        return list(zip(rules, counts))

    def of_key(about: list[Control]) -> list[tuple[Control, int]]:
        return list(zip(about, _key_failures(about, tables)))

    def single(c: Control) -> list[tuple[Control, int]]:
        return [(c, _failures(c, tables).first()[0])]

    tasks = [(fused, t) for t in row_rules] + [(of_key, about) for about in keys.values()] + [(single, c) for c in others]
    with ThreadPoolExecutor(max_workers=max(1, workers)) as pool:
        results = list(pool.map(lambda task: task[0](task[1]), tasks))
    by_name = {c.name: n for part in results for c, n in part}
    rows = [
        (c.name, c.table, c.column, c.severity, int(by_name[c.name]),
         "pass" if by_name[c.name] == 0 else c.severity)
        for c in controls
    ]
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def controls_history(reports: DataFrame) -> DataFrame:
    """Each control's failures in every build beside those of its build before.

    ``reports`` has ``build_id``, ``control_name``, ``severity``, ``failures`` (NULL: couldn't run) and
    ``reported_at``. Of several reports on one control in a build the latest counts, then the one with the
    most failures, then the first severity by name.
    """
    one = ["build_id", "control_name"]
    latest = (
        reports.groupBy(*one, "reported_at", "failures").agg(F.min("severity").alias("severity"))
        .groupBy(*one).agg(F.max(F.struct("reported_at", "failures", "severity")).alias("report"))
        .select(*one, "report.reported_at", "report.severity", "report.failures")
    )
    before = Window.partitionBy("control_name").orderBy("reported_at", "build_id").rowsBetween(
        Window.unboundedPreceding, -1)
    return latest.select(
        *one, "reported_at", "severity", "failures",
        F.when(F.col("failures") == 0, "pass").when(F.col("failures").isNotNull(), F.col("severity")).alias("verdict"),
        F.last("failures", ignorenulls=True).over(before).alias("previous_failures"),
    ).withColumn("change", F.col("failures") - F.col("previous_failures"))

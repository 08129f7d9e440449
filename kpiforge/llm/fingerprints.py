"""Winnowing fingerprints of texts, in Spark's own expressions only.

A text is taken as units of a few characters: words are cut into pieces of up to four letters, and in
scripts without blanks every character is one. Every run of ``gram`` units has a hash, rolled
together from the units' own. Of each window of ``window`` consecutive runs the smallest hash is kept,
of equal ones the rightmost, together with its position. Two texts that share ``window + gram - 1``
consecutive units are therefore sure to share a kept hash, and its positions say where; runs shorter
than ``gram`` units never match.

A kept hash is one number: 32 bits of hash above 31 bits that fall with the position. The least
number of a window is thus the smallest hash at the rightmost position. Windows are minima of
minima: each step takes the lesser of two neighbours twice as far apart as before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LAST_POSITION = (1 << 31) - 1
# Latin letters and digits go in pieces; any other character but white space is a unit of its own.
UNIT = "[a-z0-9\\u00DF-\\u024F]{1,4}|\\S"


def _apart(values: str, step: int, rule: str) -> str:
    """SQL: ``rule`` of every element a and the element b ``step`` places after it."""
    n = f"greatest(size({values}) - {step}, 0)"
    return f"zip_with(slice({values}, 1, {n}), slice({values}, {1 + step}, {n}), (a, b) -> {rule})"


def with_marks(rows: DataFrame, text: str, out: str, gram: int = 4, window: int = 16) -> DataFrame:
    """``rows`` with the kept hashes of column ``text`` in ``out``, an array of numbers in text order.

    Units are in lower case. A text of fewer than ``gram`` units is one run; one of fewer runs than four
    windows keeps them all, as few would be left of it; one of white space only has no marks; NULL counts
    as empty.
    """
    if window & (window - 1) or gram & (gram - 1):
        raise ValueError("runs and windows are powers of two")
    units, runs = f"_{out}_units", f"_{out}_runs"
    found = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(UNIT), 0)
    rows = rows.withColumn(units, F.transform(found, lambda unit: F.xxhash64(unit)))
    # Each unit's hash is turned by its place in the run, so that order counts.
    turned = "shiftleft(a, {0}) ^ shiftrightunsigned(a, 64 - {0}) ^ b"
    joined, length, values = [], 1, units
    while length < gram:
        name = f"{runs}{2 * length}"
        rows = rows.withColumn(name, F.expr(_apart(values, length, turned.format(7 * length))))
        joined.append(name)
        length, values = 2 * length, name
    whole = f"array(aggregate({units}, 0L, (a, b) -> {turned.format(7)}))"
    encoded = f"(x, i) -> shiftleft(x & 4294967295L, 31) | ({LAST_POSITION} - i)"
    rows = rows.withColumn(
        runs,
        F.expr(
            f"case when size({units}) = 0 then {units} "
            f"when size({values}) = 0 then transform({whole}, {encoded}) else transform({values}, {encoded}) end"
        ),
    )
    least, step, values = [], 1, runs
    while step < window:
        name = f"{runs}_least{2 * step}"
        rows = rows.withColumn(name, F.expr(_apart(values, step, "least(a, b)")))
        least.append(name)
        step, values = 2 * step, name
    kept = f"if(size({runs}) < {4 * window}, {runs}, array_distinct({values}))"
    return rows.withColumn(out, F.expr(kept)).drop(units, runs, *joined, *least)


def hashes(marks: str) -> Column:
    """The distinct hashes of marks, without positions."""
    return F.expr(f"array_distinct(transform({marks}, x -> shiftright(x, 31)))")


def positions(marks: str) -> Column:
    """The unit at which each marked run begins, from 0."""
    return F.expr(f"transform({marks}, x -> {LAST_POSITION} - (x & {LAST_POSITION}))")


def as_text(marks: str) -> Column:
    """Marks as one string: hexadecimal numbers, joined by blanks."""
    return F.expr(f"array_join(transform({marks}, x -> hex(x)), ' ')")


def likeness(a: str, b: str) -> Column:
    """Share of the hashes of two texts that both have; 1 if neither has any."""
    return F.expr(f"if(size({a}) + size({b}) = 0, 1.0D, size(array_intersect({a}, {b})) / cast(size(array_union({a}, {b})) as double))")


def compare(rows: DataFrame, text: str, others: list[str], gram: int = 4, window: int = 16) -> DataFrame:
    """``rows`` with fingerprints of column ``text`` and of the columns ``others``, and how like ``text`` each of these is.

    Adds ``fingerprint`` and, for each other column x, ``x_fingerprint`` and ``near_x`` (0 to 1). NULL texts
    count as empty; equal texts have equal fingerprints and a likeness of 1. An empty table gives no rows.
    """
    columns = rows.columns
    for name in (text, *others):
        rows = with_marks(rows, name, f"_{name}_marks", gram, window).withColumn(f"_{name}_hashes", hashes(f"_{name}_marks"))
    found = [as_text(f"_{text}_marks").alias("fingerprint")]
    for name in others:
        found += [as_text(f"_{name}_marks").alias(f"{name}_fingerprint"), likeness(f"_{text}_hashes", f"_{name}_hashes").alias(f"near_{name}")]
    return rows.select(*columns, *found)

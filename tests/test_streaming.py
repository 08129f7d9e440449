"""Streaming jobs: copies across micro-batches, late lines and restarts."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest
from oracle import assert_same, duck
from rows import day, order, orders_df, stamp

from kpiforge.plans import jobs
from kpiforge.sources.tables import read_source, read_table
from kpiforge.streaming import jobs as stream


def _land_files(spark, small, folder, name, stamp_col, parts=3):
    """Split a source into landing files by landing time, as files dropped by an upstream export."""
    df = read_source(spark, small, name)
    ordered = df.withColumn("_t", df[stamp_col].cast("timestamp").cast("double"))
    cuts = ordered.approxQuantile("_t", [i / parts for i in range(1, parts)], 0.0)
    edges = [float("-inf"), *cuts, float("inf")]
    paths = []
    for i in range(parts):
        part = ordered.filter((ordered._t > edges[i]) & (ordered._t <= edges[i + 1])).drop("_t")
        path = os.path.join(folder, f"part{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _drop(src_dir, dest_dir, name, index):
    """Move one landing file into the watched folder under the source's name."""
    files = [f for f in os.listdir(src_dir) if f.endswith(".parquet")]
    os.link(os.path.join(src_dir, files[0]), os.path.join(dest_dir, f"{name}_{index}.parquet"))


@pytest.fixture()
def watched(tmp_path):
    d = tmp_path / "incoming"
    d.mkdir()
    return str(d)


def test_landing_survives_restarts_without_loss_or_doubles(spark, small, tmp_path, watched):
    parts = _land_files(spark, small, str(tmp_path / "split"), "order_lines", "ingested_at")
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for i, part in enumerate(parts):
        _drop(part, watched, "order_lines", i)
        # Each run stops after the files present, as after a crash or a deploy.
        stream.land_orders(stream.source_stream(spark, watched, "order_lines"), table, ckpt).awaitTermination()
    _drop(parts[0], watched, "order_lines", 99)  # a whole file delivered twice
    stream.land_orders(stream.source_stream(spark, watched, "order_lines"), table, ckpt).awaitTermination()
    assert_same(stream.landed_orders(spark, table), duck(small), jobs.ORDERS_STREAM_LANDING_SQL)


def test_monthly_revenue_stream_counts_each_line_once(spark, small, tmp_path, watched):
    parts = _land_files(spark, small, str(tmp_path / "split"), "order_lines", "ingested_at")
    result, ckpt = str(tmp_path / "result"), str(tmp_path / "ckpt")
    for i, part in enumerate(parts + parts[:1]):
        _drop(part, watched, "order_lines", i)
        stream.monthly_revenue_stream(stream.source_stream(spark, watched, "order_lines"), result, ckpt).awaitTermination()
    assert_same(read_table(spark, result), duck(small), jobs.STREAMING_MONTHLY_REVENUE_SQL)


def test_member_state_keeps_state_across_restarts(spark, small, tmp_path, watched):
    parts = _land_files(spark, small, str(tmp_path / "split"), "subscription_events", "ingested_at")
    changes, ckpt = str(tmp_path / "changes"), str(tmp_path / "ckpt")
    for i, part in enumerate(parts + parts[-1:]):
        _drop(part, watched, "subscription_events", i)
        stream.member_state_stream(stream.source_stream(spark, watched, "subscription_events"), changes, ckpt).awaitTermination()
    assert_same(stream.member_state(spark, changes), duck(small), jobs.MEMBER_STATE_STREAM_SQL)
    compacted = stream.compact_member_state(spark, changes, str(tmp_path / "state"))
    assert_same(compacted, duck(small), jobs.MEMBER_STATE_STREAM_SQL)


def _lines(spark, folder, number, rows):
    orders_df(spark, rows).coalesce(1).write.parquet(os.path.join(folder, f"order_lines_{number}.parquet"))


def test_watermark_closes_months(spark, tmp_path, watched):
    months, ckpt = str(tmp_path / "months"), str(tmp_path / "ckpt")

    def run():
        source = stream.source_stream(spark, watched, "order_lines")
        stream.revenue_with_watermark_stream(source, months, ckpt).awaitTermination()
        return {r.month_start: (r.revenue, r.lines) for r in stream.finalised_monthly_revenue(spark, months).collect()}

    # Made-up lines, delivered in four files with a restart after each.
    _lines(spark, watched, 1, [order(1, 1, "10.00", when=day(2024, 1, 31)), order(2, 1, "20.00", when=day(2024, 2, 28))])
    assert run() == {}
    # January is open through February: a late line counts, a copy doesn't.
    _lines(spark, watched, 2, [order(3, 1, "5.00", when=day(2024, 1, 2)), order(1, 1, "10.00", when=day(2024, 1, 31))])
    assert run() == {}
    _lines(spark, watched, 3, [order(4, 1, "1.00", when=day(2024, 3, 1))])
    assert run() == {day(2024, 1, 1): (Decimal("15.00"), 2)}
    # Now January is closed, and February closes with the first line of April.
    _lines(spark, watched, 4, [order(5, 1, "99.00", when=day(2024, 1, 3)), order(6, 1, "7.00", when=day(2024, 2, 1)),
                               order(7, 1, "1.00", when=day(2024, 4, 1))])
    assert run() == {day(2024, 1, 1): (Decimal("15.00"), 2), day(2024, 2, 1): (Decimal("27.00"), 2)}


def test_a_source_may_be_a_folder_and_other_tables_are_left_alone(spark, watched, tmp_path):
    rows = [order(i, 1, "1.00", when=day(2024, 1 + i % 3, 5)) for i in range(30)]
    orders_df(spark, rows).repartition(4).write.parquet(os.path.join(watched, "order_lines.parquet"))
    orders_df(spark, [order(99, 1, "1.00")]).write.parquet(os.path.join(watched, "order_lines_old.parquet"))
    table = str(tmp_path / "table")
    stream.land_orders(stream.source_stream(spark, watched, "order_lines"), table, str(tmp_path / "ckpt")).awaitTermination()
    assert {r.order_id for r in stream.landed_orders(spark, table).collect()} == set(range(30))
    # A month's lines are gathered before they are written.
    files = [f for _, _, names in os.walk(table) for f in names if f.endswith(".parquet")]
    assert len(files) == 3


def test_a_later_copy_can_carry_an_earlier_landing_stamp(spark, watched, tmp_path):
    table, ckpt = str(tmp_path / "table"), str(tmp_path / "ckpt")
    for number, landed in enumerate([stamp(2024, 2, 3), stamp(2024, 2, 1), stamp(2024, 2, 2)]):
        _lines(spark, watched, number, [order(1, 1, "1.00", geo=None, ingested=landed)])
        stream.land_orders(stream.source_stream(spark, watched, "order_lines"), table, ckpt).awaitTermination()
    assert [r.first_ingested_at for r in stream.landed_orders(spark, table).collect()] == [stamp(2024, 2, 1)]

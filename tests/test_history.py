"""Customer history: incremental replay, merge rules, resume and integrity checks."""

from __future__ import annotations

import os

import pytest
from oracle import normalised
from rows import extract, extracts_df, stamp

from kpiforge.operators import history as hist
from kpiforge.sources.tables import read_source

COLS = hist.HISTORY_COLUMNS


def rows_of(df):
    return normalised([tuple(r) for r in df.select(*COLS).collect()])


@pytest.fixture(scope="module")
def extracts(spark, small):
    return read_source(spark, small, "customer_extracts")


def test_replay_equals_one_pass_rebuild(spark, extracts, tmp_path):
    replayed = hist.replay_extracts(spark, extracts, str(tmp_path / "h"))
    assert rows_of(replayed) == rows_of(hist.history_from_extracts(extracts))
    assert hist.history_violations(replayed).count() == 0


def test_replay_resumes_after_a_stop(spark, extracts, tmp_path):
    store = str(tmp_path / "h")
    stamps = sorted(r[0] for r in extracts.select("extracted_at").distinct().collect())
    # Stop after the first three extracts, then run again over all of them.
    hist.replay_extracts(spark, extracts.filter(extracts.extracted_at <= stamps[2]), store)
    resumed = hist.replay_extracts(spark, extracts, store)
    steps = spark.read.parquet(store).select("step").distinct().count()
    assert steps == len(stamps)
    assert rows_of(resumed) == rows_of(hist.history_from_extracts(extracts))
    again = hist.replay_extracts(spark, extracts, store)
    assert spark.read.parquet(store).select("step").distinct().count() == len(stamps)
    assert rows_of(again) == rows_of(resumed)


def test_merge_is_idempotent_and_refuses_older_batches(spark):
    # Made-up extracts for three customers.
    first = extracts_df(spark, [extract(1, 1, 1, stamp(2024, 4, 1)), extract(2, 2, None, stamp(2024, 4, 1))])
    second = extracts_df(spark, [extract(1, 3, 1, stamp(2024, 7, 1)), extract(3, 1, 1, stamp(2024, 7, 1))])
    h1 = hist.apply_extract(None, first, stamp(2024, 4, 1))
    h2 = hist.apply_extract(h1, second, stamp(2024, 7, 1))
    assert rows_of(hist.apply_extract(h2, second, stamp(2024, 7, 1))) == rows_of(h2)
    with pytest.raises(hist.HistoryError):
        hist.apply_extract(h2, first, stamp(2024, 4, 1))
    changed = extracts_df(spark, [extract(1, 9, 1, stamp(2024, 7, 1))])
    with pytest.raises(hist.HistoryError):
        hist.apply_extract(h2, changed, stamp(2024, 7, 1))
    got = {(r.customer_id, r.geo_id, r.valid_to is None) for r in h2.collect()}
    assert got == {(1, 1, False), (1, 3, True), (2, 2, True), (3, 1, True)}


def test_conflicting_rows_in_one_extract_fail(spark):
    # Made-up extract listing one customer twice with different geographies.
    batch = extracts_df(spark, [extract(1, 1, 1, stamp(2024, 4, 1)), extract(1, 2, 1, stamp(2024, 4, 1))])
    with pytest.raises(Exception, match="conflicting"):
        hist.merge_extract(None, batch, stamp(2024, 4, 1)).collect()


def test_integrity_check_names_each_broken_invariant(spark):
    schema = "customer_sk string, customer_id bigint, geo_id bigint, acquisition_channel_id bigint, valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean"
    t = stamp
    # Made-up broken histories, one customer per kind of damage.
    broken = spark.createDataFrame([
        ("a1", 1, 1, 1, t(2024, 1, 1), None, True), ("a2", 1, 2, 1, t(2024, 2, 1), None, True),
        ("b1", 2, 1, 1, t(2024, 3, 1), t(2024, 3, 1), False), ("b2", 2, 1, 1, t(2024, 3, 1), None, True),
        ("c1", 3, 1, 1, t(2024, 1, 1), t(2024, 2, 1), False), ("c2", 3, 1, 1, t(2024, 3, 1), None, True),
        ("dup", 4, 1, 1, t(2024, 1, 1), None, True), ("dup", 5, 1, 1, t(2024, 1, 1), None, True),
    ], schema)
    got = {(r.customer_id, r.problem) for r in hist.history_violations(broken).collect()}
    assert got == {
        (1, "open_versions"), (1, "overlap"),
        (2, "inverted"),
        (3, "gap"),
        (4, "duplicate_sk"), (5, "duplicate_sk"),
    }


def test_stamps_do_not_depend_on_the_machine_time_zone(spark, monkeypatch):
    import datetime
    import time

    from kpiforge.functions.calendar import wall_clock

    stamp = datetime.datetime(2024, 7, 1, 2, 0, 0, 5)
    for zone in ("Europe/Berlin", "America/New_York"):
        monkeypatch.setenv("TZ", zone)
        time.tzset()
        assert spark.range(1).select(wall_clock(stamp).cast("string")).first()[0] == "2024-07-01 02:00:00.000005"
    monkeypatch.undo()
    time.tzset()


# Made-up extracts of three customers; the second one moves the first customer, the third moves it back.
QUARTERS = [stamp(2024, 4, 1), stamp(2024, 7, 1), stamp(2024, 10, 1)]
EXTRACTS = [
    extract(1, 1, 1, QUARTERS[0]), extract(2, 2, None, QUARTERS[0]),
    extract(1, 5, 1, QUARTERS[1]), extract(3, 1, 1, QUARTERS[1]),
    extract(1, 1, 1, QUARTERS[2]), extract(2, 2, 4, QUARTERS[2]),
]


def test_late_and_corrected_extracts_repair_the_history(spark, tmp_path):
    store = str(tmp_path / "h")
    everything = extracts_df(spark, EXTRACTS)
    before = hist.replay_extracts(spark, everything.filter(everything.extracted_at != QUARTERS[1]), store)
    repaired = hist.replay_extracts(spark, everything, store)
    assert rows_of(repaired) == rows_of(hist.history_from_extracts(everything))
    changes = {(r.customer_id, r.valid_from, r.change, r.geo_id) for r in hist.history_changes(before, repaired).collect()}
    assert changes == {
        (1, QUARTERS[0], "changed", 1), (1, QUARTERS[1], "added", 5), (1, QUARTERS[2], "added", 1),
        (3, QUARTERS[1], "added", 1),
    }
    corrected = extracts_df(spark, [extract(1, 7, 1, QUARTERS[1]) if r[:3] == EXTRACTS[2][:3] else r for r in EXTRACTS])
    assert rows_of(hist.replay_extracts(spark, corrected, store)) == rows_of(hist.history_from_extracts(corrected))
    assert rows_of(hist.HistoryStore(spark, store).current()) == rows_of(hist.history_from_extracts(corrected))


def test_a_step_stores_only_what_its_extract_changed(spark, tmp_path):
    # A hundred more made-up customers, re-sent unchanged by every extract.
    same = [extract(100 + i, 1, None, q) for i in range(100) for q in QUARTERS]
    everything = extracts_df(spark, EXTRACTS + same)
    assert rows_of(hist.replay_extracts(spark, everything, str(tmp_path))) == rows_of(hist.history_from_extracts(everything))
    stored = spark.read.parquet(*map(str, tmp_path.glob("step=*/state=*"))).groupBy("valid_from", "valid_to").count().collect()
    assert sum(r["count"] for r in stored) == 102 + 3 + 4


def test_a_step_without_its_log_entry_is_ignored(spark, tmp_path):
    store = tmp_path / "h"
    everything = extracts_df(spark, EXTRACTS)
    hist.replay_extracts(spark, everything.filter(everything.extracted_at < QUARTERS[2]), str(store))
    # What a job leaves that stops while it moves a step's files into place: closed versions only.
    done = next(p for p in store.glob("step=*") if (p / "state=closed").exists())
    (store / "step=unfinished").mkdir()
    os.link(next((done / "state=closed").glob("*.parquet")), store / "step=unfinished" / "part.parquet")
    resumed = hist.replay_extracts(spark, everything, str(store))
    assert rows_of(resumed) == rows_of(hist.history_from_extracts(everything))


def test_a_newer_batch_is_merged_into_the_stored_history(spark, tmp_path):
    everything = extracts_df(spark, EXTRACTS)
    store = hist.HistoryStore(spark, str(tmp_path / "h"))
    for at in QUARTERS:
        store.make_current(store.merge(everything.filter(everything.extracted_at == at)))
    reopened = hist.HistoryStore(spark, str(tmp_path / "h"))
    assert rows_of(reopened.current()) == rows_of(hist.history_from_extracts(everything))
    latest = everything.filter(everything.extracted_at == QUARTERS[2])
    reopened.make_current(reopened.merge(latest.union(latest)))
    assert rows_of(reopened.current()) == rows_of(hist.history_from_extracts(everything))
    with pytest.raises(hist.HistoryError):
        reopened.merge(everything.filter(everything.extracted_at == QUARTERS[1]))


@pytest.mark.parametrize("build", ["replay", "one pass"])
def test_rows_that_differ_only_in_the_signup_date_conflict(spark, tmp_path, build):
    rows = extracts_df(spark, [*EXTRACTS, extract(3, 1, 1, QUARTERS[1], signup=stamp(2024, 5, 5).date())])
    with pytest.raises(Exception, match="conflicting"):
        if build == "replay":
            hist.replay_extracts(spark, rows, str(tmp_path / "h"))
        else:
            hist.history_from_extracts(rows).collect()
    assert not (tmp_path / "h").exists()


@pytest.mark.parametrize("zone", ["Europe/Berlin", "America/New_York"])
def test_replay_is_the_same_in_every_machine_zone(spark, tmp_path, monkeypatch, zone):
    import time

    everything = extracts_df(spark, EXTRACTS)
    expected = rows_of(hist.history_from_extracts(everything))
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        assert rows_of(hist.replay_extracts(spark, everything, str(tmp_path / "h"))) == expected
    finally:
        monkeypatch.undo()
        time.tzset()


def test_reading_the_stored_history_moves_its_rows_once(spark, tmp_path, capsys):
    hist.replay_extracts(spark, extracts_df(spark, EXTRACTS), str(tmp_path / "h")).explain()
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_large_tables_are_gathered_over_more_tasks(spark, monkeypatch):
    from kpiforge.operators import scd2

    monkeypatch.setattr(scd2, "ROWS_PER_TASK", 2)
    usual = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert scd2.gathered(spark.range(usual * 4), "id").rdd.getNumPartitions() == usual * 2


def test_rows_of_a_large_table_are_not_merged_into_few_tasks(spark, monkeypatch):
    from kpiforge.operators import scd2

    monkeypatch.setattr(scd2, "ROWS_PER_TASK", 10)
    assert scd2.gathered(spark.range(40), "id").rdd.getNumPartitions() == 4


def test_extracts_are_gathered_once_for_all_their_steps(spark, tmp_path, monkeypatch):
    from kpiforge.operators import scd2

    moved, gathered = [], scd2.gathered
    monkeypatch.setattr(scd2, "gathered", lambda rows, *keys, **more: moved.append(keys) or gathered(rows, *keys, **more))
    everything = extracts_df(spark, EXTRACTS)
    store = hist.HistoryStore(spark, str(tmp_path / "h"))
    store.make_current(store.apply(everything))
    assert moved == [("customer_id",)]
    assert rows_of(store.current()) == rows_of(hist.history_from_extracts(everything))

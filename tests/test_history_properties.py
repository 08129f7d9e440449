"""Random extract sequences: stored replay, one-pass rebuild and a plain-Python replay agree."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from rows import extract, extracts_df

from kpiforge.operators import history as hist

STAMPS = [dt.datetime(2024, m, 1, 2) for m in (4, 7, 10)] + [dt.datetime(2025, 1, 1, 2)]

# Made-up extracts: up to four customers, each listed or not in each of four
# extracts, with geography and channel drawn from tiny domains including NULL.
listing = st.one_of(st.none(), st.tuples(st.sampled_from([1, 2]), st.sampled_from([None, 1, 2])))
extract_sets = st.lists(st.lists(listing, min_size=len(STAMPS), max_size=len(STAMPS)), min_size=1, max_size=4)


def python_replay(per_customer):
    """Apply each extract in stamp order, the slow obvious way."""
    versions = []
    for cid, listings in enumerate(per_customer, start=1):
        open_version = None
        for stamp, item in zip(STAMPS, listings):
            if item is None:
                continue
            if open_version is None or open_version[1:3] != item:
                if open_version is not None:
                    versions.append((*open_version, stamp))
                open_version = (cid, *item, stamp)
        if open_version is not None:
            versions.append((*open_version, None))
    return sorted(versions, key=repr)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(per_customer=extract_sets)
def test_replay_rebuild_and_python_agree(spark, tmp_path_factory, per_customer):
    rows = [
        extract(cid, item[0], item[1], stamp)
        for cid, listings in enumerate(per_customer, start=1)
        for stamp, item in zip(STAMPS, listings)
        if item is not None
    ]
    expected = python_replay(per_customer)
    if not rows:
        return
    extracts = extracts_df(spark, rows)
    cols = ["customer_id", "geo_id", "acquisition_channel_id", "valid_from", "valid_to"]
    rebuilt = sorted((tuple(r) for r in hist.history_from_extracts(extracts).select(*cols).collect()), key=repr)
    store = str(tmp_path_factory.mktemp("h"))
    replayed_df = hist.replay_extracts(spark, extracts, store)
    replayed = sorted((tuple(r) for r in replayed_df.select(*cols).collect()), key=repr)
    assert rebuilt == expected
    assert replayed == expected
    assert hist.history_violations(replayed_df).count() == 0

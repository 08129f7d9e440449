"""Quality rules by host, on documents made up for the test."""

import re

import pytest
from pyspark.sql import functions as F

from kpiforge.llm import host_rules


def plain_measures(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0d]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    earlier = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), earlier, len(repeated), len(lines)


def test_measures_equal_plain_counting(texts):
    more = ["a b c d e " * 9, "one two three four five six one two three four five", "x\n \nx\nx \n \n ", "a # b |\x85 <c> é"]
    for text in [t for t in texts if len(t or "") < 20_000] + more:
        assert host_rules.measure(text) == plain_measures(text)
    long = "junk and more junk here\n" * 200_000
    assert host_rules.measure(long) == (1_000_000, 3_800_000, 0, 199_999, 1_000_000, 200_000)


def good(i):
    return " ".join(f"word{i}x{k}" for k in range(30))


def test_documents_of_rejected_hosts_go(spark):
    rows = [(i, good(i), "good", 7) for i in range(60)]
    rows += [(100 + i, "buy now" if i % 10 else good(i), "junk", 7) for i in range(60)]
    # One failure tells little about a new host; documents without a host have none to blame.
    rows += [(200, "too short", "new", 7), (201, good(201), "new", 7), (202, good(202), None, 7), (None, None, None, 7), (202, good(202), None, 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, kept int").repartition(4)
    found = host_rules.judge(docs, F.col("source")).collect()
    assert len(found) == len(rows)
    for row in found:
        junk = row.doc_id is not None and 100 <= row.doc_id < 200
        fails = row.n_words < 10
        assert (row.base_failed, row.host_rejected, row.kept) == (fails, junk, not fails and not junk)
    assert host_rules.judge(docs.where("false"), F.col("source")).count() == 0


def test_rates_of_small_hosts_are_drawn_to_the_mean(spark):
    # Made-up hosts of 40 documents that fail 10 to 30 times, and one whose only document fails.
    counts = [(f"h{i}", 40, 10 + i) for i in range(21)] + [("one", 1, 1)]
    rows = [(host, int(k < f)) for host, n, f in counts for k in range(n)]
    rates = {r.host: r for r in host_rules.host_verdicts(spark.createDataFrame(rows, "host string, bad int"), {"bad": "bad = 1"}, limit=0.6).collect()}
    several = counts[:-1]
    mean = sum(f / n for _, n, f in several) / len(several)
    variance = sum(f * (f - 1) / (n * (n - 1)) for _, n, f in several) / len(several) - mean**2
    weight = mean * (1 - mean) / variance - 1
    for host, n, f in counts:
        assert rates[host].bad_rate == pytest.approx((f + mean * weight) / (n + weight))
        assert rates[host].rejected == (rates[host].bad_rate > 0.6)
    assert rates["one"].bad_rate < 0.6 < rates["h20"].bad_rate

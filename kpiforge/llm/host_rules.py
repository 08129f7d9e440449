"""Quality rules judged by host: documents of hosts that mostly publish junk go together.

Every document is measured once and tested against a few rules. The failures of each rule
are counted by host. A host of few documents says little about itself, so its failure rate
is drawn towards the rate of all hosts: a beta distribution is fitted to the hosts' rates
(empirical prior) and updated with the host's own counts. A host whose rate is above a limit
for any rule is rejected, and its documents with it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.columns import stored
from kpiforge.operators.joins import join_salting_hot_keys

SYMBOLS = b"#*$%&|<>"
SPACES = re.compile("[\x20\x09-\x0d]")
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# SQL conditions that are true where a document fails. The base rules decide on documents by themselves.
BASE_RULES = {
    "few_words": "n_words < 10",
    "repetition": "100 * n_repeat_words > 20 * n_words",
}
HOST_RULES = BASE_RULES | {
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_lines > 0 AND 10 * n_dup_lines > 3 * n_lines",
    "word_length": "word_chars < 3 * n_words OR word_chars > 12 * n_words",
}


def repeated_words(words: list, window: int = 5) -> int:
    """Words that lie in a window of ``window`` words found at least twice, the first included."""
    windows = list(zip(*(words[k:] for k in range(window)), strict=False))
    counts = Counter(windows)
    if len(counts) == len(windows):
        return 0
    covered, end = 0, 0
    for at, found in enumerate(windows):
        if counts[found] > 1:
            covered += at + window - max(at, end)
            end = at + window
    return covered


def measure(text: str | None) -> tuple[int, int, int, int, int, int]:
    """The :data:`MEASURES` of one text, and its number of lines that have a word.

    Words are runs of characters other than ASCII white space. A NULL text has none.
    """
    text = text or ""
    data = text.encode()
    words = data.split()
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    return (
        len(words),
        len(SPACES.sub("", text)),
        len(data) - len(data.translate(None, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
    )


def measures(docs: DataFrame, host: Column) -> DataFrame:
    """``doc_id, host``, the :data:`MEASURES` and ``n_lines`` of every document."""

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = zip(*map(measure, batch.column(2).to_pylist()), strict=True)
            columns = [pa.array(c, pa.int64()) for c in found] or [pa.array([], pa.int64())] * 6
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), *columns], ["doc_id", "host", *MEASURES, "n_lines"])

    rows = docs.select("doc_id", host.cast("string").alias("host"), F.col("text").cast("string").alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(measured, f"doc_id {kind}, host string, {', '.join(f'{m} long' for m in MEASURES)}, n_lines long")


def beta_prior(failures: str, documents: str) -> tuple[Column, Column]:
    """Mean and weight of the beta prior of the hosts' failure rates, as aggregates over hosts.

    By the method of moments, every host with two documents or more counting alike. With ``f``
    failures in ``n`` documents, f/n estimates a host's rate and f(f-1)/(n(n-1)) its square,
    both without bias. The weight is in documents; NULL where rates differ by no more than chance.
    """
    n, f = F.col(documents).cast("double"), F.col(failures).cast("double")
    several = n > 1
    mean = F.avg(F.when(several, f / n))
    variance = F.avg(F.when(several, f * (f - 1) / (n * (n - 1)))) - mean * mean
    return mean, F.when(variance > 0, F.greatest(mean * (1 - mean) / variance - 1, F.lit(0.0)))


def host_verdicts(measured: DataFrame, rules: dict[str, str], limit: float = 0.5) -> DataFrame:
    """One row per host: ``host, documents``, a ``<rule>_rate`` for each rule, and ``rejected``.

    A rate is the host's failure rate drawn towards the mean of all hosts. A host is rejected if
    a rate is above ``limit``. Documents without a host form none.
    """
    counts = stored(
        measured.where("host IS NOT NULL")
        .groupBy("host")
        .agg(F.count("*").alias("documents"), *[F.count_if(F.expr(rule)).alias(name) for name, rule in rules.items()]),
        "host-counts",
    )
    priors = {name: beta_prior(name, "documents") for name in rules}
    prior = counts.agg(*[c.alias(f"{name}_{part}") for name, pair in priors.items() for part, c in zip(("mean", "weight"), pair, strict=True)]).first()
    rates = []
    for name in rules:
        mean, weight = prior[f"{name}_mean"], prior[f"{name}_weight"]
        own = F.col(name) / F.col("documents")
        if mean is None:  # no host has two documents, so nothing is known of how hosts differ
            rate = own
        elif weight is None:
            rate = F.lit(mean)
        else:
            rate = (F.col(name) + mean * weight) / (F.col("documents") + weight)
        rates.append(rate.alias(f"{name}_rate"))
    judged = counts.select("host", "documents", *rates)
    return judged.withColumn("rejected", F.greatest(*[F.col(f"{name}_rate") for name in rules], F.lit(0.0)) > limit)


def judge(docs: DataFrame, host: Column, limit: float = 0.5) -> DataFrame:
    """Measures and verdict of every document: ``doc_id``, :data:`MEASURES`, ``base_failed, kept, host_rejected``.

    ``docs`` needs ``doc_id`` and ``text``; ``host`` names the site that a document is from. A
    document stays if it passes the base rules and its host isn't rejected. NULL texts count as
    empty and fail. Documents with a NULL host are judged by themselves. Rows with repeated or NULL
    ids are documents of their own. An empty table gives no rows.
    """
    measured = stored(measures(docs, host), "quality-measures")
    rejected = host_verdicts(measured, HOST_RULES, limit).select("host", "rejected").where("rejected")
    failed = F.greatest(*map(F.expr, BASE_RULES.values()))
    return join_salting_hot_keys(measured, rejected, "host").select(
        "doc_id",
        *MEASURES,
        failed.alias("base_failed"),
        (~failed & F.col("rejected").isNull()).alias("kept"),
        F.coalesce("rejected", F.lit(False)).alias("host_rejected"),
    )

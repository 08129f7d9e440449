"""Mix sources to target weights by choosing how often each document is taken.

Every source gets a word budget from its weight. A source first gives each of its
documents as many whole times as fits its budget. What is then left of the budget
is a subset-sum problem over document sizes, solved from the counts of documents
of each exact size: a share of every size first, then a bounded-knapsack dynamic
program for the last words. Which documents of a size are taken follows from a
seeded hash, so reruns agree.

Documents are handled by id, source and size; their texts are read only once, to
be counted. A size count of one source is the largest thing that one task holds.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.llm.columns import stored

WORD_PATTERN = "[^\\x20\\x09-\\x0D]+"
# The last words of a budget are fitted with documents up to this size; longer ones are taken before.
FITTED_WORDS = 50_000


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL.

    Counted as the places where a word follows white space: cheaper than
    collecting the words themselves.
    """
    # All white space becomes a blank and every other character stays, then each
    # word is one more than its blanks once repeats are squeezed out.
    flat = F.trim(F.regexp_replace(text, "[\\x20\\x09-\\x0D]+", " "))
    words = F.length(flat) - F.length(F.replace(flat, F.lit(" "))) + 1
    return F.when(text.isNull() | (flat == ""), F.lit(0)).otherwise(words).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int], budget: float, most_repeats: float) -> DataFrame:
    """Word target of each source: ``source, source_size, target``.

    ``sizes`` has one row per source (``source``, ``source_size``). Sources take the
    ``weights`` in turn, by code point, the NULL source last, and share ``budget``
    times all words. A target stops at ``most_repeats`` times its source's words;
    the excess goes to the others by weight until none is above.

    The final share per weight is found in one pass: in order of the words per
    weight, sources are capped exactly as long as the level that the remaining
    budget gives the remaining weight lies above their cap.
    """
    everything = Window.partitionBy(F.lit(0))
    turn = F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    cap = most_repeats * F.col("source_size")
    by_fill = everything.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("weight", F.get(cycle, (turn % len(weights)).cast("int")))
        .withColumn("capped_before", F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
        .withColumn("weight_before", F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
        .withColumn("all_words", F.sum("source_size").over(everything))
        .withColumn("all_weight", F.sum("weight").over(everything))
        .withColumn(
            "level",
            (budget * F.col("all_words") - F.col("capped_before")) / (F.col("all_weight") - F.col("weight_before")),
        )
        # The first source whose cap is above its level sets the level for all after it.
        .withColumn("free", F.col("level") * F.col("weight") < cap)
        .withColumn("level", F.min(F.when(F.col("free"), F.struct(cap / F.col("weight"), "level"))).over(everything)["level"])
        .withColumn("target", F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap)).cast("double"))
        .select("source", "source_size", "target")
    )


def fit_budget(sizes: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each size to take so that their words come nearest to ``budget``
    from below.

    ``sizes`` are distinct and positive, ``counts`` the documents there are. An even share of
    every size comes first; sizes then go in whole, largest first, until what is left is
    small, however long the longest document is; a bounded-knapsack program over the unused documents fills the rest.
    """
    taken = np.zeros(len(sizes), np.int64)
    total = int((sizes * counts).sum())
    if not total or budget <= 0:
        return taken
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts], np.int64)
    left = budget - int((taken * sizes).sum())
    room = 2 * min(int(sizes.max()), FITTED_WORDS)
    for i in np.argsort(-sizes):
        if left <= room:
            break
        more = min(int(counts[i] - taken[i]), (left - room) // int(sizes[i]) + 1, left // int(sizes[i]))
        taken[i] += more
        left -= more * int(sizes[i])
    # reached[w]: some choice has w words; by[w]: the size of its last document.
    reached = np.zeros(left + 1, bool)
    reached[0] = True
    by = np.full(left + 1, -1, np.int64)
    for i in np.argsort(sizes):
        size, frontier = int(sizes[i]), reached.copy()
        if reached[left] or size > left:
            break
        for _ in range(int(counts[i] - taken[i])):
            new = np.zeros_like(reached)
            new[size:] = frontier[:-size] & ~reached[size:]
            if not new.any():
                break
            by[new] = i
            reached |= new
            frontier = new
    words = int(np.flatnonzero(reached)[-1])
    while words:
        taken[by[words]] += 1
        words -= int(sizes[by[words]])
    return taken


def mix_sources(
    docs: DataFrame,
    weights: Sequence[int] = (3, 1, 2),
    budget: float = 1.5,
    most_repeats: int = 2,
    seed: int = 42,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Times each document is taken for a mix of all sources by weight.

    ``docs`` needs ``doc_id``, ``text`` and ``source``. Returns one row per input row:
    ``doc_id, size, source_size, target, taken``, where ``taken`` is the words the mix
    takes from the document, repeats counted, and never over ``most_repeats`` times its
    size. NULL and empty texts have size 0 and take nothing. NULL is a source of its own.
    An empty table gives no rows. Repeated rows are documents of their own, except that
    rows that share an id and a size are chosen in no fixed order. Columns of ``docs`` named in ``keep`` follow.
    """
    sized = stored(docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(F.col("text")).alias("size"), *keep), "sized")
    # A size of one source may hold a third of all documents: they are dealt into
    # buckets by a seeded hash, of about the square root of all rows each.
    n_buckets = max(1, int(sized.count() ** 0.5))
    sized = sized.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id")).withColumn(
        "bucket", F.pmod("draw", F.lit(n_buckets))
    )
    buckets = sized.groupBy("source", "size", "bucket").agg(F.count("*").alias("n"))
    by_size = buckets.groupBy("source", "size").agg(F.sum("n").alias("n"))
    totals = by_size.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    targets = stored(source_targets(totals, weights, budget, most_repeats), "targets")

    def choose(rows: pd.DataFrame) -> pd.DataFrame:
        words, target = int(rows.source_size.iloc[0]), float(rows.target.iloc[0])
        times = min(most_repeats, int(target // words)) if words else 0
        rest = round(target) - times * words if times < most_repeats else 0
        some = rows["size"].to_numpy() > 0
        quota = np.zeros(len(rows), np.int64)
        quota[some] = fit_budget(rows["size"].to_numpy()[some], rows["n"].to_numpy()[some], rest)
        return pd.DataFrame({"source": rows.source, "size": rows["size"], "times": times, "quota": quota})

    same_source = by_size.source.eqNullSafe(targets.source)
    plan = (
        by_size.join(targets, same_source)
        .select(by_size.source, "size", "n", "source_size", "target")
        .groupBy("source")
        .applyInPandas(choose, "source string, size long, times long, quota long")
    )
    # Buckets of a size are used up in order; only the last one is used in part.
    in_order = Window.partitionBy("source", "size").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    earlier = buckets.withColumn("earlier", F.coalesce(F.sum("n").over(in_order), F.lit(0))).alias("b")
    shares = (
        earlier.join(plan.alias("p"), F.expr("b.source <=> p.source and b.size = p.size"))
        .selectExpr("b.source", "b.size", "b.bucket", "times", "quota - earlier as open")
        .alias("p")
    )
    rank = F.row_number().over(Window.partitionBy("source", "size", "bucket").orderBy("draw", "doc_id"))
    taken = (
        sized.withColumn("rank", rank)
        .alias("d")
        .join(shares, F.expr("d.source <=> p.source and d.size = p.size and d.bucket = p.bucket"))
        .selectExpr("doc_id", "d.source", "d.size", "d.size * (times + if(rank <= open, 1, 0)) as taken", *keep)
        .alias("d")
    )
    return taken.join(F.broadcast(targets).alias("t") if targets.count() <= 10_000 else targets.alias("t"), F.expr("d.source <=> t.source")).select(
        "doc_id", "size", "source_size", "target", "taken", *keep
    )

"""Spelling variants of words, found with a trie over letter counts.

Letters fall into 16 groups, and a word into the numbers of its letters in each. A trie
arranges the words by these numbers, one group per level. Words one edit apart differ by one
letter more in one group (surplus), one letter less in one group (deficit), or both, so a
depth-first search goes down only where a budget of one each lasts. What it finds at the
leaves is then compared letter by letter.

The trie is split among tasks: each branch of the first levels belongs to one part of a
bounded number of words on average, and a word is looked up in the parts with branches that
its budget can reach. Many words go down together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.columns import stored

GROUPS = 16
# Levels that decide on the part of a branch.
SHARED_LEVELS = 5
# A branch of so few words is compared whole.
LEAF_WORDS = 32
PART_WORDS = 20_000


def letter_counts(words: list[str]) -> np.ndarray:
    """Letters of each word in each group. A to P start groups of their own, Q joins A, and so on."""
    letters = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.int64)
    owner = np.repeat(np.arange(len(words)), np.fromiter(map(len, words), np.int64, len(words)))
    return np.bincount(owner * GROUPS + (letters - 1) % GROUPS, minlength=len(words) * GROUPS).reshape(-1, GROUPS).astype(np.int32)


def reachable_parts(counts: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each word's own branch, and one row of the parts that a search from it must visit (-1 fills up)."""
    one = np.eye(SHARED_LEVELS, dtype=np.int64)
    # Every pair of words is found from one side: that from which the first difference is a surplus.
    steps = [0 * one[0], *one, *[one[i] - one[j] for i in range(SHARED_LEVELS) for j in range(i + 1, SHARED_LEVELS)]]
    shared = counts[:, None, :SHARED_LEVELS] + np.array(steps)
    mixed = (shared * np.array([1_000_003, 10_007, 100_003, 1_009, 31_337])).sum(2)
    found = (mixed ^ (mixed >> 7)) % parts
    own = found[:, 0].copy()
    found[(shared < 0).any(2)] = -1
    found.sort(1)
    found[:, 1:][found[:, 1:] == found[:, :-1]] = -1
    return own, found


def halves(words: list[str], shorter: int) -> np.ndarray:
    """Hashes of the first and the last half of each word; a half is that of a word ``shorter`` letters less.

    Words one edit apart are equal in one half of the shorter one.
    """
    found = np.zeros((len(words), 2), np.int64)
    for i, word in enumerate(words):
        half = (len(word) - shorter) // 2
        found[i] = hash(word[:half]), hash(word[len(word) - half :])
    return found


def equal_pairs(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of all pairs of equal values."""
    order = np.argsort(a, kind="stable")
    start, end = np.searchsorted(a[order], b, "left"), np.searchsorted(a[order], b, "right")
    in_b = np.repeat(np.arange(len(b)), end - start)
    nth = np.arange(len(in_b)) - np.repeat(np.cumsum(end - start) - (end - start), end - start)
    return order[start[in_b] + nth], in_b


class Trie:
    """Words in the order of their letter counts, so that each branch is a range of rows."""

    def __init__(self, words: list[str]) -> None:
        counts = letter_counts(words)
        order = np.lexsort(counts.T[::-1])
        self.counts, self.order = counts[order], order
        self.words = [words[i] for i in order]
        # By 0 or 1 letter that the entry is longer than the word that looks for it.
        self.halves = [halves(self.words, longer) for longer in (0, 1)]

    def near(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of rows that may be one edit apart: in the words that the trie was made of, and in ``words``.

        Of two words, one finds the other, not both. Pairs within the budget are kept if they have a half in common.
        """
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        counts, own_halves = letter_counts(words), halves(words, 0)
        found: list[tuple[np.ndarray, np.ndarray]] = []

        def descend(low: int, high: int, level: int, alive: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
            if not len(alive):
                return
            if level == GROUPS:
                # Words of equal counts can be many: only those that share a half are paired.
                for longer in (0, 1):
                    those = alive[(surplus & ~deficit) == bool(longer)]
                    for half in (0, 1):
                        entry, word = equal_pairs(self.halves[longer][low:high, half], own_halves[those, half])
                        found.append((entry + low, those[word]))
                return
            if high - low <= LEAF_WORDS:
                step = self.counts[low:high, None, level:] - counts[alive, level:]
                more, less = np.maximum(step, 0).sum(2) + surplus, np.maximum(-step, 0).sum(2) + deficit
                entry, word = np.nonzero((more <= 1) & (less <= more))
                found.append((entry + low, alive[word]))
                return
            column = self.counts[low:high, level]
            starts = np.flatnonzero(np.diff(column, prepend=-1)).tolist()
            own = counts[alive, level]
            for start, end in zip(starts, [*starts[1:], high - low], strict=True):
                step = column[start] - own
                goes = (step == 0) | ((step == 1) & ~surplus) | ((step == -1) & surplus & ~deficit)
                descend(low + start, low + end, level + 1, alive[goes], (surplus | (step == 1))[goes], (deficit | (step == -1))[goes])

        none = np.zeros(len(words), bool)
        descend(0, len(self.words), 0, np.arange(len(words)), none, none)
        entry, word = (np.concatenate(side) for side in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 2
        entry, word = np.unique(np.stack([entry, word]), axis=1)
        step = self.counts[entry] - counts[word]
        first = step[np.arange(len(step)), (step != 0).argmax(1)]
        longer = step.sum(1)
        shared = np.where(longer[:, None] == 1, self.halves[1][entry], self.halves[0][entry]) == own_halves[word]
        kept = np.flatnonzero((first >= 0) & shared.any(1))
        kept = kept[[first[i] > 0 or self.words[entry[i]] > words[word[i]] for i in kept]] if len(kept) else kept
        return self.order[entry[kept]], word[kept]


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by one inserted, deleted or replaced character, each once.

    ``words`` needs ``word`` (distinct, not NULL) and ``n``. Returns ``a, a_n, b, b_n``.
    """
    parts = max(1, math.ceil(words.count() / PART_WORDS))

    def routed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, visited = reachable_parts(letter_counts(batch.column(0).to_pylist()), parts)
            row, column = np.nonzero(visited >= 0)
            rows = pa.array(np.concatenate([np.arange(len(own)), row]))
            part = np.concatenate([own, visited[row, column]]).astype(np.int32)
            asks = np.arange(len(part)) >= len(own)
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(asks), *[c.take(rows) for c in batch.columns]], ["part", "asks", "word", "n"])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, entries, counted, trie = None, [], [], None
        for batch in batches:
            numbers, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((np.diff(numbers) != 0) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(numbers)], strict=True):
                if start == end:
                    continue
                if numbers[start] != part:
                    part, entries, counted, trie = numbers[start], [], [], None
                words, n = batch.column(2).slice(start, end - start), batch.column(3).slice(start, end - start)
                if not asks[start]:
                    entries, counted = entries + words.to_pylist(), [*counted, n]
                    continue
                if not entries:
                    continue
                if trie is None:
                    trie, known, known_n = Trie(entries), pa.array(entries, pa.string()), pa.concat_arrays(counted)
                entry, word = map(pa.array, trie.near(words.to_pylist()))
                yield pa.RecordBatch.from_arrays([words.take(word), n.take(word), known.take(entry), known_n.take(entry)], ["a", "a_n", "b", "b_n"])

    rows = words.select("word", "n").mapInArrow(routed, "part int, asks boolean, word string, n long")
    dealt = rows.repartition(parts, "part").sortWithinPartitions("part", "asks")
    pairs = dealt.mapInArrow(searched, "a string, a_n long, b string, b_n long")
    return pairs.where(F.levenshtein("a", "b", 1) == 1)


def group_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """The usual spelling of every word: ``word, form, root, n, n_near, form_n``.

    ``words`` needs distinct words ``word`` with their occurrences ``n``. A word's form is the most
    frequent word one edit away (ties: the first by code points), if that has at least ``times``
    (2 or more) the word's occurrences, else NULL. ``root`` follows forms to the last, ``n_near``
    counts the words one edit away. An empty table gives no rows.
    """
    words = stored(words.where("word IS NOT NULL").select("word", "n"), "words")
    pairs = stored(near_words(words), "near-words")
    sides = pairs.selectExpr("a AS word", "a_n AS n", "b AS near", "b_n AS near_n").unionByName(
        pairs.selectExpr("b AS word", "b_n AS n", "a AS near", "a_n AS near_n")
    )
    best = F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best")
    near = stored(sides.groupBy("word").agg(F.count("*").alias("n_near"), F.first("n").alias("n"), best), "nearest-words")
    is_form = -F.col("best.n") >= times * F.col("n")
    roots = near.where(is_form).select("word", F.col("best.word").alias("root"))
    # Each form is so many times as frequent, which limits the length of a chain. Every step doubles what is followed.
    largest = words.agg(F.max("n")).first()[0] or 1
    for _ in range(max(1, math.ceil(math.log(largest, times))).bit_length()):
        roots = stored(roots, "forms")
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    forms = near.select("word", "n_near", F.when(is_form, F.struct(F.col("best.word").alias("form"), (-F.col("best.n")).alias("form_n"))).alias("to"))
    return (
        words.join(forms, "word", "left")
        .join(roots, "word", "left")
        .select("word", "to.form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "to.form_n")
    )


def words_of(docs: DataFrame, least_letters: int = 6) -> DataFrame:
    """Every occurrence of a word of at least ``least_letters`` letters: ``doc_id, word``.

    A word is a run of Latin letters, A-Z in lower case. NULL texts have no words.
    """
    lower = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    runs = F.regexp_extract_all(lower, F.lit(f"[a-zÀ-ÿ]{{{least_letters},}}"), 0)
    return docs.select("doc_id", F.explode(runs).alias("word"))


def word_counts(words: DataFrame, least_letters: int = 6, least_n: int = 5) -> DataFrame:
    """Distinct words of at least ``least_letters`` letters and ``least_n`` occurrences: ``word, n``.

    ``words`` has one row per occurrence, as :func:`words_of` gives them.
    """
    return words.groupBy("word").agg(F.count("*").alias("n")).where((F.length("word") >= least_letters) & (F.col("n") >= least_n))

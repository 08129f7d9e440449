"""Score texts with an n-gram model held in a log-frequency Bloom filter.

A Bloom filter holds every word and word pair of the training texts. An n-gram of quantised
count level q is stored q times, once with each level up to its own; its count is read back by
asking for level 1, 2 and so on until one is missing. Levels grow with the logarithm of the
count, so frequent n-grams cost few bits. A token's probability mixes the pair's and the word's.

Workers hash texts and send packed arrays of hashes with counts, one per slice of the hash range;
a task per slice adds them up and fills its part of the filter. So a frequent n-gram is one number
per batch, and no task sees more than its slice. The filter has the same bits per entry at any size, and
so the same share of unseen n-grams taken for rare ones. A small filter is sent to the workers. Of a
larger one each slice stays with one task, to which the batches of texts send the n-grams they ask for.
The base score needs exact word counts. Words that are at least one in ``COMMON_ONE_IN`` of all tokens,
so at most that many, are sent to the workers; the tokens that are rarer meet their counts in a join.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.columns import stored

# Stands for the end of a text; no UTF-8 text has this byte.
END = b"\xff"
SPACE = np.isin(np.arange(256), [0x20, 9, 10, 11, 12, 13])
MULTIPLIER, MIX = 0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9
CHUNK_BYTES, GATHERED_TOKENS, ROWS = 1 << 20, 2_000_000, 1000
LEVEL_BASE, PROBES, BITS_PER_ENTRY = 1.5, 3, 10
COMMON_ONE_IN = 4_000_000


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(MIX)
    return x ^ (x >> np.uint64(29))


class Powers:
    """Powers of an odd number modulo 2**64 and of its inverse, as far as asked for."""

    def __init__(self):
        self.up = self.down = np.ones(1, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            n = max(n, CHUNK_BYTES + (1 << 18))
            steps = np.full(n, MULTIPLIER, np.uint64), np.full(n, pow(MULTIPLIER, -1, 1 << 64), np.uint64)
            for s in steps:
                s[0] = 1
            self.up, self.down = np.cumprod(steps[0]), np.cumprod(steps[1])
        return self.up[:n], self.down[:n]


_POWERS = Powers()


def token_hashes(texts: list[str | None]) -> np.ndarray:
    """64-bit hash of every token of some texts in turn, the end of each text included.

    A word's hash is a polynomial in its bytes, read off running sums over the whole text.
    """
    data = np.frombuffer(b" " + b"".join((t or "").encode().lower() + b" " + END + b" " for t in texts), np.uint8)
    space = SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)])
    return _mixed((sums[ends - 1] - sums[starts - 1]) * down[starts])


END_HASH = token_hashes([""])[0]


def chunks(texts: list[str | None]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about ``CHUNK_BYTES`` together, and at least one."""
    start = size = 0
    for i, t in enumerate(texts):
        if i > start and size + len(t or "") > CHUNK_BYTES:
            yield start, i
            start, size = i, 0
        size += len(t or "")
    if start < len(texts):
        yield start, len(texts)


def pair_hashes(words: np.ndarray) -> np.ndarray:
    """Hash of each token with the one before it; a text begins after an end."""
    before = np.concatenate(([END_HASH], words[:-1]))
    return _mixed(before * np.uint64(MULTIPLIER) + words)


def level_of(counts: np.ndarray) -> np.ndarray:
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_BASE) + 1e-9).astype(np.int64)


def count_of(levels: np.ndarray) -> np.ndarray:
    """Middle, by logarithm, of the whole counts of a level; 0 for level 0."""
    low = np.ceil(LEVEL_BASE ** (levels - 1.0) - 1e-9)
    high = np.maximum(np.ceil(LEVEL_BASE**levels.astype(float) - 1e-9) - 1, low)
    return np.where(levels > 0, np.sqrt(low * high), 0.0)


def _places(keys: np.ndarray, order: int, level: int, bits: np.ndarray | int) -> Iterator[np.ndarray]:
    """The bits, within its slice, that stand for a 32-bit key at a level."""
    x = _mixed(keys + np.uint64((order * 1000 + level) * MULTIPLIER % (1 << 64)))
    a, b = x & np.uint64(0xFFFFFFFF), x >> np.uint64(32)
    for i in range(PROBES):
        yield (((a + np.uint64(i) * b) & np.uint64(0xFFFFFFFF)) * np.asarray(bits, np.uint64)) >> np.uint64(32)


def _key(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(16)) & np.uint64(0xFFFFFFFF)


def levels_in(data: np.ndarray, keys: np.ndarray, order: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Level of each n-gram, by probing its run of bits level after level; mostly 0 for unseen ones."""
    levels, left, level = np.zeros(len(keys), np.int64), np.arange(len(keys)), 0
    while len(left):
        level += 1
        there = np.ones(len(left), bool)
        for place in _places(keys, order, level, sizes):
            at = starts + place
            there &= (data[(at >> np.uint64(3)).astype(np.int64)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1
        left, keys, starts, sizes = left[there], keys[there], starts[there], sizes[there]
        levels[left] = level
    return levels


class CountFilter:
    """The log-frequency Bloom filter: one run of bits for each slice of the hash range."""

    def __init__(self, slice_bits: int, parts: list[np.ndarray]):
        self.shift = np.uint64(64 - slice_bits)
        self.sizes = np.array([8 * len(p) for p in parts], np.uint64)
        self.starts = np.concatenate(([0], np.cumsum(self.sizes)[:-1])).astype(np.uint64)
        self.data = np.concatenate(parts)

    def counts(self, hashes: np.ndarray, order: int) -> np.ndarray:
        """Quantised count of each n-gram."""
        part = (hashes >> self.shift).astype(np.int64)
        return count_of(levels_in(self.data, _key(hashes), order, self.starts[part], self.sizes[part]))


def text_scores(words: np.ndarray, counts_of: Callable[[np.ndarray, int], np.ndarray], spread: float, pair_weight: float) -> np.ndarray:
    """Log probability of each text, given the hashes of all their tokens in turn.

    ``counts_of`` gives the counts of distinct n-grams of an order, sorted by hash.
    """
    ends = np.flatnonzero(words == END_HASH) + 1
    single, back = np.unique(words, return_inverse=True)
    word_counts = counts_of(single, 1)
    before = np.concatenate(([np.searchsorted(single, END_HASH)], back[:-1]))
    pairs, pair_back = np.unique(pair_hashes(words), return_inverse=True)
    seen = counts_of(pairs, 2)[pair_back]
    context = word_counts[before]
    # A pair is at most as frequent as its first word; unseen first words say nothing.
    share = np.where(context > 0, np.minimum(seen / np.maximum(context, 1), 1), 0)
    weight = np.where(context > 0, pair_weight, 0)
    chance = weight * share + (1 - weight) * (word_counts[back] + 0.1) / spread
    return np.add.reduceat(np.log10(chance), np.concatenate(([0], ends[:-1])))


def _totalled(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
    return keys[first], np.add.reduceat(counts, first)


def gather(training: DataFrame, slice_bits: int) -> DataFrame:
    """Counts of all words and the filter's bits, one row per slice of the hash range that has any."""
    shift = np.uint64(64 - slice_bits)

    def packed(words: list[np.ndarray], pairs: list[np.ndarray]) -> pa.RecordBatch:
        rows: tuple[list, ...] = ([], [], [], [])
        for order, parts in ((1, words), (2, pairs)):
            keys, counts = np.unique(np.concatenate(parts), return_counts=True)
            slices = (keys >> shift).astype(np.int64)
            cuts = np.flatnonzero(np.concatenate(([True], slices[1:] != slices[:-1], [True])))
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                own = keys[a:b] if order == 1 else _key(keys[a:b]).astype(np.uint32)
                for column, value in zip(rows, (int(slices[a]), order, own.tobytes(), counts[a:b].astype(np.uint32).tobytes()), strict=True):
                    column.append(value)
        kinds = (pa.int64(), pa.int32(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(rows, kinds, strict=True)], ["slice", "n", "keys", "counts"])

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pairs, size = [], [], 0
        for batch in batches:
            texts = batch.column(0).to_pylist()
            for a, b in chunks(texts):
                words.append(token_hashes(texts[a:b]))
                pairs.append(pair_hashes(words[-1]))
                size += len(words[-1])
                if size > GATHERED_TOKENS:
                    yield packed(words, pairs)
                    words, pairs, size = [], [], 0
        if size:
            yield packed(words, pairs)

    def filled(rows: pd.DataFrame) -> pd.DataFrame:
        grams = []
        for order, kind in ((1, np.uint64), (2, np.uint32)):
            own = rows[rows.n == order]
            grams.append(
                _totalled(
                    np.frombuffer(b"".join(own["keys"]), kind), np.frombuffer(b"".join(own["counts"]), np.uint32).astype(np.int64)
                )
                if len(own)
                else (np.zeros(0, kind), np.zeros(0, np.int64))
            )
        (words, counts), (pairs, pair_counts) = grams
        levels = [level_of(counts), level_of(pair_counts)]
        entries = int(sum(v.sum() for v in levels))
        size = entries * BITS_PER_ENTRY // 8 + 8
        bits = np.zeros(8 * size, bool)
        for order, keys, own in ((1, _key(words), levels[0]), (2, pairs.astype(np.uint64), levels[1])):
            for level in range(1, int(own.max(initial=0)) + 1):
                for place in _places(keys[own >= level], order, level, 8 * size):
                    bits[place.astype(np.int64)] = True
        packed_bits = np.packbits(bits, bitorder="little").tobytes()
        return pd.DataFrame(
            {"slice": [int(rows["slice"].iloc[0])], "words": [words.tobytes()], "counts": [counts.tobytes()],
             "bits": [packed_bits], "n_words": [len(words)], "n_tokens": [int(counts.sum())], "n_bytes": [size]}
        )

    grams = training.select(F.col("text").cast("string").alias("text")).mapInArrow(hashed, "slice long, n int, keys binary, counts binary")
    return grams.groupBy("slice").applyInPandas(
        filled, "slice long, words binary, counts binary, bits binary, n_words long, n_tokens long, n_bytes long"
    )


def scores_by_slice(texts: DataFrame, slices: DataFrame, slice_bits: int, spread: float, pair_weight: float) -> DataFrame:
    """Log probability of each text (``row``, ``text``) under a filter of any size: ``row, score``.

    Each batch of texts asks every slice for its distinct n-grams there, once; the answers meet the batch's tokens again.
    """
    shift = np.uint64(64 - slice_bits)

    def packed(rows: list[int], parts: list[np.ndarray]) -> pa.RecordBatch:
        # The batch's own tokens come first, as slice -1.
        words = np.concatenate(parts)
        asked = [(-1, np.array(rows, np.int64).tobytes(), words.tobytes())]
        grams = np.unique(words), np.unique(pair_hashes(words))
        edges = np.arange((1 << slice_bits) + 1)
        cuts = [np.searchsorted((g >> shift).astype(np.int64), edges) for g in grams]
        keys = [_key(g).astype(np.uint32) for g in grams]
        for i in np.flatnonzero((np.diff(cuts[0]) > 0) | (np.diff(cuts[1]) > 0)).tolist():
            asked.append((i, *(k[c[i] : c[i + 1]].tobytes() for k, c in zip(keys, cuts, strict=True))))
        columns = [[rows[0]] * len(asked), *zip(*asked, strict=True)]
        kinds = (pa.int64(), pa.int64(), pa.binary(), pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["batch", "slice", "first", "second"])

    def asking(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, parts, size = [], [], 0
        for batch in batches:
            numbers, own = (c.to_pylist() for c in batch.columns)
            for a, b in chunks(own):
                parts.append(token_hashes(own[a:b]))
                rows += numbers[a:b]
                size += len(parts[-1])
                if size > GATHERED_TOKENS:
                    yield packed(rows, parts)
                    rows, parts, size = [], [], 0
        if rows:
            yield packed(rows, parts)

    def answered(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        data = np.frombuffer(held["bits"].iloc[0] if len(held) else bytes(1), np.uint8)

        def levels(keys: bytes, order: int) -> bytes:
            own = np.frombuffer(keys, np.uint32).astype(np.uint64)
            return levels_in(data, own, order, np.zeros(len(own), np.uint64), np.full(len(own), 8 * len(data), np.uint64)).astype(np.uint8).tobytes()

        return asked.assign(first=[levels(k, 1) for k in asked["first"]], second=[levels(k, 2) for k in asked["second"]])

    def scored(batch: pd.DataFrame) -> pd.DataFrame:
        own, *answers = batch.sort_values("slice")[["first", "second"]].itertuples(index=False, name=None)
        # Slices are ranges of hashes, so their answers in turn are in the order of the hashes.
        counts = [count_of(np.frombuffer(b"".join(a), np.uint8).astype(np.int64)) for a in zip(*answers, strict=True)]
        scores = text_scores(np.frombuffer(own[1], np.uint64), lambda _, order: counts[order - 1], spread, pair_weight)
        return pd.DataFrame({"row": np.frombuffer(own[0], np.int64), "score": scores})

    schema = "batch long, slice long, first binary, second binary"
    asked = stored(texts.select("row", "text").mapInArrow(asking, schema), "asked-ngrams")
    bits = slices.select("slice", "bits").groupBy("slice")
    answers = asked.where("slice >= 0").groupBy("slice").cogroup(bits).applyInPandas(answered, schema)
    return asked.where("slice < 0").unionByName(answers).groupBy("batch").applyInPandas(scored, "row long, score double")


def score(docs: DataFrame, held_out: Column, filter_bytes: int = 256 << 20, pair_weight: float = 0.6) -> DataFrame:
    """Log10 probability of every document under a model of those not held out.

    ``docs`` needs ``doc_id`` and ``text``. Words are runs of characters other than ASCII white space,
    A-Z in lower case; the end of a text is a token too. Returns one row per input row: ``doc_id, held_out,
    n_tokens, n_known, train_tokens, base_score, score``. ``base_score`` is that of exact word counts with
    0.1 added to each and to one unseen word, ``n_known`` the tokens seen in training. NULL texts are empty.
    Without training texts every token is unknown. A filter of up to ``filter_bytes`` is sent to the workers;
    a larger one gives the same scores slice by slice.
    """
    spark = docs.sparkSession
    # As many slices as the session's shuffles have partitions, which users fit to their data.
    slice_bits = max(4, min(16, (int(spark.conf.get("spark.sql.shuffle.partitions")) - 1).bit_length()))
    slices = stored(gather(docs.where(~held_out), slice_bits), "ngram-slices")
    total, distinct, size = slices.agg(*(F.coalesce(F.sum(c), F.lit(0)) for c in ("n_tokens", "n_words", "n_bytes"))).first()
    by_slice = size > filter_bytes
    parts = [np.zeros(1, np.uint8)] * (1 << slice_bits)
    if not by_slice:
        for row in slices.select("slice", "bits").toLocalIterator():
            parts[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    counted = spark.sparkContext.broadcast(CountFilter(slice_bits, parts))
    del parts
    below = np.log10(total + 0.1 * (distinct + 1))
    spread = total + 0.1 * (distinct + 1)

    def model_scores(texts: list[str | None]) -> tuple[list[int], list[float | None]]:
        """Tokens of each text and, if the workers have the filter, its log probability under the model."""
        words = token_hashes(texts)
        sizes = np.diff(np.flatnonzero(words == END_HASH) + 1, prepend=0).tolist()
        return sizes, [None] * len(texts) if by_slice else text_scores(words, counted.value.counts, spread, pair_weight).tolist()

    keys, counts = common_words(slices, total)
    common = spark.sparkContext.broadcast((keys, np.log10(counts + 0.1) - below))

    def base_scores(texts: list[str | None]) -> tuple[list[int], list[float], list[np.ndarray]]:
        """Common tokens of each text, the sum of their log probabilities, and the hashes of its other tokens."""
        keys, logs = common.value
        words = token_hashes(texts)
        ends = np.flatnonzero(words == END_HASH) + 1
        starts = np.concatenate(([0], ends[:-1]))
        at = np.minimum(np.searchsorted(keys, words), len(keys) - 1)
        there = keys[at] == words
        known = np.add.reduceat(there.astype(np.int64), starts)
        others = np.split(words[~there].view(np.int64), np.cumsum(ends - starts - known)[:-1])
        return known.tolist(), np.add.reduceat(np.where(there, logs[at], 0.0), starts).tolist(), others

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Ids may repeat, so rows are numbered; the numbers are stored before they are used.
        row = TaskContext.get().partitionId() << 40
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                texts = batch.column(2).to_pylist()
                columns: tuple[list, ...] = ([], [], [], [], [])
                for a, b in chunks(texts):
                    for column, more in zip(columns, (*model_scores(texts[a:b]), *base_scores(texts[a:b])), strict=True):
                        column += more
                rows = pa.array(np.arange(row, row + len(texts)))
                row += len(texts)
                numbers = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                kept = pa.array(texts if by_slice else [None] * len(texts), pa.string())
                yield pa.RecordBatch.from_arrays([rows, *batch.columns[:2], *numbers, kept], names)

    kinds = [pa.int64(), pa.float64(), pa.int64(), pa.float64(), pa.list_(pa.int64())]
    names = ["row", "doc_id", "held_out", "n_tokens", "score", "n_known", "base", "others", "text"]
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"row long, doc_id {id_type}, held_out boolean, n_tokens long, score double, n_known long, base double, others array<long>, text string"
    texts = docs.select("doc_id", held_out.alias("held_out"), F.col("text").cast("string").alias("text"))
    out = stored(texts.mapInArrow(scored, schema), "partly-scored")
    rare = (
        out.select("row", F.explode("others").alias("word"))
        .join(rare_words(slices, total), "word")
        .groupBy("row")
        .agg(F.count("*").alias("n_rare"), F.sum(F.log10(F.col("n") + 0.1) - F.lit(float(below))).alias("rare"))
    )
    whole = out.drop("others", "text")
    if by_slice:
        whole = whole.drop("score").join(scores_by_slice(out, slices, slice_bits, spread, pair_weight), "row")
    n_known = F.col("n_known") + F.coalesce("n_rare", F.lit(0))
    unknown = (F.col("n_tokens") - n_known) * F.lit(float(np.log10(0.1) - below))
    return whole.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare", F.lit(0.0)) + unknown).alias("base_score"),
        "score",
    )


def _unpacked(slices: DataFrame, least: float, most: float) -> DataFrame:
    """Hashes and counts of the words that occur at least ``least`` and fewer than ``most`` times: ``word, n``."""

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words, counts in zip(batch.column(0), batch.column(1), strict=True):
                n = np.frombuffer(counts.as_buffer(), np.int64)
                kept = (n >= least) & (n < most)
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(words.as_buffer(), np.int64)[kept]), pa.array(n[kept])], ["word", "n"])

    return slices.select("words", "counts").mapInArrow(unpack, "word long, n long")


def rare_words(slices: DataFrame, total: int) -> DataFrame:
    """Words that are fewer than one in ``COMMON_ONE_IN`` of all ``total`` tokens."""
    return _unpacked(slices, 0, total / COMMON_ONE_IN)


def common_words(slices: DataFrame, total: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, sorted, and counts of all other words; there are at most ``COMMON_ONE_IN``."""
    found = _unpacked(slices, total / COMMON_ONE_IN, math.inf).toArrow()
    if not found.num_rows:  # no training texts: a hash that no word has
        return np.zeros(1, np.uint64), np.zeros(1, np.int64)
    keys = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], found["n"].to_numpy()[order]

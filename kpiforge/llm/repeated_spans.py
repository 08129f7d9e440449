"""Remove passages that also stand anywhere else, found with suffix arrays.

A byte goes if it is covered by a string of ``length`` bytes that also starts at another place, in
the same text or another. One suffix array of all texts would have to lie on one machine, so texts
are first cut into runs of windows that can only match each other:

1. Every window of ``length`` bytes is known by the least hash of the byte sequences of a third of
   that length in it. Equal windows have equal least hashes, so only runs of windows whose least
   hash occurs more than once go on. Runs that are equal as a whole are repeated in full, and one of
   them stands for all.
2. Different runs with the same least hash meet in one task, which builds their suffix array in two
   stages: suffixes smaller than their successor are sorted directly, the others follow from those
   by a scan through the buckets of first bytes. Neighbours in that order with a common prefix of
   ``length`` bytes are repeated windows.
3. A least hash with very many different runs, such as that of a passage quoted all over, is dealt
   out by the text of each single window instead, so that no task gets all of them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from kpiforge.llm.columns import stored
from kpiforge.llm.ngram_scoring import Powers, _mixed

_POWERS = Powers()
CHUNK_BYTES, SORTED_BYTES = 2 << 20, 1 << 20
# Different runs of one least hash that one suffix array still takes.
RUNS_TOGETHER = 2000
# Bytes of sorting keys up to which suffixes are sorted by their text; repetitive texts would need far more.
KEY_BYTES = 256 << 20


def text_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which the hash of any stretch of ``data`` follows, and the factors for it."""
    up, down = _POWERS.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=sums[1:])
    return sums, down


def window_runs(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows with the same least hash.

    For each run: number of its text, first window, windows, least hash, hash of the run's whole
    text, and how often the sequence with the least hash stands in it.
    """
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(sizes)
    data = np.frombuffer(b"".join(texts), np.uint8)
    n, gram = len(data), max(1, length // 3)
    width = length - gram + 1
    starts = n - length + 1
    if starts <= 0:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, none
    sums, down = text_sums(data)
    hashes = _mixed((sums[gram:] - sums[:-gram]) * down[: n - gram + 1])
    # Least hash of every window, from running minima within blocks as wide as a window.
    blocks = -(-len(hashes) // width)
    padded = np.full(blocks * width, np.iinfo(np.uint64).max, np.uint64)
    padded[: len(hashes)] = hashes
    padded = padded.reshape(blocks, width)
    left = np.minimum.accumulate(padded, 1).ravel()
    right = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    least = np.minimum(right[:starts], left[width - 1 : width - 1 + starts])
    owner = np.repeat(np.arange(len(texts)), sizes)[:starts]
    inside = np.arange(starts) + length <= ends[owner]
    new = np.ones(starts, bool)
    new[1:] = (least[1:] != least[:-1]) | (owner[1:] != owner[:-1]) | ~inside[:-1]
    first = np.flatnonzero(new & inside)
    edges = np.flatnonzero(np.append((new | ~inside)[1:], True))
    last = edges[np.searchsorted(edges, first)]
    values = least[first]
    whole = _mixed((sums[last + length] - sums[first]) * down[first] + (last - first).astype(np.uint64))
    # Places of low hashes, in order by hash and place: a run's own are found by bisection.
    low = np.flatnonzero(hashes <= values.max(initial=np.uint64(0)))
    kinds, kind = np.unique(hashes[low], return_inverse=True)
    places = np.sort(kind * (n + 1) + low)
    own = np.searchsorted(kinds, values) * (n + 1)
    times = np.searchsorted(places, own + np.minimum(last + width, n)) - np.searchsorted(places, own + first)
    begin = first - (ends - sizes)[owner[first]]
    return owner[first], begin, last - first + 1, values.view(np.int64), whole.view(np.int64), times


def compared_by_rank(text: bytes, places: np.ndarray, length: int) -> np.ndarray:
    """``places`` ordered by the ``length`` bytes of text from each, in a few numbers per byte of text.

    Ranks by the first 8 bytes give those by 16, and so on to the whole length, whatever repeats.
    """
    padded = np.frombuffer(text + bytes(length + 8), np.uint8)
    value = np.zeros(len(text) + length, np.uint64)
    for i in range(8):
        value = value << np.uint64(8) | padded[i : i + len(value)]
    width = 8
    while True:
        rank = np.unique(value, return_inverse=True)[1].astype(np.uint64)
        if width == length:
            return places[np.argsort(rank[places], kind="stable")]
        # The last step overlaps, so that any length of at least 8 is met exactly.
        step = min(width, length - width)
        value = rank << np.uint64(32)
        value[:-step] |= rank[step:]
        width += step


def suffix_order(text: bytes, wanted: np.ndarray, length: int) -> np.ndarray:
    """The places marked in ``wanted``, ordered by the ``length`` bytes of text from each.

    Two-stage sorting. Only places whose suffix is smaller than its successor are compared. In the
    bucket of one first byte, the others come before those, in the order of their successors, which
    lie in earlier buckets or earlier in the same one.
    """
    data = np.frombuffer(text, np.uint8)
    n = len(data)
    step = np.sign(np.diff(data.astype(np.int16)))
    # Within equal bytes, the next different one decides; the end of the text counts as larger.
    decides = np.where(step != 0, np.arange(n - 1), n - 1)
    decides = np.minimum.accumulate(decides[::-1])[::-1]
    smaller = np.append(np.append(step, 1)[decides] > 0, True)
    # A larger suffix needs its successors, up to the next smaller one.
    following = np.minimum.accumulate(np.where(smaller, np.arange(n), n - 1)[::-1])[::-1]
    cover = np.zeros(n + 1, np.int64)
    places = np.flatnonzero(wanted)
    np.add.at(cover, places, 1)
    np.add.at(cover, following[places] + 1, -1)
    needed = np.cumsum(cover[:n]) > 0
    direct = np.flatnonzero(needed & smaller)
    if len(direct) * length > KEY_BYTES and length >= 8:
        direct = compared_by_rank(text, direct, length)
    else:
        direct = np.array(sorted(direct.tolist(), key=lambda i: text[i : i + length]), np.int64)
    bucket_ends = np.searchsorted(data[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        part = waiting[byte]
        new = np.concatenate(part) if part else np.zeros(0, np.int64)
        bucket = [new]
        while len(new):  # runs of one byte: their successors are in this bucket
            new = new[new > 0] - 1
            new = new[(data[new] == byte) & needed[new] & ~smaller[new]]
            bucket.append(new)
        bucket.append(direct[bucket_ends[byte] : bucket_ends[byte + 1]])
        done = np.concatenate(bucket)
        if not len(done):
            continue
        order.append(done)
        before = done[done > 0] - 1
        before = before[needed[before] & ~smaller[before] & (data[before] > byte)]
        firsts = data[before]
        by_byte = np.argsort(firsts, kind="stable")
        cuts = np.flatnonzero(np.diff(firsts[by_byte], prepend=-1, append=256))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            waiting[firsts[by_byte[a]]].append(before[by_byte[a:b]])
    every = np.concatenate(order) if order else np.zeros(0, np.int64)
    return every[wanted[every]]


def share_prefix(text: bytes, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place of ``a`` and ``b`` are the same."""
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)) if len(text) > 7 else np.zeros(0, "<u8")
    same, left = np.zeros(len(a), bool), np.arange(len(a))
    if length < 8:
        return np.array([text[i : i + length] == text[j : j + length] for i, j in zip(a.tolist(), b.tolist(), strict=True)], bool)
    for at in [*range(0, length - 8, 8), length - 8]:
        left = left[words[a[left] + at] == words[b[left] + at]]
    same[left] = True
    return same


def repeated_windows(pieces: list[bytes], length: int) -> list[np.ndarray]:
    """For each text, which of its windows of ``length`` bytes stand at another place, too."""
    text = b"".join(pieces)
    sizes = np.array([len(p) for p in pieces])
    starts = np.cumsum(sizes) - sizes
    wanted = np.zeros(len(text), bool)
    for start, size in zip(starts.tolist(), sizes.tolist(), strict=True):
        wanted[start : start + max(0, size - length + 1)] = True
    order = suffix_order(text, wanted, length)
    same = share_prefix(text, order[:-1], order[1:], length)
    repeated = np.zeros(len(text), bool)
    repeated[order[:-1][same]] = True
    repeated[order[1:][same]] = True
    return [repeated[s : s + max(0, z - length + 1)] for s, z in zip(starts.tolist(), sizes.tolist(), strict=True)]


def _stretches(marks: np.ndarray) -> tuple[list[int], list[int]]:
    """Start and length of each stretch of marked places."""
    edges = np.flatnonzero(np.diff(marks.astype(np.int8), prepend=0, append=0))
    return edges[::2].tolist(), (edges[1::2] - edges[::2]).tolist()


def _batch(columns: list, kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _with_same_text(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``texts`` joined to what was ``found`` for their id, which may be NULL, and text."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_key": "found_key"})
    return texts.join(found, F.expr("doc_id <=> found_id and text_key = found_key"), how).drop("found_id", "found_key")


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """What is left of every document without passages that also start anywhere else.

    ``docs`` needs ``doc_id`` and ``text``; texts are UTF-8 bytes, and a passage never crosses documents.
    Which bytes go is judged on the texts as they are, not on what is left. Returns one row per input row:
    ``doc_id, n_bytes, n_removed, n_spans, kept_sha256, spans``, where ``spans`` has start and end of each
    removed stretch of bytes. NULL texts count as empty; texts shorter than ``length`` bytes stay whole. Rows
    that repeat an id and a text are repeats of each other. A NULL id is an id like any other.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    pa_id = to_arrow_type(docs.schema["doc_id"].dataType)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    # An id could stand for several rows; together with the text's hash it names equal texts only.
    texts = docs.select("doc_id", F.xxhash64(text).alias("text_key"), text.cast("binary").alias("text"))
    key = ["doc_id", "text_key"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            all_texts, row = batch.column(2).to_pylist(), 0
            while row < len(all_texts):
                end, size = row, 0
                while end < len(all_texts) and size < CHUNK_BYTES:
                    size += len(all_texts[end])
                    end += 1
                owner, *rest = window_runs(all_texts[row:end], length)
                keys = [batch.column(i).take(pa.array(owner + row)) for i in (0, 1)]
                yield pa.RecordBatch.from_arrays([*keys, *(pa.array(c, pa.int64()) for c in rest)], names)
                row = end

    names = [*key, "begin", "n", "least", "whole", "times"]
    runs = stored(
        texts.mapInArrow(cut, f"doc_id {id_type}, text_key long, begin long, n long, least long, whole long, times long"), "window-runs"
    )
    # One run stands for all that are equal.
    kinds = runs.groupBy("least", "whole").agg(
        F.count("*").alias("copies"), F.sum("times").alias("times"), F.min(F.struct(*key, "begin", "n")).alias("place")
    )
    repeated = kinds.groupBy("least").agg(F.sum("times").alias("all_times"), F.count("*").alias("kinds")).where("all_times > 1")
    found = stored(kinds.join(repeated, "least"), "repeated-runs")
    copied = runs.join(found.where("copies > 1").select("least", "whole"), ["least", "whole"]).select(*key, "begin", "n")

    # The text of runs that may match others in part.
    compared = found.where("kinds > 1 or times > copies").select("least", "kinds", "copies", "place.*")
    by_text = compared.groupBy(*key).agg(F.collect_list(F.struct("begin", "n", "least", "kinds", "copies")).alias("runs"))
    pieces = stored(
        _with_same_text(texts, by_text, "inner")
        .select(*key, "text", F.explode("runs").alias("run"))
        .select(*key, "run.*", F.substring("text", F.col("run.begin") + 1, F.col("run.n") + length - 1).alias("piece")),
        "run-texts",
    )

    def matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        size, value = 0, None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if size > SORTED_BYTES and row[0] != value:
                    yield marked(rows)
                    rows, size = [], 0
                value = row[0]
                rows.append(row)
                size += len(row[-1])
        if rows:
            yield marked(rows)

    def marked(rows: list[tuple]) -> pa.RecordBatch:
        out: tuple[list, ...] = ([], [], [], [])
        for row, marks in zip(rows, repeated_windows([r[-1] for r in rows], length), strict=True):
            for start, n in zip(*_stretches(marks), strict=True):
                for column, v in zip(out, (row[1], row[2], row[3] + start, n), strict=True):
                    column.append(v)
        return _batch(list(out), [pa_id, pa.int64(), pa.int64(), pa.int64()], [*key, "begin", "n"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text_key, begin, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                sums, down = text_sums(np.frombuffer(piece, np.uint8))
                n = len(piece) - length + 1
                windows = _mixed((sums[length:] - sums[:-length]) * down[:n]).view(np.int64)
                yield _batch(
                    [[doc_id] * n, [text_key] * n, np.arange(begin, begin + n), windows],
                    [pa_id, pa.int64(), pa.int64(), pa.int64()],
                    [*key, "begin", "window"],
                )

    span_schema = f"doc_id {id_type}, text_key long, begin long, n long"
    together = pieces.where(F.col("kinds") <= RUNS_TOGETHER).select("least", *key, "begin", "piece")
    partly = together.repartition("least").sortWithinPartitions("least").mapInArrow(matched, span_schema)
    apart = pieces.where(F.col("kinds") > RUNS_TOGETHER).select(*key, "begin", "piece")
    windows = stored(apart.mapInArrow(single, f"doc_id {id_type}, text_key long, begin long, window long"), "single-windows")
    twice = windows.groupBy("window").agg(F.count("*").alias("n")).where("n > 1").select("window")
    singly = windows.join(twice, "window").select(*key, "begin", F.lit(1).cast("long").alias("n"))

    spans = copied.unionByName(partly).unionByName(singly).groupBy(*key).agg(F.collect_set(F.struct("begin", "n")).alias("found"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, gone, counts, digests, all_spans = [], [], [], [], []
            for data, found_here in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist(), strict=True):
                cover = np.zeros(len(data) + 1, np.int64)
                for span in found_here or ():
                    cover[span["begin"]] += 1
                    cover[span["begin"] + span["n"] - 1 + length] -= 1
                cut_out = np.cumsum(cover[:-1]) > 0
                starts, lengths = _stretches(cut_out)
                kept = np.frombuffer(data, np.uint8)[~cut_out].tobytes() if starts else data
                sizes.append(len(data))
                gone.append(len(data) - len(kept))
                counts.append(len(starts))
                digests.append(hashlib.sha256(kept).hexdigest())
                all_spans.append([{"start": s, "end": s + n} for s, n in zip(starts, lengths, strict=True)])
            span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
            yield _batch(
                [batch.column(0), sizes, gone, counts, digests, all_spans],
                [pa_id, pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(span)],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"],
            )

    return (
        _with_same_text(texts, spans, "left")
        .select("doc_id", "text", "found")
        .mapInArrow(
            removed,
            f"doc_id {id_type}, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<struct<start:long,end:long>>",
        )
    )

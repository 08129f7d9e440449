"""Find benchmark passages in documents by Wu-Manber search for many strings at once.

A passage to look for is a window of consecutive words of a benchmark item, written in
lower case with single blanks. The search looks at one short block of text at a time. A
table gives, for each block, how far it lies at least from the end of any string's first
bytes, and so how many positions can be skipped; where that is zero, the block's hash picks
the few strings that end there, and comparing bytes decides. Many places of a batch of
documents advance side by side.

Strings are sent to the workers in blocks of a fixed size. A larger benchmark takes several
passes over the documents, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.columns import stored

# A-Z in lower case; digits, letters and all bytes beyond ASCII stay; the rest separates words.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
TABLE_BITS = 20
# Bytes of text that one place of the search walks through, and that a batch holds at most.
STRIDE, CHUNK = 4096, 8 << 20
BLOCK_PASSAGES = 20


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words of a text; none for NULL."""
    return (text or "").encode().translate(WORD_BYTES).split()


def item_windows(text: str | None, window: int) -> set[bytes]:
    """The windows of one item: every run of ``window`` words, or all words if there are fewer."""
    words = words_of(text)
    if not words:
        return set()
    return {b" " + b" ".join(words[i : i + window]) + b" " for i in range(max(1, len(words) - window + 1))}


class ManyStrings:
    """Wu-Manber tables for strings of similar length."""

    def __init__(self, strings: list[bytes]):
        self.strings = strings
        self.shortest = min(map(len, strings))
        self.block = min(8, self.shortest)
        self.mask = np.uint64((1 << 8 * self.block) - 1) if self.block < 8 else np.uint64(2**64 - 1)
        heads = np.frombuffer(b"".join(s[: self.shortest] for s in strings), np.uint8).reshape(len(strings), -1)
        skips = self.shortest - self.block
        self.skip = np.full(1 << TABLE_BITS, skips + 1, np.int64)
        for at in range(skips + 1):
            part = np.zeros((len(strings), 8), np.uint8)
            part[:, : self.block] = heads[:, at : at + self.block]
            ends = self.hashed(part.view("<u8")[:, 0])
            np.minimum.at(self.skip, ends, skips - at)
        # Strings in the order of the hash of their last block, and where each hash begins.
        order = np.argsort(ends, kind="stable")
        self.order, self.first = order, np.searchsorted(ends[order], np.arange((1 << TABLE_BITS) + 1))

    def hashed(self, blocks: np.ndarray) -> np.ndarray:
        mixed = (blocks & self.mask) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - TABLE_BITS)).astype(np.int64)

    def find(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Start and string number of every occurrence. ``text`` has 8 spare bytes at its end."""
        size = len(text) - 8 - self.shortest + 1
        if size <= 0:
            return
        blocks = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
        at = np.arange(0, size, STRIDE)
        stop = np.minimum(at + STRIDE, size)
        reach = self.shortest - self.block
        while len(at):
            hashes = self.hashed(blocks[at + reach])
            skip = self.skip[hashes]
            ends = skip == 0
            for start, h in zip(at[ends].tolist(), hashes[ends].tolist(), strict=True):
                for i in self.order[self.first[h] : self.first[h + 1]].tolist():
                    if text.startswith(self.strings[i], start):
                        yield start, i
            at = at + np.maximum(skip, 1)
            going = at < stop
            at, stop = at[going], stop[going]


def by_length(strings: Iterable[bytes]) -> list[ManyStrings]:
    """Search tables for strings of any length, one for each doubling of the length, so that
    a short string does not shorten the skips of long ones."""
    groups: dict[int, list[bytes]] = {}
    for s in sorted(strings):
        groups.setdefault(len(s).bit_length(), []).append(s)
    return [ManyStrings(g) for _, g in sorted(groups.items())]


def passages(benchmark: DataFrame, window: int) -> DataFrame:
    """Every distinct window of the benchmark with the ids of its items: ``passage, items``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = pa.array(item_windows(text, window), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array([item_id] * len(found), pa.string()), found], ["item_id", "passage"])

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text"))
    return items.mapInArrow(cut, "item_id string, passage binary").groupBy("passage").agg(F.collect_set("item_id").alias("items"))


def _blocks(found: DataFrame, block_bytes: int) -> Iterator[dict[bytes, set[str]]]:
    """Passages with the ids of their items, dealt by hash into blocks of about ``block_bytes``; one is fetched at a time.

    Each block costs a pass over the documents, so it has at least about ``BLOCK_PASSAGES`` passages.
    """
    weight = F.length("passage") + 200 + F.aggregate("items", F.lit(0), lambda total, item: total + F.length(item) + 60)
    total, n = found.agg(F.coalesce(F.sum(weight), F.lit(0)), F.count("*")).first()
    n_blocks = max(1, min(-(-total // block_bytes), n // BLOCK_PASSAGES))
    for i in range(n_blocks):
        block = found.where(F.pmod(F.xxhash64("passage"), F.lit(n_blocks)) == i).collect()
        if block:
            yield {bytes(r.passage): set(r["items"]) for r in block}


def benchmark_hits(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, one_in: int = 20, block_bytes: int = 32 << 20
) -> DataFrame:
    """Words of each document that lie in a passage of the benchmark.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. A passage is
    ``window`` consecutive words of an item, or all of an item with fewer. Returns one row per
    input row: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``. ``items_sha256``
    digests the ids of the items found, sorted as text and joined by commas (of none: the empty
    text). A document is contaminated if it has a hit and at least one word ``one_in`` so many is
    hit. NULL and empty texts have no words; an item without words has no passage; a NULL item
    id counts as the empty text. An empty benchmark gives no hits.
    """
    spark = docs.sparkSession
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text string, hits array<long>, items array<string>, n_words long"
    found = docs.select("doc_id", F.col("text").cast("string").alias("text")).selectExpr(
        "doc_id", "text", "cast(array() as array<long>) as hits", "cast(array() as array<string>) as items", "0L as n_words"
    )

    def searched(tables, last: bool):
        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            windows, searches = tables.value
            for batch in batches:
                yield from _search(batch, windows, searches, last)

        return search

    blocks = _blocks(stored(passages(benchmark, window), "passages"), block_bytes)
    block = next(blocks, {})
    while True:
        following = next(blocks, None)
        tables = spark.sparkContext.broadcast((block, by_length(block)))
        found = found.mapInArrow(searched(tables, following is None), schema)
        if following is None:
            break
        found, block = stored(found, "benchmark-hits"), following
    n_hit = F.size("hits").cast("long")
    return found.select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * one_in >= F.col("n_words"))).alias("contaminated"),
    )


def _search(
    batch: pa.RecordBatch, windows: dict[bytes, set[str]], searches: list[ManyStrings], last: bool
) -> Iterator[pa.RecordBatch]:
    """Add the hits of one block of passages to a batch; ``hits`` are numbers of words."""
    texts, hits, items = (batch.column(i).to_pylist() for i in (1, 2, 3))
    flat = [words_of(t) for t in texts]
    counts = [len(w) for w in flat]
    flat = [b" " + b" ".join(w) + b" " for w in flat]
    row = 0
    while row < len(flat):
        end, size = row, 0
        while end < len(flat) and (end == row or size + len(flat[end]) < CHUNK):
            size += len(flat[end]) + 1
            end += 1
        # No string holds a line feed, so none is found across documents.
        text = b"\n".join(flat[row:end]) + b"\n" * 9
        starts = np.cumsum([0, *(len(f) + 1 for f in flat[row:end])])
        occurrences: dict[int, list[tuple[int, bytes]]] = {}
        for search in searches:
            for at, i in search.find(text):
                k = int(np.searchsorted(starts, at, "right")) - 1
                occurrences.setdefault(row + k, []).append((at - int(starts[k]), search.strings[i]))
        for k, those in occurrences.items():
            blanks = np.flatnonzero(np.frombuffer(flat[k], np.uint8) == 32)
            hit, named = np.zeros(counts[k] + 1, bool), set(items[k])
            hit[hits[k]] = True
            for at, string in those:
                first = int(np.searchsorted(blanks, at))
                hit[first : first + string.count(b" ") - 1] = True
                named |= windows[string]
            hits[k], items[k] = np.flatnonzero(hit).tolist(), sorted(named)
        row = end
    yield pa.RecordBatch.from_arrays(
        [
            batch.column(0),
            pa.nulls(len(texts), pa.string()) if last else batch.column(1),
            pa.array(hits, pa.list_(pa.int64())),
            pa.array(items, pa.list_(pa.string())),
            pa.array(counts, pa.int64()),
        ],
        ["doc_id", "text", "hits", "items", "n_words"],
    )

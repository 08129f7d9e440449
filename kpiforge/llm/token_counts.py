"""Exact token counts of texts and of all their prefixes, without encoding them again.

A byte-level BPE splits a text into pieces (words with their leading space,
digit runs, punctuation, white space) and encodes each piece by itself. For one
piece, dynamic programming over its prefixes finds the last token of every
prefix's encoding: the encoding of a prefix is the encoding of a shorter prefix
plus one token, and exactly one such token forms a valid pair with the token
before it. The table of a piece therefore holds the exact token count of each of
its prefixes, and is built once per distinct piece.

Texts are never cut. NULL texts count as empty. A special token's string inside
a text is one token, as the tokenizer file declares it.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pieces of a byte-level BPE: contractions, letters, digits, other signs, white space.
PIECES = re.compile(r"'(?:[stmd]|re|ve|ll)| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
# Characters for which the expression above and the tokenizer's own agree for
# certain: ASCII without the information separators, Latin letters and signs
# without superscript digits, fractions and the next-line control.
OTHER_SCRIPTS = re.compile("[^\x00-\x1b\x20-\x84\x86-\xb1\xb4-\xb8\xba\xbb\xbf-ɏ]")
# Distinct pieces remembered by one Python worker before it starts afresh.
REMEMBERED_PIECES = 600_000


def byte_letters() -> dict[str, int]:
    """The printable letter that a byte-level vocabulary writes for each byte, and back."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    moved = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}


class PieceTotals(dict):
    """Token count of each distinct piece: the last entry of its table, built when first asked for."""

    def __init__(self, counter: PrefixCounter):
        super().__init__()
        self.counter = counter

    def __missing__(self, piece: str) -> int:
        if len(self) > REMEMBERED_PIECES:
            self.clear()
        n = self[piece] = self.counter.piece_table(piece.encode())[-1]
        return n


class PrefixCounter:
    """Token counts of texts and of their prefixes for one byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        letters = byte_letters()
        raw = {w: bytes(letters[c] for c in w) for w in spec["model"]["vocab"] if all(c in letters for c in w)}
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.merges = {(raw[a], raw[b]): rank for rank, (a, b) in enumerate(pairs)}
        self.tokens = [*(bytes([b]) for b in range(256)), *dict.fromkeys(a + b for a, b in self.merges)]
        self.ids = {token: i for i, token in enumerate(self.tokens)}
        self.longest = max(map(len, self.tokens))
        self.special = [t["content"] for t in spec["added_tokens"]]
        self.split_special = re.compile("|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) or "(?!)")
        self.pre = Tokenizer.from_file(path).pre_tokenizer
        self.made = {a + b: ((a, b), rank) for (a, b), rank in reversed(self.merges.items())}
        self.spines: tuple[dict, dict] = ({}, {})
        self.valid: dict[int, bool] = {}
        self.totals = PieceTotals(self)

    def spine(self, token: bytes, side: int) -> list[tuple[bytes, float]]:
        """The parts at one edge of a token as it grows from a single byte, each with
        the rank of the merge that takes it up into the next; side 0 is the left edge."""
        known = self.spines[side].get(token)
        if known is None:
            known = [(token, math.inf)]
            part = token
            while len(part) > 1:
                halves, rank = self.made[part]
                part = halves[side]
                known.append((part, rank))
            known.reverse()
            self.spines[side][token] = known
        return known

    def follows(self, left_id: int, right_id: int) -> bool:
        """Whether an encoding can have the right token after the left one: while both grow merge
        by merge, no merge across their border may come first."""
        ends, starts = self.spine(self.tokens[left_id], 1), self.spine(self.tokens[right_id], 0)
        i = j = 0
        valid = True
        while True:
            (end, end_rank), (start, start_rank) = ends[i], starts[j]
            across = self.merges.get((end, start))
            if across is not None and across < end_rank and across <= start_rank:
                valid = False
                break
            if end_rank == start_rank == math.inf:
                break
            if end_rank <= start_rank:
                i += 1
            else:
                j += 1
        if len(self.valid) > 2 * REMEMBERED_PIECES:
            self.valid.clear()
        self.valid[left_id << 32 | right_id] = valid
        return valid

    def piece_table(self, piece: bytes) -> list[int]:
        """Token count of every byte prefix of one piece, the empty prefix first."""
        ids, valid, longest = self.ids, self.valid, self.longest
        counts, last = [0], [0]
        for end in range(1, len(piece) + 1):
            for start in range(end - 1, max(-1, end - longest - 1), -1):
                token = ids.get(piece[start:end])
                if token is not None:
                    # One number for the pair; ids stay below 2**32.
                    ok = not start or valid.get(last[start] << 32 | token)
                    if ok or ok is None and self.follows(last[start], token):
                        counts.append(counts[start] + 1)
                        last.append(token)
                        break
        return counts

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text without special tokens, which together are the text."""
        if OTHER_SCRIPTS.search(text):
            return [text[a:b] for _, (a, b) in self.pre.pre_tokenize_str(text)]
        return PIECES.findall(text)

    def count(self, text: str) -> int:
        """Tokens of a whole text."""
        if not any(s in text for s in self.special):
            return sum(map(self.totals.__getitem__, self.pieces(text)))
        plain = self.split_special.split(text)
        return len(plain) - 1 + sum(sum(map(self.totals.__getitem__, self.pieces(p))) for p in plain)

    def prefix_counts(self, text: str) -> list[int]:
        """Token count of every prefix ``text[:i]``, for i from 0 to the length.

        Equal to encoding each prefix by itself. A prefix that ends inside a
        special token's string holds that string's beginning as plain text.
        """
        out, done, at = [0], 0, 0
        for m in [*self.split_special.finditer(text), None]:
            stop = m.start() if m else len(text)
            out += self._plain_prefixes(text[at:stop], done)
            done = out[-1]
            if m:
                # The string is plain text until its last letter makes it one token.
                tail = self._plain_prefixes(text[at : m.end() - 1], out[at])
                out += tail[stop - at :]
                out.append(done := done + 1)
                at = m.end()
        return out

    def _plain_prefixes(self, text: str, before: int) -> list[int]:
        out, at, space_at, space_before = [], 0, None, 0
        for piece in self.pieces(text):
            if piece.isspace() or piece[0].isspace():
                if space_at is None:
                    space_at, space_before = at, before
            else:
                space_at = None
            table = self.piece_table(piece.encode())
            size = 0
            for i, c in enumerate(piece, 1):
                size += len(c.encode())
                if c.isspace():  # a prefix that ends in white space takes the whole run as one piece
                    out.append(space_before + self._sum(text[space_at : at + i]))
                elif piece[0] == "'" and 1 < i < len(piece):  # a contraction cut short
                    out.append(before + self._sum(piece[:i]))
                else:
                    out.append(before + table[size])
            if not piece.isspace():
                space_at = None
            before += table[-1]
            at += len(piece)
        return out

    def _sum(self, text: str) -> int:
        return sum(self.piece_table(p.encode())[-1] for p in self.pieces(text))


@lru_cache(maxsize=2)
def _counter(name: str) -> PrefixCounter:
    return PrefixCounter(SparkFiles.get(name))


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 1024, prefixes: bool = False) -> DataFrame:
    """Bytes and tokens of every whole text, and whether it has over ``limit`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row, repeated
    rows included. With ``prefixes``, ``prefix_tokens`` holds the token count of
    each prefix: element i (from 0) is that of the first i characters, so a
    truncation to a budget is the last i whose count is within it.

    ``tokenizer_file`` is a local file on the driver and is sent to the executors.
    """
    spark = docs.sparkSession
    spark.sparkContext.addFile(tokenizer_file)
    name = tokenizer_file.rsplit("/", 1)[-1]
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(name)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            columns = [batch.column(0)]
            if prefixes:
                tables = [counter.prefix_counts(t) for t in texts]
                totals = [t[-1] for t in tables]
            else:
                totals = [counter.count(t) for t in texts]
            columns += [pa.array([len(t.encode()) for t in texts], pa.int64()), pa.array(totals, pa.int64())]
            if prefixes:
                columns.append(pa.array(tables, pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "prefix_tokens"][: len(columns)])

    schema = f"doc_id {id_type}, n_bytes long, n_tokens long" + ", prefix_tokens array<int>" * prefixes
    counted = docs.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(count, schema)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)

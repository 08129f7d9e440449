"""Near-duplicate documents by 64-bit SimHash fingerprints and Golay-code keys.

A fingerprint is cut into three segments, each padded to the 23 bits of the perfect
binary Golay code. In that code every word lies within 3 bits of exactly one codeword,
so two words at most 2 bits apart always have a codeword within 4 bits of both. The
codewords within 4 bits of a segment (one, or six where the nearest is 3 bits away) are
its keys. Two fingerprints at most 2 bits apart have at least one equal segment
(pigeonhole), and share a Golay key in every other; a join key is one whole segment and
a Golay key of the next. Candidates that share a join key are verified by their real
distance.

Equal fingerprints are one node from the start. Where more fingerprints share a key than
can be paired off cheaply, each is joined to its own one-bit neighbours instead: two
fingerprints are at most 2 bits apart exactly if they have such a neighbour, or each
other, in common. That is exact, has at most 65 members per neighbour, and grows in
proportion to the fingerprints.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.columns import stored

SEED = 42
# First bit and width of each segment of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the binary Golay code of length 23: x^11+x^9+x^7+x^6+x^5+x+1.
GOLAY_GENERATOR = 0b101011100011
# Fingerprints under one key that are still compared pair by pair.
PAIRED_OFF = 48


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of one text: bit i is set if it is set in over half the shingles' XXH64."""
    return int(fingerprints([text], shingle_words)[0])


def fingerprints(texts: list[str | None], shingle_words: int = 3) -> np.ndarray:
    """SimHash of each text, as unsigned 64-bit numbers.

    Words are runs of characters other than ASCII white space, A-Z in lower case. A text
    of fewer words than a shingle is one shingle; one without words has fingerprint 0.
    """
    digest = xxhash.xxh64_intdigest
    out = np.zeros(len(texts), np.uint64)
    bits = np.arange(64, dtype=np.uint64)
    lanes = np.uint64(0x0101010101010101)
    for row, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        if not words:
            continue
        if len(words) <= shingle_words:
            out[row] = digest(b" ".join(words), SEED)
            continue
        joined = b" ".join(words)
        ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
        starts = np.concatenate(([0], ends[:-1] + 1))
        last = len(words) - shingle_words + 1
        hashes = np.fromiter(
            (digest(joined[a:b], SEED) for a, b in zip(starts[:last].tolist(), ends[shingle_words - 1 :].tolist(), strict=True)),
            np.uint64,
            last,
        )
        # Eight counters of one byte in each number; they can't overflow within 255 rows.
        cuts = np.arange(0, last, 255)
        set_in = np.zeros(64, np.int64)
        for shift in range(8):
            sums = np.add.reduceat((hashes >> np.uint64(shift)) & lanes, cuts)
            set_in[shift::8] = sums.view(np.uint8).reshape(-1, 8).sum(0, dtype=np.int64)
        out[row] = np.bitwise_or.reduce(np.where(set_in * 2 > last, np.uint64(1) << bits, np.uint64(0)))
    return out


def golay_codewords() -> np.ndarray:
    """The 4096 codewords, in the order of the 12 message bits that they encode."""
    words = np.zeros(4096, np.int64)
    for bit in range(12):
        words[(np.arange(4096) >> bit) & 1 == 1] ^= GOLAY_GENERATOR << bit
    return words


def golay_syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of each 23-bit word by the generator: 0 for codewords."""
    rest = words.copy()
    for bit in range(22, 10, -1):
        rest ^= np.where((rest >> bit) & 1 == 1, GOLAY_GENERATOR << (bit - 11), 0)
    return rest


def golay_errors() -> np.ndarray:
    """For each of the 2048 syndromes, the error patterns of at most 4 bits that cause it
    and lie nearest or one bit beyond a nearest distance of 3; -1 fills up the rows."""
    one = 1 << np.arange(23, dtype=np.int64)
    found: list[list[int]] = [[] for _ in range(2048)]
    patterns = [np.zeros(1, np.int64)]
    for _ in range(4):
        grown = patterns[-1][:, None] | one[None, :]
        # Only a new bit above the highest one gives each pattern once.
        patterns.append(grown[one[None, :] > patterns[-1][:, None]])
    for weight_patterns in patterns:
        for syndrome, pattern in zip(golay_syndrome(weight_patterns).tolist(), weight_patterns.tolist(), strict=True):
            found[syndrome].append(pattern)
    table = np.full((2048, max(map(len, found))), -1, np.int64)
    for i, row in enumerate(found):
        table[i, : len(row)] = row
    return table


_ERRORS: list[np.ndarray] = []


def golay_keys(words: np.ndarray) -> np.ndarray:
    """The codewords within 4 bits of each 23-bit word, by their upper 12 bits; -1 fills up the rows."""
    if not _ERRORS:
        _ERRORS.append(golay_errors())
    errors = _ERRORS[0][golay_syndrome(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> 11)


def join_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of fingerprints: the row that each belongs to, and the key."""
    prints = prints.astype(np.uint64)
    parts = [((prints >> np.uint64(at)) & np.uint64((1 << width) - 1)).astype(np.int64) for at, width in SEGMENTS]
    rows, keys = [], []
    for i, whole in enumerate(parts):
        near = golay_keys(parts[(i + 1) % len(parts)])
        row, column = np.nonzero(near >= 0)
        rows.append(row)
        keys.append((i << 40) | (whole[row] << 12) | near[row, column])
    return np.concatenate(rows), np.concatenate(keys)


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints (column ``print``) of at most ``max_bits`` (0 to 2) differing bits.

    Not every such pair is listed, but the links join every such pair through others.
    """

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False)
            rows, keys = join_keys(own)
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[rows])], ["key", "print"])

    keys = stored(prints.mapInArrow(keyed, "key long, print long"), "golay-keys")
    sizes = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
    few = keys.join(sizes.where(F.col("n") <= PAIRED_OFF), "key").groupBy("key").agg(F.collect_list("print").alias("all"))
    pairs = (
        few.select("all", F.explode("all").alias("a"))
        .select("a", F.explode(F.expr(f"filter(all, b -> b > a and bit_count(a ^ b) <= {max_bits})")).alias("b"))
    )
    crowded = keys.join(sizes.where(F.col("n") > PAIRED_OFF), "key", "left_semi").select("print").distinct()
    flips = F.expr("transform(sequence(0, 63), i -> print ^ shiftleft(1L, i))")
    if max_bits < 2:  # a neighbour in common would be 2 bits; one in the table itself is 1
        flipped = crowded.select("print", F.explode(flips).alias("b")) if max_bits else crowded.select("print", F.col("print").alias("b")).limit(0)
        beyond = flipped.join(crowded.select(F.col("print").alias("b")), "b").select(F.col("print").alias("a"), "b")
    else:
        around = crowded.select("print", F.explode(F.concat(F.array("print"), flips)).alias("middle"))
        least = around.groupBy("middle").agg(F.min("print").alias("a"), F.collect_list("print").alias("all")).where(F.size("all") > 1)
        beyond = least.select("a", F.explode("all").alias("b")).where("a <> b")
    return pairs.unionByName(beyond).distinct()


def components(links: DataFrame) -> DataFrame:
    """The connected component of each linked node: ``node, root``; the root is one of its nodes.

    In every round each node moves to the neighbour with the smallest hash, and links are
    drawn anew between what is left. About half the nodes go per round, long chains included.
    """
    links = stored(links.select("a", "b"), "links")
    roots = stored(links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node")), "roots")
    turn = 0
    while not links.isEmpty():
        turn += 1
        drawn = F.struct(F.xxhash64(F.lit(turn), F.col("to")).alias("draw"), F.col("to"))
        both = links.selectExpr("a", "b as to").unionByName(links.selectExpr("b as a", "a as to"))
        steps = both.groupBy("a").agg(F.min(drawn).alias("best"))
        own = F.struct(F.xxhash64(F.lit(turn), F.col("a")).alias("draw"), F.col("a").alias("to"))
        moves = stored(steps.select(F.col("a").alias("node"), F.least(F.col("best"), own)["to"].alias("to")), "moves")
        # Nodes without links have no move and stay.
        roots = stored(
            roots.join(moves.withColumnRenamed("node", "root"), "root", "left").select("node", F.coalesce("to", "root").alias("root")), "roots"
        )
        links = stored(
            links.join(moves.selectExpr("node as a", "to as c"), "a")
            .join(moves.selectExpr("node as b", "to as d"), "b")
            .where("c <> d")
            .select(F.least("c", "d").alias("a"), F.greatest("c", "d").alias("b"))
            .distinct(),
            "links",
        )
    return roots


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Fingerprint and component of near duplicates of every document.

    ``docs`` needs ``doc_id`` and ``text``. Two documents are linked if their fingerprints
    differ in at most ``max_bits`` bits (0 to 2), and a component holds all that links reach.
    Returns ``doc_id, fingerprint, component_id`` per input row: 16 lowercase hex digits, and
    the smallest ``doc_id`` of the component. Texts without words, NULL among them, have
    fingerprint zero and link like any other. An empty table gives no rows.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the Golay keys find fingerprints of at most 2 differing bits")
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = fingerprints(batch.column(1).to_pylist(), shingle_words).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "print"])

    text = F.col("text").cast("string").alias("text")
    prints = stored(docs.select("doc_id", text).mapInArrow(hashed, f"doc_id {id_type}, print long"), "fingerprints")
    nodes = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = components(near_links(nodes.select("print"), max_bits)).withColumnRenamed("node", "print")
    rooted = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(least, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )

"""Find secrets in texts; a random forest sorts out look-alikes.

A candidate is a long run of key-like characters with a digit, or a value assigned to a name
such as password or token. Whether it is a secret is decided by a random forest on its length,
how its characters change between kinds, how much of it is made of dictionary words, the path
(source) of its document and the words beside it. The forest is trained on labelled findings. The
dictionary is what the documents themselves use often.

Results name a finding's place and digest, never the secret itself.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.columns import stored

# A value assigned to a telling name, or a run of 12 or more key-like characters with a digit, both of any length.
# Each run is looked through from its start only, so time grows with the text's length. Letters before a telling name are
# passed over, as the run would otherwise take in the name and end where the value may go on.
CANDIDATE = re.compile(
    r"(?:(?<![\w+/=-])[A-Za-z_+/=-]+?)?(?i:pass(?:word|wd)?|pwd|secret|token|api_?key|credential)[\"']?\s{0,3}[:=]\s{0,3}[\"']?(?P<value>[^\s\"'<>,;]{6,})"
    r"|(?<![\w+/=-])(?=[A-Za-z_+/=-]*\d)(?P<run>[\w+/=-]{12,})",
    re.ASCII,
)
# Published formats of access keys, private tokens and webhook secrets.
KEY_FORMATS = re.compile(r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[\w-]{10,}|sk_live_\w{16,}|AIza[\w-]{35}|[0-9a-f]{32,64}", re.ASCII)
CREDENTIAL_WORDS = re.compile(r"(?i)pass|pwd|secret|token|key|credential|auth")
HARMLESS_WORDS = re.compile(r"(?i)(?<![^\W\d_])(?:example|sample|dummy|test|commit|sha|md5|uuid|version|phone|fax|isbn|order|invoice)(?![^\W\d_])")
# Placeholders anywhere in a value; identifiers and plain numbers only as the whole value.
PLACEHOLDER = re.compile(r"(?i)example|change.?me|x{4,}|\*{3,}|^1234|your[-_]")
PLAIN_NUMBER = re.compile(r"(?i)[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[\d+/=_-]+")
BESIDE = 40
FEATURES = (
    "length", "entropy", "digit_share", "upper_share", "kind_changes", "letter_pairs",
    "dictionary_share", "path_depth", "path_is_test", "credential_beside", "harmless_beside", "assigned",
)


def _kind(c: str) -> int:
    return 0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3


def describe(value: str, before: str, after: str, path: str, words: frozenset[str], assigned: bool) -> list[float]:
    """The features of one candidate, in the order of ``FEATURES``."""
    n, kinds, counts = len(value), [_kind(c) for c in value], Counter(value)
    covered = sum(len(w) for w in re.findall(r"[^\W\d_]{3,}", value) if w.lower() in words)
    vowels = sum(a.lower() in "aeiou" and b.isalpha() and b.lower() not in "aeiou" for a, b in zip(value, value[1:], strict=False))
    return [
        float(n),
        -sum(c / n * math.log2(c / n) for c in counts.values()),
        kinds.count(2) / n,
        kinds.count(1) / n,
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        vowels / n,
        covered / n,
        float(path.count("/")),
        float(bool(re.search(r"(?i)test|example|fixture|docs?/", path))),
        float(bool(CREDENTIAL_WORDS.search(before))),
        float(bool(HARMLESS_WORDS.search(before) or HARMLESS_WORDS.search(after))),
        float(assigned),
    ]


def common_words(docs: DataFrame, one_in: int = 100_000) -> frozenset[str]:
    """Words of three letters or more, in lower case, that are at least one in ``one_in`` of all such words.

    All texts are counted; by its definition the result has at most ``one_in`` words. None for texts without words.
    """
    every = F.regexp_extract_all(F.lower(F.col("text").cast("string")), F.lit("\\p{L}{3,}"), F.lit(0))
    counts = stored(docs.select(F.explode(every).alias("word")).groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    total = counts.agg(F.sum("n")).first()[0] or 0
    return frozenset(r.word for r in counts.where(F.col("n") * one_in >= total).select("word").toLocalIterator())


def candidates(docs: DataFrame, words: frozenset[str] = frozenset(), path_column: str = "source") -> DataFrame:
    """Every candidate of every whole text: ``doc_id, start, length, value_sha256, label, features``.

    ``start`` and ``length`` count code points. ``label`` is what the value's own format and the words
    beside it say for certain: 1 for published key formats and for
    mixed values assigned to a credential's name, 0 for placeholders, identifiers and plain
    numbers, else NULL. NULL texts have no candidates; a NULL path is empty.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    dictionary = docs.sparkSession.sparkContext.broadcast(words)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text, path in zip(*(batch.column(i).to_pylist() for i in range(3)), strict=True):
                for m in CANDIDATE.finditer(text or ""):
                    group = "value" if m["value"] else "run"
                    (a, b), value = m.span(group), m[group]
                    before, after = text[max(0, a - BESIDE) : a], text[b : b + BESIDE]
                    harmless = PLACEHOLDER.search(value) or PLAIN_NUMBER.fullmatch(value) or HARMLESS_WORDS.search(before[-12:])
                    named = group == "value" and len(value) >= 10 and re.search(r"\d", value) and re.search(r"[A-Za-z]", value)
                    label = 0 if harmless else 1 if named or KEY_FORMATS.fullmatch(value) else None
                    sha = hashlib.sha256(value.encode()).hexdigest()
                    rows.append((doc_id, a, b - a, sha, label, describe(value, before, after, path or "", dictionary.value, group == "value")))
            names = ["doc_id", "start", "length", "value_sha256", "label", "features"]
            kinds = [batch.schema.field(0).type, pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.list_(pa.float64())]
            columns = [list(c) for c in zip(*rows, strict=True)] or [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    path = F.col(path_column).cast("string") if path_column in docs.columns else F.lit(None).cast("string")
    return docs.select("doc_id", F.col("text").cast("string").alias("text"), path.alias("path")).mapInArrow(
        found, f"doc_id {id_type}, start long, length long, value_sha256 string, label int, features array<double>"
    )


def scan(
    docs: DataFrame,
    labelled: DataFrame | None = None,
    words: frozenset[str] | None = None,
    training_rows: int = 20_000,
    seed: int = 42,
) -> DataFrame:
    """Candidates of every document with the forest's verdict.

    ``docs`` needs ``doc_id`` and ``text``; ``source`` is the path, if there. ``labelled`` has findings
    labelled 0 or 1 in the form of :func:`candidates`; without it, the candidates whose format leaves no
    doubt are the labelled ones. ``words`` is the dictionary; without it, the documents' :func:`common_words` are.
    Distinct values of each label, drawn by digest, train the forest: at most half of ``training_rows`` each.
    Returns ``doc_id, start, length, value_sha256, probability, is_secret``. Where labels of only one kind
    or none are known there is nothing to learn: only candidates whose own format proves them then count as secrets.
    """
    found = stored(candidates(docs, common_words(docs) if words is None else words), "secret-candidates")
    known = (found if labelled is None else labelled).where("label is not null").select("label", "features", "value_sha256")
    # A value that occurs in many places stands once for each label, with the features of one place.
    values = known.groupBy("label", "value_sha256").agg(F.min_by("features", F.xxhash64("features", F.lit(seed))).alias("features"))
    drawn = [
        values.where(F.col("label") == label).orderBy(F.xxhash64("value_sha256", F.lit(seed)), "value_sha256").limit(training_rows // 2)
        for label in (0, 1)
    ]
    sample = stored(drawn[0].unionByName(drawn[1]), "labelled-findings")
    kept = ["doc_id", "start", "length", "value_sha256"]
    if sample.select("label").distinct().count() < 2:
        sure = F.coalesce(F.col("label"), F.lit(0)).cast("double")
        return found.select(*kept, sure.alias("probability"), (sure > 0.5).alias("is_secret"))
    # Both kinds weigh the same, however rare one is.
    counts = {r.label: r["count"] for r in sample.groupBy("label").count().collect()}
    weight = F.when(F.col("label") == 1, 0.5 / counts[1]).otherwise(0.5 / counts[0]) * sum(counts.values())
    forest = RandomForestClassifier(
        featuresCol="x", labelCol="label", weightCol="weight", numTrees=20, maxDepth=6, featureSubsetStrategy="onethird", seed=seed
    )
    model = forest.fit(
        sample.select(array_to_vector("features").alias("x"), F.col("label").cast("double").alias("label"), weight.alias("weight"))
    )
    scored = model.transform(found.drop("label").withColumn("x", array_to_vector("features")))
    chance = vector_to_array("probability")[1]
    return scored.select(*kept, chance.alias("probability"), (chance > 0.5).alias("is_secret"))


def redact(docs: DataFrame, findings: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every finding that is a secret replaced by ``mark`` in ``text``.

    Columns, their order and rows stay. Findings of one document do not overlap.
    """
    spans = (
        findings.where("is_secret")
        .groupBy("doc_id")
        .agg(F.array_sort(F.collect_set(F.struct("start", "length"))).alias("_spans"))
    )
    # Between two secrets the text stays; (place up to which text is used, text so far).
    start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("out"))
    text = F.col("text").cast("string")

    def step(done, span):
        piece = F.substr(text, (done["at"] + 1).cast("int"), (span["start"] - done["at"]).cast("int"))
        return F.struct((span["start"] + span["length"]).alias("at"), F.concat(done["out"], piece, F.lit(mark)).alias("out"))

    clean = F.aggregate("_spans", start, step, lambda done: F.concat(done["out"], F.substr(text, (done["at"] + 1).cast("int"))))
    return docs.join(spans, "doc_id", "left").withColumn("text", F.when(F.col("_spans").isNull(), text).otherwise(clean)).select(docs.columns)

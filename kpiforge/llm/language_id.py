"""Language of texts by string kernels, Nyström landmarks and kernel ridge regression.

Two texts are alike by the share of character sequences (of one to three bytes) that both
contain; how often a sequence occurs does not count. A bounded sample of labelled texts is
compared with a few of them, the landmarks, and a ridge regression for each language against
the rest is fitted on those likenesses. Scoring a batch of texts is a matrix product with the
landmarks and one with the regressions' weights.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Shares in which the sample of a language is drawn.
SHARES = 8
UNDETERMINED = "und"
LETTER = re.compile(r"[^\W\d_]")
# A-Z in lower case; other letters and all bytes beyond ASCII stay; the rest is a blank.
LETTER_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
# Sequences are told apart by a hash of this many values.
FEATURES = 1 << 14
ROWS = 128


def features(texts: list[str | None]) -> np.ndarray:
    """Which sequences of one to three bytes each whole text contains: one row of 0 and 1 per text."""
    found = np.zeros((len(texts), FEATURES), bool)
    for row, text in enumerate(texts):
        flat = b" ".join((text or "").encode().translate(LETTER_BYTES).split())
        if not flat:
            continue
        own, codes = found[row], np.frombuffer(b" " + flat + b" ", np.uint8).astype(np.uint32)
        own[codes] = True
        pairs = codes[:-1] * np.uint32(257) + codes[1:] + np.uint32(1009)
        own[(pairs * np.uint32(2654435761)) >> np.uint32(18)] = True
        triples = pairs[:-1] * np.uint32(263) + codes[2:]
        own[(triples * np.uint32(2246822519)) >> np.uint32(18)] = True
    return found


def likeness(found: np.ndarray, landmarks: np.ndarray) -> np.ndarray:
    """Cosine of presence rows with the landmarks' rows of unit length."""
    size = np.sqrt(np.maximum(found.sum(1), 1)).astype(np.float32)
    return (found.astype(np.float32) @ landmarks.T) / size[:, None]


@dataclass
class LanguageModel:
    """Landmarks of unit length, one weight per landmark and language, and the languages."""

    landmarks: np.ndarray
    weights: np.ndarray
    languages: list[str]

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and confidence (0 to 1) of each text; ``und`` for texts without letters."""
        names, scores = [], np.zeros(len(texts))
        for at in range(0, len(texts), ROWS):
            some = texts[at : at + ROWS]
            values = likeness(features(some), self.landmarks) @ self.weights
            best = values.argmax(1)
            # The regressions aim at 1 for their own language and 0 for others.
            scores[at : at + len(some)] = np.clip(values[np.arange(len(some)), best], 0, 1)
            names += [self.languages[i] for i in best.tolist()]
        for i, t in enumerate(texts):
            if not t or not LETTER.search(t):
                names[i], scores[i] = UNDETERMINED, 0.0
        return names, scores


def fit(found: np.ndarray, labels: list[str], landmarks_per_language: int = 48, ridge: float = 0.1) -> LanguageModel:
    """Fit the regressions on presence rows and their languages."""
    languages = sorted(set(labels))
    own = np.array([languages.index(x) for x in labels])
    chosen = np.concatenate([np.flatnonzero(own == k)[:landmarks_per_language] for k in range(len(languages))])
    landmarks = found[chosen].astype(np.float32)
    landmarks /= np.sqrt(np.maximum(landmarks.sum(1, keepdims=True), 1))
    to_landmarks = likeness(found, landmarks).astype(np.float64)
    among = to_landmarks[chosen]
    # Each language weighs the same, however many of its texts are in the sample.
    weight = 1 / np.bincount(own)[own] * len(own) / len(languages)
    left = to_landmarks.T @ (to_landmarks * weight[:, None]) + ridge * (among + 1e-6 * np.eye(len(among)))
    aims = (own[:, None] == np.arange(len(languages))).astype(np.float64)
    weights = np.linalg.lstsq(left, to_landmarks.T @ (aims * weight[:, None]), rcond=None)[0]
    return LanguageModel(landmarks, weights.astype(np.float32), languages)


def train(docs: DataFrame, usable: Column, per_language: int = 600) -> LanguageModel | None:
    """Fit a model on at most ``per_language`` labelled texts of each language.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``; rows where ``usable`` holds and that have a
    language and letters take part. The sample is drawn by a hash of the id. None if there is none.
    """
    draw = F.xxhash64("doc_id")

    def first_of(*keys: str) -> Column:
        return F.row_number().over(Window.partitionBy(*keys).orderBy(draw, "doc_id")) <= per_language

    # First within shares of a language, so that no task sorts a frequent one alone.
    sample = (
        docs.where(usable & F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}"))
        .select("doc_id", F.col("lang").cast("string").alias("lang"), F.pmod(F.hash("doc_id"), F.lit(SHARES)).alias("share"))
        .withColumn("first", first_of("lang", "share"))
        .where("first")
        .withColumn("first", first_of("lang"))
        .where("first")
        .select("doc_id", "lang")
    )

    def presence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            bits = [np.packbits(features([t])[0]).tobytes() for t in texts]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(bits)], ["doc_id", "lang", "bits"])

    text = F.col("text").cast("string").alias("text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = (
        docs.select("doc_id", text)
        .join(sample, "doc_id")
        .select("doc_id", "text", "lang")
        .mapInArrow(presence, f"doc_id {id_type}, lang string, bits binary")
        .collect()
    )
    if not rows:
        return None
    rows.sort(key=lambda r: (r.lang, str(r.doc_id), bytes(r.bits)))
    found = np.unpackbits(np.frombuffer(b"".join(r.bits for r in rows), np.uint8).reshape(len(rows), -1), axis=1)
    return fit(found.astype(bool), [r.lang for r in rows])


def predict(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` added (replaced, if there).

    NULL texts and texts without letters are ``und`` with score 0, as is every text if there is no model.
    """
    kept = docs.drop("lang_pred", "score")
    if model is None:
        return kept.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = shared.value.predict(batch.column("text").cast(pa.string()).to_pylist())
            columns = [*batch.columns, pa.array(names), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "lang_pred", "score"])

    schema = kept.withColumns({"lang_pred": F.lit("").cast("string"), "score": F.lit(0.0)}).schema
    return kept.mapInArrow(scored, schema)


def identify(docs: DataFrame, held_out: Column, per_language: int = 600) -> DataFrame:
    """Language of every document, from a model that saw only the rows not held out.

    ``docs`` needs ``doc_id``, ``text`` and ``lang``. Returns one row per input row: ``doc_id,
    held_out, lang_pred, score``. See :func:`predict` for texts without letters.
    """
    # lang stays behind: a prediction sees the text only.
    rows = docs.select("doc_id", held_out.alias("held_out"), "text")
    scored = predict(rows, train(docs, ~held_out, per_language))
    return scored.select("doc_id", "held_out", "lang_pred", "score")

"""Turn a table of documents into a training mix, step by step.

Each stage takes ``(spark, docs, folder)``, where ``docs`` holds what the stage before it kept and
``folder`` the tables that lie beside the documents. All but the last return documents with the
same columns. Ids may be NULL or repeat: every row is a document of its own. :func:`run` writes every stage's result as Parquet and hands the next stage the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm import decontamination, language_id, secrets, simhash, source_mix
from kpiforge.llm.columns import stored


def keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with id and text hash together in ``doc_id``, so that only equal documents share it.

    Unlike a NULL id, the pair equals itself in joins. Documents without an id come last in order.
    """
    parts = F.col("doc_id").isNull().alias("missing"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text")
    return docs.withColumn("doc_id", F.struct(*parts))


def unkeyed(docs: DataFrame) -> DataFrame:
    """Give documents of :func:`keyed` their own ids back."""
    return docs.withColumn("doc_id", F.col("doc_id.id"))


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents whose language can't be told: NULL texts and texts without letters.

    The model learns from the documents' own language labels. Without any, no text is dropped
    that has letters.
    """
    model = language_id.train(docs, F.lit(True))
    if model is None:
        return docs.where(F.col("text").rlike("\\p{L}"))
    named = language_id.predict(docs, model)
    return named.where(F.col("lang_pred") != language_id.UNDETERMINED).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, one without an id only if none has any."""
    rows = keyed(docs)
    groups = simhash.near_duplicates(rows, shingle_words=3, max_bits=2)
    kept = groups.where("doc_id = component_id").select("doc_id").distinct()
    return unkeyed(rows.join(kept, "doc_id").dropDuplicates(["doc_id"])).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which at least one word in 20 lies in a 13-word passage of the benchmark."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    rows = keyed(docs)
    hits = decontamination.benchmark_hits(rows, benchmark, window=13, one_in=20)
    return unkeyed(rows.join(hits.where("contaminated").select("doc_id"), "doc_id", "left_anti")).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets in texts by a mark; every document stays."""
    rows = keyed(docs)
    clean = unkeyed(secrets.redact(rows, secrets.scan(rows)))
    if "n_chars" in docs.columns:
        clean = clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.select(docs.columns)


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that the mix takes, with ``size``, ``source_size``, ``target`` and ``taken`` words."""
    # Texts may have become equal, so rows are numbered; the numbers are stored before they are used.
    rows = stored(docs.drop("size", "source_size", "target", "taken").withColumn("row", F.monotonically_increasing_id()), "numbered")
    mix = source_mix.mix_sources(rows, keep=["row"]).where("taken > 0").drop("doc_id")
    return rows.join(mix, "row").drop("row")


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_copies),
    ("secrets", redact_secrets),
    ("mix", mix_by_source),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs

"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and
returns a DataFrame that is stored and read back as the next step's ``docs``;
``sf_dir`` is the folder of landed tables. All steps but the last return the
columns of ``docs``. Each row is judged by its own text, whether its ``doc_id``
is missing or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm.benchmark_overlap import benchmark_overlaps
from stayscope.llm.labels import labelled_sample
from stayscope.llm.line_quality import filter_quality, fit_line_quality
from stayscope.llm.near_duplicates import near_duplicate_groups
from stayscope.llm.packing import pack_documents
from stayscope.llm.personal_data import mask_personal_data
from stayscope.llm.storage import stored
from stayscope.llm.tokens import tokenizer_path
from stayscope.sources.tables import read_table

LEAST_QUALITY = 0.3


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """``docs`` stored with a number of its own for each row, and that column's
    name, which is none that ``docs`` has."""
    row = "_row"
    while row.lower() in (c.lower() for c in docs.columns):
        row += "_"
    return stored(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def _without(numbered: DataFrame, row: str, dropped: DataFrame) -> DataFrame:
    """The rows whose number is not among the dropped ``doc_id``."""
    gone = dropped.select(F.col("doc_id").alias(row)).distinct()
    return numbered.join(gone, row, "left_anti").drop(row)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose lines look like junk."""
    raw, labels = read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    model = fit_line_quality(labelled_sample(raw, labels, "quality", 5, 0, 6000))
    return filter_quality(docs, model, LEAST_QUALITY)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the least ``doc_id`` of each group whose sets of
    five-word shingles are at least 80 % alike."""
    numbered, row = _numbered(docs)
    texts = numbered.select(F.col(row).alias("doc_id"), "text")
    groups = near_duplicate_groups(texts, width=5, percent=80).select(F.col("doc_id").alias(row), "component_id")
    named = stored(groups.join(numbered.select(row, F.col("doc_id").cast("long").alias("doc_id")), row), "groups")
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    first = named.groupBy("component_id").agg(F.min(order)[row].alias("doc_id"))
    return _without(numbered, row, named.select(F.col(row).alias("doc_id")).join(first, "doc_id", "left_anti"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    numbered, row = _numbered(docs)
    texts = numbered.select(F.col(row).alias("doc_id"), "text")
    return _without(numbered, row, benchmark_overlaps(texts, read_table(spark, sf_dir, "benchmark")))


def mask_private_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    masked = mask_personal_data(docs)
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the texts and pack them into sequences of 2048 ids. A text that
    spells a special token can't bring that token into the training data."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), capacity=2048, end_id=1, special_as_text=True)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("personal_data", mask_private_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return docs

"""Each corpus operation applied to the landed tables with its production
settings; a job is ``job(spark, source_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm import line_quality, toxicity
from stayscope.llm.benchmark_overlap import benchmark_overlaps
from stayscope.llm.lexical_search import rank_documents
from stayscope.llm.near_duplicates import near_duplicate_groups
from stayscope.llm.outliers import find_outliers
from stayscope.llm.packing import pack_documents
from stayscope.llm.page_archive import read_records, write_archive
from stayscope.llm.personal_data import KINDS, find_personal_data
from stayscope.llm.repeated_passages import remove_repeated_passages
from stayscope.llm.shards import assign_shards
from stayscope.llm.token_files import read_token_files, write_token_files
from stayscope.llm.tokens import tokenizer_path
from stayscope.session import new_warehouse
from stayscope.sources.tables import read_table


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words left in each document once passages of 13 or more words that an
    earlier document holds are gone."""
    cleaned = remove_repeated_passages(read_table(spark, source_dir, "documents"), width=13)
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents whose sets of two-word shingles are 80 % alike."""
    return near_duplicate_groups(read_table(spark, source_dir, "documents"), width=2, percent=80)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 2048 tokens."""
    vocabulary = tokenizer_path("word_bpe_49k.json")
    pieces = pack_documents(read_table(spark, source_dir, "documents"), vocabulary, capacity=2048, end_id=1)
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of each document, written to randomly addressable files and
    read back from them."""
    path = new_warehouse(spark, "tokens")
    vocabulary = tokenizer_path("byte_bpe_50k.json")
    write_token_files(read_table(spark, source_dir, "documents"), path, vocabulary, end_id=0)
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pages archived with each distinct payload stored once, as the archive
    gives them back."""
    path = new_warehouse(spark, "archive")
    write_archive(read_table(spark, source_dir, "pages"), path)
    return read_records(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark passages, with the items they hold."""
    return benchmark_overlaps(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark")
    )


def quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text statistics of each document and whether it passes: at least ten
    words, at most a fifth of them in repeated passages, and no outlier among
    documents of its language and source."""
    judged = find_outliers(read_table(spark, source_dir, "documents"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.col("outlier")).alias("kept"),
        "distance",
    )


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is good, judged by its lines."""
    scored = line_quality.train_and_score(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    )
    predicted = (F.col("score") >= 0.3).cast("int")
    return scored.select("doc_id", "held_out", "score", predicted.alias("predicted"), "n_lines", "n_bad_lines")


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Probability that each document is toxic."""
    scored = toxicity.train_and_score(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "labels")
    )
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of
    what the fixed patterns find."""
    found = find_personal_data(read_table(spark, source_dir, "documents"))
    plain = F.filter("spans", lambda s: s["by_pattern"])
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter(plain, lambda s: s["kind"] == kind)).cast("long")
    counts = [number(kind).alias(f"n_{kind}") for kind in KINDS[:4]]
    return found.select("doc_id", *counts, F.sha2(written(plain), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 50 documents that answer each benchmark item best, by their terms."""
    return rank_documents(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"), top=50)


def balanced_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents dealt to eight shards of nearly equal bytes, equal texts
    together."""
    return assign_shards(read_table(spark, source_dir, "documents"), shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )

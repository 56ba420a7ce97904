"""Reject documents whose text statistics are outliers among their own kind.

For every language and source, the minimum-covariance-determinant estimate:
the centre and covariance of the three quarters of documents that lie closest
together. It starts from medians and quartiles and repeats concentration
steps: measure all distances, keep the closest share, estimate again. A step
is a grouped aggregation, so a source with a third of all documents sends one
partial row per task. Documents far from their group's centre are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.storage import stored
from stayscope.llm.words import SPACE, hash_spans, mix, rolling, split_words, text_blocks, windows_inside

REPEAT_WIDTH = 5
KEPT_SHARE = 0.75
STEPS = 4
LEAST_GROUP = 60
ALL_LANGUAGES = "*"
ACCURACY = 2000

# Statistics as they enter the distance: expression and least spread, below
# which differences say nothing.
VECTOR = {
    "word_length": ("ln((word_chars + 60) / (n_words + 10))", 0.03),
    "symbols": ("ln(1 + 100 * n_symbols / (n_words + 10))", 0.35),
    "capitals": ("ln(0.02 + n_capitals / (word_chars + 60))", 0.2),
    "marks": ("ln(1 + 20 * n_marks / (n_words + 10))", 0.3),
    "repeated_words": ("sqrt(n_repeat_words / (n_words + 10))", 0.1),
    "repeated_lines": ("ln(1 + n_dup_lines)", 0.35),
}
SIZE = len(VECTOR)

STATISTICS = (
    "doc_id bigint, lang string, source string, n_words bigint, word_chars bigint, n_symbols bigint, "
    "n_dup_lines bigint, n_repeat_words bigint, n_capitals bigint, n_marks bigint"
)

_SYMBOL, _CAPITAL, _MARK = (np.zeros(256, dtype=bool) for _ in range(3))
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_CAPITAL[65:91] = True
_MARK[[33, 63]] = True


def chi_square(size: int, normal_quantile: float) -> float:
    """Chi-square quantile at the probability of a normal quantile
    (Wilson-Hilferty approximation)."""
    return size * (1 - 2 / (9 * size) + normal_quantile * sqrt(2 / (9 * size))) ** 3


# About one clean document in a hundred million lies beyond this.
LIMIT = chi_square(SIZE, 5.6)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch, data, offsets in text_blocks(batches):
        words = split_words(data, offsets)
        hashes = hash_spans(data, words.starts, words.ends)
        windows = rolling(hashes, REPEAT_WIDTH)
        at = np.flatnonzero(windows_inside(words.first, REPEAT_WIDTH))
        owner = words.owner[at].astype(np.uint64)
        _, which, count = np.unique(mix(windows[at] + mix(owner)), return_inverse=True, return_counts=True)
        covered = np.zeros(len(hashes) + 1, dtype=np.int64)
        twice = at[count[which] > 1]
        np.add.at(covered, twice, 1)
        np.add.at(covered, twice + REPEAT_WIDTH, -1)
        repeated = np.r_[0, np.cumsum(np.cumsum(covered)[:-1] > 0)]

        def per_document(kind: np.ndarray) -> np.ndarray:
            return np.diff(np.r_[0, np.cumsum(kind)][offsets])

        raw = data.tobytes()
        copies = []
        for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            lines = [line for line in raw[a:b].split(b"\n") if line and not line.isspace()]
            copies.append(len(lines) - len(set(lines)))
        columns = [
            np.diff(words.first),
            per_document(~SPACE[data] & ((data & 0xC0) != 0x80)),
            per_document(_SYMBOL[data]),
            np.array(copies),
            np.diff(repeated[words.first]),
            per_document(_CAPITAL[data]),
            per_document(_MARK[data]),
        ]
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks"]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("lang"), batch.column("source"), *(pa.array(x, pa.int64()) for x in columns)],
            names=["doc_id", "lang", "source", *names],
        )


def text_statistics(docs: DataFrame) -> DataFrame:
    """Word, symbol, repetition and punctuation counts of every text; all 0
    for NULL and empty ones."""
    columns = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"),
        F.col("source").cast("string").alias("source"), "text",
    )
    return columns.mapInArrow(_statistics, STATISTICS)


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` to ``centre`` under ``inverse``."""
    gap = [F.col("x")[i] - F.col("centre")[i] for i in range(SIZE)]
    terms = [
        (1 if i == j else 2) * F.col("inverse")[i * SIZE + j] * gap[i] * gap[j] for i in range(SIZE) for j in range(i, SIZE)
    ]
    return sum(terms[1:], terms[0])


def _first_estimates(vectors: DataFrame) -> DataFrame:
    """Medians, and spreads from the quartiles, without correlations."""
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75], ACCURACY) for i in range(SIZE)]
    rows = vectors.groupBy("lang", "kind").agg(*(q.alias(f"q{i}") for i, q in enumerate(quartiles)))
    floors = [floor for _, floor in VECTOR.values()]
    inverse = [
        1 / F.greatest(F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, F.lit(2.0)), F.lit(floors[i] ** 2)) if i == j else F.lit(0.0)
        for i in range(SIZE)
        for j in range(SIZE)
    ]
    return rows.select(
        "lang", "kind", F.array(*(F.col(f"q{i}")[1] for i in range(SIZE))).alias("centre"), F.array(*inverse).alias("inverse")
    )


def _inverted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Centre and inverse covariance from a group's sums."""
    floor = np.diag([floor**2 for _, floor in VECTOR.values()])
    for groups in batches:
        centres, inverses = [], []
        for n, sums, products in zip(groups["n"], groups["sums"], groups["products"]):
            centre = np.asarray(sums) / n
            spread = np.zeros((SIZE, SIZE))
            spread[np.triu_indices(SIZE)] = np.asarray(products) / n
            spread = spread + np.triu(spread, 1).T - np.outer(centre, centre)
            centres.append(centre)
            inverses.append(np.linalg.inv(spread + floor).ravel())
        yield pd.DataFrame({"lang": groups["lang"], "kind": groups["kind"], "centre": centres, "inverse": inverses})


def _concentrated(vectors: DataFrame, estimates: DataFrame) -> DataFrame:
    """Estimates from the closest share of each group."""
    far = vectors.join(estimates, ["lang", "kind"]).select("lang", "kind", "x", _distance().alias("far"))
    limits = far.groupBy("lang", "kind").agg(F.percentile_approx("far", KEPT_SHARE, ACCURACY).alias("limit"))
    close = far.join(limits, ["lang", "kind"]).where("far <= limit")
    x = F.col("x")
    sums = close.groupBy("lang", "kind").agg(
        F.count("*").alias("n"),
        F.array(*(F.sum(x[i]) for i in range(SIZE))).alias("sums"),
        F.array(*(F.sum(x[i] * x[j]) for i in range(SIZE) for j in range(i, SIZE))).alias("products"),
    )
    return sums.mapInPandas(_inverted, "lang string, kind string, centre array<double>, inverse array<double>")


def find_outliers(docs: DataFrame) -> DataFrame:
    """The statistics of every document with ``distance`` (squared, scaled so
    that the middle document of a group lies where it would under a normal
    distribution, at least) and ``outlier``.

    Sources with fewer than 60 documents of a language are judged together; if
    they are still fewer, they are judged against all documents of all
    languages. Only if those are fewer than 60, nobody is rejected and
    ``distance`` is NULL. NULL and empty languages count as one, as do sources. Texts without a word have no
    statistics to judge and are no outliers here.
    """
    statistics = stored(text_statistics(docs), "statistics")
    vector = F.array(*(F.expr(expression).cast("double") for expression, _ in VECTOR.values()))
    named = statistics.withColumns(
        {"lang_key": F.coalesce("lang", F.lit("")), "source_key": F.coalesce("source", F.lit(""))}
    )
    sizes = named.where("n_words > 0").groupBy("lang_key", "source_key").agg(F.count("*").alias("size"))
    large = F.col("size") >= LEAST_GROUP
    rest = sizes.where(~large).groupBy("lang_key").agg(F.sum("size").alias("rest"))
    kind = (
        F.when(large, F.concat(F.lit("="), "source_key")).when(F.col("rest") >= LEAST_GROUP, "").otherwise(ALL_LANGUAGES)
    )
    kinds = stored(sizes.join(rest, "lang_key", "left").select("lang_key", "source_key", kind.alias("kind")), "kinds")
    told = (
        named.join(kinds, ["lang_key", "source_key"], "left")
        .withColumn("lang_key", F.when(F.col("kind") == ALL_LANGUAGES, "").otherwise(F.col("lang_key")))
        .withColumn("x", F.when(F.col("n_words") > 0, vector))
    )
    worded = told.where("n_words > 0").select(F.col("lang_key").alias("lang"), "kind", "x")
    if not kinds.where(F.col("kind") == ALL_LANGUAGES).isEmpty():
        everything = worded.select(F.lit("").alias("lang"), F.lit(ALL_LANGUAGES).alias("kind"), "x")
        worded = worded.where(F.col("kind") != ALL_LANGUAGES).unionByName(everything)
    vectors = stored(worded, "vectors")
    enough = vectors.groupBy("lang", "kind").count().where(F.col("count") >= LEAST_GROUP).drop("count")
    estimates = stored(_first_estimates(vectors).join(enough, ["lang", "kind"]), "estimates")
    for _ in range(STEPS):
        estimates = stored(_concentrated(vectors, estimates), "estimates")
    middle = (
        vectors.join(estimates, ["lang", "kind"])
        .groupBy("lang", "kind")
        .agg(F.greatest(F.lit(1.0), F.percentile_approx(_distance(), 0.5, ACCURACY) / chi_square(SIZE, 0.0)).alias("scale"))
    )
    final = stored(estimates.join(middle, ["lang", "kind"]), "estimates").withColumnRenamed("lang", "lang_key")
    return (
        told.join(final, ["lang_key", "kind"], "left")
        .withColumn("distance", _distance() / F.col("scale"))
        .select(*statistics.columns, "distance", F.coalesce(F.col("distance") > LIMIT, F.lit(False)).alias("outlier"))
    )

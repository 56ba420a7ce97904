"""Group documents whose word-shingle sets are nearly equal.

One-permutation hashing: a single hash deals a document's shingles out to
bins, and the least value of each bin is its signature. Bins without a shingle
borrow from a filled one, each along its own fixed random order (optimal
densification), so short texts collide as often as their similarity says.
Eight bins make a band; documents equal in a band share a bucket.

Buckets first emit stars: each member against one centre, in several turns.
The first centre is the least ``doc_id``, later ones the members with most links
found so far, which are the originals that copies derive from. Stars join nearly
all groups. What they leave is compared in full: each member outside the largest
group of its bucket with all members of other groups. Most of these pairs are
ruled out by parity sketches, which never differ in more bits than the sets
differ in shingles; the others, like all candidates, are confirmed on the full
shingle sets. Documents with equal sets are folded into one beforehand, however
many there are.

With 64 bands a pair at exactly the threshold shares no bucket about eight times
in a million. All links within buckets are found.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.components import components
from stayscope.llm.storage import stored
from stayscope.llm.words import LOWER, hash_spans, mix, rolling, split_words, text_blocks

BINS_LOG2 = 9
BINS = 1 << BINS_LOG2
BANDS = 64
STARS = 3
SKETCH_LOG2 = 10
FIRST_TRIES = 12


def shingle_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Sorted distinct shingle hashes of every document; a text with fewer
    than ``width`` words is one shingle, one without words has none."""
    for batch, data, offsets in text_blocks(batches):
        data = LOWER[data]
        words = split_words(data, offsets)
        hashes = hash_spans(data, words.starts, words.ends)
        shingles = rolling(hashes, width)
        sets = []
        for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
            if b - a >= width:
                sets.append(np.unique(shingles[a : b - width + 1]))
            else:
                sets.append(rolling(hashes[a:b], b - a) if b > a else np.empty(0, dtype=np.uint64))
        yield batch, sets


def borrowing_orders() -> np.ndarray:
    """For each bin, the fixed random order in which it looks for a filled one."""
    random = np.random.default_rng(20)
    return np.stack([random.permutation(BINS) for _ in range(BINS)]).astype(np.int32)


def signature(shingles: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Least shingle of each bin, with empty bins borrowed."""
    bins = (shingles >> np.uint64(64 - BINS_LOG2)).astype(np.int64)
    head = np.r_[True, bins[1:] != bins[:-1]]
    least = np.zeros(BINS, dtype=np.uint64)
    filled = np.zeros(BINS, dtype=bool)
    least[bins[head]] = shingles[head]
    filled[bins[head]] = True
    empty = np.flatnonzero(~filled)
    for tries in (orders[:, :FIRST_TRIES], orders):
        if not len(empty):
            break
        found = filled[tries[empty]]
        choice = np.argmax(found, axis=1)
        done = found[np.arange(len(empty)), choice]
        least[empty[done]] = least[tries[empty[done], choice[done]]]
        empty = empty[~done]
    return least


def parity_sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit for each part of the hash range: whether it holds an odd number
    of the shingles. A shingle in only one of two sets flips one bit."""
    parts = (shingles >> np.uint64(64 - SKETCH_LOG2)).astype(np.int64)
    odd = np.bincount(parts, minlength=1 << SKETCH_LOG2) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _signatures(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        orders = borrowing_orders()
        salt = mix(np.arange(1, BANDS + 1, dtype=np.uint64))
        for batch, sets in shingle_sets(batches, width):
            bands, digests = [], []
            for shingles in sets:
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                if len(shingles):
                    rows_of_bins = signature(shingles, orders).reshape(BANDS, -1)
                    key = salt.copy()
                    for column in rows_of_bins.T:
                        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + column)
                    bands.append(key.view(np.int64))
                else:
                    bands.append(np.empty(0, dtype=np.int64))
            lengths = np.r_[0, np.cumsum([len(x) for x in bands])].astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array([len(x) for x in sets], pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.ListArray.from_arrays(pa.array(lengths), pa.array(np.concatenate(bands))),
                ],
                names=["doc_id", "n_shingles", "digest", "bands"],
            )

    return rows


def _sets(width: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in shingle_sets(batches, width):
            lengths = np.r_[0, np.cumsum([len(x) for x in sets])].astype(np.int32)
            values = pa.array(np.concatenate(sets).view(np.int64))
            sketches = pa.array([parity_sketch(x) for x in sets], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(lengths), values), pa.array(np.diff(lengths)), sketches],
                names=["doc_id", "shingles", "size", "sketch"],
            )

    return rows


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full sets are at least ``percent`` % alike."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    union = F.size("of_a") + F.size("of_b") - F.col("shared")
    return (
        pairs.join(left, "a")
        .join(right, "b")
        .withColumn("shared", shared)
        .where(100 * F.col("shared") >= percent * union)
        .select("a", "b")
    )


def _star(members: DataFrame, rank) -> DataFrame:
    """Each bucket's members against the member that ranks highest."""
    centre = members.groupBy("bucket").agg(F.max(F.struct(rank.alias("rank"), "doc_id"))["doc_id"].alias("centre"))
    return (
        members.join(centre, "bucket")
        .where("doc_id <> centre")
        .select(F.least("doc_id", "centre").alias("a"), F.greatest("doc_id", "centre").alias("b"))
        .distinct()
    )


def _still_apart(members: DataFrame, sets: DataFrame, reached: DataFrame, percent: int) -> DataFrame:
    """Pairs that share a bucket but no group yet, but for those whose sizes or
    sketches exclude a link. Pairs within a group need no test: their link would
    change nothing."""
    grouped = members.join(reached, F.col("doc_id") == F.col("node"), "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = (
        grouped.groupBy("bucket", "component")
        .agg(F.count("*").alias("n"))
        .groupBy("bucket")
        .agg(F.max(F.struct("n", "component"))["component"].alias("largest"), F.count("*").alias("n_groups"))
        .where("n_groups > 1")
        .select("bucket", "largest")
    )
    parted = stored(grouped.join(mixed, "bucket").join(sets.select("doc_id", "size", "sketch"), "doc_id"), "apart")
    outer = parted.where("component <> largest").alias("x")
    # Two members outside the largest group meet once, from the greater component.
    once = F.expr("x.component <> y.component and (y.component = y.largest or x.component > y.component)")
    # Sets are alike enough if they differ in at most this share of their sizes' sum.
    differing = sum(
        F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range((1 << SKETCH_LOG2) // 64)
    )
    both = F.col("x.size") + F.col("y.size")
    sizes = 100 * F.least("x.size", "y.size") >= percent * F.greatest("x.size", "y.size")
    possible = sizes & ((100 + percent) * differing <= (100 - percent) * both)
    return (
        outer.join(parted.alias("y"), (F.col("x.bucket") == F.col("y.bucket")) & once & possible)
        .select(F.least("x.doc_id", "y.doc_id").alias("a"), F.greatest("x.doc_id", "y.doc_id").alias("b"))
        .distinct()
    )


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of their shingle sets
    of at least ``percent`` %.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``
    (the least ``doc_id`` reachable over links) and ``kept`` (whether that is
    the document itself). Texts are compared with A-Z in lower case. NULL,
    empty and blank texts have no shingles and are linked with nothing; a row
    without ``doc_id`` gets its copies' component or NULL and is never kept;
    rows that repeat a ``doc_id`` share their result. Other columns are
    ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(
        texts.mapInArrow(_signatures(width), "doc_id bigint, n_shingles bigint, digest binary, bands array<bigint>"),
        "signatures",
    )
    named = signed.where("n_shingles > 0 and doc_id is not null")
    folded = named.groupBy("digest").agg(F.min("doc_id").alias("first_doc"))
    leaders = folded.select(F.col("first_doc").alias("doc_id"))
    dealt = named.join(leaders, "doc_id", "left_semi").select("doc_id", F.explode("bands").alias("bucket"))
    crowded = dealt.groupBy("bucket").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    members = stored(dealt.join(crowded.select("bucket"), "bucket").distinct(), "buckets")
    candidates = members.select("doc_id").distinct()
    sets = stored(
        texts.join(candidates, "doc_id", "left_semi")
        .mapInArrow(_sets(width), "doc_id bigint, shingles array<bigint>, size int, sketch array<bigint>")
        .dropDuplicates(["doc_id"]),
        "shingles",
    )

    pairs = stored(_star(members, -F.col("doc_id")), "pairs")
    links = stored(_confirmed(pairs, sets, percent), "links")
    for turn in range(1, STARS):
        degree = links.select(F.explode(F.array("a", "b")).alias("doc_id")).groupBy("doc_id").agg(F.count("*").alias("links"))
        ranked = members.join(degree, "doc_id", "left")
        more = _star(ranked, F.struct(F.coalesce("links", F.lit(0)), F.xxhash64("doc_id", F.lit(turn)))).join(
            pairs, ["a", "b"], "left_anti"
        )
        more = stored(more, "pairs")
        links = links.unionByName(stored(_confirmed(more, sets, percent), "links"))
        pairs = pairs.unionByName(more)

    reached = components(links)
    rest = stored(_still_apart(members, sets, reached, percent).join(pairs, ["a", "b"], "left_anti"), "pairs")
    late = stored(_confirmed(rest, sets, percent), "links")
    if not late.isEmpty():
        reached = components(reached.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(late))
    groups = folded.join(reached, F.col("first_doc") == F.col("node"), "left").select(
        "digest", F.coalesce("component", "first_doc").alias("group_id")
    )
    component = F.when(F.col("n_shingles") > 0, F.col("group_id")).otherwise(F.col("doc_id"))
    return (
        signed.select("doc_id", "n_shingles", "digest")
        .join(groups, "digest", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))
    )

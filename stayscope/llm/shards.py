"""Documents dealt to a fixed number of shards of nearly equal size.

Texts are put in an order that no one chose, by a hash, and each shard takes a
contiguous stretch of it. Stretches are cut between cells of the hash range,
so equal texts always share a shard and a cut never needs to look at a text.
The cells' sizes are summed in one pass; there are as many cells however many
documents there are, so the cuts are found on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from stayscope.llm.storage import stored

CELLS = 1 << 16


def _cell(text: Column) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(CELLS)).cast("int")


def _size(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def _fits(before: np.ndarray, shards: int, capacity: int) -> bool:
    """Whether shards that each take all that fits take everything;
    ``before[i]`` is the size of the first ``i`` cells."""
    at = 0
    for _ in range(shards):
        at = int(np.searchsorted(before, before[at] + capacity, side="right")) - 1
    return at == len(before) - 1


def _borders(before: np.ndarray, shards: int, least: int, most: int) -> list[int] | None:
    """Cuts that give every shard ``least`` to ``most``, or None without any."""
    here = np.arange(len(before))
    first = np.searchsorted(before, before - most)
    last = np.minimum(np.searchsorted(before, before - least, side="right"), here + 1)
    reached = [here == 0]
    for _ in range(shards):
        so_far = np.r_[0, np.cumsum(reached[-1])]
        reached.append(so_far[np.maximum(last, first)] > so_far[first])
    if not reached[-1][-1]:
        return None
    cuts, at = [], len(before) - 1
    for left in range(shards - 1, 0, -1):
        possible = first[at] + np.flatnonzero(reached[left][first[at] : last[at]])
        at = int(possible[np.argmin(np.abs(before[possible] - before[at] * left / (left + 1)))])
        cuts.append(at)
    return cuts[::-1]


def cut_points(sizes: np.ndarray, shards: int) -> list[int]:
    """Cells at which shards 1, 2, ... begin, such that the largest shard is
    as small as contiguous stretches allow, and then the smallest as large.

    The least capacity is found by halving its range, each time filling shards
    greedily; the least share that all can have is found likewise.
    """
    before = np.r_[0, np.cumsum(sizes, dtype=np.int64)]
    low, high = int(max(sizes.max(initial=0), -(-before[-1] // shards))), int(before[-1])
    while low < high:
        middle = (low + high) // 2
        if _fits(before, shards, middle):
            high = middle
        else:
            low = middle + 1
    capacity, low, high = low, 0, int(before[-1]) // shards
    while low < high:
        middle = (low + high + 1) // 2
        if _borders(before, shards, middle, capacity) is not None:
            low = middle
        else:
            high = middle - 1
    return _borders(before, shards, low, capacity)


def _shard(cell: Column, cuts: list[int]) -> Column:
    return sum((F.when(cell >= cut, 1).otherwise(0) for cut in cuts), F.lit(0)).cast("int")


def _count_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the rows of each shard within the task."""
    taken: dict[int, int] = {}
    for batch in batches:
        shard = batch.column(batch.schema.get_field_index("shard")).to_numpy()
        within = np.empty(len(shard), dtype=np.int64)
        for one in np.unique(shard).tolist():
            mine = np.flatnonzero(shard == one)
            within[mine] = np.arange(len(mine)) + taken.get(one, 0)
            taken[one] = taken.get(one, 0) + len(mine)
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(within)], [*batch.schema.names, "within"])


def _cuts(measured: DataFrame, shards: int) -> list[int]:
    sizes = np.zeros(CELLS, dtype=np.int64)
    for cell, size in measured.groupBy("cell").agg(F.sum("size")).collect():
        sizes[cell] = size
    return cut_points(sizes, shards)


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """``doc_id``, ``size`` (bytes of the text and 1), ``text_crc32``,
    ``shard`` (from 0) and ``slot`` (from 0, without gaps in each shard) for
    every row of ``docs``.

    NULL text is stored as an empty one. Rows without or with a repeated
    ``doc_id`` get a slot each. Texts are read once and never shuffled; a text
    that a third of all rows hold makes its shard as large as need be, and
    leaves the others equal.
    """
    text = F.col("text")
    measured = stored(
        docs.select(
            "doc_id",
            _size(text).alias("size"),
            F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32"),
            _cell(text).alias("cell"),
        ),
        "text-sizes",
    )
    cuts = _cuts(measured, shards)
    dealt = measured.select("doc_id", "size", "text_crc32", _shard(F.col("cell"), cuts).alias("shard"))
    dealt = dealt.withColumn("task", F.spark_partition_id())
    schema = StructType([*dealt.schema.fields, StructField("within", LongType())])
    # Stored, so that a task's numbers stay the same whoever reads them.
    numbered = stored(dealt.mapInArrow(_count_up, schema), "shard-rows")
    counts = numbered.groupBy("shard", "task").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("shard").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    return numbered.join(offsets, ["shard", "task"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("within")).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 8) -> None:
    """Write all columns of ``docs`` to ``path``, one folder ``shard=N`` for
    each shard that ``assign_shards`` gives its rows. A column named ``shard``
    is replaced."""
    cuts = _cuts(docs.select(_cell(F.col("text")).alias("cell"), _size(F.col("text")).alias("size")), shards)
    docs.withColumn("shard", _shard(_cell(F.col("text")), cuts)).write.partitionBy("shard").parquet(path)

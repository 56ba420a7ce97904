"""The nearest points on Earth, found tile by tile.

Queries and points are put in an order in which neighbours on Earth mostly lie
near each other, and cut into tiles of some thousand rows. A query is first
compared with the points of its own tile. How far the last of those lies limits
where nearer ones can be; only if another tile's box reaches into that distance
is the query sent there too. Dense areas have small tiles, empty ones large.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayscope.operators.joins import bounded_broadcast
from stayscope.session import new_warehouse
from stayscope.sources.tables import publish

EARTH_RADIUS_M = 6_371_000
AXES = ("_x", "_y", "_z")
# Queries compared at once with the points around them.
CHUNK = 64


def _in_space(points: DataFrame) -> DataFrame:
    """With the columns ``_x``, ``_y`` and ``_z``."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    x, y, z = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return points.select("*", *[(EARTH_RADIUS_M * v).alias(c) for v, c in zip((x, y, z), AXES)])


def metres_between(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Length of the great circle between two positions in degrees."""
    across, along = F.sin(F.radians(lat_b - lat_a) / 2), F.sin(F.radians(lon_b - lon_a) / 2)
    root = F.sqrt(across * across + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * along * along)
    return 2 * EARTH_RADIUS_M * F.asin(F.least(F.lit(1.0), root))


def _along_curve() -> Column:
    """Place on a curve through all positions: the bits of both degrees in turn."""

    def spread(value: Column) -> Column:
        for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
            value = value.bitwiseOR(F.shiftleft(value, shift)).bitwiseAND(F.lit(mask))
        return value

    north, east = (F.col("latitude") + 90) / 180, (F.col("longitude") + 180) / 360
    return F.shiftleft(spread(F.floor(north * 2**30)), 1).bitwiseOR(spread(F.floor(east * 2**30)))


def _near(rows: pa.RecordBatch, k: int) -> pa.Array:
    """For each row with a query, the ``k`` nearest of the rows' points."""
    column = lambda name: rows.column(rows.schema.get_field_index(name))
    values = lambda name: column(name).to_numpy(zero_copy_only=False)
    asks, places = (np.flatnonzero(column(c).is_valid().to_numpy(zero_copy_only=False)) for c in ("_query", "_point"))
    all_ids, space = values("_id"), np.stack([values(c) for c in AXES])
    # In the order of their ids, so that of equal distances the lower id is less.
    places = places[np.argsort(all_ids[places], kind="stable")]
    at = space[:, places]
    counts, index, metres = np.zeros(len(rows), "int32"), [], []
    for start in range(0, len(asks) if len(places) else 0, CHUNK):
        some = asks[start : start + CHUNK]
        asked, close = space[:, some], places
        if k + 1 < len(places):
            # The nearest points of all these queries lie around their middle.
            middle = asked.mean(axis=1, keepdims=True)
            off = np.sqrt(((at - middle) ** 2).sum(axis=0))
            wide = np.sqrt(((asked - middle) ** 2).sum(axis=0).max())
            close = places[off <= np.partition(off, k)[k] + 2 * wide + 2]
        square = sum((a[:, None] - b) ** 2 for a, b in zip(asked, space[:, close]))
        arc = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1, np.sqrt(square) / (2 * EARTH_RADIUS_M)))
        rank = np.floor(arc + 0.5) * len(close) + np.arange(len(close))
        ids = all_ids[close]
        own = np.minimum(np.searchsorted(ids, all_ids[some]), len(close) - 1)
        itself = np.flatnonzero(ids[own] == all_ids[some])
        rank[itself, own[itself]] = np.inf
        if k < len(close):
            rank = np.partition(rank, k - 1)[:, :k]
        rank.sort()
        found = np.isfinite(rank)
        counts[some] = found.sum(axis=1)
        far, nth = np.divmod(rank[found].astype("int64"), len(close))
        index.append(close[nth])
        metres.append(far)
    index, metres = (pa.array(np.concatenate([np.zeros(0, "int64"), *x])) for x in (index, metres))
    found = pa.StructArray.from_arrays([metres, column("_id").take(index), column("_point").take(index)], ["metres", "id", "point"])
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]).astype("int32")), found)


def _in_tiles(within: Sequence[str], k: int):
    """Cuts ordered rows into tiles with equal ``within`` and searches each."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = TaskContext.get().partitionId() << 32
        for batch in batches:
            if not len(batch):
                continue
            starts = np.zeros(len(batch), bool)
            for c in within:
                values = batch.column(batch.schema.get_field_index(c))
                known = values.is_valid().to_numpy(zero_copy_only=False)
                differ = pc.not_equal(values[1:], values[:-1]).fill_null(False).to_numpy(zero_copy_only=False)
                starts[1:] |= differ | (known[1:] != known[:-1])
            cuts = [0, *np.flatnonzero(starts), len(batch)]
            near = pa.concat_arrays([_near(batch.slice(a, b - a), k) for a, b in zip(cuts, cuts[1:])])
            tiles = pa.array(tile + np.cumsum(starts))
            tile += len(cuts)
            yield pa.RecordBatch.from_arrays([*batch.columns, tiles, near], [*batch.schema.names, "_tile", "_near"])

    return search


def _visited(columns: Sequence[str], k: int):
    """Searches a tile's points for the queries that were sent there."""

    def search(tile: pa.Table) -> pa.Table:
        [rows] = tile.combine_chunks().to_batches()
        found = pa.Table.from_batches([rows]).append_column("_near", _near(rows, k))
        return found.filter(rows.column(rows.schema.get_field_index("_query")).is_valid()).select(columns)

    return search


def _length(parts: Sequence[Column]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [p * p for p in parts]))


def nearest_lists(queries: DataFrame, points: DataFrame, k: int, within: Sequence[str] = (), listed: Sequence[str] | None = None) -> DataFrame:
    """Every query with ``near``, the list of its ``k`` nearest points: structs
    of ``metres``, ``id`` and ``point``, which has the columns ``listed`` (by
    default all but ``within``). Without any point the list is empty.

    See ``nearest`` for both frames and the order of points.
    """
    if not within:
        queries, points = (df.withColumn("_earth", F.lit(0)) for df in (queries, points))
        return nearest_lists(queries, points, k, ["_earth"], listed or [c for c in points.columns if c != "_earth"]).drop("_earth")
    within, spark = list(within), queries.sparkSession
    # Of points at one place, only the lowest ids can be anyone's nearest.
    stack = Window.partitionBy(*within, "latitude", "longitude").orderBy("id")
    points = points.dropna(subset=within).withColumn("_nth", F.row_number().over(stack)).where(F.col("_nth") <= k + 1).drop("_nth")
    kept = {"_query": [c for c in queries.columns if c not in within], "_point": list(listed or [c for c in points.columns if c not in within])}
    rows = reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True),
        [
            _in_space(df).select(*within, *AXES, _along_curve().alias("_curve"), F.col("id").alias("_id"), F.struct(*kept[role]).alias(role))
            for df, role in ((queries, "_query"), (points, "_point"))
        ],
    )
    order = [*within, "_curve", "_id"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("_curve")
    near = StructType().add("metres", "long").add("id", rows.schema["_id"].dataType).add("point", rows.schema["_point"].dataType)
    near = f"array<{near.simpleString()}>"
    typed = lambda columns: ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns)
    # Stored, as tiles must stay the same for all that follows.
    root = new_warehouse(spark, "nearest")
    found = publish(rows.mapInArrow(_in_tiles(within, k), f"{typed(rows.columns)}, _tile bigint, _near {near}"), root, "work", "searched")
    edges = [f(c).alias(f"{side}{c}") for side, f in (("low", F.min), ("high", F.max)) for c in AXES]
    held = found.where("_point is not null").groupBy(*within, "_tile").agg(F.count("*").alias("points"), *edges)
    tiles = publish(held, root, "work", "tiles")

    # No point farther than this can be among the nearest. Where a query's own
    # tile has too few, any other tile with enough of them gives a limit.
    asked = found.where("_query is not null").drop("_point")
    full = F.size("_near") == k
    limited = asked.where(full).withColumn("_reach", F.element_at("_near", -1)["metres"] + F.lit(1.0))
    across = lambda box: _length([F.greatest(F.abs(F.col(c) - box[f"low{c}"]), F.abs(F.col(c) - box[f"high{c}"])) for c in AXES])
    boxes = tiles.where(F.col("points") > k).groupBy(*within).agg(F.collect_list(F.struct(*[f"{side}{c}" for side in ("low", "high") for c in AXES])).alias("_boxes"))
    short = asked.where(~full).join(boxes, within, "left")
    short = short.withColumn("_reach", F.coalesce(F.array_min(F.transform("_boxes", across)), F.lit(2.0 * EARTH_RADIUS_M)) + 1).drop("_boxes")
    asked = limited.unionByName(short)

    others = bounded_broadcast(tiles.select(*[F.col(c).alias(f"in_{c}") for c in within], F.col("_tile").alias("to"), *[f"{side}{c}" for side in ("low", "high") for c in AXES]))
    gap = _length([F.greatest(F.col(f"low{c}") - F.col(c), F.col(c) - F.col(f"high{c}"), F.lit(0.0)) for c in AXES])
    reached = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"in_{c}") for c in within]) & (F.col("_tile") != F.col("to")) & (gap <= F.col("_reach"))
    result = [*within, "_id", "_query", "_near"]
    sent = asked.join(others, reached).select(*within, *AXES, "_id", "_query", F.col("to").alias("_tile"))
    there = found.where("_point is not null").select(*within, *AXES, "_id", "_point", "_tile")
    elsewhere = sent.unionByName(there, allowMissingColumns=True).groupBy("_tile").applyInArrow(_visited(result, k), f"{typed(result[:-1])}, _near {near}")
    merged = (
        asked.join(others, reached, "left_semi").select(*result).unionByName(elsewhere)
        .groupBy(*within, "_id")
        .agg(F.first("_query").alias("_query"), F.slice(F.array_sort(F.flatten(F.collect_list("_near"))), 1, k).alias("_near"))
    )
    settled = asked.join(others, reached, "left_anti").select(*result)
    return settled.unionByName(merged).select(*within, "_query.*", F.col("_near").alias("near"))


def nearest(queries: DataFrame, points: DataFrame, k: int, within: Sequence[str] = ()) -> DataFrame:
    """The ``k`` nearest points of every query: its columns, then ``point`` (a
    struct of the point's other columns), ``metres`` and ``place`` from 1.

    Both frames have ``id``, ``latitude`` and ``longitude`` in degrees and the
    columns ``within``, which must be equal and not NULL. Distances are rounded
    to whole metres; at equal ones the lower ``id`` comes first. A query is not
    its own neighbour: points with its ``id`` are left out. Ids must be unique
    among the queries, and among the points, of equal ``within``. Queries
    without any point have no rows.
    """
    found = nearest_lists(queries, points, k, within)
    asked = [c for c in found.columns if c != "near"]
    return found.select(*asked, F.posexplode("near").alias("_before", "_found")).select(
        *asked, "_found.point", "_found.metres", (F.col("_before") + 1).alias("place")
    )

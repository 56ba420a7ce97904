"""Joining texts that differ by a few edits."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _without_one(text: Column) -> Column:
    """Every text left when one character (code point) is taken out."""
    length = F.char_length(text)
    left = lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1, length))
    return F.when(length > 0, F.transform(F.sequence(F.lit(1), length), left)).otherwise(F.array().cast("array<string>"))


def _neighbourhood(text: Column, edits: int) -> Column:
    """``text`` and all that is left of it without up to ``edits`` characters."""
    levels = [F.array(text)]
    for _ in range(edits):
        levels.append(F.array_distinct(F.flatten(F.transform(levels[-1], _without_one))))
    return F.array_distinct(reduce(F.concat, levels))


def similar_pairs(left: DataFrame, right: DataFrame, edits: int = 2) -> DataFrame:
    """Pairs of a text of ``left`` and one of ``right``, each a frame of one
    column, that at most ``edits`` insertions, deletions or replacements of
    characters separate, with that number as ``edits``.

    Two such texts become equal once no more than ``edits`` characters are
    taken out of each, so both sides are joined on what is then left: an
    equality join that never tries all pairs. A text of n characters adds about
    n^edits rows to it; texts that no length on the other side comes near add
    none.
    """
    (a,), (b,) = left.columns, right.columns
    lengths = right.agg(F.min(F.char_length(b)).alias("least"), F.max(F.char_length(b)).alias("most")).first()
    if lengths.least is None:
        return left.select(a, F.lit(None).cast("string").alias(b), F.lit(0).alias("edits")).limit(0)
    near = F.char_length(a).between(lengths.least - edits, lengths.most + edits)
    reduced = lambda df, c: df.distinct().select(c, F.explode(_neighbourhood(F.col(c), edits)).alias("rest"))
    pairs = reduced(left.where(near), a).join(reduced(right.where(F.col(b).isNotNull()), b), "rest").select(a, b).distinct()
    return pairs.select(a, b, F.levenshtein(a, b).alias("edits")).where(F.col("edits") <= edits)

"""Declarative data checks: uniqueness and not-NULL, counted as failures per check."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_SCHEMA = "model string, column_name string, check string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    """One check of one table: ``unique`` over one or more columns, or ``not_null`` of one."""

    model: str
    columns: tuple[str, ...]
    kind: str

    @property
    def column_name(self) -> str:
        return ",".join(self.columns)


def duplicates(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values (or value tuples) that occur more than once, with their count."""
    cols = list(columns)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    return df.where(complete).groupBy(*cols).agg(F.count("*").alias("n")).where(F.col("n") > 1)


def _report_rows(model: str, failures: dict[Check, F.Column], counted: DataFrame) -> DataFrame:
    pairs = F.array(
        *[
            F.struct(
                F.lit(c.column_name).alias("column_name"),
                F.lit(c.kind).alias("check"),
                F.col(alias).cast("bigint").alias("failures"),
            )
            for c, alias in failures.items()
        ]
    )
    return counted.select(F.explode(pairs).alias("r")).select(
        F.lit(model).alias("model"), "r.column_name", "r.check", "r.failures", (F.col("r.failures") == 0).alias("passed")
    )


def run_checks(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """One row per check: model, column, check kind, failures and whether it passed.

    All not-NULL checks of a table are counted in one pass over it; each
    uniqueness check is one grouped count whose partial aggregation runs
    before the shuffle.
    """
    parts = []
    for model in dict.fromkeys(c.model for c in checks):
        df = tables[model]
        not_null = [c for c in checks if c.model == model and c.kind == "not_null"]
        if not_null:
            aliases = {c: f"_f{i}" for i, c in enumerate(not_null)}
            counted = df.agg(*[F.count_if(F.col(c.columns[0]).isNull()).alias(a) for c, a in aliases.items()])
            parts.append(_report_rows(model, aliases, counted))
        for c in checks:
            if c.model != model:
                continue
            if c.kind == "unique":
                counted = duplicates(df, c.columns).agg(F.count("*").alias("_f"))
                parts.append(_report_rows(model, {c: "_f"}, counted))
            elif c.kind != "not_null":
                raise ValueError(f"unknown check {c.kind!r}")
    return reduce(DataFrame.unionByName, parts)

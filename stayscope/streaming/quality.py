"""The data quality report kept current delivery by delivery."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stayscope.operators.joins import bounded_broadcast
from stayscope.operators.quality import run_checks
from stayscope.plans import history, models, staging
from stayscope.plans.checks import DECLARED_CHECKS
from stayscope.sources.segments import SegmentedTable
from stayscope.sources.tables import publish
from stayscope.streaming.listings import each_delivery, merge_listing_months, persisted, run_batches, staged_inputs

KEY = ["model", "column_name", "check"]
# Checks whose tables don't change with the listings.
LOOKUP_MODELS = ("stg_census", "stg_lga_codes", "stg_lga_suburb", "dim_lga_profile")


class QualityReportStream:
    """One report per delivery over all rows so far, without reading earlier
    rows again.

    Two tables are kept: the latest scrape of each listing and month, and how
    many rows a listing has and how many of them lack a price. All that must be
    unique is so per listing and month, or per listing, and these lie in one
    bucket. The failures of different buckets therefore add up, and a delivery
    changes the report by the failures of its buckets after it less those before.
    """

    def __init__(self, spark: SparkSession, root: str, lookups: dict[str, DataFrame], buckets: int = 32):
        self.spark, self.root, self.buckets = spark, root.rstrip("/"), buckets
        self.checkpoint = f"{root}/_checkpoints/quality_report"
        self.lookups = {name: publish(lookups[name], root, "work", name) for name in LOOKUP_MODELS}
        self.suburbs, self.profile = (bounded_broadcast(self.lookups[name]) for name in ("stg_lga_suburb", "dim_lga_profile"))
        counts = StructType().add("listing_id", "long").add("rows", "long").add("without_price", "long")
        self.counts = SegmentedTable(spark, f"{root}/silver/listing_row_counts", counts, history.LISTING_KEY, buckets)
        self.months: SegmentedTable | None = None
        # A state per delivery, each a whole report.
        report = StructType().add("model", "string").add("column_name", "string").add("check", "string")
        report = report.add("failures", "long").add("new_failures", "long")
        self.reports = SegmentedTable(spark, f"{root}/gold/quality_reports", report, KEY, buckets=1)

    def _count(self, new: DataFrame, note: str) -> int:
        """Add the delivery's rows to the counts; the number of that state."""
        if self.counts.position(note) is None:
            buckets = self.counts.touched(new)
            fresh = new.select("listing_id", F.lit(1).alias("rows"), F.col("price_per_night").isNull().cast("long").alias("without_price"))
            both = self.counts.read(buckets=buckets).unionByName(fresh)
            summed = both.groupBy("listing_id").agg(F.sum("rows").alias("rows"), F.sum("without_price").alias("without_price"))
            self.counts.replace(summed, buckets, note)
        return self.counts.position(note)

    def _failures(self, months: DataFrame, counts: DataFrame) -> DataFrame:
        """Failures of the checks that listings can change, over some buckets."""
        fact = models.listing_fact(models.with_revenue(months), self.suburbs, self.profile, broadcast_rows=None)
        tables = {"dim_listings": models.listing_dimension(months), "fact": fact}
        known = F.col("listing_id").isNotNull()
        total = lambda c: F.coalesce(F.sum(c), F.lit(0))
        staged = {
            ("listing_id", "unique"): F.count_if(known & (F.col("rows") > 1)),
            ("listing_id", "not_null"): total(F.when(~known, F.col("rows"))),
            ("price_per_night", "not_null"): total("without_price"),
        }
        rows = F.array(*(F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("check"), n.alias("failures")) for (c, k), n in staged.items()))
        of_staged = counts.agg(rows.alias("r")).select(F.lit("stg_listings").alias("model"), F.inline("r"))
        return run_checks(tables, [c for c in DECLARED_CHECKS if c.model in tables]).select(*KEY, "failures").unionByName(of_staged)

    def _deliver(self, rows: DataFrame, note: str) -> None:
        if self.reports.position(note) is not None:
            return
        new = staging.stage_listings(rows)
        tables = {self.months: merge_listing_months(self.months, new, note), self.counts: self._count(new, note)}
        sides = []
        for back, sign in ((0, 1), (1, -1)):
            some = [t.read(at - back, t.changed_buckets(at - 1, at)) for t, at in tables.items()]
            sides.append(self._failures(*some).withColumn("failures", sign * F.col("failures")))
        by_check = lambda df: {tuple(r[c] for c in KEY): r.failures for r in df.collect()}
        change = by_check(sides[0].unionByName(sides[1]).groupBy(*KEY).agg(F.sum("failures").alias("failures")))
        before = by_check(self.reports.read())
        if not before:
            change |= by_check(run_checks(self.lookups, [c for c in DECLARED_CHECKS if c.model in LOOKUP_MODELS]))
        after = [(*key, before.get(key, 0) + change.get(key, 0), change.get(key, 0)) for key in before | change]
        self.reports.replace(self.spark.createDataFrame(after, self.reports.schema), set(range(self.reports.buckets)), note)

    def run(self, rows: DataFrame) -> None:
        self.open(rows)
        run_batches(staged_inputs(rows), persisted(each_delivery(self._deliver)), self.checkpoint)

    def open(self, rows: DataFrame) -> None:
        """The kept listing-months, with the types that these rows lead to."""
        schema = staging.stage_listings(rows).schema
        self.months = SegmentedTable(
            self.spark, f"{self.root}/silver/listing_months_checked", schema, history.LISTING_KEY, self.buckets, month="month_year"
        )

    def result(self) -> DataFrame:
        """The reports of all deliveries."""
        reports = [
            self.reports.read(i).select(
                F.lit(note).cast("timestamp").alias("delivered_at"), *KEY, "failures", "new_failures", (F.col("failures") == 0).alias("passed")
            )
            for i, (note, _) in enumerate(self.reports.states())
        ]
        empty = self.reports.read(buckets=()).select(F.lit(None).cast("timestamp").alias("delivered_at"), "*", F.lit(True).alias("passed"))
        return reduce(DataFrame.unionByName, reports, empty)

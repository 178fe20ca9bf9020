"""The clean layer stored by month, of which a delivery rewrites only the months it adds lines to.

Each delivery writes the months that gain lines into a folder of its own, and a log of what it did
to them. The log tells where a month's current rows lie: with the latest delivery that names it. So
nothing is overwritten, readers never see half a delivery, and one submitted again is skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salesdeck.functions import money
from salesdeck.operators.clean import clean_order_lines
from salesdeck.operators.master import master_lines_without_voucher
from salesdeck.operators.reports import MONTHLY
from salesdeck.schemas import ORDER_EXPORT
from salesdeck.streaming.state import BatchTables

UNDATED = "undated"
LOG = "batch_no int, month string, new_lines long, stored_lines long, gmv_before decimal(38,2), gmv_after decimal(38,2), part string"


def by_month(new: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The lines of both with their ``month``; stored ones lie apart by month already, so only new ones are shuffled."""
    month = F.coalesce("year_month", F.lit(UNDATED))
    rows = new.withColumn("month", month).repartition("month")
    return rows if stored is None else rows.unionByName(stored.withColumn("month", month))


class MonthlyLayer:
    """Clean order lines under ``root``, each month (and the undated lines) apart."""

    def __init__(self, spark: SparkSession, root: str, catalog: DataFrame, channels: DataFrame, exclusions: DataFrame):
        self.spark, self.tables = spark, BatchTables(spark, root)
        self.catalog, self.channels, self.exclusions = catalog, channels, exclusions

    def log(self) -> DataFrame:
        """What every delivery did to each month it added lines to."""
        return self.tables.read("log", self.spark.createDataFrame([], LOG).schema)

    def current(self) -> list[tuple[str, str, object]]:
        """(month, folder, GMV) of every stored month: one row for each month."""
        newest = Window.partitionBy("month").orderBy(F.desc("batch_no"))
        rows = self.log().withColumn("place", F.row_number().over(newest)).where("place = 1").collect()
        return [(r["month"], f"{r['part']}/month={r['month']}", r["gmv_after"]) for r in rows]

    def read(self, *months: str) -> DataFrame:
        """The clean lines of the given months, or of all; only their folders are read."""
        folders = [folder for month, folder, _ in self.current() if not months or month in months]
        empty = clean_order_lines(self.spark.createDataFrame([], ORDER_EXPORT), self.catalog, self.exclusions)
        return self.spark.read.schema(empty.schema).parquet(*folders) if folders else empty

    def deliver(self, batch_no: int, orders: DataFrame) -> bool:
        """Add a delivery of the order export; False if it was added before.

        A line id that is already stored adds nothing, in whatever month it lies.
        """
        t = self.tables
        attempt = t.begin(batch_no)
        if attempt is None:
            return False
        cleaned = clean_order_lines(orders, self.catalog, self.exclusions)
        known = t.read("ids", cleaned.select("order_item_id").schema)
        new = t.write("new", batch_no, attempt, cleaned.join(known, "order_item_id", "left_anti").select(cleaned.columns))
        t.write("ids", batch_no, attempt, new.select("order_item_id"))

        month = F.coalesce("year_month", F.lit(UNDATED))
        gained = {r["month"]: r["n"] for r in new.groupBy(month.alias("month")).agg(F.count("*").alias("n")).collect()}
        stored = [(m, folder, gmv) for m, folder, gmv in self.current() if m in gained]
        part = f"{t.root}/months/b={batch_no:012d}-{attempt}"
        lines = self.spark.read.schema(new.schema).parquet(*[folder for _, folder, _ in stored]) if stored else None
        if gained:
            by_month(new, lines).write.partitionBy("month").parquet(part)
        written = self.spark.read.schema(new.schema).parquet(*[f"{part}/month={m}" for m in gained]) if gained else new
        lines = written.groupBy(month.alias("month")).agg(F.count("*").alias("stored_lines"))
        trend = MONTHLY.aggregate(master_lines_without_voucher(written, self.catalog, self.channels)).select(
            F.col("year_month").alias("month"), F.col("gross_gmv").alias("gmv_after")
        )
        earlier = {m: gmv for m, _, gmv in stored}
        before = self.spark.createDataFrame([(m, n, earlier.get(m)) for m, n in gained.items()], "month string, new_lines long, gmv_before decimal(38,2)")
        nothing = F.lit(0).cast("decimal(38,2)")
        log = before.join(lines, "month").join(trend, "month", "left").select(
            F.lit(batch_no).alias("batch_no"), "month", "new_lines", "stored_lines",
            F.coalesce("gmv_before", nothing).alias("gmv_before"), F.coalesce(money("gmv_after"), nothing).alias("gmv_after"), F.lit(part).alias("part"),
        )
        t.write("log", batch_no, attempt, log)
        t.commit(batch_no, attempt)
        return True

    def restatements(self) -> DataFrame:
        """How each delivery changed the GMV of the months it added lines to."""
        return self.log().where(F.col("month") != UNDATED).select(
            "batch_no", F.col("month").alias("year_month"), "new_lines", "stored_lines", "gmv_before", "gmv_after"
        )

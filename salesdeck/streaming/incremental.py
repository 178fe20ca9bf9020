"""One streaming job over the order export (and optionally the voucher export).

Per micro-batch (``foreachBatch``):

1. **Clean lines.** The stream is united with its own de-duplicated line ids (one source,
   read once), so a batch brings its rows and the ids never seen before; Spark's state
   store holds one entry per id, on disk. A new id's line is its row with the smallest
   ``export_row`` in that batch. Each id is emitted once and never retracted; the state
   survives restarts with the checkpoint.
2. **Reports.** Each report is a ``Rollup`` with running totals: the last batch's totals
   plus the new lines give the next ones. Exact distinct counts grow by the (keys, value)
   pairs not seen before. A late line simply adds to its own month, channel or product;
   nothing is dropped for age.
3. **Vouchers.** Redemptions and canceled orders are stored as they arrive; a
   redemption turns orphan when its order's canceled line arrives, in either order.
4. **Quality counters** are running totals too.

Everything a batch writes becomes visible only when the batch commits (see
``BatchTables``), so a restart neither loses nor repeats lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from salesdeck.operators.clean import clean_columns, dedupe_order_items
from salesdeck.operators.master import master_lines_without_voucher
from salesdeck.operators.quality import COUNTERS
from salesdeck.operators.reports import CHANNEL, KPI, MONTHLY, PRODUCT, Rollup
from salesdeck.schemas import ORDER_EXPORT, VOUCHER_USAGE
from salesdeck.streaming.state import BatchTables

# Reports kept current by the stream, by name.
STREAM_ROLLUPS: dict[str, Rollup] = {
    "kpi_summary": KPI,
    "monthly_trend": MONTHLY,
    "channel_performance": CHANNEL,
    "product_performance": PRODUCT,
}

ORDER_COLUMNS = [f.name for f in ORDER_EXPORT.fields]
VOUCHER_COLUMNS = [f.name for f in VOUCHER_USAGE.fields]
_ALL_COLUMNS = ORDER_COLUMNS + [c for c in VOUCHER_COLUMNS if c not in ORDER_COLUMNS]
_TYPES = {f.name: f.dataType for f in list(ORDER_EXPORT.fields) + list(VOUCHER_USAGE.fields)}

# The line ids seen so far grow with the export for ever, so they lie on the executors' disks. Spark's
# default store holds them in memory and copies all of them for every batch.
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

_QUALITY_PARTS = [
    "raw_order_rows", "clean_rows", "unparseable_dates", "blank_sku_rows", "ghost_sku_rows",
    "excluded_rows", "canceled_rows", "reversal_rows", "orphan_vouchers",
]


def tagged(df: DataFrame, kind: str) -> DataFrame:
    """Rows of one export in the shared stream layout, tagged with their kind."""
    return df.select(
        F.lit(kind).alias("_kind"),
        *[(F.col(c) if c in df.columns else F.lit(None)).cast(_TYPES[c]).alias(c) for c in _ALL_COLUMNS],
    )


def combined_stream(orders: DataFrame, vouchers: DataFrame | None = None) -> DataFrame:
    """Order rows, the line ids that appear for the first time and voucher rows as one stream,
    so that a batch holds all three."""
    new_ids = orders.select("order_item_id").dropDuplicates()
    out = tagged(orders, "order").unionByName(tagged(new_ids, "new_id"))
    return out if vouchers is None else out.unionByName(tagged(vouchers, "voucher"))


def first_arrivals(batch: DataFrame) -> DataFrame:
    """The order rows of a batch of ``combined_stream`` that are the first of their line id."""
    rows = dedupe_order_items(batch.where("_kind = 'order'").select(ORDER_COLUMNS)).alias("o")
    new_ids = batch.where("_kind = 'new_id'").select("order_item_id").alias("n")
    return rows.join(new_ids, F.col("o.order_item_id").eqNullSafe(F.col("n.order_item_id")), "left_semi")


class OrderStreamJob:
    """The state and the per-batch logic of the incremental reporting stream."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        catalog: DataFrame,
        channels: DataFrame,
        exclusions: DataFrame,
        reports: Iterable[str] = (),
        vouchers: bool = False,
        quality: bool = False,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = BatchTables(spark, self.root)
        self.catalog, self.channels, self.exclusions = catalog, channels, exclusions
        self.reports = list(reports)
        self.vouchers = vouchers or quality
        self.quality = quality

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the kept tables and commit it."""
        attempt = self.tables.begin(batch_id)
        if attempt is None:
            return
        # Several tables are written from the batch; without this each would step through the state again.
        batch.persist()
        try:
            self._merge(batch, batch_id, attempt)
        finally:
            batch.unpersist()

    def _merge(self, batch: DataFrame, batch_id: int, attempt: str) -> None:
        t, pending = self.tables, (batch_id, attempt)
        new_lines = t.write("clean", batch_id, attempt, clean_columns(first_arrivals(batch), self.catalog, self.exclusions))

        if self.reports:
            master = master_lines_without_voucher(new_lines, self.catalog, self.channels)
            for name in self.reports:
                self._update_rollup(name, STREAM_ROLLUPS[name], master, batch_id, attempt)

        orphaned = None
        if self.vouchers:
            orphaned = self._update_vouchers(batch, new_lines, batch_id, attempt, pending)
        if self.quality:
            self._update_quality(batch.where("_kind = 'order'"), new_lines, orphaned, batch_id, attempt)
        t.commit(batch_id, attempt)

    def _update_rollup(self, name, rollup: Rollup, master, batch_id, attempt) -> None:
        t = self.tables
        new_pairs = {}
        for d, _ in rollup.distinct:
            pairs = rollup.pairs(master, d)
            seen = t.read(f"{name}__{d}", pairs.schema)
            new_pairs[d] = t.write(f"{name}__{d}", batch_id, attempt, pairs.join(seen, [*rollup.keys, "value"], "left_anti"))
        totals = rollup.add_lines(t.latest(f"{name}__totals"), master, new_pairs)
        t.write(name, batch_id, attempt, rollup.publish(t.write(f"{name}__totals", batch_id, attempt, totals)))

    def _update_vouchers(self, batch, new_lines, batch_id, attempt, pending) -> DataFrame:
        t = self.tables
        vouchers = batch.where(F.col("_kind") == "voucher").select(VOUCHER_COLUMNS)
        old_vouchers = t.read("vouchers", vouchers.schema)
        new_vouchers = t.write("vouchers", batch_id, attempt, vouchers)
        canceled = (
            new_lines.where(F.col("is_canceled") & F.col("order_id").isNotNull()).select("order_id").distinct()
        )
        seen_canceled = t.read("canceled", canceled.schema)
        new_canceled = t.write(
            "canceled", batch_id, attempt, canceled.join(seen_canceled, "order_id", "left_anti")
        )
        all_canceled = t.read("canceled", canceled.schema, pending)
        orphaned = (
            new_vouchers.join(all_canceled, "order_id", "left_semi").select("export_row")
            .unionByName(old_vouchers.join(new_canceled, "order_id", "left_semi").select("export_row"))
        )
        return t.write("orphaned", batch_id, attempt, orphaned)

    def _update_quality(self, orders, new_lines, orphaned, batch_id, attempt) -> None:
        t = self.tables
        raw = orders.select(F.lit("raw").alias("_src"))
        lines = new_lines.select(
            F.lit("clean").alias("_src"),
            F.col("created_ts").isNull().alias("bad_date"),
            "is_blank_sku", "is_ghost_sku", "is_excluded", "is_canceled", "is_reversal",
        )
        orphans = orphaned.select(F.lit("orphan").alias("_src"))
        stacked = raw.unionByName(lines, allowMissingColumns=True).unionByName(orphans, allowMissingColumns=True)
        src = F.col("_src")
        counts = stacked.agg(
            F.count_if(src == "raw").alias("raw_order_rows"),
            F.count_if(src == "clean").alias("clean_rows"),
            F.count_if(F.col("bad_date")).alias("unparseable_dates"),
            F.count_if(F.col("is_blank_sku")).alias("blank_sku_rows"),
            F.count_if(F.col("is_ghost_sku")).alias("ghost_sku_rows"),
            F.count_if(F.col("is_excluded")).alias("excluded_rows"),
            F.count_if(F.col("is_canceled")).alias("canceled_rows"),
            F.count_if(F.col("is_reversal")).alias("reversal_rows"),
            F.count_if(src == "orphan").alias("orphan_vouchers"),
        )
        before = t.latest("data_quality__totals")
        both = counts if before is None else counts.unionByName(before)
        sums = t.write("data_quality__totals", batch_id, attempt, both.agg(*[F.sum(c).alias(c) for c in _QUALITY_PARTS]))
        dq = sums.withColumn("duplicates_dropped", F.col("raw_order_rows") - F.col("clean_rows")).select(
            *[F.col(c).cast("bigint") for c in COUNTERS]
        )
        t.write("data_quality", batch_id, attempt, dq)


def start_order_stream(
    job: OrderStreamJob, orders: DataFrame, vouchers: DataFrame | None = None, available_now: bool = False
) -> StreamingQuery:
    """Start the stream; its progress and the kept tables live under ``job.root``.

    Line ids are kept in RocksDB unless the session names another state store. A stream that goes on
    from an earlier checkpoint stays with the store it began with.
    """
    stream = combined_stream(orders, vouchers if job.vouchers else None)
    writer = stream.writeStream.foreachBatch(job.process).option("checkpointLocation", f"{job.root}/_checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    conf = stream.sparkSession.conf
    if conf.get(STATE_STORE, None) is not None:
        return writer.start()
    # A query takes the session's settings over when it starts.
    conf.set(STATE_STORE, DISK_STORE)
    try:
        return writer.start()
    finally:
        conf.unset(STATE_STORE)


def read_result(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A result kept by a stream: ``clean``, a report name, ``data_quality`` or ``voucher_orphans``."""
    t = BatchTables(spark, root)
    if name == "clean":
        parts = [f"{t.root}/clean/b={b:012d}-{a}" for b, a in sorted(t.committed().items())]
        return spark.read.parquet(*parts)
    if name == "voucher_orphans":
        vouchers = spark.read.parquet(*[f"{t.root}/vouchers/b={b:012d}-{a}" for b, a in sorted(t.committed().items())])
        orphaned = spark.read.parquet(
            *[f"{t.root}/orphaned/b={b:012d}-{a}" for b, a in sorted(t.committed().items())]
        ).withColumn("orphan_voucher", F.lit(True))
        flagged = vouchers.join(orphaned, "export_row", "left")
        return flagged.select(
            "export_row", "voucher_id", "order_id", F.coalesce("orphan_voucher", F.lit(False)).alias("orphan_voucher")
        )
    b, a = max(t.committed().items())
    return spark.read.parquet(f"{t.root}/{name}/b={b:012d}-{a}")

"""The reporting run: layers, six reports, quality counters, files and the dashboard document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesdeck.operators import master as master_ops
from salesdeck.operators import lineage, publish, quality, reports
from salesdeck.operators.clean import clean_order_lines, quarantine_rejected_lines
from salesdeck.operators.compare import compare_figures
from salesdeck.operators.vouchers import clean_vouchers
from salesdeck.plans.layers import clean_layer, exports, master_layer, written_clean_layer
from salesdeck.schemas import RUN_INPUTS
from salesdeck.sources import read_exports
from salesdeck.session import new_work_dir
from salesdeck.sources.layers import (
    commit_run,
    latest_run,
    new_run_id,
    read_csv,
    read_layer,
    run_folder,
    save_layer,
    write_csv,
    write_scratch,
)
from salesdeck.sources.runs import StoredRuns


def six_reports(master: DataFrame, traffic: DataFrame) -> dict[str, DataFrame]:
    """The six dashboard reports of one master layer."""
    return {
        "kpi_summary": reports.kpi_summary(master),
        "monthly_trend": reports.monthly_trend(master),
        "product_performance": reports.product_performance(master),
        "channel_performance": reports.channel_performance(master),
        "promotion_effect": reports.promotion_effect(master),
        "conversion_funnel": reports.conversion_funnel(traffic, master),
    }


def reports_long_form(tables: dict[str, DataFrame]) -> DataFrame:
    """All reports stacked in long form."""
    parts = [publish.long_form(tables[name], name) for name in publish.REPORT_LAYOUT]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Master columns any report reads; the materialised copy keeps only these.
REPORT_INPUT_COLUMNS = [
    "order_item_id", "order_id", "customer_id", "channel_id", "sku", "item_name", "quantity", "promo_label",
    "export_row", "date", "year_month", "is_sale", "is_counted", "line_gmv", "category",
    "channel_name", "is_own_store_bool", "line_commission", "line_net_revenue",
    "line_gross_profit", "line_contribution_margin",
]


def materialised_master(spark: SparkSession, folder: str) -> DataFrame:
    """The master columns the reports read, written once to the shared work folder.

    Six reports read it; the written table cuts the lineage so the export is parsed,
    de-duplicated and joined once rather than once per report, and a lost executor
    costs a re-read of the table rather than a recomputation of the layers.
    """
    return write_scratch(master_layer(spark, folder).select(REPORT_INPUT_COLUMNS), new_work_dir(spark, "master"))


def build_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six report tables of one run and return them in long form (report, row_key, metric, value)."""
    traffic = exports(spark, folder, "traffic_funnel")["traffic_funnel"]
    root, run_id = new_work_dir(spark, "report_tables"), new_run_id()
    written = write_report_tables(six_reports(materialised_master(spark, folder), traffic), run_folder(root, run_id))
    commit_run(spark, root, run_id)
    return reports_long_form(written)


def in_publication_order(name: str, df: DataFrame) -> DataFrame:
    """A report's rows in the order in which they are published.

    The product report may be large, so it keeps its sorted partitions as ordered part files;
    the others go into one file.
    """
    order = publish.publication_order(name)
    if not order:
        return df
    return df.orderBy(*order) if name == "product_performance" else df.repartition(1).sortWithinPartitions(*order)


def write_report_tables(tables: dict[str, DataFrame], run_dir: str) -> dict[str, DataFrame]:
    """Write each report, rows in publication order, as a Parquet table of the run and read it back."""
    return {name: write_scratch(in_publication_order(name, df), f"{run_dir}/{name}") for name, df in tables.items()}


def write_clean_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the clean layer to a new layer root and return what reads back."""
    root = new_work_dir(spark, "clean_layer")
    save_layer(clean_layer(spark, folder), root)
    return read_layer(spark, root)


def write_master_layer(spark: SparkSession, folder: str) -> DataFrame:
    """Persist the master layer to a new layer root and return what reads back."""
    root = new_work_dir(spark, "master_layer")
    save_layer(master_layer(spark, folder, written_clean_layer(spark, folder)), root)
    return read_layer(spark, root)


def write_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write the clean lines that do not count, with every reason, to a table of their own and read it back."""
    root = new_work_dir(spark, "quarantine")
    save_layer(quarantine_rejected_lines(clean_layer(spark, folder)), root)
    return read_layer(spark, root)


def write_report_files(tables: dict[str, DataFrame], run_dir: str) -> None:
    """One headered CSV folder per report, rows in publication order.

    Every fractional value is rounded half-even to 2 places.
    """
    for name, df in tables.items():
        rounded = df.select(
            *[
                F.bround(F.col(f.name), 2).cast(f.dataType).alias(f.name)
                if f.dataType.typeName() in ("double", "decimal")
                else F.col(f.name)
                for f in df.schema.fields
            ]
        )
        write_csv(in_publication_order(name, rounded), f"{run_dir}/reports/{name}")


def read_report_files(spark: SparkSession, run_dir: str, schemas: dict[str, object]) -> dict[str, DataFrame]:
    """The report CSVs of a run, typed by the given schemas."""
    return {name: read_csv(spark, f"{run_dir}/reports/{name}", schema) for name, schema in schemas.items()}


def write_document(lines: DataFrame, path: str) -> None:
    """Write the ordered document lines as one text file."""
    lines.repartition(1).sortWithinPartitions("sec", "part", "pos").select("line").write.mode("errorifexists").text(path)


def read_document(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Parse the dashboard document back into one row of sections."""
    return spark.read.option("multiLine", True).schema(schema).json(path)


def report_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six report CSVs of the folder's exports and return them read back in long form."""
    traffic = exports(spark, folder, "traffic_funnel")["traffic_funnel"]
    tables = six_reports(materialised_master(spark, folder), traffic)
    root = new_work_dir(spark, "reports")
    run_id = new_run_id()
    write_report_files(tables, run_folder(root, run_id))
    commit_run(spark, root, run_id)
    back = read_report_files(spark, latest_run(spark, root), {n: t.schema for n, t in tables.items()})
    return reports_long_form(back)


def dashboard_payload(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dashboard JSON document and return it read back and flattened."""
    t = exports(spark, folder, "order_export", "traffic_funnel")
    lines = write_scratch(clean_layer(spark, folder), new_work_dir(spark, "clean"))
    master = write_scratch(master_layer(spark, folder, lines).select(REPORT_INPUT_COLUMNS), new_work_dir(spark, "master"))
    tables = six_reports(master, t["traffic_funnel"])
    flagged = clean_vouchers(exports(spark, folder, "voucher_usage")["voucher_usage"], lines)
    dq = write_scratch(quality.data_quality(t["order_export"], lines, flagged), new_work_dir(spark, "counters"))
    root = new_work_dir(spark, "dashboard")
    run_id = new_run_id()
    path = f"{run_folder(root, run_id)}/dashboard_data"
    write_document(publish.document_lines(tables, dq), path)
    commit_run(spark, root, run_id)
    return publish.flatten_document(read_document(spark, f"{latest_run(spark, root)}/dashboard_data", publish.document_schema(tables, dq)))


def run_reporting_to(spark: SparkSession, folder: str, out_root: str) -> tuple[str, dict]:
    """The whole batch job, publishing every output of one run under ``out_root``.

    All six inputs are read and schema-checked before anything is written. The run
    writes the clean and master layers, the six report CSVs, the quality counters
    and the dashboard document into its own run folder, then commits it; readers of
    ``out_root`` see either the previous run or this one, never a mixture. Returns
    the run folder and the schemas of the six reports.
    """
    return run_over(read_exports(spark, folder, RUN_INPUTS, validate=True), out_root)


def run_over(t: dict[str, DataFrame], out_root: str) -> tuple[str, dict]:
    """As ``run_reporting_to``, over exports that are already read, by name."""
    spark = t["order_export"].sparkSession
    run_id = new_run_id()
    run_dir = run_folder(out_root, run_id)

    clean = write_scratch(clean_order_lines(t["order_export"], t["product_catalog"], t["exclusion_list"]), f"{run_dir}/clean")

    flagged = clean_vouchers(t["voucher_usage"], clean)
    master = write_scratch(
        master_ops.build_master_lines(clean, t["product_catalog"], t["channel_master"], t["voucher_usage"]), f"{run_dir}/master"
    )

    tables = six_reports(master, t["traffic_funnel"])
    schemas = {name: df.schema for name, df in tables.items()}
    write_report_files(tables, run_dir)
    # The document is built from the written files, so no report is computed twice.
    tables = read_report_files(spark, run_dir, schemas)
    dq = quality.data_quality(t["order_export"], clean, flagged)
    write_csv(dq, f"{run_dir}/data_quality")
    dq = read_csv(spark, f"{run_dir}/data_quality", quality_schema())
    write_document(publish.document_lines(tables, dq), f"{run_dir}/dashboard_data")
    commit_run(spark, out_root, run_id)
    return run_dir, schemas


def run_reporting(spark: SparkSession, folder: str) -> DataFrame:
    """Run the batch job into a new output root and return its published numbers.

    The rows are the long-form reports read back from the run's CSV files, followed
    by the nine quality counters.
    """
    out_root = new_work_dir(spark, "reporting")
    _, schemas = run_reporting_to(spark, folder, out_root)
    return run_figures(spark, latest_run(spark, out_root), schemas)


def run_figures(spark: SparkSession, run_dir: str, schemas: dict) -> DataFrame:
    """The published figures of a stored run in long form, quality counters included."""
    back = read_report_files(spark, run_dir, schemas)
    dq = read_csv(spark, f"{run_dir}/data_quality", quality_schema())
    return reports_long_form(back).unionByName(publish.quality_long_form(dq))


def compare_runs(earlier: dict[str, DataFrame], later: dict[str, DataFrame]) -> DataFrame:
    """Run the batch job over two states of the exports and compare all figures that it publishes."""
    spark = later["order_export"].sparkSession
    out_root = new_work_dir(spark, "compared-runs")
    return compare_figures(*[run_figures(spark, *run_over(t, out_root)) for t in (earlier, later)])


def store_layers(runs: StoredRuns, run_id: str, t: dict[str, DataFrame]) -> None:
    """Store the clean and the master layer of one run, and finish it."""
    clean = runs.save(run_id, "clean", clean_order_lines(t["order_export"], t["product_catalog"], t["exclusion_list"]))
    runs.save(run_id, "master", master_ops.build_master_lines(clean, t["product_catalog"], t["channel_master"], t["voucher_usage"]))
    runs.finish(run_id)


def trace_report_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The report rows that every exported order row feeds, with the amount it adds."""
    return lineage.trace_report_lines(exports(spark, folder, "order_export")["order_export"], materialised_master(spark, folder))


def quality_schema() -> T.StructType:
    """Schema of the stored quality counters."""
    return T.StructType([T.StructField(c, T.LongType()) for c in quality.COUNTERS])


# Each check by name: two sums that agree unless keys are missing or dimensions list one twice.
CHECKS = [
    ("gmv_monthly", "kpi_summary.gross_gmv", "monthly_trend.gross_gmv"),
    ("gmv_product", "kpi_summary.gross_gmv", "product_performance.gross_gmv"),
    ("gmv_promotion", "kpi_summary.gross_gmv", "promotion_effect.gmv"),
    ("units_monthly", "kpi_summary.units_sold", "monthly_trend.units"),
    ("commission_channel", "kpi_summary.commission_paid", "channel_performance.commission"),
    ("net_revenue_channel", "kpi_summary.net_revenue", "channel_performance.net_revenue"),
    ("margin_channel", "kpi_summary.contribution_margin", "channel_performance.contribution_margin"),
    ("margin_identity", "kpi_summary.contribution_margin", "kpi_summary.profit_less_commission"),
    ("master_rows", "layers.master_rows", "layers.clean_rows"),
]


def unrounded_reports(master: DataFrame) -> dict[str, DataFrame]:
    """The sums behind the reports, one row per report row, before rounding."""
    rollups = {"monthly_trend": reports.MONTHLY, "product_performance": reports.PRODUCT, "channel_performance": reports.CHANNEL}
    kpi = reports.KPI.partial(master).withColumn("profit_less_commission", F.col("gross_profit") - F.col("commission_paid"))
    rows = master.agg(F.count(F.lit(1)).alias("master_rows"), F.count_distinct("order_item_id").alias("clean_rows"))
    sums = {name: rollup.partial(master).where(rollup.keep() if rollup.keep else F.lit(True)) for name, rollup in rollups.items()}
    return sums | {"kpi_summary": kpi, "promotion_effect": reports.order_rollup(master), "layers": rows}


def reconcile(sums: dict[str, DataFrame]) -> DataFrame:
    """Compare the reports' unrounded sums: ``check, left_value, right_value, holds``.

    Every report is added up by itself, so an error in one shows as a check that does not hold.
    """
    stacked = None
    for name, df in sums.items():
        used = [(check, side, x.split(".")[1]) for check, *both in CHECKS for side, x in zip(("left", "right"), both, strict=True) if x.startswith(f"{name}.")]
        added = df.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,8)").alias(c) for c in sorted({c for _, _, c in used})])
        rows = added.select(F.inline(F.array(*[F.struct(F.lit(check).alias("check"), F.lit(side).alias("side"), F.col(c).alias("v")) for check, side, c in used])))
        stacked = rows if stacked is None else stacked.unionByName(rows)
    folded = stacked.groupBy("check").agg(*[F.sum(F.when(F.col("side") == side, F.col("v"))).alias(side) for side in ("left", "right")])
    return folded.select(
        "check",
        F.bround("left", 2).cast("decimal(38,2)").alias("left_value"),
        F.bround("right", 2).cast("decimal(38,2)").alias("right_value"),
        (F.col("left") == F.col("right")).alias("holds"),
    )


def reconcile_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Identities between the reports and the layers, each with both sides and whether it holds.

    Dirty dimensions or null keys may break an identity; the job reports it.
    """
    return reconcile(unrounded_reports(materialised_master(spark, folder)))

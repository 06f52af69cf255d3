"""Reported sales against the billing system, and the tax flag against the bills."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.parsing import false_if_null
from ledgerlens.operators.repaired import session_day
from ledgerlens.params import DEFAULTS, SALE, Params


def invoice_reconciliation(repaired: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Event ids whose reported sales and billed lines do not agree, and why.

    Both sides are stacked and added up in one aggregation, so the many rows without an event id shrink to one row before
    the shuffle. Copies of an invoice line count once. Expected revenue is units times the base price of the product.
    """
    zero, none = F.lit(0).cast("bigint"), F.lit(0.0)
    price = F.coalesce(F.col("base_price"), none)
    sales = repaired.filter(F.col("event_type") == SALE).join(products.select("product_id", "base_price"), "product_id", "left").select(
        "event_id", F.lit(1).alias("_sales"), F.lit(0).alias("_lines"), F.coalesce("units_sold", zero).alias("_reported"),
        zero.alias("_billed"), (F.coalesce("units_sold", zero) * price).alias("_expected"), none.alias("_revenue"),
    )
    lines = invoices.dropDuplicates(["invoice_line_id"]).select(
        "event_id", F.lit(0).alias("_sales"), F.lit(1).alias("_lines"), zero.alias("_reported"),
        F.coalesce(F.col("units_billed").cast("bigint"), zero).alias("_billed"), none.alias("_expected"), F.coalesce("revenue", none).alias("_revenue"),
    )
    totals = sales.unionByName(lines).groupBy("event_id").agg(
        F.sum("_sales").alias("_sales"), F.sum("_lines").alias("_lines"),
        F.sum("_reported").alias("units_reported"), F.sum("_billed").alias("units_billed"),
        F.sum("_expected").alias("revenue_expected"), F.sum("_revenue").alias("revenue_billed"),
    )
    status = (
        F.when(F.col("event_id").isNull(), "no_id")
        .when(F.col("_lines") == 0, "not_billed")
        .when(F.col("_sales") == 0, "not_reported")
        .when(F.col("units_reported") != F.col("units_billed"), "units_differ")
        .when(F.round("revenue_expected", 6) != F.round("revenue_billed", 6), "revenue_differs")
    )
    return totals.withColumn("status", status).filter(F.col("status").isNotNull()).select(
        "event_id", "status", "units_reported", "units_billed", "revenue_expected", "revenue_billed"
    )


def taxed_sales_audit(bronze: DataFrame, invoices: DataFrame, cohorts: DataFrame, params: Params = DEFAULTS) -> DataFrame:
    """Sales of XML-feed products that carry tax in their quantity, or are flagged for it, with a verdict on the flag.

    The bills decide: a sale is taxed if its quantity is what was billed plus tax, rounded down, and not what was billed.
    ``verdict`` is a ``hit``, ``missed``, a ``false_alarm``, or ``unbilled`` if no bill tells. Copies of an invoice line
    count once. ``cohorts`` are the products' feed formats and suppliers.
    """
    billed = (
        invoices.filter(F.col("event_id").isNotNull() & F.col("units_billed").isNotNull())
        .dropDuplicates(["invoice_line_id"])
        .groupBy("event_id")
        .agg(F.sum(F.col("units_billed").cast("bigint")).alias("units_billed"))
    )
    xml = cohorts.filter("sftp_xml").select("product_id", "supplier_id").dropDuplicates(["product_id"])
    sales = bronze.filter(F.col("event_type") == SALE).select("event_id", "node_id", "product_id", "units_sold", "flag_gst_drift")
    sales = sales.join(xml, "product_id").join(billed, "event_id", "left")
    rate = F.lit(str(params.gst_rate)).cast("decimal(9,6)")  # exact, so that whole products are not rounded down
    with_tax = F.floor(F.col("units_billed").cast("decimal(20,0)") * rate)
    taxed = false_if_null((F.col("units_sold") != F.col("units_billed")) & (F.col("units_sold") == with_tax))
    verdict = (
        F.when(F.col("units_billed").isNull(), "unbilled")
        .when(F.col("_taxed") & F.col("flag_gst_drift"), "hit")
        .when(F.col("_taxed"), "missed")
        .otherwise("false_alarm")
    )
    return sales.withColumn("_taxed", taxed).filter(F.col("_taxed") | F.col("flag_gst_drift")).select(
        "event_id", "node_id", "product_id", "units_sold", "units_billed", "flag_gst_drift", verdict.alias("verdict"), "supplier_id"
    )


def tax_flag_accuracy(audit: DataFrame) -> DataFrame:
    """Precision and recall of the tax flag per supplier; NULL where there is nothing to divide by."""
    counts = audit.groupBy("supplier_id").agg(*[F.count_if(F.col("verdict") == v).alias(v) for v in ("hit", "false_alarm", "missed", "unbilled")])
    return counts.withColumns(
        {"precision": F.try_divide("hit", F.col("hit") + F.col("false_alarm")), "recall": F.try_divide("hit", F.col("hit") + F.col("missed"))}
    )


def settled_sales(repaired: DataFrame, invoices: DataFrame, products: DataFrame) -> DataFrame:
    """Every sale once, from its bill where there is one: its store, product, true day, quantity and amount.

    A line with an event id covers all reported sales with that id. A line without one covers one sale of the same store,
    product and day that is not covered yet: lines by number and sales by event id and units are paired in order. ``basis``
    tells what a row rests on: ``both``, the ``bill`` alone, or the ``scanner`` alone. Copies of a line count once.

    Reads the repaired events several times, so give it a written table.
    """
    spot = ["node_id", "product_id", "sale_date"]
    day = F.coalesce(session_day(F.col("session_id")), F.to_date("event_timestamp"))
    sales = repaired.filter(F.col("event_type") == SALE).select("event_id", "node_id", "product_id", day.alias("sale_date"), "units_sold")
    lines = invoices.dropDuplicates(["invoice_line_id"]).select(
        "event_id", "invoice_line_id", "node_id", "product_id", F.to_date("billed_at").alias("sale_date"), F.col("units_billed").cast("bigint").alias("units_billed"), "revenue"
    )
    named = lines.filter(F.col("event_id").isNotNull())
    reported = sales.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.max("units_sold").alias("units_sold"), F.lit(True).alias("_sold"))
    by_id = named.join(reported, "event_id", "left")

    place = F.row_number()
    open_lines = lines.filter(F.col("event_id").isNull()).drop("event_id").withColumn("_n", place.over(Window.partitionBy(*spot).orderBy("invoice_line_id")))
    uncovered = sales.join(named.select("event_id").distinct(), "event_id", "left_anti")
    uncovered = uncovered.withColumns({"_n": place.over(Window.partitionBy(*spot).orderBy("event_id", "units_sold")), "_sold": F.lit(True)})
    # Equal NULLs share a window but meet in no join, so a sale without a store or a day stays alone.
    by_spot = open_lines.join(uncovered, [*spot, "_n"], "full").drop("_n")

    units = F.coalesce("units_billed", "units_sold")
    basis = F.when(F.col("invoice_line_id").isNull(), "scanner").when(F.col("_sold"), "both").otherwise("bill")
    priced = by_id.unionByName(by_spot).join(products.select("product_id", "base_price").dropDuplicates(["product_id"]), "product_id", "left")
    return priced.select(
        "event_id", "invoice_line_id", *spot, units.alias("units"), F.coalesce("revenue", units * F.col("base_price")).alias("revenue"), basis.alias("basis")
    )

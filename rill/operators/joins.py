"""Joins: payment reconciliation and control values in force by arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rill.operators.scan import ordered_scan, running_last
from rill.operators.transforms import route


def _payments(orders: DataFrame) -> DataFrame:
    return orders.where((F.col("event_type") == "pay") & (F.col("tx_id") != ""))


def reconcile(orders: DataFrame, receipts: DataFrame, within: tuple[int, int] | None = None) -> DataFrame:
    """Every (payment, receipt) pair with equal transaction id.

    A payment is an order event of type ``pay``; the empty id never matches.
    ``within`` = (lo, hi) also requires ``lo <= receipt_time - pay_time <= hi``,
    which on streams lets watermarks drop old state.  Repeated rows give one
    output row per pair.  Spark picks the join strategy; AQE splits skewed ids.
    """
    pays = _payments(orders).select("order_id", "tx_id", F.col("event_time").alias("pay_time"))
    recs = receipts.where(F.col("tx_id") != "").select(
        "tx_id", F.col("event_time").alias("receipt_time"), "pay_channel")
    cond = [pays["tx_id"] == recs["tx_id"]]
    if within is not None:
        lo, hi = within
        delta = recs["receipt_time"] - pays["pay_time"]
        cond += [delta >= F.lit(lo), delta <= F.lit(hi)]
    joined = pays.join(recs, cond, "inner")
    return joined.select("order_id", pays["tx_id"], "pay_time", "receipt_time", "pay_channel")


def reconciliation_status(orders: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per transaction id: payment rows, receipt rows and a match status.

    Both sides are reduced by one grouped aggregate over their union; there is
    no join, so unmatched ids on either side cost nothing extra.
    """
    pays = _payments(orders).select("tx_id", F.lit(1).alias("_p"), F.lit(0).alias("_r"))
    recs = receipts.where(F.col("tx_id") != "").select("tx_id", F.lit(0).alias("_p"), F.lit(1).alias("_r"))
    counts = (pays.unionByName(recs).groupBy("tx_id")
              .agg(F.sum("_p").cast("bigint").alias("pays"), F.sum("_r").cast("bigint").alias("receipts")))
    status = route([((F.col("pays") > 0) & (F.col("receipts") > 0), "matched"),
                    (F.col("pays") > 0, "no_receipt")], "no_payment")
    return counts.withColumn("status", status)


def control_in_force(data: DataFrame, control: DataFrame, seq: str, value: str,
                     keep: Sequence[str], slice_rows: int | None = None) -> DataFrame:
    """Attach to each data row the control value with the largest smaller ``seq``.

    An as-of join on arrival order: data and control rows are merged into one
    sequence and the last control value so far is carried forward with a sliced
    ordered scan.  The control side may be any size; nothing is broadcast from it.
    """
    rows = data.select(seq, *keep, F.lit(None).cast("string").alias("_ctl"), F.lit(True).alias("_data"))
    ctl = control.select(seq, *[F.lit(None).alias(k) for k in keep],
                         F.col(value).cast("string").alias("_ctl"), F.lit(False).alias("_data"))
    merged = rows.unionByName(ctl, allowMissingColumns=False)
    scanned = ordered_scan(merged, [], [seq], {"control": running_last("_ctl")}, slice_rows=slice_rows)
    return scanned.where("_data").drop("_ctl", "_data")


def branch_of(control: Column, branches: Sequence[str], default: str) -> Column:
    """The branch named by the control value when it is exactly one of ``branches``."""
    return route([(control == F.lit(b), b) for b in branches], default)

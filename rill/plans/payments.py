"""Payment reconciliation jobs over the order log and the provider's receipts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.operators.joins import reconcile, reconciliation_status
from rill.sources.tables import order_log, receipt_log

# A receipt may come at most 20 minutes before or 1 hour after its payment.
RECEIPT_WINDOW_S = (-1200, 3600)


def payment_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every payment matched with its receipt by transaction id, with no time bound."""
    return reconcile(order_log(spark, base_dir), receipt_log(spark, base_dir))


def reconciliation_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per transaction id: payment rows, receipt rows and matched / no_receipt / no_payment."""
    return reconciliation_status(order_log(spark, base_dir), receipt_log(spark, base_dir))


def reconcile_within_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payments matched with receipts arriving 20 min before to 1 h after them."""
    return reconcile(order_log(spark, base_dir), receipt_log(spark, base_dir), within=RECEIPT_WINDOW_S)


PAYMENT_LIMIT_S = 900


def order_payment_timeouts(spark: SparkSession, base_dir: str, limit_s: int = PAYMENT_LIMIT_S) -> DataFrame:
    """Orders created but not paid within 15 minutes, with the time of their late payment if there is one.

    Time is up for an order once the log has reached a later time than its limit.
    """
    log = order_log(spark, base_dir)

    def first(event: str):
        return F.min(F.when(F.col("event_type") == event, F.col("event_time")))

    orders = log.groupBy("order_id").agg(first("create").alias("created_at"), first("pay").alias("paid_at"))
    due = F.col("created_at") + limit_s
    return orders.where((due < log.agg(F.max("event_time")).scalar()) & (F.col("paid_at").isNull() | (F.col("paid_at") > due)))


def unmatched_sides(report: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(payments without receipt, receipts without payment) from a status report."""
    return (report.where(F.col("status") == "no_receipt"), report.where(F.col("status") == "no_payment"))


PAYMENT_RECONCILIATION_SQL = """
SELECT o.order_id, o.tx_id, o.event_time AS pay_time, r.event_time AS receipt_time, r.pay_channel
FROM order_events o JOIN receipts r ON o.tx_id = r.tx_id
WHERE o.event_type = 'pay' AND o.tx_id <> ''
"""

RECONCILE_WITHIN_INTERVAL_SQL = PAYMENT_RECONCILIATION_SQL + """
  AND r.event_time - o.event_time BETWEEN -1200 AND 3600
"""

RECONCILIATION_REPORT_SQL = """
WITH u AS (
  SELECT tx_id, 1 AS p, 0 AS r FROM order_events WHERE event_type = 'pay' AND tx_id <> ''
  UNION ALL
  SELECT tx_id, 0, 1 FROM receipts WHERE tx_id <> '')
SELECT tx_id, sum(p)::BIGINT AS pays, sum(r)::BIGINT AS receipts,
       CASE WHEN sum(p) > 0 AND sum(r) > 0 THEN 'matched' WHEN sum(p) > 0 THEN 'no_receipt' ELSE 'no_payment' END
       AS status
FROM u GROUP BY tx_id
"""

ORDER_PAYMENT_TIMEOUTS_SQL = """
WITH o AS (
  SELECT order_id, min(event_time) FILTER (event_type = 'create') AS created_at,
         min(event_time) FILTER (event_type = 'pay') AS paid_at
  FROM order_events GROUP BY order_id)
SELECT * FROM o
WHERE created_at + 900 < (SELECT max(event_time) FROM order_events)
  AND (paid_at IS NULL OR paid_at > created_at + 900)
"""

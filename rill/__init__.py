"""rill: event-stream analytics as plain Spark DataFrame functions.

The library turns raw event data (click logs, sensor readings, payment logs,
text lines and queue messages) into the usual streaming analytics: word counts,
rolling per-key aggregates, page-view and unique-visitor metrics, payment
reconciliation, time, session and count windows, watermarks and late data,
stateful alerts, and delivery to queues, key-value stores and search indexes.

Every operator is a ``DataFrame -> DataFrame`` function that leaves planning,
execution and state storage to Spark.  Order-sensitive operators take an
explicit arrival-order column instead of relying on row order.
"""

__version__ = "0.1.0"

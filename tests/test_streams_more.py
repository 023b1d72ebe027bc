"""Streaming forms against their batch results."""

from __future__ import annotations

import os
import shutil
from rill.sources.files import ORDER_LOG_SCHEMA, RECEIPT_LOG_SCHEMA, read_records


def test_read_records_keeps_empty_ids(spark, tmp_path):
    # Made-up order and receipt lines for the test.
    (tmp_path / "orders.csv").write_text("1,create,,100\n1,pay,tx1,160\n2,pay,tx2,170\n")
    (tmp_path / "receipts.csv").write_text("tx1,wallet,162\ntx9,card,10\n")
    orders = read_records(spark, str(tmp_path / "orders.csv"), ORDER_LOG_SCHEMA)
    receipts = read_records(spark, str(tmp_path / "receipts.csv"), RECEIPT_LOG_SCHEMA)
    assert orders.where("tx_id = ''").count() == 1
    from rill.operators.joins import reconcile
    assert [tuple(r) for r in reconcile(orders, receipts).collect()] == [(1, "tx1", 160, 162, "wallet")]

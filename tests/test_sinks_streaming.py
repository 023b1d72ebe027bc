"""Writers (with stand-in file targets, so no server is needed) and streaming forms."""

from __future__ import annotations

import os
import shutil

import pytest

from rill.functions.text import space_tokens
from rill.plans import words
from rill.sinks import kv


def test_tokenizer_boundaries(spark):
    df = spark.createDataFrame([(" a  b  ",), ("",), ("  ",), ("x\ty",)], "line string")
    got = [r[0] for r in df.select(space_tokens("line")).collect()]
    assert got == [["", "a", "", "b"], [""], [], ["x\ty"]]


def test_failed_attempts_leave_no_records(tmp_path):
    from rill.sinks.writer import JsonLinesWriter
    folder = str(tmp_path / "drop")
    first = JsonLinesWriter(folder)
    first.open(3, 0)
    first.send([{"key": "a", "pos": 1}])
    first.close(RuntimeError("executor lost"))
    retry = JsonLinesWriter(folder)
    retry.open(3, 1)
    retry.send([{"key": "a", "pos": 1}, {"key": "a", "pos": 2}])
    retry.close(None)
    assert os.listdir(folder) == ["part-00003.jsonl"]
    with open(os.path.join(folder, "part-00003.jsonl"), encoding="utf-8") as fh:
        assert len(fh.readlines()) == 2


def test_comma_token_boundaries(spark):
    from rill.functions.text import comma_tokens
    df = spark.createDataFrame([("a,,\n",), ("a,b,,",), (",,",), ("",), ("x\r",)], "line string")
    got = [r[0] for r in df.select(comma_tokens("line")).collect()]
    assert got == [["a", "", "\n"], ["a", "b"], [], [""], ["x\r"]]


def test_rejected_document_fails_the_write():
    class Rejecting:
        def bulk(self, body):
            return {"errors": True, "items": [{"index": {"_id": "1", "status": 201}}, {"index": {"_id": "2", "error": "bad field"}}]}

    writer = kv.BulkIndexWriter(Rejecting)
    writer.open(0, 0)
    with pytest.raises(RuntimeError, match="1 of 2 documents were rejected; the first: bad field"):
        writer.send([{"index": "sensor", "doc_id": i, "doc": "{}"} for i in "12"])

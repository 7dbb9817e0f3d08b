"""File naming relative to a landing root, and reading real folders."""

import gzip
import os

import pytest

from ledgerline.sources import ndjson

CASES = [
    ("/data/landing", "file:/data/landing/cc/2027/01/a.json.gz", "cc/2027/01/a.json.gz"),
    ("/data/landing", "file:///data/landing/cc/a.json.gz", "cc/a.json.gz"),
    ("hdfs://nn:8020/data/landing", "hdfs://nn:8020/data/landing/x/y.gz", "x/y.gz"),
    ("s3a://bucket/landing/", "s3a://bucket/landing/2027/f.ndjson", "2027/f.ndjson"),
    ("/data/land ing", "file:/data/land%20ing/a+b.json", "a+b.json"),
]


def test_reads_nested_folder_with_spaces(spark, scratch):
    root = os.path.join(scratch, "land ing")
    os.makedirs(os.path.join(root, "a b"), exist_ok=True)
    with gzip.open(os.path.join(root, "a b", "f+1.ndjson.gz"), "wt") as fh:
        fh.write('{"x": 1}\n\n   \n{"x": 2}')
    rows = sorted(tuple(r) for r in ndjson.read_lines(spark, root).collect())
    assert rows == [("a b/f+1.ndjson", '{"x": 1}'), ("a b/f+1.ndjson", '{"x": 2}')]

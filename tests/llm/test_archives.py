"""Archive records survive writing and reading in small byte ranges."""

import hashlib

from loanscope.llm import warc
from loanscope.sources.sinks import work_dir

SCHEMA = "page_id long, url string, html string, path string"


def test_round_trip_with_revisits_and_odd_rows(spark):
    long = "<p>été</p>" * 40_000
    rows = [(3, "http://a/1", long, "x"), (1, "http://a/ü?q=1", long, None), (7, None, None, "y"), (8, "http://b", "", None),
            (9, "http://b/2", "short", None), (10, "http://b/3", "short", None), (11, "http://c", "é" * 50, None), (12, "http://c", "é" * 50, None)]
    rows += [(100 + i, f"http://d/{i}", f"page {i} " * 30, None) for i in range(200)]
    files = warc.write_archives(spark.createDataFrame(rows, SCHEMA), work_dir(spark, "archives"))
    read = {int(r.record_key): r for r in warc.read_archives(files, range_bytes=1_500).collect()}
    assert len(read) == len(rows)
    smallest = {}
    for key, _, html, _ in sorted(rows, key=lambda r: r[0]):
        data = (html or "").encode()
        first = smallest.setdefault(data, key) if len(data) >= 100 else key
        r = read[key]
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.record_type, r.refers_to_key) == (("response", None) if first == key else ("revisit", str(first)))
        assert r.payload == (data if first == key else None)


def test_no_pages_make_no_records(spark):
    files = warc.write_archives(spark.createDataFrame([], SCHEMA), work_dir(spark, "archives"))
    assert warc.read_archives(files).count() == 0

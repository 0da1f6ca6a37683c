import base64
import gzip
import hashlib
import io
import os

from pyspark.sql import functions as F

from shiftwise.llm import warc
from shiftwise.llm.common import work_dir


def pages(spark):
    rows = [(i, f"http://example.org/{i}", f"<p>page {i}</p>" * (i * 40)) for i in range(60)]
    rows += [(100, None, "same"), (101, "http://a b\r\nX: y", "same"), (102, "u", None), (103, "u", ""), (104, "u", "é" * 200_000)]
    return spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)


def write(spark, df):
    folder = work_dir(spark, "warc-test")
    return warc.write_archives(warc.mark_revisits(df, "page_id", "html"), folder, "page_id", "url", "html")


def test_every_record_comes_back_once_for_any_range(spark):
    files = write(spark, pages(spark))
    for size in (500, 7_000, 1 << 25):
        rows = {r["record_id"]: r for r in warc.read_archives(files, size).collect()}
        assert len(rows) == 65 and all(r["intact"] for r in rows.values())
        for p in pages(spark).collect():
            r, body = rows[f"<urn:record:{p['page_id']}>"], (p["html"] or "").encode()
            assert r["payload_bytes"] == len(body)
            assert r["payload_digest"] == base64.b32encode(hashlib.sha1(body).digest()).decode()
            last = {100: 101, 0: 103, 102: 103}.get(p["page_id"])
            assert r["refers_to"] == (last and f"<urn:record:{last}>")
            assert r["payload"] == (None if last else body)
    assert rows["<urn:record:101>"]["url"] == "http://a%20b%0D%0AX:%20y"


def test_damage_costs_one_record():
    members = [gzip.compress(warc._record(i, "u", bytes([65 + i]) * 3000, None, "d"), 6) for i in range(4)]
    members[1] = members[1][:20] + b"\0" * 8 + members[1][28:]
    data = warc.MAGIC + b"noise" + b"".join(members)
    found = [warc.parse(c)["record_id"] for c in warc.records_in_range(io.BytesIO(data), 0, len(data))]
    assert found == ["<urn:record:0>", "<urn:record:2>", "<urn:record:3>"]


def test_small_payloads_and_empty_tables(spark):
    marked = warc.mark_revisits(pages(spark), "page_id", "html", least_bytes=1)
    assert marked.where("page_id in (0, 102, 103) and refers_to is not null").count() == 0
    assert warc.read_archives(write(spark, pages(spark).limit(0))).count() == 0


def test_archives_are_listed(spark):
    files = write(spark, pages(spark))
    folder = os.path.dirname(files.first()["path"])
    listed = warc.list_archives(spark, folder)
    assert listed.agg(F.sum("length")).first() == files.agg(F.sum("length")).first()

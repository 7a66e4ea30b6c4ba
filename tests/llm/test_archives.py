"""Web archives: writing, reading back, and what filters leave unread."""

import gzip
import io

import pytest
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan, In, IsNotNull, IsNull, Not, StringStartsWith

from tessera.llm import warc

PAGES = "page_id long, url string, html string"


def archived(spark, rows, folder, least_bytes=0, **how):
    warc.write_archives(warc.with_revisits(spark.createDataFrame(rows, PAGES), least_bytes), folder, **how)
    return warc.read_archives(spark, folder)


def test_pages_come_back_as_they_were(spark, scratch):
    # Made-up pages; one looks like the end of a record and the start of another.
    rows = [(1, "http://a.example/", "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"), (2, None, "é中" * 50_000),
            (3, "http://b.example/\r\nWARC-Type: no", ""), (4, "u", None), (5, "u", "same"), (7, "u", "same"), (6, "u", "same"),
            (None, "u", "same"), (None, "u", "alone")]
    for compression in ("none", "gzip"):
        got = archived(spark, rows, f"{scratch}/{compression}", compression=compression).collect()
        texts = {r.record_id: (r.payload or b"").decode() for r in got if r.record_type == "response"}
        assert {t for t in texts.values()} == {r[2] or "" for r in rows}
        assert all(r.intact for r in got if r.record_type == "response")
        revisits = sorted((r.record_id, r.refers_to, r.payload_bytes, r.payload) for r in got if r.record_type == "revisit")
        assert revisits == [("<urn:page:3>", "<urn:page:4>", 0, None), ("<urn:page:5>", "<urn:page:7>", 4, None),
                            ("<urn:page:6>", "<urn:page:7>", 4, None), ("<urn:page:>", "<urn:page:7>", 4, None)]
    assert archived(spark, rows, f"{scratch}/long", least_bytes=5).where("record_type = 'revisit'").count() == 0
    assert archived(spark, [], f"{scratch}/none-at-all").count() == 0


def test_filters_are_decided_by_headers(spark, scratch):
    rows = [(i, f"http://{'ab'[i % 2]}.example/{i}", f"page {i}") for i in range(20)]
    records = archived(spark, rows, f"{scratch}/w")
    chosen = records.where((F.col("record_type") == "response") & F.col("target_uri").startswith("http://a.")
                           & (F.length("target_uri") > 18))
    assert sorted(r.payload.decode() for r in chosen.collect()) == [f"page {i}" for i in range(10, 20, 2)]
    plan = chosen._jdf.queryExecution().executedPlan().toString()
    assert "StartsWith" not in plan and "length(target_uri" in plan
    assert warc.read_archives(spark, f"{scratch}/w", payloads=False).where("payload is null and payload_bytes >= 6").count() == 20


class Counting(io.BytesIO):
    """Counts the bytes that are read and not passed over."""
    taken = 0

    def read(self, size=-1):
        data = super().read(size)
        self.taken += len(data)
        return data


def record(kind, block, **headers):
    lines = [f"WARC-Type: {kind}", f"Content-Length: {len(block)}", *(f"{k.replace('_', '-')}: {v}" for k, v in headers.items())]
    return b"WARC/1.0\r\n" + "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_unwanted_content_is_not_read():
    file = Counting(record("request", b"x" * 100_000) + record("metadata", b"note", WARC_Date="2020\r\n continued"))
    got = list(warc.records(file, [Not(EqualTo(("record_type",), "request"))]))
    assert [(r["payload"], r["date"], r["payload_bytes"]) for r in got] == [(b"note", "2020 continued", 4)]
    assert file.taken == 4


def test_filters_follow_sql():
    row = dict.fromkeys(warc.HEADERS) | {"record_type": "response"}
    kind, link = ("record_type",), ("refers_to",)
    assert warc.holds(In(kind, ("response", "revisit")), row) and warc.holds(GreaterThan(kind, "request"), row)
    assert warc.holds(EqualTo(link, "x"), row) is None and warc.holds(Not(EqualTo(link, "x")), row) is None
    assert warc.holds(IsNull(link), row) and not warc.holds(IsNotNull(link), row)
    assert not warc.decidable(In(kind, ("response", None))) and not warc.decidable(StringStartsWith(("payload",), "x"))


def test_a_broken_archive_stops_the_job(spark, scratch):
    whole = record("resource", b"x" * 100)
    for name, content in (("cut", whole[:150]), ("text", b"hello\n"), ("zip", gzip.compress(whole)[:-20])):
        with open(f"{scratch}/{name}", "wb") as file:
            file.write(content)
        with pytest.raises(Exception, match="no whole archive"):
            warc.read_archives(spark, f"{scratch}/{name}").collect()

"""Archives: exact round trip, revisits, and payloads that imitate records."""

import base64
import hashlib
import tempfile

from storepulse.llm.warc import read_archives, write_archives


def test_round_trip(spark):
    # Made up for the test: payloads that hold whole records, to see that they are rejected.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:666>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    html = [None, "", "<p>ä</p>", "same", "same", "x\r\n\r\n" + inner + inner, "\r\n\r\nWARC/1.", "\r\n\r\n", "y" * 200000, "tail\r\n\r\n" + inner[:60], "same"]
    html += [f"z{i}\r\n\r\n{inner}" * (i % 4) for i in range(300)]
    rows = [(i, None if i % 7 == 0 else f"http://h/{i}\r\nX: y", x) for i, x in enumerate(html)]
    pages = spark.createDataFrame(rows + [rows[3], (None, "u", "no id")], "page_id long, url string, html string").repartition(3)
    folder = tempfile.mkdtemp(prefix="warc-") + "/archives"
    write_archives(pages, folder, pages_per_file=50)
    first = {}
    for i, x in enumerate(html):
        first.setdefault(x or "", i)
    for split in ("128m", "4k"):
        spark.conf.set("spark.sql.files.maxPartitionBytes", split)
        try:
            got = {int(r.record_id[10:-1]): r for r in read_archives(spark, folder).collect()}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert set(got) == set(range(len(html)))
        for i, x in enumerate(html):
            data, r = (x or "").encode(), got[i]
            assert (r.payload_bytes, r.digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            if first[x or ""] == i:
                assert (r.type, bytes(r.payload), r.payload_digest, r.refers_to) == ("response", data, r.digest, None)
            else:
                assert (r.type, r.refers_to) == ("revisit", f"<urn:page:{first[x or '']}>")


def test_blank_lines_where_the_read_buffer_ends(spark):
    folder = tempfile.mkdtemp(prefix="warc-")

    def record(i, payload):
        return f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\nContent-Length: {len(payload)}\r\n\r\n{payload}\r\n\r\n".encode()

    for shift in range(-2, 18):  # the next record starts so many bytes after the buffer's end
        first = "x" * (65536 + shift - len(record(1, "x" * 60000)) + 60000 - 4) + "\r\n\r\n"
        data = record(1, first)
        assert len(data) == 65536 + shift
        with open(f"{folder}/{shift + 2:02}", "wb") as file:
            file.write(data + record(2, "") + record(3, "end"))
    got = read_archives(spark, folder).groupBy("record_id").count().collect()
    assert {r.record_id: r["count"] for r in got} == {f"<urn:page:{i}>": 20 for i in (1, 2, 3)}


def test_empty_table(spark):
    folder = tempfile.mkdtemp(prefix="warc-") + "/archives"
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).collect() == []

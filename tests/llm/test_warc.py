"""Web archives against the pages that they hold."""

import gzip
import hashlib
import re
from pathlib import Path

from varejo.llm import queries, warc

SCHEMA = "page_id long, url string, html string"


def records_of(folder):
    """Every record of the archives by its stated length, as any reader of the format finds them."""
    for path in Path(folder).glob("part-*"):
        data = gzip.decompress(path.read_bytes())
        while data:
            head, rest = data.split(b"\r\n\r\n", 1)
            version, *lines = head.decode().split("\r\n")
            assert version == "WARC/1.1"
            fields = dict(line.split(": ", 1) for line in lines)
            n = int(fields["Content-Length"])
            assert rest[n : n + 4] == b"\r\n\r\n"
            yield fields, rest[:n].split(b"\r\n\r\n", 1)[1]
            data = rest[n + 4 :]


def test_pages_come_back(spark, scratch_dir):
    # Made-up pages, some with what separates records.
    long, tricky = "<p>é日本</p>" * 20, "a\r\n\r\nWARC/1.1\r\nWARC-Boundary: x\r\nContent-Length: 3\r\n\r\n" * 3
    html = [long, long + "\r\n\r\n", None, "", "short", "short", long, tricky, tricky, "\r\n" * 80, "\r\n" * 80, "\n" + long, "x" * 99, "x" * 99, "x" * 100, "x" * 100, "\x00\t" * 90]
    rows = [(50 - i, "http://a.example/é\r\nX: 1" if i % 2 else None, h) for i, h in enumerate(html)]
    pages = spark.createDataFrame(rows, SCHEMA).repartition(3)
    warc.write_archives(pages, f"{scratch_dir}/archives")
    lowest = {}
    for i, _, h in rows:
        if len((h or "").encode()) >= 100:
            lowest[h] = min(i, lowest.get(h, i))
    expected = {}
    for i, _, h in rows:
        payload = (h or "").encode()
        refers = lowest.get(h, i) if lowest.get(h, i) != i else None
        expected[i] = (i, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if refers else "response", refers)
    read = warc.read_archives(spark, f"{scratch_dir}/archives")
    assert {tuple(r) for r in warc.resolved(read).collect()} == set(expected.values()) and read.count() == len(rows)
    texts = {i: h or "" for i, _, h in rows}
    assert all(r["payload"] == ("" if r["refers_to"] else texts[r["page_id"]]) for r in read.collect())

    plain = list(records_of(f"{scratch_dir}/archives"))
    assert len(plain) == len({f["WARC-Record-ID"] for f, _ in plain}) == len(rows)
    by_record = {f["WARC-Record-ID"]: payload for f, payload in plain}
    for fields, payload in plain:
        i = int(re.search(r"(\d+)>$", fields["WARC-Record-ID"])[1])
        assert fields["WARC-Payload-Digest"] == f"sha256:{expected[i][2]}" and fields["WARC-Type"] == expected[i][3]
        assert (by_record[fields["WARC-Refers-To"]] if expected[i][4] else payload).decode() == texts[i]


def test_odd_tables(spark, scratch_dir):
    for name, rows in (("none", []), ("no ids", [(None, None, "x" * 200)] * 3 + [(1, None, "x" * 200)] * 2)):
        spark.createDataFrame(rows, SCHEMA).write.parquet(f"{scratch_dir}/{name}/pages.parquet")
        found = queries.archived_pages(spark, f"{scratch_dir}/{name}").collect()
        assert [r["record_type"] for r in found] == ["response"] * len(rows)

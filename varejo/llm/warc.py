"""Web archives in which a page that repeats another refers to it instead.

A WARC file is a row of records, each with its own header.  The payload of a
page that another page already holds is left out: its record is a revisit, which
names the response that has the payload.  Which page that is, is settled on the
headers alone, by payload digest; texts do not take part in it.

Spark's text writer and reader do the input and output, so archives can lie in
any store that Spark reaches.  The reader must split a large archive without
parsing it from the start.  So every record begins with a line that names a
boundary, drawn at random for each set of archives, as no payload can hold it.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from varejo.llm.storage import Workspace

END = "\r\n"
#: What comes before the boundary of every record.
OPENING = f"WARC/1.1{END}WARC-Boundary: "
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Shorter payloads are kept as they are: a revisit would take as much room.
MIN_BYTES = 100


def revisits(headers: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """(page_id, refers_to) of the pages whose payload a page with a lower id has.

    ``headers`` has page_id, payload_digest and payload_bytes; it is read twice.
    Pages without an id, and all with under ``min_bytes``, repeat nothing.
    """
    long = headers.where((F.col("payload_bytes") >= min_bytes) & F.col("page_id").isNotNull())
    with Workspace(headers.sparkSession) as work:
        # Stored, so that the join shuffles both sides anew and can split a payload with very many copies.
        first = long.groupBy("payload_digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("copies"))
        first = work.store(first.where("copies > 1").drop("copies"), "firsts")
        return work.store(long.join(first, "payload_digest").where("page_id > refers_to").select("page_id", "refers_to"), "revisits", keep=True)


def _header(name: str, value: Column) -> Column:
    """A header line, or nothing for a null; line breaks in a value would end the line early."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\x00-\x1F\x7F]", " "), F.lit(END)), F.lit(""))


def write_archives(pages: DataFrame, path: str, min_bytes: int = MIN_BYTES, compression: str = "gzip") -> None:
    """Write the rows of (page_id, url, html) as WARC files under ``path``, one record each.

    Records are responses with the html in UTF-8 as payload (none for a null), or
    revisits as :func:`revisits` tells.  All headers are made anew.  Rows that
    share a page_id must be copies.
    """
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("payload_digest"))
    run, boundary = uuid.uuid4().hex, uuid.uuid4().hex
    with Workspace(pages.sparkSession) as work:
        headers = pages.select("page_id", "payload_digest", F.octet_length("payload").cast("long").alias("payload_bytes"))
        repeated = revisits(work.store(headers, "headers"), min_bytes).dropDuplicates(["page_id"])
    joined = pages.join(repeated.hint("shuffle_hash"), "page_id", "left")

    def record_id(page: str) -> Column:
        return F.concat(F.lit(f"<urn:{run}:"), F.coalesce(F.col(page).cast("string"), F.lit("")), F.lit(">"))

    again = F.col("refers_to").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}{END}"), F.when(again, "").otherwise(F.col("payload")))
    record = F.concat(
        F.lit(f"{OPENING}{boundary}{END}"),
        _header("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _header("WARC-Record-ID", record_id("page_id")),
        _header("WARC-Date", F.lit(datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "payload_digest")),
        _header("WARC-Refers-To", F.when(again, record_id("refers_to"))),
        _header("WARC-Profile", F.when(again, PROFILE)),
        F.lit(f"Content-Type: application/http; msgtype=response{END}"),
        _header("Content-Length", F.octet_length(http)),
        F.lit(END),
        http,
    )
    joined.select(record.alias("value")).write.option("lineSep", END * 2).option("compression", compression).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """The records under ``path``, as written by :func:`write_archives`.

    Gives page_id, url, record_type, refers_to, payload_digest as the header
    states it, and the payload (empty for a revisit).
    """
    start = spark.read.option("lineSep", END).text(path).where(F.col("value").startswith("WARC-Boundary: ")).first()
    boundary = start["value"].split()[1] if start else uuid.uuid4().hex
    records = spark.read.option("lineSep", boundary).text(path).where(F.col("value").startswith(END))
    head = F.substring_index("value", END * 2, 1)

    def header(name: str) -> Column:
        found = F.regexp_extract("head", rf"\r\n{name}: ([^\r]*)", 1)
        return F.when(found != "", found)

    def page(name: str) -> Column:
        return F.regexp_extract(header(name), ":([0-9-]*)>$", 1).try_cast("long")

    parts = records.select(head.alias("head"), F.expr("substr(value, length(substring_index(value, '\\r\\n\\r\\n', 1)) + 5)").alias("rest"))
    # What follows the block is ASCII, so as many characters as bytes.
    block = F.expr("left(rest, length(rest) - octet_length(rest) + length_stated)")
    parts = parts.withColumn("length_stated", header("Content-Length").cast("int")).withColumn("block", block)
    return parts.select(
        page("WARC-Record-ID").alias("page_id"),
        header("WARC-Target-URI").alias("url"),
        header("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        F.substring_index(header("WARC-Payload-Digest"), ":", -1).alias("payload_digest"),
        F.expr("substr(block, length(substring_index(block, '\\r\\n\\r\\n', 1)) + 5)").alias("payload"),
    )


def resolved(records: DataFrame) -> DataFrame:
    """One row per record with the size and digest of its full payload.

    Both are measured on the payloads themselves; a revisit takes them from the
    response that it refers to.  Gives page_id, payload_bytes, payload_digest,
    record_type and refers_to.
    """
    measured = records.select(
        "page_id", "record_type", "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"),
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    with Workspace(records.sparkSession) as work:
        measured = work.store(measured, "records", keep=True)
    again = F.col("refers_to").isNotNull()
    originals = measured.where("refers_to is null").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    found = measured.where(again).select("page_id", "record_type", "refers_to").join(originals, "refers_to")
    return measured.where(~again).select(*columns).unionByName(found.select(*columns))

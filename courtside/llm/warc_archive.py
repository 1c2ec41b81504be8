"""A content-addressed web archive in WARC records.

Pages with the same bytes share one stored payload, named by its SHA-256
digest.  The exact header of every record is kept apart from the payloads, and
a join of the two gives back each record as it stands in a WARC file.

An archive is a folder with two Parquet tables:

* ``headers``: ``page_id, header, payload_digest``, one row per record;
* ``payloads``: ``payload_digest, payload``, one row per different payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm.storage import written

LINE = "\r\n"
# A payload under this many bytes is smaller than the revisit record that would replace it.
LEAST_SHARED = 100


def _record_id(page_id: Column, digest: Column) -> Column:
    """A name-based UUID of the page and its payload, so a repeated write gives the same one."""
    name = F.md5(F.concat_ws(" ", F.coalesce(page_id.cast("string"), F.lit("")), digest))
    parts = [F.substring(name, start, length)
             for start, length in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _header(page_id: Column, url: Column, digest: Column, size: Column, original: Column,
            date: str) -> Column:
    """The header block; ``original`` is the page a revisit refers to, null for a response."""
    revisit = original.isNotNull()
    field = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(LINE))
    maybe = lambda name, value: F.when(revisit, field(name, value)).otherwise("")
    # A line end inside an address would end the field early.
    address = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\r\n]+", "%0A")
    return F.concat(
        F.lit(f"WARC/1.1{LINE}"),
        field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        field("WARC-Record-ID", _record_id(page_id, digest)),
        field("WARC-Date", F.lit(date)),
        field("WARC-Target-URI", address),
        field("WARC-Payload-Digest", F.concat(F.lit("sha256:"), digest)),
        maybe("WARC-Profile",
              F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        maybe("WARC-Refers-To", _record_id(original, digest)),
        maybe("X-Refers-To-Page", original.cast("string")),
        field("Content-Type", F.lit("text/html; charset=utf-8")),
        field("Content-Length", F.when(revisit, F.lit(0)).otherwise(size).cast("string")),
        F.lit(LINE))


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive every row of ``pages`` (``page_id, url, html``) in ``folder``.

    Of records with equal payloads of at least `LEAST_SHARED` bytes the one
    with the smallest page id is the response and the others revisit it;
    smaller payloads are all responses.  A null html is an empty payload and a
    null url an empty address.  A page without an id is never the response of
    others.  Rows that repeat a page id are records of their own.
    """
    payload = F.encode(F.coalesce(F.col("html"), F.lit("")), "UTF-8")
    records = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url"),
        F.octet_length(payload).cast("long").alias("size"),
        F.sha2(payload, 256).alias("payload_digest"))
    groups = written(records.groupBy("payload_digest").agg(
        F.min("page_id").alias("owner"), F.count(F.lit(1)).alias("copies"))
        .where("copies > 1").select("payload_digest", "owner"), "shared-payloads")
    original = F.when((F.col("size") >= LEAST_SHARED) & (F.col("page_id") != F.col("owner")),
                      F.col("owner"))
    (records.join(groups, "payload_digest", "left")
     .select("page_id", _header(F.col("page_id"), F.col("url"), F.col("payload_digest"),
                                F.col("size"), original, date).alias("header"), "payload_digest")
     .write.parquet(f"{folder}/headers"))
    # Payloads held once need no comparison; the copies of the others meet by digest, combined
    # before they are sent.
    content = pages.select(F.sha2(payload, 256).alias("payload_digest"), payload.alias("payload"))
    shared = groups.select("payload_digest")
    single = content.join(shared, "payload_digest", "left_anti")
    first = (content.join(shared, "payload_digest", "left_semi").groupBy("payload_digest")
             .agg(F.min("payload").alias("payload"), F.max("payload").alias("other")))
    verified = first.select("payload_digest", F.when(
        F.col("payload") == F.col("other"), F.col("payload")).otherwise(F.raise_error(
            F.concat(F.lit("different payloads share the digest "), "payload_digest"))
        .cast("binary")).alias("payload"))
    single.unionByName(verified).write.parquet(f"{folder}/payloads")


def read_records(spark: SparkSession, folder: str) -> DataFrame:
    """Every record with its header fields, its ``payload`` and the ``header`` as written.

    A revisit carries the payload of the record that it refers to.  A payload
    that doesn't match its digest ends the read with an error.
    """
    headers = spark.read.schema("page_id long, header string, payload_digest string").parquet(
        f"{folder}/headers")
    payloads = spark.read.schema("payload_digest string, payload binary").parquet(
        f"{folder}/payloads")
    field = lambda name: F.regexp_extract("header", rf"(?m)^{name}: (.*)$", 1)
    sound = F.sha2("payload", 256) == F.col("payload_digest")
    return headers.join(payloads, "payload_digest").select(
        "page_id", field("WARC-Type").alias("record_type"),
        F.nullif(field("X-Refers-To-Page"), F.lit("")).cast("long").alias("refers_to"),
        field("WARC-Target-URI").alias("url"),
        F.regexp_replace(field("WARC-Payload-Digest"), "^sha256:", "").alias("payload_digest"),
        F.when(sound, F.col("payload")).otherwise(F.raise_error(
            F.concat(F.lit("damaged payload "), "payload_digest")).cast("binary"))
        .alias("payload"), "header")


def export_warc(spark: SparkSession, archive: str, folder: str) -> None:
    """Write the archive's records as standard WARC files, for other tools to read."""
    records = read_records(spark, archive)
    body = F.when(F.col("record_type") == "response", F.decode("payload", "UTF-8")).otherwise("")
    # The writer adds the last line end of each record.
    records.select(F.concat("header", body, F.lit(f"{LINE}\r")).alias("record")).write.option(
        "lineSep", "\n").text(folder)

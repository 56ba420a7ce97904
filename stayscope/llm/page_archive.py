"""Content-addressed web archive: each distinct payload is stored once.

Two tables make an archive. ``payloads`` holds every distinct payload under its
SHA-256 digest; ``headers`` holds each record's exact header block and the
digest of what it captured. Joining them gives back the WARC records as they
would stand in a single file. The first capture of a payload is a ``response``
record, later ones are ``revisit`` records that refer to it and carry no
payload of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
CRLF = "\r\n"
# What a revisit record says it is: a capture whose payload was seen before.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 of a binary column in upper-case base32."""
    digits = F.sha1(payload)
    letters = []
    for group in range(4):
        bits = F.conv(F.substring(digits, 10 * group + 1, 10), 16, 10).cast("long")
        for shift in range(35, -1, -5):
            code = F.shiftright(bits, shift).bitwiseAND(F.lit(31)).cast("int")
            letters.append(F.substring(F.lit(BASE32), code + 1, F.lit(1)))
    return F.concat(*letters)


def _line(name: str, value: Column) -> Column:
    return F.concat(F.lit(f"{name}: "), value, F.lit(CRLF))


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("unknown")), F.lit(">"))


def write_archive(pages: DataFrame, path: str) -> None:
    """Write one record per page (``page_id``, ``url``, ``html``) below ``path``.

    Among equal payloads the least ``page_id`` is the response; rows without
    ``page_id`` come last. If a page_id repeats with the same payload, all its
    rows are responses. NULL html is an empty payload and a NULL url an empty
    one; line breaks in a url become spaces, so that headers keep their form.
    Records are dated by the time of writing.
    Other columns are ignored. Fails if ``path`` holds an archive.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captured = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload")).withColumn(
        "digest", F.sha2("payload", 256)
    )
    firsts = captured.groupBy("digest").agg(F.min("page_id").alias("first_page"))

    headed = captured.select(
        "page_id", "url", "digest", F.length("payload").alias("bytes"), base32_sha1(F.col("payload")).alias("sha1")
    ).join(firsts, "digest")
    revisit = F.coalesce(F.col("page_id") != F.col("first_page"), F.col("first_page").isNotNull())
    header = F.concat(
        F.lit(f"WARC/1.1{CRLF}"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _line("WARC-Target-URI", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", " ")),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, _line("WARC-Refers-To", _record_id(F.col("first_page")))).otherwise(""),
        F.when(revisit, _line("WARC-Profile", F.lit(SAME_PAYLOAD))).otherwise(""),
        _line("Content-Length", F.when(revisit, 0).otherwise(F.col("bytes")).cast("string")),
        F.lit(CRLF),
    )
    headed.select("page_id", "digest", header.alias("header")).write.parquet(f"{path}/headers")

    captured.groupBy("digest").agg(F.first("payload").alias("payload")).write.parquet(f"{path}/payloads")


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """``digest`` and ``payload`` of an archive. Reading fails if a payload no
    longer has the digest that it is stored under."""
    stored = spark.read.schema("digest string, payload binary").parquet(f"{path}/payloads")
    sound = F.sha2("payload", 256) == F.col("digest")
    damage = F.raise_error(F.concat(F.lit("damaged payload "), "digest"))
    return stored.select("digest", F.when(sound, F.col("payload")).otherwise(damage.cast("binary")).alias("payload"))


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Each record's ``page_id``, ``digest``, ``header`` and the fields parsed
    from it: ``record_type``, ``refers_to``, ``url`` and ``payload_digest``."""
    headers = spark.read.schema("page_id bigint, digest string, header string").parquet(f"{path}/headers")
    field = lambda name, value: F.regexp_extract("header", rf"\r\n{name}: {value}\r\n", 1)
    return headers.select(
        "page_id",
        "digest",
        "header",
        field("WARC-Type", "([a-z]+)").alias("record_type"),
        F.expr("try_cast(nullif(regexp_extract(header, '\\r\\nWARC-Refers-To: <urn:page:([^>]*)>', 1), '') as bigint)").alias("refers_to"),
        field("WARC-Target-URI", "([^\\r\\n]*)").alias("url"),
        field("WARC-Payload-Digest", "sha1:([A-Z2-7]+)").alias("payload_digest"),
    )


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """The WARC records themselves: ``page_id``, ``record`` (header, payload
    and the closing blank lines as bytes) and ``payload``, which revisits get
    from the payload that they share; also ``payload_bytes`` and
    ``payload_digest``, measured on the stored payload."""
    # Measured before the join: a reader that wants no payload then moves none.
    payloads = read_payloads(spark, path).select(
        "*", F.length("payload").cast("long").alias("payload_bytes"), base32_sha1(F.col("payload")).alias("payload_digest")
    )
    joined = read_headers(spark, path).drop("payload_digest").join(payloads, "digest")
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    record = F.concat(F.encode("header", "UTF-8"), body, F.lit((CRLF * 2).encode()))
    return joined.select(
        "page_id", "record_type", "refers_to", "url", record.alias("record"), "payload", "payload_bytes", "payload_digest"
    )

"""WARC archiving of crawled pages with payload deduplication."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    lit,
    map_from_arrays,
    md5,
    octet_length,
    regexp_replace,
    sha2,
    substring_index,
    when,
)

from closebook.llm.documents import deduplicate_by_key, text_or_empty
from closebook.llm.warc.source import read_warc, write_warc
from closebook.operators.joins import broadcast_if_small, salted_join
from closebook.workspace import ScratchSpace

# Below this payload size, a revisit record saves no space.
MIN_REVISIT_BYTES = 100

# The standard WARC profile URI for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

DIGEST_PREFIX = "sha256:"
PAGE_FIELD = "Page-ID"
ORIGINAL_FIELD = "Refers-To-Page-ID"
UNKNOWN_URI = "about:blank"
HTTP_HEADER = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> None:
    """Write one WARC record per page (``page_id``, ``url``, ``html``), with the UTF-8 encoded HTML as its payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as
    a response, and the others as header-only revisit records that refer to it. A null ``html`` becomes an empty
    payload, and a null ``url`` becomes ``about:blank``. Rows with a null id are dropped, rows are deduplicated by id,
    extra columns are ignored, and an empty table produces an empty folder.
    """
    payloads = pages.select(
        col("page_id").cast("bigint"),
        "url",
        text_or_empty("html").cast("binary").alias("payload"),
    )
    payloads = deduplicate_by_key(payloads, "page_id", "payload").withColumn(
        "digest", sha2("payload", 256)
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        large_payloads = payloads.filter(octet_length("payload") >= min_revisit_bytes)
        digests = scratch.materialize(large_payloads.select("page_id", "digest"))
        originals = digests.groupBy("digest").agg(
            F.min("page_id").alias("original"), count("*").alias("pages")
        )
        matched = salted_join(
            digests, originals.filter("pages > 1"), "digest", "inner", row_id="page_id"
        )
        revisits = scratch.materialize(
            matched.filter("page_id != original").select("page_id", "original")
        )
        write_warc(
            _to_warc_records(
                payloads.join(broadcast_if_small(revisits), "page_id", "left")
            ),
            folder,
        )


def read_archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Read an archive written by ``archive_pages``, returning one row per page.

    ``payload_bytes`` and ``payload_digest`` describe the full payload. For a response they are computed from the
    stored ``payload``. A revisit has no payload, so they come from its headers, and ``refers_to`` holds the page id
    of the original response.
    """
    is_response = col("record_type") == "response"
    declared_bytes = substring_index("http_header", " ", -1).cast("bigint")
    declared_digest = substring_index("payload_digest", ":", -1)
    return read_warc(
        spark, folder, where=col("record_type").isin("response", "revisit")
    ).select(
        col("headers")[PAGE_FIELD.lower()].cast("bigint").alias("page_id"),
        when(is_response, octet_length("payload"))
        .otherwise(declared_bytes)
        .alias("payload_bytes"),
        when(is_response, sha2("payload", 256))
        .otherwise(declared_digest)
        .alias("payload_digest"),
        "record_type",
        col("headers")[ORIGINAL_FIELD.lower()].cast("bigint").alias("refers_to"),
        col("target_uri").alias("url"),
        when(is_response, col("payload")).alias("payload"),
    )


def _record_id(id_column: str) -> Column:
    """Return a name-based UUID from the page id and payload digest, so a revisit can derive its response's id."""
    md5_hex = md5(concat(col(id_column).cast("string"), lit(" "), "digest"))
    return regexp_replace(
        md5_hex, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _to_warc_records(pages: DataFrame) -> DataFrame:
    is_revisit = col("original").isNotNull()
    headers = {
        PAGE_FIELD: col("page_id").cast("string"),
        ORIGINAL_FIELD: col("original").cast("string"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
    }
    return pages.select(
        when(is_revisit, "revisit").otherwise("response").alias("record_type"),
        _record_id("page_id").alias("record_id"),
        coalesce("url", lit(UNKNOWN_URI)).alias("target_uri"),
        _record_id("original").alias("refers_to"),
        concat(lit(DIGEST_PREFIX), "digest").alias("payload_digest"),
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        concat(lit(HTTP_HEADER), octet_length("payload").cast("string")).alias(
            "http_header"
        ),
        when(~is_revisit, col("payload")).alias("payload"),
    )

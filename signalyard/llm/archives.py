"""WARC archives of web pages, written and read as chunks.

A payload is written as one or more segments of a bounded size, each a WARC
record of its own (``response`` first, then ``continuation``), so neither side
has to build a whole record.  Read back, an archive is a table of chunks keyed by
record and chunk number; payload digests are carried from chunk to chunk.

Spark's text source writes and reads the files, so they can be on any storage and
are committed task by task.  They are compressed, as web archives usually are; each
holds what one task wrote and is read as a stream.  The version line
separates the records; a payload that holds its text is segmented in the middle
of it, so it never appears inside a record.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalyard.sources.storage import checkpoint_root
from signalyard.sources.tables import table_path

CHUNK_BYTES = 1 << 20
# Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000
_VERSION = "WARC/1.0\r\n"
_IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

RECORDS = (
    "page_id long, record_id string, record_type string, refers_to long, payload_bytes long, payload_digest string"
)


def _field(name: str, value: Column) -> Column:
    """``name: value`` and a line end; nothing for NULL."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n")), F.lit(""))


def _record_id(page_id: Column, digest: Column) -> Column:
    code = F.md5(F.concat_ws("/", page_id.cast("string"), digest).cast("binary"))
    return F.concat(F.lit("<urn:uuid:"), F.regexp_replace(code, "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), F.lit(">"))


def _chunks(payload: Column, size: int) -> Column:
    parts = F.split(payload, r"(?<=WARC/1)(?=\.0)")
    return F.flatten(
        F.transform(
            parts,
            lambda part: F.transform(
                F.sequence(F.lit(1), F.greatest(F.octet_length(part), F.lit(1)), F.lit(size)),
                lambda start: F.substring(part.cast("binary"), start, F.lit(size)),
            ),
        )
    )


def write_archives(pages: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES) -> None:
    """Write a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to
    WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``LEAST_REVISIT_BYTES``, the one with
    the largest ``page_id`` holds the payload and the others refer to it.  A NULL
    html is an empty payload; pages with a NULL ``page_id`` hold their own payload.
    """
    html = F.coalesce("html", F.lit(""))
    pages = pages.select(
        "page_id", "url", html.alias("html"), F.octet_length(html).alias("bytes"), F.sha1(html.cast("binary")).alias("digest")
    )
    held = pages.where(f"bytes >= {LEAST_REVISIT_BYTES} AND page_id IS NOT NULL").select("page_id", "digest").distinct()
    held = held.checkpoint()
    repeated = (
        held.groupBy("digest")
        .agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("_pages"))
        .where("_pages > 1")
        .select("digest", "refers_to")
        .checkpoint()
    )
    revisits = held.join(repeated, "digest").where("page_id < refers_to").checkpoint()
    revisit = F.col("refers_to").isNotNull()
    payload = F.when(revisit, F.array(F.lit(b""))).otherwise(_chunks(F.col("html"), chunk_bytes))
    records = (
        pages.join(revisits, ["page_id", "digest"], "left")
        .withColumns({"payload": payload, "copy": F.monotonically_increasing_id()})
        .select("*", F.size("payload").alias("chunks"), F.posexplode("payload").alias("chunk", "data"))
    )
    first = F.col("chunk") == 0
    http = F.when(
        first,
        F.concat(
            F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
            F.col("bytes").cast("string"), F.lit("\r\n\r\n"),
        ),
    ).otherwise("")
    own_id = _record_id(F.col("page_id"), F.col("digest"))
    kind = F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")
    header = F.concat(
        F.lit(_VERSION),
        _field("WARC-Type", kind),
        _field("WARC-Record-ID", F.when(first, own_id).otherwise(_record_id(F.col("chunk"), own_id))),
        _field("WARC-Date", F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        _field("WARC-Target-URI", F.regexp_replace("url", r"\s", "")),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        _field("WARC-Segment-Number", F.when(F.col("chunks") > 1, F.col("chunk") + 1)),
        _field("WARC-Segment-Origin-ID", F.when(~first, own_id)),
        # Tells the segments of repeated rows apart.
        _field("Segment-Copy", F.when(F.col("chunks") > 1, F.col("copy"))),
        _field("WARC-Profile", F.when(revisit, _IDENTICAL)),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("refers_to"), F.col("digest")))),
        _field("Page-ID", F.col("page_id")),
        _field("Refers-To-Page-ID", F.col("refers_to")),
        F.when(first, F.lit("Content-Type: application/http; msgtype=response\r\n")).otherwise(""),
        _field("Content-Length", F.octet_length(http) + F.octet_length("data")),
        F.lit("\r\n"),
    )
    records.select(F.concat(header, http, F.col("data").cast("string")).alias("value")).write.text(
        path, compression="gzip", lineSep="\r\n\r\n"
    )


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The archives in ``path`` as ``record_id``, ``chunk`` (from 0, NULL for the only
    chunk of a record), ``copy`` (tells records of several chunks with the same id
    apart) and ``data``, with ``record_type``, ``page_id``, ``refers_to``, ``digest`` and ``declared_bytes`` of
    the payload as the record states them."""
    raw = spark.read.option("lineSep", _VERSION).text(path).where("value <> ''")
    header = F.substring_index("value", "\r\n\r\n", 1)

    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"(?im)^{name}: *([^\r\n]*)", 1), F.lit(""))

    parsed = raw.select("value", header.alias("header")).select(
        F.coalesce(field("WARC-Segment-Origin-ID"), field("WARC-Record-ID")).alias("record_id"),
        field("Segment-Copy").cast("long").alias("copy"),
        (field("WARC-Segment-Number").cast("int") - 1).alias("chunk"),
        field("WARC-Type").alias("record_type"),
        field("Page-ID").cast("long").alias("page_id"),
        field("Refers-To-Page-ID").cast("long").alias("refers_to"),
        F.substring_index(field("WARC-Payload-Digest"), ":", -1).alias("digest"),
        F.substring(
            F.col("value").cast("binary"), F.octet_length("header") + 5, field("Content-Length").cast("int")
        ).alias("block"),
    )
    http = F.substring_index(F.col("block").cast("string"), "\r\n\r\n", 1)
    first = F.coalesce("chunk", F.lit(0)) == 0
    return parsed.select(
        "record_id", "copy", "chunk", "record_type", "page_id", "refers_to", "digest",
        F.when(first, F.regexp_extract(http, r"(?im)^Content-Length: *(\d+)", 1).cast("long")).alias("declared_bytes"),
        F.when(first, F.substring(F.col("block"), F.octet_length(http) + 5, F.octet_length("block"))).otherwise(F.col("block")).alias("data"),
    )


def payload_records(chunks: DataFrame) -> DataFrame:
    """One row ``RECORDS`` per record of a chunk table.  Sizes and digests are taken
    from the chunks themselves, one at a time; a revisit has those that it states.
    Chunks that occur twice in a record count once; records of a single chunk are never
    merged.  Only records of several chunks are shuffled.
    """

    alone = -1  # number of a record's only chunk

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = sha = None
        size = 0

        def ended() -> tuple:
            revisit = current.record_type == "revisit"
            return (
                current.page_id, current.record_id, current.record_type, current.refers_to,
                current.declared_bytes if revisit else size, current.digest if revisit else sha.hexdigest(),
            )

        for batch in batches:
            done = []
            for row in batch.itertuples(index=False):
                if current is None or row.chunk == alone or (row.record_id, row.copy) != (current.record_id, current.copy):
                    if current is not None:
                        done.append(ended())
                    current, sha, size, last = row._replace(data=None), hashlib.sha1(), 0, None
                if row.chunk != last:
                    sha.update(row.data)
                    size, last = size + len(row.data), row.chunk
            yield _records(done)
        if current is not None:
            yield _records([ended()])

    chunks = chunks.withColumns({c: F.col(c).cast("string") for c in ("copy", "page_id", "refers_to")})
    several = chunks.where("chunk IS NOT NULL").repartition("record_id", "copy").sortWithinPartitions("record_id", "copy", "chunk")
    single = chunks.where("chunk IS NULL").withColumn("chunk", F.lit(alone))
    return single.unionByName(several).mapInPandas(digests, RECORDS)


def _records(rows: list[tuple]) -> pd.DataFrame:
    names = [c.split()[0] for c in RECORDS.split(", ")]
    frame = pd.DataFrame(rows, columns=names)
    for name in ("page_id", "refers_to"):
        frame[name] = pd.array([None if v is None else int(v) for v in frame[name]], "Int64")
    return frame.astype({"payload_bytes": "int64"})


def archive_pages_from_dir(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder and list what these hold."""
    path = f"{checkpoint_root(spark)}/archives-{uuid.uuid4()}"
    write_archives(spark.read.parquet(table_path(data_dir, "pages")), path)
    records = payload_records(read_chunks(spark, path))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "record_id")

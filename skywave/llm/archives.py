"""Web pages as WARC archives, written and read in chunks.

A payload may be far larger than a task's memory should hold, so both ways go through a
chunked record table: one row for each record and chunk number, in order.  The writer appends
each chunk to its record as it comes; the reader gives each chunk with the number of bytes and
the SHA-1 of the payload up to there, so the record's last row has those of the whole payload.

Archives are gzip files with a member for each record, as WARC/1.1 asks.  Of records with
equal payloads of at least ``least`` bytes the one with the largest id is a response with its
payload; the others are revisits that refer to it and hold headers only.  Smaller payloads
are always written.

A null payload counts as empty; a page without an address gets its record id as address.
Rows that repeat an id and payload are each written, as the same type.  A row without an id
counts as the smallest.  An empty table writes no file and reads back as no rows.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.column import Column

from skywave.llm.common import read_corpus, stage
from skywave.session import fresh_subdir, shared_dir

CHUNK = 1 << 18
RECORD_ID = "urn:page:"
CHUNKS = """record_id string, record_type string, target_uri string, refers_to string, chunk long, last boolean,
            data binary, payload_bytes long, payload_digest string, intact boolean"""


def record_types(pages: DataFrame, least: int = 1000) -> DataFrame:
    """(page_id, digest, response_id) of each different page: ``response_id`` is the largest id
    with the same payload, or null where the payload is too small to be shared."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    facts = stage(pages.select("page_id", F.sha1(payload).alias("digest"), F.octet_length(payload).alias("size"))
                  .distinct(), "payload-digests")
    shared = facts.where(F.col("size") >= least).groupBy("digest").agg(F.max("page_id").alias("response_id"))
    return facts.drop("size").join(shared, "digest", "left")


def lines(*fields: Column) -> Column:
    """Header lines of the fields that aren't null, with the empty line behind them."""
    return F.concat(F.concat_ws("\r\n", *fields), F.lit("\r\n\r\n"))


def record_chunks(pages: DataFrame, date: str, least: int = 1000, chunk: int = CHUNK) -> DataFrame:
    """(chunk, head, data): the records of ``pages`` (page_id, url, html) cut into chunks.

    ``head`` is the record's headers, on its first chunk only.  ``date`` is the time of
    capture, such as 2024-05-01T00:00:00Z.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    own = pages.select(F.col("page_id").alias("_id"), "url", payload.alias("payload"), F.sha1(payload).alias("_digest"))
    types = record_types(pages, least)
    typed = own.join(types, own["_id"].eqNullSafe(types["page_id"]) & (own["_digest"] == types["digest"]))

    def name(number: str) -> Column:
        return F.concat(F.lit(f"<{RECORD_ID}"), F.coalesce(F.col(number).cast("string"), F.lit("none")), F.lit(">"))

    revisit = F.col("response_id").isNotNull() & ~F.col("response_id").eqNullSafe(F.col("page_id"))
    http = lines(F.lit("HTTP/1.1 200 OK"), F.lit("Content-Type: text/html; charset=utf-8"),
                 F.concat(F.lit("Content-Length: "), F.octet_length("payload")))
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    address = F.coalesce(F.regexp_replace("url", r"[\x00-\x20]", "%20"), F.regexp_replace(name("page_id"), "[<>]", ""))
    head = lines(
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name("page_id")), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), address), F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.when(revisit, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), name("response_id"))),
        F.lit("Content-Type: application/http;msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(http) + F.octet_length("body")))
    starts = F.sequence(F.lit(0), F.floor(F.greatest(F.octet_length("body") - 1, F.lit(0)) / chunk).cast("int"))
    return (typed.withColumn("body", body).withColumn("head", F.concat(head, http))
            .select("head", "body", F.explode(starts).alias("chunk"))
            .select("chunk", F.when(F.col("chunk") == 0, F.col("head")).alias("head"),
                    F.substring("body", F.col("chunk") * chunk + 1, F.lit(chunk)).alias("data")))


def write_archives(chunks: DataFrame, folder: str) -> DataFrame:
    """Write records under ``folder``, a file for each partition; return (part, file).

    A file is written under a name of its own attempt and then renamed, so a repeated task
    replaces its file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, sink = TaskContext.get().partitionId(), None
        store, root = fs.FileSystem.from_uri(folder)
        name, draft = f"part-{part:06d}.warc.gz", f"{root}/_{uuid.uuid4().hex}"
        for batch in batches:
            for head, data in zip(batch["head"], batch["data"]):
                if head.is_valid:
                    if sink is None:
                        store.create_dir(root)
                        sink = store.open_output_stream(draft, compression=None)
                    else:
                        sink.write(member.compress(b"\r\n\r\n") + member.flush())
                    member = zlib.compressobj(level=6, wbits=31)
                    sink.write(member.compress(head.as_py().encode()))
                sink.write(member.compress(data.as_buffer()))
        if sink:
            sink.write(member.compress(b"\r\n\r\n") + member.flush())
            sink.close()
            store.move(draft, f"{root}/{name}")
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name]})

    return stage(chunks.mapInArrow(write, "part int, file string"), "archive-files")


def headers(source: gzip.GzipFile) -> dict[str, str]:
    """Header fields up to the next empty line, by lower-case name."""
    found = {}
    while line := source.readline().strip():
        name, _, value = line.decode().partition(":")
        found[name.lower()] = value.strip()
    return found


def records_in(source: gzip.GzipFile, chunk: int) -> Iterator[dict]:
    """The chunk rows of an archive, read with one chunk in memory."""
    while start := source.readline():
        if not start.strip():
            continue
        head = headers(source)
        left = int(head["content-length"])
        http = {}
        if head.get("content-type", "").startswith("application/http"):
            before = source.tell()
            source.readline()
            http = headers(source)
            left -= source.tell() - before
        declared = head.get("warc-payload-digest", "").removeprefix("sha1:") or None
        row = {"record_id": head["warc-record-id"].strip("<>"), "record_type": head["warc-type"],
               "target_uri": head.get("warc-target-uri"), "refers_to": head.get("warc-refers-to", "").strip("<>") or None}
        if row["record_type"] == "revisit":
            yield row | {"chunk": 0, "last": True, "data": b"", "payload_bytes": int(http["content-length"]),
                         "payload_digest": declared, "intact": True}
            continue
        digest, size, number = hashlib.sha1(), 0, 0
        while True:
            data = source.read(min(left, chunk))
            if left and not data:
                raise EOFError(f"archive ends inside record {row['record_id']}")
            digest.update(data)
            size, left = size + len(data), left - len(data)
            so_far = digest.hexdigest()
            yield row | {"chunk": number, "last": not left, "data": data, "payload_bytes": size,
                         "payload_digest": so_far, "intact": None if left or not declared else so_far == declared}
            number += 1
            if not left:
                break


def read_archives(files: DataFrame, folder: str, chunk: int = CHUNK, with_data: bool = True) -> DataFrame:
    """The chunked record table of the ``files`` that ``write_archives`` returned.

    ``payload_bytes`` and ``payload_digest`` (SHA-1) cover the payload up to and with each
    chunk; a revisit has those of the payload that it stands for.  ``intact`` tells on a
    record's last chunk whether the payload has the digest in its header.  ``with_data=False``
    leaves the chunks themselves null.
    """
    schema = files.sparkSession.createDataFrame([], CHUNKS).schema
    types = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary()}
    wanted = pa.schema([(f.name, types[f.dataType.simpleString().replace("bigint", "long")]) for f in schema.fields])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch["file"].to_pylist():
                with store.open_input_stream(f"{root}/{name}", compression=None) as stream:
                    rows, held = [], 0
                    for row in records_in(gzip.GzipFile(fileobj=stream), chunk):
                        if not with_data:
                            row["data"] = None
                        rows.append(row)
                        held += len(row["data"] or b"") + 256
                        if held > 1 << 24:
                            yield pa.RecordBatch.from_pylist(rows, wanted)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, wanted)

    # One task for each file: small rows would otherwise be merged into one task.
    return files.repartitionByRange(max(files.count(), 1), "part").mapInArrow(read, schema)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write the collection's pages as archives in the shared folder and read them back."""
    target = fresh_subdir(shared_dir(spark), "archives")
    files = write_archives(record_chunks(read_corpus(spark, folder, "pages"), "2024-01-01T00:00:00Z"), target)

    def page(name: str) -> Column:
        return F.regexp_extract(name, f"^{RECORD_ID}(-?[0-9]+)$", 1).try_cast("long")

    records = read_archives(files, target, with_data=False).where("last")
    return records.select(page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          page("refers_to").alias("refers_to"), "intact")

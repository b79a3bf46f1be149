"""Read and write web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder of bundles and a Parquet ``index`` that maps each record ID to its bundle,
frame and offset. Every task attempt writes uniquely named bundles, and Spark commits only the
index rows of successful attempts, so orphaned files from a lost executor are never read.
"""

import re
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from itertools import chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, octet_length, sha2
from pyspark.sql.pandas.types import from_arrow_schema

from doorstep.llm import arrays
from doorstep.llm.bundles import BundleReader, BundleWriter, RecordLocation
from doorstep.llm.frames import to_arrow_uri, repartition_if_small, text_or_empty
from doorstep.operators.lookup import lookup_join
from doorstep.sources import files

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_NO_URL = "about:blank"
_BATCH_BYTES = 4 << 20

_INDEX_SCHEMA = pa.schema(
    {"record_id": pa.string(), "page_id": pa.int64(), "bundle": pa.string()}
    | dict.fromkeys(RecordLocation._fields, pa.int64())
)
_RECORD_SCHEMA = pa.schema(
    {"page_id": pa.int64()}
    | dict.fromkeys(
        ("record_id", "record_type", "url", "digest", "refers_to"), pa.string()
    )
    | {"payload": pa.binary()}
)


@dataclass(frozen=True)
class ArchiveLayout:
    """Uncompressed bytes per frame, compressed bytes per bundle, and the compression level."""

    frame_bytes: int = 1 << 20
    bundle_bytes: int = 256 << 20
    level: int = 3


def write_archive(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    layout: ArchiveLayout = ArchiveLayout(),
) -> None:
    """Write one record for each row of ``page_id``, ``url`` and ``html`` into a new archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest ID becomes a response record and the others become revisit records that refer to it.
    Records are timestamped with ``captured_at``, which defaults to now. ``folder`` must be
    accessible to Arrow from every executor and must not already contain an archive.

    Null HTML becomes an empty payload, and a null URL becomes ``about:blank``. Whitespace and
    control characters in URLs are percent-encoded. A page with a null ID is always a response and
    is never referenced. Duplicate rows are written again with the same record ID. Other columns
    are ignored, and empty input produces an archive with no bundles.
    """
    spark = pages.sparkSession
    if files.exists(spark, f"{folder}/index"):
        raise FileExistsError(f"{folder} already holds an archive.")
    payload = text_or_empty("html").cast("binary").alias("text")
    payloads_df = repartition_if_small(
        pages.select(col("page_id").cast("long"), "url", payload)
    )
    payloads_df = payloads_df.withColumn("digest", sha2("text", 256))
    duplicate_digests_df = (
        payloads_df.where(octet_length("text") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id"))
        .where(col("first_id") < col("last_id"))
        .drop("last_id")
    )
    date = (
        f"{(captured_at or datetime.now()).astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"
    )
    uri = to_arrow_uri(spark, folder)
    index_df = lookup_join(payloads_df, duplicate_digests_df, ["digest"]).mapInArrow(
        lambda batches: _write_bundles(batches, uri, date, layout),
        from_arrow_schema(_INDEX_SCHEMA),
    )
    index_df.write.parquet(f"{folder}/index")


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the archive index, which has one row per record.

    Columns are ``record_id``, ``page_id``, ``bundle``, ``frame``, ``offset`` and ``length``.
    """
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        f"{folder}/index"
    )


def read_records(index_df: DataFrame, folder: str) -> DataFrame:
    """Read the records listed in ``index_df``, decompressing only the frames that contain them.

    Columns are ``page_id``, ``record_id``, ``record_type``, ``url``, the SHA-256 ``digest``, and
    either ``payload`` for a response or the record ID in ``refers_to`` for a revisit.
    """
    spark = index_df.sparkSession
    uri = to_arrow_uri(spark, folder)
    # Index rows are much smaller than their records, so the partitions must not be coalesced.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        index_df.select("bundle", *RecordLocation._fields)
        .repartition(num_partitions, "bundle", "frame")
        .sortWithinPartitions("bundle", "frame", "offset")
        .mapInArrow(
            lambda batches: _read_bundles(batches, uri),
            from_arrow_schema(_RECORD_SCHEMA),
        )
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from the response it references; add ``response_page_id``."""
    referenced_ids_df = (
        records.select(col("refers_to").alias("record_id")).dropna().distinct()
    )
    responses_df = (
        records.join(referenced_ids_df, "record_id", "left_semi")
        .dropDuplicates(["record_id"])
        .select(
            col("record_id").alias("refers_to"),
            *[col(name).alias(f"response_{name}") for name in ("page_id", *columns)],
        )
    )
    return (
        lookup_join(records, responses_df, ["refers_to"])
        .withColumns({name: coalesce(f"response_{name}", name) for name in columns})
        .drop(*[f"response_{name}" for name in columns])
    )


def parse_record(record: bytes) -> dict:
    """Parse one serialized WARC record into the columns returned by ``read_records``."""
    header, _, body = record.partition(b"\r\n\r\n")
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError(f"Not a WARC record: {record[:40]!r}")
    fields = dict(line.split(": ", 1) for line in lines)
    payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]
    return {
        "page_id": int(fields["Page-ID"]) if "Page-ID" in fields else None,
        "record_id": fields["WARC-Record-ID"],
        "record_type": fields["WARC-Type"],
        "url": fields["WARC-Target-URI"],
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "refers_to": fields.get("WARC-Refers-To"),
        "payload": None if fields["WARC-Type"] == "revisit" else payload,
    }


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def _format_record(page: dict, record_id: str, date: str) -> bytes:
    page_id = page["page_id"]
    first_id = page["first_id"]
    payload = page["text"]
    is_revisit = page_id is not None and first_id is not None and page_id != first_id
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
    block = http_header.format(len(payload)).encode() + (b"" if is_revisit else payload)
    url = re.sub(
        r"[\s\x00-\x1f\x7f]", lambda match: quote(match[0]), page["url"] or _NO_URL
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(first_id, page["digest"]) if is_revisit else None,
        "Page-ID": page_id,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"


def _write_bundles(
    batches: Iterable[pa.RecordBatch], uri: str, date: str, layout: ArchiveLayout
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(uri)
    pages = (
        page
        for batch in arrays.split_batches(batches, _BATCH_BYTES)
        for page in batch.to_pylist()
    )
    for first_page in pages:
        filesystem.create_dir(folder)
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        entries = []
        with filesystem.open_output_stream(
            f"{folder}/{bundle_name}", compression=None
        ) as sink:
            writer = BundleWriter(sink, layout.frame_bytes, layout.level)
            for page in chain([first_page], pages):
                record_id = _record_id(page["page_id"], page["digest"])
                location = writer.add(record_id, _format_record(page, record_id, date))
                entries.append((record_id, page["page_id"], bundle_name, *location))
                if sink.tell() >= layout.bundle_bytes:
                    break
            writer.finish()
        yield pa.record_batch(list(zip(*entries, strict=True)), schema=_INDEX_SCHEMA)


def _read_bundles(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    filesystem, folder = FileSystem.from_uri(uri)
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for bundle_name, bundle_entries in groupby(
        entries, lambda entry: entry.pop("bundle")
    ):
        with filesystem.open_input_file(f"{folder}/{bundle_name}") as source:
            reader = BundleReader(source)
            for _, locations in groupby(
                (RecordLocation(**entry) for entry in bundle_entries),
                lambda loc: loc.frame,
            ):
                records = [parse_record(reader.read(loc)) for loc in locations]
                yield pa.RecordBatch.from_pylist(records, schema=_RECORD_SCHEMA)

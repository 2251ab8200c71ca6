"""Write and read WARC archives that deduplicate payloads using revisit records."""

import datetime as dt
import hashlib
from collections.abc import Iterator
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, length, sha2, struct, xxhash64

from loglantern.llm.key_filter import MAX_FILTER_BYTES, build_bloom_filter
from loglantern.llm.tasks import Rows, map_rows, save, to_utf8_bytes
from loglantern.llm.warc_records import (
    REVISIT_PROFILE,
    decode_records,
    encode_record,
    compress_gzip_member,
    make_record_id,
    encode_target_uri,
)
from loglantern.operators.scaling import join_lookup

# A WARC extension field; readers must ignore fields they do not recognise.
_PAGE_ID_HEADER = "Page-ID"
_DIGEST_PREFIX = "sha256:"
_CHUNKS_PER_FILE = 16
_RECORD_PLAN_COLUMNS = [
    "page_id",
    "url",
    "digest",
    "first_id",
    "first_url",
    "size",
    "payload",
]
_RECORD_SCHEMA = (
    "record_id string, record_type string, page_id bigint, url string, refers_to_record string, "
    "payload_digest string, payload_bytes bigint, payload binary"
)


def write_archives(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: dt.datetime | None = None,
    file_bytes: int = 2**25,
) -> None:
    """Write `page_id`, `url` and `html` as WARC files to the new directory `path`.

    Payloads are deduplicated by `plan_records`. All records get new headers, dated `captured_at` or
    the current time; a null url becomes `about:blank`. Each file is in `.warc.gz` format, although
    Spark names it `part-*.txt`. Files are at most `file_bytes`, unless a single compressed record
    exceeds 1/16 of that. Empty input yields an empty archive. Spark commits the files, so a failed
    task leaves no partial output.
    """
    capture_time = (captured_at or dt.datetime.now()).astimezone(dt.timezone.utc)
    warc_date = f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"
    chunk_bytes = file_bytes // _CHUNKS_PER_FILE
    chunks = map_rows(
        plan_records(pages, min_revisit_bytes),
        lambda rows: _chunk_gzip_members(
            _encode_warc_records(rows, warc_date), chunk_bytes
        ),
        "bundle binary",
    )
    # The text writer copies bytes verbatim, and its line separator restores the trailing NUL byte
    # that `_chunk_gzip_members` stripped.
    writer = chunks.select(col("bundle").cast("string")).write
    writer.option("maxRecordsPerFile", _CHUNKS_PER_FILE).text(
        path, "none", lineSep="\0"
    )


def plan_records(
    pages: DataFrame, min_revisit_bytes: int = 100, filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Classify each page as a response or a revisit record.

    Returns `page_id`, `url`, `digest`, `first_id`, `first_url`, `size` and `payload` for each row.
    Among pages sharing a payload of at least `min_revisit_bytes`, the one with the lowest id is the
    response. The others are revisits, which reference it in `first_id` and `first_url` and have no
    payload. Revisits are identified and built from headers alone. `filter_bytes` caps the size of
    each broadcast Bloom filter and does not affect the result.

    Null html is treated as an empty payload, and null ids sort last. Duplicate rows each produce a
    record, all of the same type. Other columns are ignored, and empty input yields empty output.
    """
    captures = pages.select(
        col("page_id").cast("bigint"),
        col("url").cast("string"),
        to_utf8_bytes("html").alias("payload"),
    ).withColumn("key", xxhash64("page_id", "payload"))
    headers = save(_with_digest_and_size(captures).drop("payload"), "captures")
    sort_key = struct(col("page_id").isNull().alias("unnamed"), "page_id", "url")
    originals = (
        headers.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("first"), count("*").alias("n"))
        .filter("n > 1 AND first.page_id IS NOT NULL")
        .selectExpr("digest", "first.page_id AS first_id", "first.url AS first_url")
    )
    revisits = headers.join(originals, "digest").filter("NOT first_id <=> page_id")
    revisits = save(revisits, "revisits")
    responses = _select_responses(captures, headers, revisits, filter_bytes)
    return responses.unionByName(revisits, allowMissingColumns=True).select(
        *_RECORD_PLAN_COLUMNS
    )


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read response and revisit records from plain or gzip archives under `path`, a file per task.

    Returns `record_id`, `record_type`, `page_id`, `url`, `refers_to_record`, `payload_digest`,
    `payload_bytes` and `payload`; the last two are null for a revisit. A corrupt archive, or a
    payload that does not match its SHA-256 header, fails the job.
    """
    return _read_warc_files(spark, path, with_payloads=True)


def read_headers(spark: SparkSession, path: str) -> DataFrame:
    """Read like `read_archives` without `payload`, and persist the result to avoid re-parsing."""
    return save(
        _read_warc_files(spark, path, with_payloads=False).drop("payload"), "headers"
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit from the response with the same digest, adding its id as `refers_to`.

    Accepts the output of `read_headers`, or that of `read_archives` to restore payloads too. If
    several responses match, the lowest `page_id` is used. Unmatched revisits are left unresolved.
    """
    payload_cols = [
        column for column in ("payload_bytes", "payload") if column in records.columns
    ]
    is_revisit = col("record_type") == "revisit"
    responses = records.filter(~is_revisit)
    revisits = records.filter(is_revisit).drop(*payload_cols)
    originals = (
        responses.join(revisits, "payload_digest", "semi")
        .groupBy("payload_digest")
        .agg(
            F.min("page_id").alias("refers_to"),
            *[first(c).alias(c) for c in payload_cols],
        )
    )
    resolved = revisits.join(save(originals, "responses"), "payload_digest", "left")
    return responses.unionByName(resolved, allowMissingColumns=True)


def _with_digest_and_size(captures: DataFrame) -> DataFrame:
    return captures.withColumns(
        {"digest": sha2("payload", 256), "size": length("payload")}
    )


def _select_responses(
    captures: DataFrame, headers: DataFrame, revisits: DataFrame, filter_bytes: int
) -> DataFrame:
    """Return the captures that are not revisits, avoiding a shuffle for nearly all of them.

    The first Bloom filter holds the revisits, so any row it rejects is a response. The second holds
    the false positives of the first, so a row matching only the first is a revisit. The few rows
    matching both are resolved by a join on id and digest, which avoids skew from common payloads.
    """
    key = col("key")
    join_keys = ["page_id", "digest"]
    revisit_keys = revisits.select(*join_keys).distinct()
    maybe_revisit = build_bloom_filter(revisits, key, 0, filter_bytes).may_hold(key)
    definite_responses = _with_digest_and_size(captures.filter(~maybe_revisit))
    false_positives = join_lookup(
        headers.filter(maybe_revisit), revisit_keys, join_keys, "anti"
    )
    false_positives = save(
        false_positives.select(*join_keys, key).distinct(), "mistaken"
    )
    if false_positives.isEmpty():
        return definite_responses
    is_ambiguous = maybe_revisit & build_bloom_filter(
        false_positives, key, 1, filter_bytes
    ).may_hold(key)
    verified_responses = join_lookup(
        _with_digest_and_size(captures.filter(is_ambiguous)),
        false_positives.drop("key"),
        join_keys,
        "semi",
    )
    return definite_responses.unionByName(verified_responses)


def _encode_warc_records(rows: Rows, warc_date: str) -> Iterator[bytes]:
    for page_id, url, digest, first_id, first_url, size, payload in rows:
        fields = {
            "WARC-Type": "revisit" if payload is None else "response",
            "WARC-Record-ID": make_record_id(page_id, digest),
            "WARC-Date": warc_date,
            "WARC-Target-URI": encode_target_uri(url),
            "WARC-Payload-Digest": _DIGEST_PREFIX + digest,
            _PAGE_ID_HEADER: page_id,
        }
        if payload is None:
            fields |= {
                "WARC-Profile": REVISIT_PROFILE,
                "WARC-Refers-To": make_record_id(first_id, digest),
                "WARC-Refers-To-Target-URI": encode_target_uri(first_url),
                "WARC-Refers-To-Date": warc_date,
            }
        yield encode_record(fields, payload or b"", size)


def _chunk_gzip_members(members: Iterator[bytes], chunk_bytes: int) -> Rows:
    """Concatenate gzip members into chunks of up to `chunk_bytes`, stripping each trailing NUL.

    A member larger than `chunk_bytes` becomes its own chunk.
    """
    chunk = bytearray()
    for member in members:
        # A gzip member ends with the high byte of its uncompressed size, which is zero below
        # 16 MiB. Otherwise, append an empty member to guarantee a trailing NUL.
        padded = (
            member if member.endswith(b"\0") else member + compress_gzip_member(b"")
        )
        if chunk and len(chunk) + len(padded) > chunk_bytes:
            yield (bytes(chunk[:-1]),)
            chunk.clear()
        chunk += padded
    if chunk:
        yield (bytes(chunk[:-1]),)


def _read_warc_files(spark: SparkSession, path: str, with_payloads: bool) -> DataFrame:
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return map_rows(
        files.select("content"),
        partial(_decode_warc_files, with_payloads=with_payloads),
        _RECORD_SCHEMA,
    )


def _decode_warc_files(files: Rows, with_payloads: bool) -> Rows:
    for (archive,) in files:
        for fields, payload in decode_records(archive):
            record_type = fields.get("warc-type")
            header_digest = fields.get("warc-payload-digest", "")
            if record_type == "response":
                digest = hashlib.sha256(payload).hexdigest()
                is_hex_sha256 = len(header_digest) == len(_DIGEST_PREFIX + digest)
                if is_hex_sha256 and header_digest.lower() != _DIGEST_PREFIX + digest:
                    raise ValueError(
                        f"{fields.get('warc-record-id')} does not match its digest"
                    )
                payload_fields = (
                    digest,
                    len(payload),
                    payload if with_payloads else None,
                )
            elif record_type == "revisit":
                payload_fields = header_digest.removeprefix(_DIGEST_PREFIX), None, None
            else:
                continue
            page_id = fields.get(_PAGE_ID_HEADER.lower())
            yield (
                fields.get("warc-record-id"),
                record_type,
                int(page_id) if page_id else None,
                fields.get("warc-target-uri"),
                fields.get("warc-refers-to"),
                *payload_fields,
            )

"""Derivative WARC records: metadata and plain text of captured responses."""

from __future__ import annotations

import re
from base64 import b32encode
from collections.abc import Iterable, Iterator
from hashlib import sha1
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.html_blocks import text_blocks

_COLUMNS = ("record_id", "target_uri", "date", "http_headers")

_CHARSET = re.compile(r"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)


def digest(content: bytes) -> str:
    """A digest as WARC headers carry it."""
    return "sha1:" + b32encode(sha1(content).digest()).decode()


def _one_line(value: str | None) -> str:
    return " ".join((value or "").split())


def page_text(payload: bytes, headers: str) -> str:
    """A payload as text, in the charset that its headers or its first kilobyte name, else UTF-8."""
    named = _CHARSET.search(headers) or _CHARSET.search(payload[:1024].decode("latin-1"))
    try:
        return payload.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        return payload.decode("utf-8", "replace")


def _record(kind: str, source: dict, content_type: str, content: str, payload_digest: str) -> dict:
    """A record that refers to its source; its id follows from the source's, so reruns agree.

    A source without an id is known by its address, date and payload.
    """
    origin = source["record_id"] or f"{source['target_uri']} {source['date']} {payload_digest}"
    own = f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{origin} {kind}')}>"
    block = content.encode("utf-8", "surrogatepass")
    head = {
        "WARC-Type": kind,
        "WARC-Record-ID": own,
        "WARC-Refers-To": _one_line(source["record_id"]),
        "WARC-Target-URI": _one_line(source["target_uri"]),
        "WARC-Date": _one_line(source["date"]),
        "WARC-Block-Digest": digest(block),
        "WARC-Source-Payload-Digest": payload_digest,
        "Content-Type": content_type,
        "Content-Length": str(len(block)),
    }
    lines = "\r\n".join(["WARC/1.1", *(f"{k}: {v}" for k, v in head.items() if v)])
    return {
        "record_id": own, "type": kind, "refers_to": source["record_id"], "target_uri": source["target_uri"],
        "payload_digest": payload_digest, "block_digest": head["WARC-Block-Digest"], "record": f"{lines}\r\n\r\n{content}",
    }


def _derive(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            records = []
            for source in batch.slice(start, 500).to_pylist():
                payload = source["payload"] or b""
                of_payload = source["payload_digest"] or digest(payload)
                headers = [line.strip() for line in (source["http_headers"] or "").splitlines() if line.strip()]
                text = "\n".join(block.text for block in text_blocks(page_text(payload, source["http_headers"] or "")))
                fields = [f"source-header: {line}" for line in headers]
                fields += [f"source-payload-digest: {of_payload}", f"source-length: {len(payload)}"]
                conversion = _record("conversion", source, "text/plain; charset=utf-8", text, of_payload)
                fields.append(f"conversion: {conversion['record_id']}")
                records += [_record("metadata", source, "application/warc-fields", "\r\n".join(fields) + "\r\n", of_payload), conversion]
            yield pa.RecordBatch.from_pylist(records, schema=_SCHEMA)


_SCHEMA = pa.schema([(c, pa.string()) for c in ("record_id", "type", "refers_to", "target_uri", "payload_digest", "block_digest", "record")])


def derive_records(responses: DataFrame) -> DataFrame:
    """A metadata and a conversion record for every response.

    ``responses`` has record_id, target_uri, date, http_headers and payload: bytes as captured, or
    text, which counts as UTF-8.  A ``payload_digest`` that it has is kept, else computed.  The metadata
    record lists the source's HTTP headers, digest and length and names the conversion record, which
    holds all text of the page.  Both refer to the response by its id.  Nulls count as
    empty and leave their header out; a null id gives records that refer to nothing.
    """
    known = F.col("payload_digest").cast("string") if "payload_digest" in responses.columns else F.lit(None).cast("string").alias("payload_digest")
    rows = responses.select(*(F.col(c).cast("string") for c in _COLUMNS), F.col("payload").cast("binary"), known)
    return rows.mapInArrow(_derive, ", ".join(f"{name} string" for name in _SCHEMA.names))


def write_warc(records: DataFrame, path: str, compression: str | None = None) -> None:
    """Write records as WARC files, one for each partition, to a new folder."""
    writer = records.select("record").write.option("lineSep", "\r\n\r\n")
    (writer.option("compression", compression) if compression else writer).text(path)

"""Finds credentials in texts, confirming encoded ones by their structure.

Plain patterns find assignments, access keys and long hexadecimal strings.
Base64 and hexadecimal candidates are also decoded: what parses as a private key
with consistent nested lengths, or as a signed token with a valid header, is
reported as such.  Random-looking strings without structure are not.
"""

import base64
import binascii
import hashlib
import json
import re
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flocklens.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# In the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "private_key", "ssh_key", "signed_token")
# ASCII mode keeps letters such as the Kelvin sign from matching "k" in either case.
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{24,}")
HEX_ANY_CASE = re.compile(r"[0-9A-Fa-f]{24,}")
ARMOURED = re.compile(r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----((?:[A-Za-z0-9+/=\s]|\\+(?:[nrt/\s]|u003[dD]))+)-----END [A-Z ]{0,40}PRIVATE KEY-----")
# Line breaks, slashes and padding as JSON and source strings write them; a slash itself stays.
ESCAPED = re.compile(r"\\+(?:[nrt]|u003[dD]|(?=[/\s]))")
ENCODED = re.compile(r"[A-Za-z0-9+/_-]{40,}={0,2}")
SIGNED = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.([A-Za-z0-9_-]{2,})\.([A-Za-z0-9_-]*)")
SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"


def decode_base64(text: str) -> bytes | None:
    """Bytes of standard or URL-safe base64, padded or not; None if it is neither."""
    text = "".join(text.split()).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def _elements(data: bytes) -> list[tuple[int, bytes]] | None:
    """The ``(tag, content)`` elements that fill ``data`` exactly; None if lengths don't add up."""
    out, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size & 0x80:
            width = size & 0x7F
            if not 1 <= width <= 4 or at + width > len(data):
                return None
            size, at = int.from_bytes(data[at : at + width], "big"), at + width
        if at + size > len(data):
            return None
        out.append((tag, data[at : at + size]))
        at += size
    return out


def key_kind(data: bytes | None) -> str | None:
    """Which private-key encoding the bytes are, judged by their whole structure."""
    if not data:
        return None
    if data.startswith(b"openssh-key-v1\0"):
        at = 15  # three length-prefixed strings (cipher, derivation, its options), then a key count
        for _ in range(3):
            at += 4 + int.from_bytes(data[at : at + 4], "big")
        return "ssh_key" if at + 4 <= len(data) and int.from_bytes(data[at : at + 4], "big") >= 1 else None
    if data[0] != 0x30:
        return None
    outer = _elements(data)
    parts = _elements(outer[0][1]) if outer and len(outer) == 1 else None
    if not parts or parts[0][0] != 0x02:
        return None
    tags = [tag for tag, _ in parts]
    numbers = len(parts) >= 9 and set(tags[:9]) == {0x02}  # RSA: version and eight numbers
    wrapped = tags[1:3] == [0x30, 0x04] and (_elements(parts[1][1]) or [(0, b"")])[0][0] == 0x06  # algorithm, then the key
    curve = tags[1:2] == [0x04] and parts[0][1] == b"\x01" and len(parts[1][1]) >= 16
    return "private_key" if numbers or wrapped or curve else None


def _is_signed_token(text: str) -> bool:
    """Whether the first two parts decode to JSON objects and the first names an algorithm."""
    try:
        header, claims = (json.loads(decode_base64(x) or b"") for x in text.split(".")[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(claims, dict)


def find_secrets(text: str) -> list[tuple[str, int, int, str]]:
    """``(kind, start, end, value)`` by start, then kind; positions are code points, ends exclusive."""
    found = []
    if ":" in text or "=" in text:
        found += [("assign", *m.span(), m[2]) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [("access", *m.span(), m[0]) for m in ACCESS.finditer(text) if len(m[0]) >= 20]
    for m in HEX.finditer(text):
        found.append(("hex", *m.span(), m[0]))
        if len(m[0]) % 2 == 0 and (kind := key_kind(bytes.fromhex(m[0]))):
            found.append((kind, *m.span(), m[0]))
    for m in HEX_ANY_CASE.finditer(text):
        if len(m[0]) % 2 == 0 and not HEX.fullmatch(m[0]) and (kind := key_kind(bytes.fromhex(m[0]))):
            found.append((kind, *m.span(), m[0]))
    if "PRIVATE KEY-----" in text:
        found += [(kind, *m.span(), m[0]) for m in ARMOURED.finditer(text) if (kind := key_kind(decode_base64(ESCAPED.sub("", m[1]))))]
    armoured = [f[1:3] for f in found if f[0] in ("private_key", "ssh_key")]
    for m in ENCODED.finditer(text):
        if (kind := key_kind(decode_base64(m[0]))) and not any(s <= m.start() < e for s, e in armoured):
            found.append((kind, *m.span(), m[0]))
    if "eyJ" in text:
        found += [("signed_token", *m.span(), m[0]) for m in SIGNED.finditer(text) if _is_signed_token(m[0])]
    return sorted(found, key=lambda f: (f[1], KINDS.index(f[0]), f[2]))


def _scan(batches):
    span = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("value", pa.string())])
    for batch in batches:
        found = [[dict(zip(("kind", "start", "end", "value"), f)) for f in find_secrets(t)] for t in batch.column(1).fill_null("").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(span))], names=["id", "spans"])


def secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id_col, spans)`` for every row of ``docs``: its secrets as ``kind, start, end, value``.

    A null or empty text has none.  Repeated rows and rows without an id keep
    their own result row; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return docs.mapInArrow(_scan, f"id long, spans {SPANS}").withColumnRenamed("id", id_col)


def span_list(spans, kinds: tuple[str, ...] | None = None):
    """``kind:start:end`` of the spans (of some kinds), comma-joined in order."""
    if kinds:
        spans = F.filter(spans, lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def span_count(spans, kind: str):
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of the secrets in every document, with a digest of the plain patterns' spans."""
    found = secrets(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", *[span_count("spans", k).alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(span_list("spans", KINDS[:3]), 256).alias("base_sha256"), span_list("spans").alias("spans"),
    )

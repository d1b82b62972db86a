"""Secret scan with structural confirmation.

Patterns alone find two things: assignments such as ``password=...``, access
keys and long hex runs (reported as they are), and *candidates* that only look
like secrets. A candidate is decoded and its structure is parsed before it is
reported:

- ``jwt``: a signed token whose header and payload decode to JSON objects and
  whose header names an algorithm;
- ``der_key``: base64 or hex text of a DER private key, whose nested lengths fit
  exactly and whose fields are those of an RSA, DSA, EC or PKCS#8 key, the latter
  encrypted or not;
- ``ssh_key``: base64 text of an OpenSSH private key, whose length-prefixed
  fields fit inside the text.

Keys may be wrapped over lines, with or without BEGIN and END lines, and the line breaks
may be escaped, as in JSON. A key tells its own length, so the words around it do not matter.

Spans are (kind, start, end) in code points, end exclusive. They cover the
whole match, an assignment's keyword included.
"""

from __future__ import annotations

import base64
import binascii
import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from timeledger.llm.tables import read_table

PATTERN_KINDS = ("assign", "access", "hex")
KINDS = (*PATTERN_KINDS, "jwt", "der_key", "ssh_key")
MIN_VALUE, MIN_ACCESS, MIN_HEX = 8, 16, 32
REDACTED = "[redacted]"
REDACTED_AT_ONCE = 200

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
# The look-behind keeps a long run from being tried again at each of its characters.
HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{%d,}" % MIN_HEX)
JWT = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
# White space and line breaks inside a key; a backslash before anything else, such as a slash, only escapes it.
BREAKS = r"(?:\s|\\++[nrt]?+)"
BREAK = re.compile(BREAKS)
BASE64 = re.compile(BREAKS + r"*+([A-Za-z0-9+/_-]+)")
HEX_DIGITS = re.compile(BREAKS + r"*+([0-9A-Fa-f]+)")
PADDING = re.compile("={0,2}")
PEM = re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----([A-Za-z0-9+/=\s\\]+)-----END [A-Z ]*PRIVATE KEY-----")
# A DER sequence starts with byte 0x30, so its base64 text with "M" and one of A to P; an OpenSSH key's with "b3Bl".
KEY_START = re.compile(r"-----BEGIN |M(?=[A-P])|b3Bl|30(?=[0-9A-Fa-f]{%d})" % (MIN_HEX - 2))

SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
                                  T.StructField("end", T.IntegerType())]))
SSH_MAGIC = b"openssh-key-v1\0"
LONGEST_BREAK = 512  # white space inside a key
LONGEST_NAME = 256  # bytes of a cipher's or key function's name
HEAD = 24  # bytes that hold the first headers of a DER key
INTEGER, OCTETS, OID, SEQUENCE = 0x02, 0x04, 0x06, 0x30


def decode_base64(text: str) -> bytes:
    """The bytes of standard or URL-safe base64, padded or not; b"" if it is neither."""
    body = BREAK.sub("", text).rstrip("=").replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(body + "=" * (-len(body) % 4), validate=True)
    except (binascii.Error, ValueError):
        return b""


def der_fields(data: bytes) -> list[tuple[int, bytes]] | None:
    """The (tag, content) fields that fill ``data`` exactly, or None if a length does not fit."""
    fields, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, length, at = data[at], data[at + 1], at + 2
        if length & 0x80:
            width = length & 0x7F
            if not 0 < width <= 4:
                return None
            length, at = int.from_bytes(data[at:at + width], "big"), at + width
        if at + length > len(data):
            return None
        fields.append((tag, data[at:at + length]))
        at += length
    return fields


def is_der_key(data: bytes) -> bool:
    """Whether the bytes are one private key: RSA (nine integers), DSA (six), EC or PKCS#8, encrypted or not."""
    if data[:1] != b"\x30":
        return False
    outer = der_fields(data)
    if not outer or len(outer) != 1:
        return False
    fields = der_fields(outer[0][1]) or []
    tags = [tag for tag, _ in fields]
    if tags == [SEQUENCE, OCTETS]:  # encrypted; a digest looks alike, but its algorithm has no parameters
        return [tag for tag, _ in der_fields(fields[0][1]) or []] == [OID, SEQUENCE]
    if tags[:1] != [INTEGER]:
        return False
    if len(tags) >= 9 and set(tags[:9]) == {INTEGER}:
        return True
    if tags == [INTEGER] * 6:
        return fields[0][1] == b"\0"
    if tags[1:2] == [OCTETS]:
        return fields[0][1] == b"\x01" and len(fields[1][1]) >= 16
    if tags[1:3] == [SEQUENCE, OCTETS]:
        algorithm = der_fields(fields[1][1]) or []
        return bool(algorithm) and algorithm[0][0] == OID
    return False


def is_ssh_key(data: bytes) -> bool:
    """Whether the bytes are an OpenSSH private key: a cipher, a kdf and the kdf's options follow the magic text."""
    if not data.startswith(SSH_MAGIC):
        return False
    at = len(SSH_MAGIC)
    for may_be_empty in (False, False, True):
        length = int.from_bytes(data[at:at + 4], "big")
        if at + 4 > len(data) or not (length or may_be_empty):
            return False
        at += 4 + length
    return at + 4 <= len(data)


def is_signed_token(header: str, payload: str) -> bool:
    try:
        head, body = (json.loads(decode_base64(part)) for part in (header, payload))
    except (ValueError, RecursionError):
        return False
    return isinstance(head, dict) and isinstance(head.get("alg"), str) and isinstance(body, dict)


def key_kind(data: bytes) -> str | None:
    return "der_key" if is_der_key(data) else "ssh_key" if is_ssh_key(data) else None


def read_bytes(text: str, start: int, size: int, digits: re.Pattern) -> tuple[bytes, int]:
    """Up to ``size`` bytes written from ``start`` on as BASE64 or HEX_DIGITS, over line breaks, and where they end."""
    missing, runs, end = size * 2 if digits is HEX_DIGITS else -(-size * 4 // 3), [], start
    while missing > 0 and (m := digits.match(text, end, end + missing + LONGEST_BREAK)):
        runs.append(m[1][:missing])
        missing, end = missing - len(runs[-1]), m.start(1) + len(runs[-1])
    written = "".join(runs)
    return (bytes.fromhex(written[:len(written) & ~1]) if digits is HEX_DIGITS else decode_base64(written)), end


def der_header(data: bytes, at: int) -> tuple[int, int, int]:
    """Tag, first and end byte of the content of the field that begins at ``at``; tag 0 if it is none."""
    width = data[at + 1] & 0x7F if len(data) > at + 1 and data[at + 1] & 0x80 else 0
    begin = at + 2 + width
    if len(data) < begin or width > 4:
        return 0, 0, 0
    return data[at], begin, begin + (int.from_bytes(data[at + 2:begin], "big") if width else data[at + 1])


def der_size(head: bytes) -> int:
    """How many bytes a DER private key with these first bytes has; 0 if it cannot be one, as its first fields do not fit."""
    _, begin, size = der_header(head, 0)
    tag, first, end = der_header(head, begin)
    if not size or tag not in (INTEGER, SEQUENCE) or end >= size:
        return 0
    if tag == INTEGER:
        tag, _, next_end = der_header(head, end)
        if end != first + 1 or tag not in (INTEGER, OCTETS, SEQUENCE) or next_end > size:
            return 0
    return size


def starts_ssh_key(text: str, start: int) -> bool:
    """Whether an OpenSSH key's first fields follow its magic text; reads no more than these."""
    size = len(SSH_MAGIC)
    for _ in ("cipher", "kdf"):
        size += 4
        data, _ = read_bytes(text, start, size, BASE64)
        if len(data) < size or not data.startswith(SSH_MAGIC) or int.from_bytes(data[-4:], "big") > LONGEST_NAME:
            return False
        size += int.from_bytes(data[-4:], "big")
    return True


def ssh_size(text: str, start: int) -> int:
    """How many bytes the OpenSSH key has whose base64 text starts here; 0 if its fields do not tell."""
    size = len(SSH_MAGIC)
    for field in ("cipher", "kdf", "options", "keys", "public", "private"):
        size += 4
        data, _ = read_bytes(text, start, size, BASE64)
        if len(data) < size or not data.startswith(SSH_MAGIC):
            return 0
        number = int.from_bytes(data[-4:], "big")
        if field != "keys":
            size += number
        elif number != 1:
            return 0
    return size


def key_at(text: str, start: int) -> tuple[str, int] | None:
    """Kind and end of the private key that starts here, if one does."""
    if text[start] == "-":
        m = PEM.match(text, start)
        return (kind, m.end()) if m and (kind := key_kind(decode_base64(m[1]))) else None
    if text[start] == "b":
        if not starts_ssh_key(text, start):
            return None
        _, end = read_bytes(text, start, ssh_size(text, start) or 1, BASE64)
        if m := BASE64.match(text, end - 1):  # what follows on the last line belongs to the key
            end = m.end()
        kind = key_kind(decode_base64(text[start:end]))
    else:
        digits = HEX_DIGITS if text[start] == "3" else BASE64
        size = der_size(read_bytes(text, start, HEAD, digits)[0])
        if not 0 < size <= len(text) - start:
            return None
        data, end = read_bytes(text, start, size, digits)
        kind = key_kind(data)
        if digits is HEX_DIGITS:
            return (kind, end) if kind else None
    return (kind, end + len(PADDING.match(text, end)[0])) if kind else None


def find_keys(text: str) -> Iterator[tuple[str, int, int]]:
    """The private keys of a text, each once: with its BEGIN and END lines, if it has them."""
    at = 0
    while m := KEY_START.search(text, at):
        kind, at = key_at(text, m.start()) or (None, m.start() + 1)
        if kind:
            yield kind, m.start(), at


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """All spans of one text, by start, then in the order of ``KINDS``."""
    if not text:
        return []
    found = set()
    if "=" in text or ":" in text:
        found.update(("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_VALUE)
    if "AKIA" in text:
        found.update(("access", *m.span()) for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS)
    found.update(("hex", *m.span()) for m in HEX.finditer(text))
    if "eyJ" in text:
        found.update(("jwt", *m.span()) for m in JWT.finditer(text) if is_signed_token(m[1], m[2]))
    found.update(find_keys(text))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


@F.arrow_udf(SPANS)
def secret_spans(texts: pa.Array) -> pa.Array:
    found = [[dict(zip(("kind", "start", "end"), span)) for span in find_secrets(t)] for t in (s.as_py() for s in texts)]
    return pa.array(found, pa.list_(SPAN))


def scan_secrets(docs: DataFrame, text: str = "text", into: str = "secrets") -> DataFrame:
    """Add column ``into``: the secret spans of each text, an array of (kind, start, end).

    A null or empty text has an empty array. A column of that name is
    replaced; all others pass through. Each row stands alone: nothing is shuffled.
    """
    return docs.withColumn(into, secret_spans(F.col(text)))


def redacted(text: str | None) -> str | None:
    """The text with a mark in place of its secrets; one mark for secrets that overlap."""
    pieces, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            pieces += [text[at:start], REDACTED]
        at = max(at, end)
    return "".join([*pieces, text[at:]]) if pieces else text


@F.arrow_udf(T.StringType())
def without_secrets(texts: pa.Array) -> pa.Array:
    # Few texts at once exist as Python strings.
    parts = [pa.array([redacted(t.as_py()) for t in texts.slice(at, REDACTED_AT_ONCE)], pa.string())
             for at in range(0, len(texts), REDACTED_AT_ONCE)]
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def redact_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """The same rows with every secret span of ``text`` replaced by ``[redacted]``.

    Overlapping spans become one mark. Null texts stay null.
    """
    return docs.withColumn(text, without_secrets(F.col(text)))


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts by pattern, a digest of the pattern spans, and all spans as text."""
    found = scan_secrets(read_table(spark, folder, "documents", "doc_id", "text")).select("doc_id", "secrets")
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s["kind"].isin(*kinds))
    counts = [F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERN_KINDS]
    return found.select(
        "doc_id", *counts,
        F.sha2(span_list(of_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        span_list(F.col("secrets")).alias("spans"))

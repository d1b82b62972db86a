"""All keys, tokens and passwords here are made up for the tests."""

import base64
import json
import time

import pytest

from timeledger.llm.secret_scan import find_secrets, redact_secrets, scan_secrets


def b64(data: bytes) -> str:
    return base64.b64encode(data).decode()


def der(tag: int, content: bytes) -> bytes:
    size = len(content)
    return bytes([tag, size]) + content if size < 128 else bytes([tag, 0x82]) + size.to_bytes(2, "big") + content


RSA = der(0x30, der(2, b"\0") + b"".join(der(2, bytes(range(1, 30))) for _ in range(8)))
PKCS8 = der(0x30, der(2, b"\0") + der(0x30, der(6, b"\x2a\x86\x48")) + der(4, b"k" * 40))
DSA = der(0x30, der(2, b"\0") + b"".join(der(2, bytes(range(1, 30))) for _ in range(5)))
ENCRYPTED = der(0x30, der(0x30, der(6, b"\x2a\x86\x48") + der(0x30, der(4, b"salt"))) + der(4, b"\xc5" * 160))
DIGEST = der(0x30, der(0x30, der(6, b"\x2a\x86\x48") + der(5, b"")) + der(4, b"d" * 32))
SSH = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"", b"x" * 40))
LONG_SSH = b"openssh-key-v1\0" + b"".join(len(x).to_bytes(4, "big") + x for x in (b"none", b"none", b"")) + b"\0\0\0\1" + b"".join(
    len(x).to_bytes(4, "big") + x for x in (b"p" * 51, b"x" * 136))
TOKEN = ".".join(b64(json.dumps(p).encode()).rstrip("=") for p in ({"alg": "HS256"}, {"sub": "made-up"})) + ".c2lnbmF0dXJl"


@pytest.mark.parametrize("text, spans", [
    (None, []), ("", []), ("nothing to see", []),
    ("my password = hunter2222 ok", [("assign", 3, 24)]),
    ("PassWord:'short'", []),
    ("token = token: abcdefghijk", []),  # the short match uses up the second keyword
    ("ſecret=abcdefghijk", []),  # a long s is not an s
    ("xAKIA" + "Q" * 12 + "!", [("access", 1, 17)]), ("AKIA" + "Q" * 11, []),
    ("é " + "0a" * 16, [("hex", 2, 34)]), ("0a" * 15 + "0", []),
    ("see " + TOKEN, [("jwt", 4, 4 + len(TOKEN))]), ("eyJhbGci.eyJub3Q.x", []),
    (b64(RSA), [("der_key", 0, len(b64(RSA)))]), (b64(PKCS8), [("der_key", 0, len(b64(PKCS8)))]),
    (b64(RSA[:-1]), []), (b64(SSH), [("ssh_key", 0, len(b64(SSH)))]), (b64(SSH[:18]) + "A" * 40, []),
    (RSA.hex(), [("hex", 0, 2 * len(RSA)), ("der_key", 0, 2 * len(RSA))]),
])
def test_spans(text, spans):
    assert find_secrets(text) == spans


def wrapped(written: str, line_break: str = "\n") -> str:
    return line_break.join(written[k:k + 64] for k in range(0, len(written), 64))


KEYS = {"rsa": RSA, "dsa": DSA, "pkcs8": PKCS8, "encrypted": ENCRYPTED, "ssh": LONG_SSH}
FORMS = {
    "one line": b64, "wrapped": lambda key: wrapped(b64(key)), "indented": lambda key: wrapped(b64(key), "\r\n    "),
    "escaped": lambda key: wrapped(b64(key), "\\n").replace("/", "\\/"),
    "pem": lambda key: f"-----BEGIN PRIVATE KEY-----\n{wrapped(b64(key))}\n-----END PRIVATE KEY-----",
    "pem in json": lambda key: json.dumps(f"-----BEGIN PRIVATE KEY-----\n{wrapped(b64(key))}\n-----END PRIVATE KEY-----\n")[1:-3],
    "upper-case hex": lambda key: key.hex().upper(), "wrapped hex": lambda key: wrapped(key.hex().upper()),
}


@pytest.mark.parametrize("key, form", [(k, f) for k in KEYS for f in FORMS if k != "ssh" or "hex" not in f])
def test_keys_in_every_form(key, form):
    written = FORMS[form](KEYS[key])
    for before, after in (("", ""), ('{"private_key": "', '\\n", "id": 7}'), ("The key\n", "\n\nKind regards\nMIMI"), ("nothing\\n", "\\nelse")):
        spans = [s for s in find_secrets(before + written + after) if s[0] != "hex"]
        assert spans == [("ssh_key" if key == "ssh" else "der_key", len(before), len(before + written))]


@pytest.mark.parametrize("data", [DIGEST, RSA[:-1], DSA[:-1], ENCRYPTED[:-1], der(0x30, b"".join(der(2, b"\1" * 20) for _ in range(3)))])
def test_other_structures_are_no_keys(data):
    assert not [s for form in FORMS.values() for s in find_secrets(form(data)) if s[0] != "hex"]


def test_scan_and_redaction_keep_all_rows_and_columns(spark):
    rows = [(1, "a token=abcdefghij b", "x"), (1, "a token=abcdefghij b", "x"), (None, None, None), (3, "", "y"), (4, "x" * 500_000, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, secrets string")
    found = scan_secrets(docs)
    assert found.columns == docs.columns and found.selectExpr("sum(size(secrets))").first()[0] == 2
    clean = redact_secrets(docs)
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [None, "a [redacted] b", "a [redacted] b", "", "x" * 500_000]
    assert scan_secrets(clean).where("size(secrets) > 0").isEmpty()
    assert scan_secrets(docs.limit(0)).isEmpty()


@pytest.mark.parametrize("beginning", ["b3Bl", "b3BlbnNzaC1rZXktdjEA", "MIIEpAIBAAKC", "MIQAD///AgEA", "308400ffffff0201", "-----BEGIN PRIVATE KEY-----"])
def test_repeated_beginnings_of_keys_take_time_in_proportion(beginning):
    # Made up: no key follows any of these beginnings.
    began = time.process_time()
    assert all(kind == "hex" for kind, _, _ in find_secrets(beginning * (3_000_000 // len(beginning))))
    assert time.process_time() - began < 30

"""Find secrets in texts by pattern, and encoded keys and signed tokens by their inner structure."""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from leadflow.llm.common import read_table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")  # runs are taken whole, so a shorter one never hides a longer one
KINDS = ["assign", "access", "hex", "key", "token"]

# Candidates whose decoded form is examined.
# In a PEM block, line breaks and slashes may be escaped, as in JSON, and header lines may come first.
PEM = re.compile(
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s|\\+[nr])*+"
    r"((?:[A-Za-z][A-Za-z0-9-]*:[\x20\t]*[^\s\\]+(?:\s|\\+[nr])++)*+)"
    r"((?:[A-Za-z0-9+/=\s]|\\+[nr/])++)-----END [A-Z ]*PRIVATE KEY-----")
ESCAPE = re.compile(r"\\+[nr]?")
ENCODED = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{40,}={0,2}")
SIGNED = re.compile(r"ey[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+")  # "ey" encodes an opening brace and quote
OPENSSH = b"openssh-key-v1\0"


def _decoded(text: str) -> bytes | None:
    text = re.sub(r"\s+", "", text).rstrip("=")
    if re.fullmatch(r"(?:[0-9a-fA-F]{2}){32,}", text):
        return bytes.fromhex(text)
    try:
        return base64.b64decode(text.replace("-", "+").replace("_", "/") + "=" * (-len(text) % 4), validate=True)
    except binascii.Error:
        return None


def _der_items(data: bytes) -> list[tuple[int, bytes]] | None:
    """Tags and contents of consecutive DER items that fill ``data`` exactly."""
    items, at = [], 0
    while at < len(data):
        if at + 2 > len(data):
            return None
        tag, size, at = data[at], data[at + 1], at + 2
        if size >= 0x80:
            n = size & 0x7F
            if not 1 <= n <= 4 or at + n > len(data):
                return None
            size, at = int.from_bytes(data[at:at + n], "big"), at + n
        if at + size > len(data):
            return None
        items.append((tag, data[at:at + size]))
        at += size
    return items


def is_private_key(data: bytes) -> bool:
    """True for an OpenSSH private key, a DER sequence of a version number and key parts (PKCS#1, PKCS#8, SEC 1, DSA),
    or one of a cipher with its parameters and the encrypted key (encrypted PKCS#8).
    """
    if data.startswith(OPENSSH):
        size = int.from_bytes(data[len(OPENSSH):len(OPENSSH) + 4], "big")
        return 0 < size <= 64 and len(data) > len(OPENSSH) + 4 + size
    outer = _der_items(data) if data[:1] == b"\x30" else None
    if not outer or len(outer) != 1:
        return False
    parts = _der_items(outer[0][1])
    if parts and [tag for tag, _ in parts] == [0x30, 4]:
        # A digest has the same form, but no sequence of parameters.
        return [tag for tag, _ in _der_items(parts[0][1]) or []] == [6, 0x30] and len(parts[1][1]) >= 16
    if not parts or len(parts) < 2 or parts[0][0] != 2 or parts[0][1] not in (b"\0", b"\1"):
        return False
    tags = [tag for tag, _ in parts[1:]]
    rsa = len(parts) >= 9 and set(tags[:8]) == {2}
    dsa = tags == [2] * 5 and len(parts[1][1]) >= 64
    wrapped = tags[:2] == [0x30, 4] and _der_items(parts[1][1]) is not None
    curve = tags[0] == 4 and len(parts[1][1]) >= 16
    return rsa or dsa or wrapped or curve


def is_pem_key(headers: str, body: str) -> bool:
    """True if the body of a PEM block is a private key, or by its headers an encrypted one (whole cipher blocks)."""
    data = _decoded(ESCAPE.sub("", body)) or b""
    if re.search(r"Proc-Type:\s*4,ENCRYPTED", headers):
        return len(data) >= 32 and len(data) % 8 == 0
    return is_private_key(data)


def is_signed_token(text: str) -> bool:
    """True for header.payload.signature where both first parts are JSON objects and the header names an algorithm."""
    parts = text.split(".")
    if len(parts) != 3 or not parts[2]:
        return False
    try:
        header, payload = (json.loads(_decoded(p) or b"") for p in parts[:2])
    except (ValueError, RecursionError):
        return False
    return isinstance(header, dict) and isinstance(header.get("alg"), str) and isinstance(payload, dict)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) in code points, end exclusive, by start and then in the order of KINDS."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= 18]
    spans += [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]
    for m in PEM.finditer(text):
        if is_pem_key(m[1], m[2]):
            spans.append((m.start(), m.end(), "key"))
    for m in ENCODED.finditer(text):
        if is_private_key(_decoded(m[0]) or b""):
            spans.append((m.start(), m.end(), "key"))
    for m in SIGNED.finditer(text):
        if is_signed_token(m[0]):
            spans.append((m.start(), m.end(), "token"))
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


@F.pandas_udf(ArrayType(StringType()))
def _spans(texts: pd.Series) -> pd.Series:
    return texts.map(lambda t: [f"{kind}:{start}:{end}" for start, end, kind in find_secrets(t or "")])


@F.pandas_udf(StringType())
def redacted(texts: pd.Series) -> pd.Series:
    """The text with every secret replaced by ``[secret]``; overlapping secrets become one. Null stays null."""

    def clean(text: str | None) -> str | None:
        if text is None:
            return None
        out, at = [], 0
        for start, end, _ in find_secrets(text):
            if start >= at:
                out += [text[at:start], "[secret]"]
            at = max(at, end)
        return "".join([*out, text[at:]])

    return texts.map(clean)


def secret_spans(text: Column) -> Column:
    """Secrets of a text as ``kind:start:end`` strings in order of position; a null text has none."""
    return _spans(text)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts of the plain patterns, their checksum, and all spans."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    of = lambda *kinds: F.filter("found", lambda s: F.substring_index(s, ":", 1).isin(*kinds))
    return docs.select(
        "doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]],
        F.sha2(F.encode(F.array_join(of(*KINDS[:3]), ","), "UTF-8"), 256).alias("base_sha256"), F.array_join("found", ",").alias("spans"))

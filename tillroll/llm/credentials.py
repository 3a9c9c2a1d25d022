"""Credentials in texts: patterns first, then decoding to confirm their structure.

Patterns find assignments (``token = ...``), cloud access keys and long hex strings. Beyond
those, long base64 and hex runs are decoded and reported only if the bytes parse as what
they claim to be: a DER key whose nested lengths add up, an OpenSSH key, or a signed token
whose header names an algorithm.
"""

from __future__ import annotations

import base64
import binascii
import json
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import ship_by_value

KINDS = ("assign", "access", "hex", "jwt", "der", "openssh")
_ASSIGN = re.compile(
    r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
    re.ASCII,
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]+")
_SIGNED = re.compile(r"(?<![A-Za-z0-9_-])(eyJ[A-Za-z0-9_-]+)\.([A-Za-z0-9_-]+)\.[A-Za-z0-9_-]*")
# Base64 of a DER sequence starts with M, of an OpenSSH key with b3BlbnNzaC; hex of one with 30.
_START = re.compile(r"M(?=[A-P][A-Za-z0-9+/_-]{14})|b3BlbnNzaC(?=[A-Za-z0-9+/_-]{6})")
_HEX_START = re.compile(r"30(?=[0-9A-Fa-f]{22})")
# Keys may run over several lines, as in PEM files. In JSON and source code the line ends are
# escaped, slashes may be too, and each line may be a string of its own.
_GAP = r"(?:\s|\\+(?:[nrt]|(?=[/\s\"']))|[\"'][\s+,.]*[\"'])*+"
_LINE = re.compile(_GAP + r"([A-Za-z0-9+/_-]+)")
_HEX_LINE = re.compile(_GAP + r"([0-9A-Fa-f]+)")
# How private and public keys open: a version and what follows it, an algorithm, or a modulus.
_LAYOUT = re.compile(
    rb"\x30(?:[\x00-\x7f]|\x81.|\x82..|\x83...)"
    rb"(?:\x02\x01[\x00\x01][\x02\x04\x30]|\x30(?:[\x00-\x7f]|\x81.)\x06|\x02(?:\x81.|\x82..)\x00)", re.S)
_OPENSSH = b"openssh-key-v1\0"
_SPANS = "array<struct<kind:string,start:int,end:int>>"


def _nested(data: bytes, start: int, end: int, depth: int = 0) -> bool:
    """Whether DER values fill ``data[start:end]`` exactly, inner sequences included."""
    while start < end:
        if start + 2 > end or depth > 8:
            return False
        tag, size, start = data[start], data[start + 1], start + 2
        if size >= 0x80:
            octets = size & 0x7F
            if not 1 <= octets <= 4 or start + octets > end:
                return False
            size, start = int.from_bytes(data[start : start + octets]), start + octets
        if start + size > end or tag in (0x30, 0x31) and not _nested(data, start, start + size, depth + 1):
            return False
        start += size
    return True


def _der_size(head: bytes) -> int:
    """Bytes of the DER value that ``head`` starts, with its own tag and length; 0 if none."""
    octets = head[1] & 0x7F if head[1] >= 0x80 else 0
    if head[0] != 0x30 or octets > 4 or head[1] == 0x80:
        return 0
    return 2 + octets + (int.from_bytes(head[2 : 2 + octets]) if octets else head[1])


def _openssh_size(data: bytes) -> int:
    """Bytes of the OpenSSH key that ``data`` starts, or all of them if it is cut off."""
    at, sizes = len(_OPENSSH), []
    number = lambda i: int.from_bytes(data[i : i + 4])
    for _ in range(3):  # cipher, key derivation and its options
        sizes.append(number(at))
        at += 4 + sizes[-1]
    keys, at = number(at), at + 4
    for _ in range(keys + 1):  # public keys, then the private part
        if at >= len(data):
            break
        at += 4 + number(at)
    cipher = data[len(_OPENSSH) + 4 :][: sizes[0]]
    return min(len(data), at + 16 * (b"gcm" in cipher or b"poly1305" in cipher))  # their tag follows


def key_kind(data: bytes) -> str | None:
    """``der`` or ``openssh`` if the bytes are a whole key in that encoding."""
    if data.startswith(_OPENSSH):
        return "openssh"
    # A sequence that opens with an integer (private) or an algorithm (public).
    if len(data) >= 24 and data[0] == 0x30 and _nested(data, 0, len(data)):
        inner = 2 + (data[1] & 0x7F if data[1] >= 0x80 else 0)
        return "der" if data[inner] in (0x02, 0x30) else None
    return None


def _decode64(run: str) -> bytes:
    text = re.sub(r"\s|=", "", run).replace("-", "+").replace("_", "/")
    try:
        return base64.b64decode(text + "=" * (-len(text) % 4))
    except binascii.Error:
        return b""


def _body(text: str, start: int, count: int, line: re.Pattern = _LINE) -> tuple[str, int]:
    """Up to ``count`` digits from ``start`` on, without line ends, and where they end."""
    parts, end = [], start
    while count and (m := line.match(text, end)):
        parts.append(m[1][:count])
        end = m.start(1) + len(parts[-1])
        count -= len(parts[-1])
    return "".join(parts), end


def _opens(text: str, start: int, head: bytes, digits: str) -> bool:
    """Whether a key may start here; amid other digits only one with a known layout."""
    return not re.match(digits, text[start - 1 : start]) or bool(_LAYOUT.match(head))


def _key_at(text: str, start: int) -> tuple[str, int] | None:
    """Kind and end of the base64 key that starts at ``start``; its own length says where it ends."""
    if text[start] == "M":
        head = _decode64(text[start : start + 16])
        size = _der_size(head) if _opens(text, start, head, "[A-Za-z0-9+/_-]") else 0
    else:
        size = _openssh_size(_decode64(_body(text, start, len(text))[0]))
    chars = -(-size * 4 // 3)
    if not 0 < chars <= len(text) - start:
        return None
    body, end = _body(text, start, chars)
    kind = key_kind(_decode64(body)) if len(body) == chars else None
    return kind and (kind, re.compile("={0,%d}" % (-chars % 4)).match(text, end).end())


def _hex_key_at(text: str, start: int) -> tuple[str, int] | None:
    """The same for a key in hex digits of either case."""
    head = bytes.fromhex(text[start : start + 24])
    chars = 2 * _der_size(head) if _opens(text, start, head, "[0-9A-Fa-f]") else 0
    if not 0 < chars <= len(text) - start:
        return None
    body, end = _body(text, start, chars, _HEX_LINE)
    kind = key_kind(bytes.fromhex(body)) if len(body) == chars else None
    return kind and (kind, end)


def _signed(header: str) -> bool:
    try:
        found = json.loads(_decode64(header))
    except (ValueError, RecursionError):
        return False
    return isinstance(found, dict) and isinstance(found.get("alg"), str)


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` of every secret, by start, then kind in the order listed."""
    text = text or ""
    found = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    found += [("access", *m.span()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    for m in _HEX.finditer(text):
        if m.end() - m.start() >= 32:
            found.append(("hex", *m.span()))
    found += [("jwt", *m.span()) for m in _SIGNED.finditer(text) if _signed(m[1])]
    for starts, key_at in ((_START, _key_at), (_HEX_START, _hex_key_at)):
        done = 0
        for m in starts.finditer(text):
            if m.start() >= done and (key := key_at(text, m.start())):
                found.append((key[0], m.start(), done := key[1]))
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


def secret_spans(text: Column) -> Column:
    """Column of :func:`find_secrets`: code-point spans, end exclusive; none for null."""
    ship_by_value()

    def run(texts: pd.Series) -> pd.Series:
        names = ("kind", "start", "end")
        return pd.Series([[dict(zip(names, s)) for s in find_secrets(t)] for t in texts], dtype=object)

    return F.pandas_udf(run, _SPANS)(text)


def redact_secrets(docs: DataFrame, text_col: str = "text", mark: str = "[SECRET]") -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced by ``mark``; null stays null."""
    ship_by_value()

    def redact(text: str | None) -> str | None:
        spans = find_secrets(text)
        if not spans:
            return text
        out, done = [], 0
        for _, start, end in spans:
            if start >= done:
                out += [text[done:start], mark]
            done = max(done, end)
        return "".join([*out, text[done:]])

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t) for t in texts], dtype=object)

    return docs.withColumn(text_col, F.pandas_udf(run, "string")(F.col(text_col)))


def _listed(spans: Column) -> Column:
    line = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    return F.array_join(F.transform(spans, line), ",")


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts by kind, a digest of the pattern matches and all spans, for every document."""
    spans = F.col("found")
    of = lambda *kinds: F.filter(spans, lambda s: s["kind"].isin(*kinds))
    found = documents.select("doc_id", secret_spans(F.col("text")).alias("found"))
    return found.select(
        "doc_id",
        *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(_listed(of(*KINDS[:3])), 256).alias("base_sha256"),
        _listed(spans).alias("spans"),
    )

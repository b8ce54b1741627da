"""Secrets in text, with structural confirmation of encoded keys and signed tokens.

Credential assignments, access key ids and long hex strings are found by
pattern. Base64 and hex runs that no pattern names are decoded and reported only
if their bytes parse as a private key or a signed token. A key may be broken into
lines, indented or kept in a string literal; its own length says where it ends.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.words import read_text_table, text_slices

#: Kinds in the order in which spans that start together are listed; the first three are found by pattern alone.
KINDS = ("assign", "access", "hex", "private_key", "signed_token")
REPLACEMENT = "[secret]"

ASSIGNMENT = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                        re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX_STRING = re.compile(r"[0-9a-f]{16,}")
# How the bytes that open a key look in base64 or hex, at the start of a run or after an escaped line break.
KEY_START = re.compile(r"(?=M[A-I]|b3Bl|30|6[Ff]70)(?:(?<![A-Za-z0-9+/])|(?<=\\[nrt]))"
                       r"(?=[A-Za-z0-9+/]{16})(?:(?P<hex>[36])|[Mb])")
# What may break an encoded key: line breaks, plain or escaped, with indentation, and the quotes between joined literals.
BREAK = r"""(?![ \t]+[^\s\\])(?:\s|\\+[nrt]|\\(?=[/\r\n])|["'][\s+,.]*["'])*"""
BASE64_PIECE = re.compile(BREAK + r"([A-Za-z0-9+/]+)")
HEX_PIECE = re.compile(BREAK + r"([0-9A-Fa-f]+)")
PADDING = re.compile(r"={0,2}")
SSH_MAGIC = b"openssh-key-v1\0"
#: Longer than any name of a cipher or key function, or the options of one.
SSH_NAME_BYTES = 1024
# Only where a run starts or follows an escaped line break, so that a long run is read once.
SIGNED_TOKEN = re.compile(r"(?:(?<![A-Za-z0-9_-])|(?<=\\[nrt]))(eyJ[A-Za-z0-9_-]+)\.(eyJ[A-Za-z0-9_-]+)\.[A-Za-z0-9_-]+")
# Texts without any of these hold no secret of any kind; the compiled search skips them quickly.
WORTH_A_LOOK = r"(?i:password|passwd|secret|token|api_?key)|AKIA|eyJ|[0-9a-f]{16}|[A-Za-z0-9+/]{16}"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _decoded(text: str, at: int, size: int, in_hex: bool) -> tuple[bytes, int]:
    """Up to ``size`` bytes of the encoded run at ``at``, whatever breaks it into lines, and where their code ends."""
    piece, missing, parts = (HEX_PIECE, 2 * size, []) if in_hex else (BASE64_PIECE, -(-4 * size // 3), [])
    while missing > 0 and (found := piece.match(text, at)):
        parts.append(found[1][:missing])
        missing -= len(parts[-1])
        at = found.start(1) + len(parts[-1])
    code = "".join(parts)
    if in_hex:
        return bytes.fromhex(code[:len(code) // 2 * 2]), at
    code = code[:-1] if len(code) % 4 == 1 else code
    return base64.b64decode(code + "=" * (-len(code) % 4)), PADDING.match(text, at).end()


class EncodedRun:
    """The bytes of an encoded run, decoded only as far as they are asked for."""

    def __init__(self, text: str, start: int, in_hex: bool):
        self.text, self.start, self.in_hex = text, start, in_hex
        self.data, self.ended = b"", False

    def upto(self, size: int) -> bytes:
        """The first ``size`` bytes or more, fewer only if the run ends before."""
        if size > len(self.data) and not self.ended:
            size = max(size, 2 * len(self.data), 64)
            self.data, _ = _decoded(self.text, self.start, size, self.in_hex)
            self.ended = len(self.data) < size
        return self.data

    def number(self, at: int) -> int:
        """The four-byte number at ``at``."""
        return int.from_bytes(self.upto(at + 4)[at:at + 4], "big")


def _element(run: EncodedRun, at: int) -> tuple[int, int, int]:
    """Tag, content start and content end that the DER element at ``at`` claims; ValueError if it has no length."""
    data = run.upto(at + 6)
    if at + 2 > len(data):
        raise ValueError("no element")
    length, start = data[at + 1], at + 2
    if length >= 0x80:
        width = length & 0x7F
        if not 1 <= width <= 4:
            raise ValueError("no definite length")
        length, start = int.from_bytes(data[start:start + width], "big"), start + width
    return data[at], start, start + length


def _der_key_size(run: EncodedRun) -> int:
    """Bytes of the private key in DER that ``run`` starts with, or 0 if there is none.

    A sequence that opens with a small version number. Every nested length must
    lead to the next element, and the last one to the end of the sequence.
    """
    try:
        tag, start, end = _element(run, 0)
        version, a, at = _element(run, start)
        if tag != 0x30 or version != 0x02 or at - a != 1 or run.upto(at)[a:at] > b"\x01":
            return 0
        elements = 0
        while at < end:
            _, _, at = _element(run, at)
            elements += 1
        return end if at == end and elements >= 2 and len(run.upto(end)) >= end else 0
    except ValueError:
        return 0


def _ssh_key_size(run: EncodedRun) -> int:
    """Bytes of the OpenSSH container that ``run`` starts with, or 0 if there is none.

    A magic string, three length-prefixed names and options, the number of keys,
    the public keys and the private part. One that is cut off after the names
    takes all of the run.
    """
    at = len(SSH_MAGIC)
    for _ in range(3):
        length = run.number(at)
        at += 4 + length
        if length > SSH_NAME_BYTES or at > len(run.upto(at)):
            return 0
    parts, at = run.number(at) + 1, at + 4
    while parts and at < len(run.upto(at + 4)):
        at += 4 + run.number(at)
        parts -= 1
    return min(at, len(run.upto(at)))


def _key_end(text: str, start: int, in_hex: bool) -> int | None:
    """Where the private key encoded from ``start`` ends by its own length, or None if there is no key."""
    run = EncodedRun(text, start, in_hex)
    size = (_ssh_key_size if run.upto(len(SSH_MAGIC)).startswith(SSH_MAGIC) else _der_key_size)(run)
    return _decoded(text, start, size, in_hex)[1] if size else None


def _private_keys(text: str) -> Iterator[Span]:
    done = 0
    for found in KEY_START.finditer(text):
        if found.start() >= done and (end := _key_end(text, found.start(), found["hex"] is not None)):
            yield Span("private_key", found.start(), end)
            done = end


def _is_json_object(part: str, *fields: str) -> bool:
    try:
        value = json.loads(base64.urlsafe_b64decode(part + "=" * (-len(part) % 4)))
    except (ValueError, RecursionError):
        return False
    return isinstance(value, dict) and all(isinstance(value.get(f), str) for f in fields)


def find_spans(text: str) -> list[Span]:
    """All secrets of one text by start, then kind; positions in code points, ends exclusive."""
    spans = [Span("assign", *m.span()) for m in ASSIGNMENT.finditer(text) if len(m[2]) >= 12]
    spans += [Span("access", *m.span()) for m in ACCESS_KEY.finditer(text)]
    spans += [Span("hex", *m.span()) for m in HEX_STRING.finditer(text)]
    spans += _private_keys(text)
    spans += [Span("signed_token", *m.span()) for m in SIGNED_TOKEN.finditer(text)
              if _is_json_object(m[1], "alg") and _is_json_object(m[2])]
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def _scan(texts: pa.Array) -> Iterator[tuple[str, list[Span]]]:
    texts = pc.fill_null(texts, "")
    for text, look in zip(texts.to_pylist(), pc.match_substring_regex(texts, WORTH_A_LOOK).to_pylist()):
        yield text, find_spans(text) if look else []


def find_secrets(docs: DataFrame) -> DataFrame:
    """Secrets of every document (doc_id, text): doc_id and spans, an array of (kind, start, end).

    A null or empty text has no spans. Other columns of ``docs`` are ignored.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            spans = pa.array([[s._asdict() for s in found] for _, found in _scan(batch.column("text"))], kind)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), spans], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, spans array<struct<kind string, start long, end long>>")


def redact_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[secret]``; overlapping secrets become one. Nulls stay."""

    def redacted(text: str, spans: list[Span]) -> str:
        parts, at = [], 0
        for span in spans:
            if span.start >= at:
                parts += [text[at:span.start], REPLACEMENT]
            at = max(at, span.end)
        return "".join([*parts, text[at:]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            old, place = batch.column("text"), batch.schema.get_field_index("text")
            new = pa.array([redacted(text, spans) for text, spans in _scan(old)], old.type)
            yield batch.set_column(place, "text", pc.if_else(pc.is_valid(old), new, old))

    return docs.mapInArrow(run, docs.schema)


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of the documents table: counts and a digest of those found by pattern, and all spans as text."""

    def listed(spans: str) -> Column:
        return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")

    by_pattern = "filter(spans, s -> s.kind IN ('assign', 'access', 'hex'))"
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) AS long)").alias(f"n_{kind}")
              for kind in KINDS[:3]]
    return find_secrets(read_text_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed(by_pattern).cast("binary"), 256).alias("base_sha256"),
        listed("spans").alias("spans"))

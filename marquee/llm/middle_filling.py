"""Fill-in-the-middle texts from seekable compressed documents.

A document is stored as independent zstandard frames, each with the units and
characters before it. To cut a text at a unit, only the frame that holds the cut
is decompressed; all other frames go into the output as they are. Digests and
texts are read frame by frame, in any order of the parts.
"""

from __future__ import annotations

import functools
import hashlib
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession

from marquee.llm.words import read_text_table, text_slices
from marquee.sources.workspace import fresh_folder

FRAME_BYTES = 32 << 10
LEVEL = 3
PREFIX, SUFFIX, MIDDLE = MARKS = (b"<P>", b"<S>", b"<M>")
#: The parts of each form in the order in which they are written.
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

STORED = "doc_id long, n_units long, marked boolean, frames array<struct<words long, chars long, data binary>>"
ARRANGED = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, output array<binary>"

_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


@functools.cache
def _compressor() -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL)


@functools.cache
def _decompressor() -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor()


def word_ends(data: bytes) -> np.ndarray:
    """Positions after the last byte of every word that white space follows inside ``data``."""
    space = _SPACE[np.frombuffer(data, np.uint8)]
    return np.flatnonzero(~space[:-1] & space[1:]) + 1


def characters(data: bytes) -> int:
    """Code points that start in a piece of UTF-8."""
    return int(np.count_nonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80))


def frames_of(data: bytes, frame_bytes: int = FRAME_BYTES) -> tuple[list[dict], int]:
    """Compress a text to frames with the words ended and characters started before each; returns them and its units.

    A unit is a word with the white space before it; white space after the last word is one more.
    """
    frames, words, chars = [], 0, 0
    for start in range(0, len(data), frame_bytes):
        piece = data[start:start + frame_bytes]
        frames.append({"words": words, "chars": chars, "data": _compressor().compress(piece)})
        after = data[start + frame_bytes:start + frame_bytes + 1]
        words += len(word_ends(piece)) + (not _SPACE[piece[-1]] and (not after or bool(_SPACE[after[0]])))
        chars += characters(piece)
    return frames, words + (bool(data) and bool(_SPACE[data[-1]]))


def store_frames(docs: DataFrame, path: str, frame_bytes: int = FRAME_BYTES) -> None:
    """Write the texts of documents (doc_id, text) as compressed frames to ``path``; a null text is empty.

    Repeated rows stay. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            rows = []
            texts = pc.fill_null(batch.column("text").cast(pa.binary()), b"")
            for doc_id, data in zip(batch.column("doc_id").to_pylist(), texts.to_pylist()):
                frames, units = frames_of(data, frame_bytes)
                rows.append({"doc_id": doc_id, "n_units": units, "marked": any(m in data for m in MARKS), "frames": frames})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("doc_id", pa.int64()), ("n_units", pa.int64()), ("marked", pa.bool_()),
                ("frames", pa.list_(pa.struct([("words", pa.int64()), ("chars", pa.int64()), ("data", pa.binary())])))]))

    (docs.selectExpr("cast(doc_id AS long) AS doc_id", "cast(text AS string) AS text").mapInArrow(run, STORED)
     .write.option("compression", "none").parquet(path))


class Cut:
    """Where unit ``k`` of a stored text ends: the frame, the position in it, and the characters before."""

    def __init__(self, frames: Sequence[dict], n_units: int, k: int):
        self.at, self.head, self.tail, self.chars = 0, b"", b"", 0
        if k == 0:
            return
        if k == n_units:
            self.at = len(frames) - 1
        else:
            self.at = bisect_left(frames, k, key=lambda f: f["words"]) - 1
        data = _decompressor().decompress(frames[self.at]["data"])
        ends, place = word_ends(data), k - frames[self.at]["words"] - 1
        end = int(ends[place]) if k < n_units and place < len(ends) else len(data)
        self.head, self.tail = data[:end], data[end:]
        self.chars = frames[self.at]["chars"] + characters(self.head)


def _between(frames: Sequence[dict], start: Cut | None, end: Cut | None) -> list[bytes]:
    """Frames of the text from one cut to another, or to its start or end; whole frames are taken as they are."""
    if start is not None and not start.head:
        start = None
    if end is not None and start is not None and start.at == end.at:
        pieces, first, last = [end.head[len(start.head):]], 0, 0
    else:
        first, last = start.at + 1 if start else 0, end.at if end else len(frames)
        pieces = [start.tail if start else b"", end.head if end else b""]
    packed = [_compressor().compress(p) if p else None for p in pieces]
    return [f for f in (packed[0], *(f["data"] for f in frames[first:last]), *packed[1:]) if f is not None]


def arrange(row: dict, form: str, first: int, second: int) -> dict:
    """A stored text as prefix, middle and suffix, cut after ``first`` and ``second`` units, in the order of ``form``."""
    frames, out = row["frames"], {"doc_id": row["doc_id"], "n_units": row["n_units"], "form": form}
    if form not in FORMS:
        return out | {"output": [f["data"] for f in frames]}
    a, b = (Cut(frames, row["n_units"], k) for k in (first, second))
    parts = {PREFIX: _between(frames, None, a), MIDDLE: _between(frames, a, b), SUFFIX: _between(frames, b, None)}
    output = [f for mark in FORMS[form] for f in (_compressor().compress(mark), *parts[mark])]
    return out | {"prefix_chars": a.chars, "middle_chars": b.chars - a.chars, "output": output}


def read_frames(frames: Iterable[bytes]) -> Iterator[bytes]:
    """The text in compressed frames, one frame at a time."""
    return map(_decompressor().decompress, frames)


def original_order(output: Sequence[bytes], form: str) -> list[bytes]:
    """The frames of the original text, picked from those of an arranged one by its marks."""
    if form not in FORMS:
        return list(output)
    parts, mark = {}, None
    for frame in output:
        content = _decompressor().decompress(frame) if len(frame) < 32 else None
        if content in MARKS:
            parts[mark := content] = []
        else:
            parts[mark].append(frame)
    return parts[PREFIX] + parts[MIDDLE] + parts[SUFFIX]


def choose(doc_id: int | None, n_units: int, marked: bool, seed: int, share: int, suffix_first: int) -> tuple[str, int, int]:
    """Form and cuts of a document, drawn from a hash of ``seed:doc_id``; a null id counts as the word null."""
    name = f"{seed}:{'null' if doc_id is None else doc_id}".encode()
    h1, h2, h3, h4 = np.frombuffer(hashlib.sha256(name).digest()[:16], ">u4").tolist()
    if n_units == 0 or marked or h3 % 100 >= share:
        return "plain", 0, 0
    first, second = sorted((h1 % (n_units + 1), h2 % (n_units + 1)))
    return "spm" if h4 % 100 < suffix_first else "psm", first, second


def fill_in_middle(stored: DataFrame, seed: int = 42, share: int = 50, suffix_first: int = 80) -> DataFrame:
    """Arrange ``share`` percent of the stored documents for filling in the middle, the others stay plain.

    ``suffix_first`` percent of the arranged ones open with the suffix. Empty texts
    and texts that hold a mark stay plain. Returns doc_id, n_units, form,
    prefix_chars and middle_chars (null if plain) and output, the arranged text
    as zstandard frames, which may be joined to one stream.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("doc_id", pa.int64()), ("n_units", pa.int64()), ("form", pa.string()),
                            ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.list_(pa.binary()))])
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                yield pa.RecordBatch.from_pylist([
                    arrange(row, *choose(row["doc_id"], row["n_units"], row["marked"], seed, share, suffix_first))
                    for row in batch.slice(start, 500).to_pylist()], schema)

    return stored.mapInArrow(run, ARRANGED)


def arranged_texts(arranged: DataFrame) -> DataFrame:
    """doc_id, form and text of the result of ``fill_in_middle``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [b"".join(read_frames(frames)).decode() for frames in batch.column("output").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("form"), pa.array(texts, pa.string())],
                                             names=["doc_id", "form", "text"])

    return arranged.select("doc_id", "form", "output").mapInArrow(run, "doc_id long, form string, text string")


def _digest(frames: Iterable[bytes]) -> str:
    total = hashlib.sha256()
    for piece in read_frames(frames):
        total.update(piece)
    return total.hexdigest()


def arranged_digests(arranged: DataFrame) -> DataFrame:
    """Digests of the arranged texts, and of the original ones rebuilt from them, a frame at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            outputs, forms = batch.column("output").to_pylist(), batch.column("form").to_pylist()
            written = [_digest(frames) for frames in outputs]
            restored = [_digest(original_order(frames, form)) for frames, form in zip(outputs, forms)]
            kept = batch.select(["doc_id", "n_units", "form", "prefix_chars", "middle_chars"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(written), pa.array(restored)], names=[
                "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"])

    return arranged.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, "
                                    "output_sha256 string, restored_sha256 string")


def middle_filling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrange the documents table for filling in the middle; returns forms, lengths and digests."""
    path = fresh_folder(spark, "text_frames", data_dir)
    store_frames(read_text_table(spark, data_dir, "documents"), path)
    return arranged_digests(fill_in_middle(spark.read.schema(STORED).parquet(path)))

"""Remove passages that occur more than once, found by refining buckets of suffixes.

Suffixes start out in buckets by their first 8 bytes.  A bucket is refined by
pairing its identifier with the bucket identifier found at a later offset: two
8-byte buckets make one of 16 bytes, two of those one of 32, and so on up to 256,
each round reusing what the round before worked out.  Pairing 256-byte buckets
144 bytes apart compares 400 bytes.

Identifiers are hashes, so every task computes them on its own, and only few
suffixes need to meet.  Each 400-byte string is represented by the smallest
256-byte bucket in it, which about one suffix in 70 is.  Where a representative is
alone in its bucket, nothing around it repeats.  Where the strings that share it
repeat together, as one run, they are settled at once.  Where a bucket holds
different runs, at the edges of repeated passages, one example of each run is
compared string by string.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.storage import discard, stored, table

#: Length of a repeated string, of the buckets that represent it, and of the initial buckets, in bytes.
REPEAT, BUCKET, GRAM = 400, 256, 8
LATER = REPEAT - BUCKET
#: Bytes worked on at once; positions in such a block fit the low POSITION_BITS of a number.
POSITION_BITS = 20
BLOCK = 1 << POSITION_BITS
PIECE = BLOCK // 2


def refine(here: np.ndarray, later: np.ndarray) -> np.ndarray:
    """Identifiers of the buckets that pairs of bucket identifiers make."""
    pairs = here * np.uint64(0x9E3779B97F4A7C15) + later
    pairs ^= pairs >> np.uint64(29)
    pairs *= np.uint64(0xBF58476D1CE4E5B9)
    pairs ^= pairs >> np.uint64(32)
    return pairs


def bucket_ids(data: np.ndarray) -> np.ndarray:
    """Identifier of the 256-byte bucket at each position of ``data`` (bytes)."""
    grams = np.lib.stride_tricks.as_strided(data, (len(data) - GRAM + 1, GRAM), (1, 1))
    ids = np.ascontiguousarray(grams).view(np.uint64).ravel()
    width = GRAM
    while width < BUCKET:
        ids = refine(ids[:-width], ids[width:])
        width *= 2
    return ids


@dataclass
class Block:
    """Pieces of several documents side by side: bytes, and each piece's row, offset and place."""

    data: np.ndarray
    rows: np.ndarray
    offsets: np.ndarray
    places: np.ndarray

    def starts(self) -> tuple[np.ndarray, np.ndarray]:
        """Places where a 400-byte string starts that lies within one piece, and that piece's number."""
        ends = np.append(self.places[1:], len(self.data)) - REPEAT + 1
        counts = ends - self.places
        piece = np.repeat(np.arange(len(counts)), counts)
        return np.arange(counts.sum()) + np.repeat(self.places - np.cumsum(counts) + counts, counts), piece


def _blocks(pieces: Iterator[tuple[int, int, bytes]]) -> Iterator[Block]:
    """Pieces (row, offset, bytes) of at least 400 bytes, gathered into blocks."""
    held: list[tuple[int, int, bytes]] = []
    size = 0

    def block() -> Block:
        rows, offsets, data = zip(*held, strict=True)
        places = np.cumsum([0, *map(len, data[:-1])])
        return Block(np.frombuffer(b"".join(data), np.uint8), np.array(rows), np.array(offsets), places)

    for piece in pieces:
        if held and size + len(piece[2]) > BLOCK:
            yield block()
            held, size = [], 0
        held.append(piece)
        size += len(piece[2])
    if held:
        yield block()


def _cut(row: int, data: bytes, start: int, stop: int) -> Iterator[tuple[int, int, bytes]]:
    """The 400-byte strings that start in [start, stop) of a document, as pieces of bounded size."""
    for at in range(start, stop, PIECE):
        yield row, at, data[at : min(at + PIECE, stop) + REPEAT - 1]


def _representatives(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each run of string starts with one representative: the run, its bucket and the hash of all its bytes."""
    for batch in batches:
        texts = [(text or "").encode() for text in batch["text"]]
        ids = batch["doc_id"].to_numpy()
        pieces = (p for row, data in enumerate(texts) for p in _cut(row, data, 0, len(data) - REPEAT + 1))
        for block in _blocks(pieces):
            buckets = bucket_ids(block.data)
            low = np.uint64(BLOCK - 1)
            smallest = (buckets & ~low) | np.arange(len(buckets), dtype=np.uint64)
            width = 1
            while width <= LATER:
                step = min(width, LATER + 1 - width)
                smallest = np.minimum(smallest[:-step], smallest[step:])
                width += step
            at, piece = block.starts()
            chosen = (smallest[at] & low).astype(np.int64)
            new = np.flatnonzero(np.diff(chosen, prepend=-1) | np.diff(piece, prepend=-1))
            first, last = at[new], at[np.append(new[1:], len(at)) - 1]
            piece, chosen = piece[new], chosen[new]
            end = last + LATER
            whole = refine(refine(buckets[first], buckets[(first + end) // 2]), buckets[end])
            whole = refine(whole, (last - first).astype(np.uint64))
            shift = block.offsets[piece] - block.places[piece]
            yield pd.DataFrame(
                {
                    "doc_id": ids[block.rows[piece]],
                    "first": first + shift,
                    "last": last + shift,
                    "bucket": buckets[chosen].view(np.int64),
                    "whole": whole.view(np.int64),
                }
            )


def _single_starts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Each string start of the runs listed with a text, with the two buckets that make up its 400 bytes."""
    for batch in batches:
        texts = [text.encode() for text in batch["text"]]
        ids = batch["doc_id"].to_numpy()
        pieces = (
            p
            for row, runs in enumerate(batch["runs"])
            for run in runs
            for p in _cut(row, texts[row], run["first"], run["last"] + 1)
        )
        for block in _blocks(pieces):
            buckets = bucket_ids(block.data)
            at, piece = block.starts()
            yield pd.DataFrame(
                {
                    "doc_id": ids[block.rows[piece]],
                    "first": at + (block.offsets - block.places)[piece],
                    "here": buckets[at].view(np.int64),
                    "later": buckets[at + LATER].view(np.int64),
                }
            )


def _repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The values of ``keys`` that more than one row has."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").drop("rows")


def _without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut the 400 bytes at every listed start out of each text."""
    for batch in batches:
        results = []
        for text, runs in zip(batch["text"], batch["runs"], strict=True):
            data = (text or "").encode()
            spans: list[list[int]] = []
            for first, last in sorted((r["first"], r["last"]) for r in (runs if runs is not None else ())):
                if spans and first <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], last + REPEAT)
                else:
                    spans.append([first, last + REPEAT])
            edges = [0, *(edge for span in spans for edge in span), len(data)]
            kept = b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True))
            results.append((len(data), kept, [{"start": a, "end": b} for a, b in spans]))
        frame = pd.DataFrame(results, columns=["n_bytes", "kept", "removed"])
        yield frame.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "n_bytes", "kept", "removed"]]


def remove_repeated_text(docs: DataFrame) -> DataFrame:
    """Remove from ``docs(doc_id, text)`` each byte of every 400-byte string that also starts elsewhere.

    Elsewhere is any other place in any text, the same one included; strings
    never reach from one text into another.  All occurrences go, judged on the
    texts as they came.  Returns one row per input row: doc_id, n_bytes (UTF-8
    length), kept (the bytes left, in order; a character may lose some of its
    bytes) and removed (array of start and end).

    Null texts count as empty; texts under 400 bytes stay whole.  Rows with equal
    doc_id are texts of their own that should be equal too, or each loses what
    repeats at the same place in the other.  Texts without a doc_id stay whole.
    Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    named, nameless = texts.filter("doc_id IS NOT NULL"), texts.filter("doc_id IS NULL")
    runs = stored(
        texts.mapInPandas(_representatives, "doc_id long, first long, last long, bucket long, whole long"), "suffix-runs"
    )
    met = stored(runs.join(_repeated(runs, ["bucket"]), "bucket"), "shared-buckets")
    discard(runs)
    forms = stored(
        met.groupBy("bucket", "whole").agg(
            F.count(F.lit(1)).alias("rows"), F.min(F.struct("doc_id", "first", "last")).alias("example")
        ),
        "run-forms",
    )
    settled = met.join(forms.filter("rows > 1").select("bucket", "whole"), ["bucket", "whole"])
    run = F.collect_list(F.struct("first", "last")).alias("runs")
    edges = forms.join(_repeated(forms, ["bucket"]), "bucket").select("example.*").groupBy("doc_id").agg(run)
    # Not stored: all joins with the texts share one shuffle of them, as long as they are in one query.
    starts = named.join(edges, "doc_id").mapInPandas(
        _single_starts, "doc_id long, first long, here long, later long"
    )
    singles = starts.join(_repeated(starts, ["here", "later"]), ["here", "later"])
    found = settled.select("doc_id", "first", "last").union(
        singles.select("doc_id", "first", F.col("first").alias("last"))
    )
    cut = named.join(found.groupBy("doc_id").agg(run), "doc_id", "left")
    return cut.unionByName(nameless, allowMissingColumns=True).mapInPandas(
        _without, "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"
    )


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without its repeated 400-byte passages: sizes and a digest."""
    cut = remove_repeated_text(table(spark, root, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )

"""Near-duplicate documents by one-permutation MinHash.

One hash per five-word shingle is enough: the hash range is cut into bins and
the smallest hash of each bin is one MinHash value.  Empty bins borrow from a
filled bin drawn by a fixed random order, the same for all documents.  Documents
that agree on a band of bins share a bucket, and each bucket proposes a star of
links instead of all pairs.  Its centre is the document that meets most others,
which in a family of copies is the text that they all come from.  Every proposed
link is confirmed on the full shingle sets.

Texts written from one template share buckets without being near-duplicates, and
a star can miss the pairs among them.  All documents in buckets that still hold
several groups are therefore joined on their rarest shingles: two sets that are
alike enough can't differ in all of those, so this step misses no pair.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelforge.llm.components import connected_components
from panelforge.llm.storage import discard, stored, table

SHINGLE_WORDS = 5
#: 24 bands of 5 bins miss a pair of similarity 0.8 once in 10,000 times, one of 0.85 once in a million.
BANDS, BAND_BINS = 24, 5
BINS = BANDS * BAND_BINS
BIN_EDGES = np.array([(i << 64) // BINS for i in range(BINS)], np.uint64)
_DRAW = np.random.default_rng(11)
#: For each bin, the order in which it asks the others when it is empty.
LENDERS = np.argsort(_DRAW.random((BINS, BINS)), axis=1)
FACTORS = _DRAW.integers(1 << 62, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BAND_SEEDS = _DRAW.integers(1, 1 << 63, BANDS, dtype=np.uint64)
#: Shingles are counted in this many slots; slots only decide which shingles count as rare.
SLOT_BITS, SLOT_PARTS = 20, 1024


class WordHashes(dict):
    """64-bit hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 300_000:
            self.clear()
        value = self[word] = xxh3_64_intdigest(word)
        return value


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly over their range."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted hashes of the distinct five-word shingles of ``text``.

    A-Z count as a-z; words are runs of characters other than ASCII white
    space.  A text with fewer words is one shingle, one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    codes = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    width = min(len(words), SHINGLE_WORDS)
    sums = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        sums += _mixed(codes[i : len(words) - width + 1 + i] * FACTORS[i])
    return np.unique(_mixed(sums))


def band_hashes(hashes: np.ndarray) -> np.ndarray:
    """One hash per band of the MinHash signature of a non-empty sorted shingle set."""
    at = np.searchsorted(hashes, BIN_EDGES)
    filled = at < np.append(at[1:], len(hashes))
    lender = np.arange(BINS)
    empty = np.flatnonzero(~filled)
    lender[empty] = LENDERS[empty, filled[LENDERS[empty]].argmax(axis=1)]
    lowest = hashes[at[lender]].reshape(BANDS, BAND_BINS)
    return _mixed(_mixed(lowest * FACTORS).sum(axis=1, dtype=np.uint64) + BAND_SEEDS)


def _signatures(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known = WordHashes()
    for batch in batches:
        sets = [shingles(text, known) for text in batch["text"]]
        yield pd.DataFrame(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(s) for s in sets],
                "set_id": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "bands": [band_hashes(s).view(np.int64) if len(s) else None for s in sets],
            }
        )


def _shingle_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    known = WordHashes()
    for batch in batches:
        yield pd.DataFrame({"doc_id": batch["doc_id"], "hashes": [shingles(t, known).tobytes() for t in batch["text"]]})


def _sets_of(docs: DataFrame, members: DataFrame) -> DataFrame:
    """doc_id and hashes of the shingles of the documents that ``members(doc_id)`` lists.

    Their ids are stored first: Spark then knows how few there are and can send
    them to the texts, instead of shuffling all texts.
    """
    involved = stored(members.select("doc_id").distinct(), "involved")
    return docs.select("doc_id", "text").join(involved, "doc_id").mapInPandas(_shingle_sets, "doc_id long, hashes binary")


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _count_slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How many shingles of one task's documents fall into each slot, cut into parts."""
    counts = np.zeros(1 << SLOT_BITS, np.int64)
    for batch in batches:
        for hashes in batch["hashes"]:
            np.add.at(counts, _slots(np.frombuffer(hashes, np.uint64)), 1)
    parts = [(i, part.tobytes()) for i, part in enumerate(np.split(counts, SLOT_PARTS)) if part.any()]
    yield pd.DataFrame(parts, columns=["part", "counts"])


def _add_counts(parts: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(counts, np.int64) for counts in parts["counts"])
    return pd.DataFrame({"part": parts["part"].iloc[:1], "counts": [total.tobytes()]})


def _slot_counts(sets: DataFrame) -> np.ndarray:
    """Shingles of all ``sets(hashes)`` per slot."""
    schema = "part int, counts binary"
    counts = np.zeros((SLOT_PARTS, (1 << SLOT_BITS) // SLOT_PARTS), np.int64)
    for row in sets.select("hashes").mapInPandas(_count_slots, schema).groupBy("part").applyInPandas(_add_counts, schema).collect():
        counts[row["part"]] = np.frombuffer(row["counts"], np.int64)
    return counts.ravel()


def rare_keys(hashes: np.ndarray, counts: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of which two sets share one if they share ``percent`` of their union, and the place of each.

    Sets of n and m shingles are alike if they share at least
    c = percent * (n + m) / (100 + percent), so they have one of their first
    n - c + 1 and m - c + 1 shingles in common, in whatever order all sets are
    sorted.  Rarest first makes few others meet.  Listed are those for the
    smallest set that can be alike; the places tell which are too many for others.
    """
    n = len(hashes)
    seen = counts[_slots(hashes)]
    order = np.lexsort((hashes, seen))
    # Nobody else has a shingle that is alone in its slot.
    shared = seen[order] > 1
    ranked = hashes[order]
    least = -(-percent * n // 100)
    common = -(-percent * (n + least) // (100 + percent))
    places = np.flatnonzero(shared[: n - common + 1])
    return ranked[places], places


def _keyed(counts: np.ndarray, percent: int):
    """A function that lists the rare keys of each document."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, component, hashes in zip(batch["doc_id"], batch["component"], batch["hashes"], strict=True):
                hashes = np.frombuffer(hashes, np.uint64)
                keys, places = rare_keys(hashes, counts, percent)
                yield pd.DataFrame(
                    {"key": keys.view(np.int64), "doc_id": doc_id, "component": component, "size": len(hashes), "place": places}
                )

    return run


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs(a, b)`` whose shingle sets share ``percent`` of their union."""

    @F.pandas_udf("boolean")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        def one(x: bytes, y: bytes) -> bool:
            x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * common >= percent * (len(x) + len(y) - common)

        return pd.Series([one(x, y) for x, y in zip(left, right, strict=True)], dtype=bool)

    first, second = (sets.select(F.col("doc_id").alias(c), F.col("hashes").alias(f"{c}_set")) for c in "ab")
    return pairs.join(first, "a").join(second, "b").filter(alike("a_set", "b_set")).select("a", "b")


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Groups of near-duplicates in ``docs(doc_id, text)``.

    Two documents are linked if their sets of five-word shingles share at least
    ``percent`` percent of their union.  Returns one row per input row: doc_id,
    n_shingles, component_id (the smallest doc_id reachable by links, its own
    without any) and kept (whether doc_id is that smallest one).

    Null, empty and blank texts have no shingles and no links.  Rows with equal
    doc_id count as one document.  Rows without a doc_id are never linked and
    are kept.  Other columns are ignored.
    """
    signed = stored(
        docs.select("doc_id", "text").mapInPandas(
            _signatures, "doc_id long, n_shingles long, set_id binary, bands array<long>"
        ),
        "signatures",
    )
    known = signed.filter("doc_id IS NOT NULL AND n_shingles > 0")
    firsts = known.groupBy("set_id").agg(F.min("doc_id").alias("first_id"))
    copies = stored(
        known.join(firsts, "set_id").select(
            "doc_id", "first_id", "n_shingles", F.when(F.col("doc_id") == F.col("first_id"), F.col("bands")).alias("bands")
        ),
        "copies",
    )
    members = copies.filter("doc_id = first_id").select(
        "doc_id", "n_shingles", F.posexplode("bands").alias("band", "bucket")
    ).distinct()
    sizes = members.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    crowded = stored(members.join(sizes, "bucket"), "buckets")

    sets = stored(_sets_of(docs, crowded).distinct(), "shingle-sets")
    found = stored(_confirmed(_star_around_best_known(crowded), sets, percent), "star-links")
    groups = connected_components(found).select(F.col("node").alias("doc_id"), "component")
    unsettled = stored(_in_mixed_buckets(crowded, groups).join(sets, "doc_id"), "unsettled-sets")
    discard(crowded)
    missed = stored(_confirmed(_alike_in_rare_shingles(unsettled, percent), sets, percent), "further-links")
    discard(sets)
    discard(unsettled)
    links = found.union(missed)

    equal = copies.filter("doc_id > first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    components = connected_components(links.union(equal))
    component = F.coalesce("component", "doc_id")
    return signed.join(components.withColumnRenamed("node", "doc_id"), "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"),
    )


def _star_around_best_known(members: DataFrame) -> DataFrame:
    """Pairs of each bucket's members with the one whose buckets hold most documents."""
    known = members.groupBy("doc_id").agg(F.sum("size").alias("known"))
    best = F.min(F.struct(-F.col("known"), "doc_id")).alias("best")
    centres = members.join(known, "doc_id").groupBy("bucket").agg(best).select("bucket", F.col("best.doc_id").alias("centre"))
    return (
        members.join(centres, "bucket")
        .filter("doc_id <> centre")
        .select(F.greatest("doc_id", "centre").alias("a"), F.least("doc_id", "centre").alias("b"))
        .distinct()
    )


def _in_mixed_buckets(members: DataFrame, groups: DataFrame) -> DataFrame:
    """doc_id and component of the documents in buckets whose members belong to several groups.

    Buckets of two are left out: their star compared all they hold.
    """
    placed = members.filter("size > 2").join(groups, "doc_id", "left").select(
        "bucket", "doc_id", F.coalesce("component", "doc_id").alias("component")
    )
    mixed = placed.groupBy("bucket").agg(F.min("component").alias("first"), F.max("component").alias("last"))
    return placed.join(mixed.filter("first < last").select("bucket"), "bucket").select("doc_id", "component").distinct()


def _alike_in_rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Pairs of ``sets(doc_id, component, hashes)`` of different components that may be alike.

    No pair that shares ``percent`` of its union is left out.  Keys that many
    documents have are spread over several tasks.
    """
    keyed = stored(
        sets.select("doc_id", "component", "hashes").mapInPandas(
            _keyed(_slot_counts(sets), percent), "key long, doc_id long, component long, size long, place long"
        ),
        "rare-shingles",
    )
    mixed = keyed.groupBy("key").agg(
        F.ceil(F.sqrt(F.count(F.lit(1))) / 8).alias("shares"), F.min("component").alias("first"), F.max("component").alias("last")
    )
    spread = keyed.join(mixed.filter("first < last").select("key", "shares"), "key")
    left = spread.withColumn("share", F.pmod(F.xxhash64("doc_id"), "shares")).alias("l")
    right = spread.withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))).alias("r")
    # What both sets have from their first common shingle on must be enough.
    rest = F.least(F.col("l.size") - F.col("l.place"), F.col("r.size") - F.col("r.place"))
    may_be_alike = (100 + percent) * rest >= percent * (F.col("l.size") + F.col("r.size"))
    met = (F.col("l.key") == F.col("r.key")) & (F.col("l.share") == F.col("r.share"))
    apart = (F.col("l.doc_id") > F.col("r.doc_id")) & (F.col("l.component") != F.col("r.component"))
    return left.join(right, met & apart & may_be_alike).select(F.col("l.doc_id").alias("a"), F.col("r.doc_id").alias("b")).distinct()


def without_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without all but one document of each group of near-duplicates.

    The document with the smallest doc_id stays.  Of rows with equal doc_id one
    stays; rows without a doc_id all stay.
    """
    dropped = near_duplicates(docs, percent).filter("NOT kept").select("doc_id").distinct()
    named = docs.filter("doc_id IS NOT NULL").join(dropped, "doc_id", "left_anti").dropDuplicates(["doc_id"])
    return named.select(docs.columns).union(docs.filter("doc_id IS NULL"))


def duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents, linked at 85 percent of shared shingles."""
    return near_duplicates(table(spark, root, "documents"), percent=85)

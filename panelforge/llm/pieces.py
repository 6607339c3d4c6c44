"""SentencePiece encoding and decoding, with one forward pass shared by words that begin alike.

Texts are cut into marked words: blanks become ``▁`` and lead the word after
them; no piece reaches over the start of a word.  A word also ends where no piece
can go on, such as between letters and punctuation, so that "end", "end." and
"end," share their letters' ids.  The distinct words of a batch are sorted, which puts them in the order of a depth-first walk through their
trie, so the forward table of a word keeps the entries of the prefix it shares
with the word before and is extended from there only.

The forward entry of a prefix is the last piece of its best segmentation.  In a
byte-pair vocabulary exactly one piece fits there: one that, appended to the best
segmentation of the text before it, would not have been merged differently.
This makes the result equal to merging pairs by score.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, count, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelforge.llm.storage import table

MARK = "▁"
#: Encoded words that a process remembers between batches, and bytes per batch of texts.
REMEMBERED_WORDS = 100_000
BATCH_BYTES = 2_000_000
#: The parts at the start and at the end of a piece while it is merged.
Growth = tuple[list[str], list[str]]
#: Per vocabulary, the words, neighbouring pieces and growing pieces that this process has worked out so far.
MEMORY: dict[str, tuple[dict[str, tuple[int, ...]], dict[tuple[str, str], bool], dict[str, Growth | None]]] = {}


@dataclass
class Vocabulary:
    """Pieces of a byte-pair SentencePiece model that has byte fallback and leaves texts as they are."""

    pieces: list[str]
    scores: list[float]
    ids: dict[str, int]
    byte_ids: list[int]
    name: str

    @classmethod
    def load(cls, model_file: str) -> Vocabulary:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = range(model.get_piece_size())
        special = {i for i in size if model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i)}
        pieces = [model.id_to_piece(i) for i in size]
        return cls(
            pieces,
            [model.get_score(i) for i in size],
            {p: i for i, p in enumerate(pieces) if i not in special},
            [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)],
            hashlib.sha256(model.serialized_model_proto()).hexdigest(),
        )

    @property
    def memory(self) -> tuple[dict[str, tuple[int, ...]], dict[tuple[str, str], bool], dict[str, Growth | None]]:
        return MEMORY.setdefault(self.name, ({}, {}, {}))

    def merges(self, text: str) -> Iterator[tuple[list[str], int, float]]:
        """Merge neighbours, best score first, leftmost first among equals: all parts, the place and score of the new one."""
        parts = list(text)
        while True:
            pairs = [
                (-self.scores[self.ids[a + b]], i)
                for i, (a, b) in enumerate(pairwise(parts))
                if a + b in self.ids
            ]
            if not pairs:
                return
            score, i = min(pairs)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            yield parts, i, -score

    def merged(self, text: str) -> list[str]:
        """The parts of ``text`` once no neighbours can be merged any more."""
        parts = list(text)
        for parts, _, _ in self.merges(text):
            pass
        return parts

    def growth(self, piece: str) -> Growth | None:
        """What stands at the start and at the end of ``piece`` while it is merged, from a character up to all of it.

        None if its merges don't go from the best score down, or other pieces have their scores.
        """
        starts, ends, last = [piece[0]], [piece[-1]], float("inf")
        for parts, i, score in self.merges(piece):
            if score > last or score in self.shared_scores:
                return None
            last = score
            if i == 0:
                starts.append(parts[0])
            if i == len(parts) - 1:
                ends.append(parts[-1])
        return starts, ends

    @cached_property
    def shared_scores(self) -> set[float]:
        """Scores that several pieces have."""
        return {score for score, n in Counter(self.scores[i] for i in self.ids.values()).items() if n > 1}

    def stay_apart(self, before: str, piece: str) -> bool:
        """Whether no merge ever reaches over the border between two pieces.

        Only what stands next to the border matters, so both sides grow in the order of
        their scores until the parts that meet there would rather be merged with each other.
        """
        grown = self.memory[2]
        for part in (before, piece):
            if part not in grown:
                grown[part] = self.growth(part)
        if grown[before] is None or grown[piece] is None:
            return self.merged(before + piece) == [before, piece]
        left, right = grown[before][1], grown[piece][0]
        ids, scores, never = self.ids, self.scores, float("-inf")
        i = j = 0
        while True:
            both = ids.get(left[i] + right[j])
            next_left = scores[ids[left[i + 1]]] if i + 1 < len(left) else never
            next_right = scores[ids[right[j + 1]]] if j + 1 < len(right) else never
            if both is not None and scores[both] > next_left and scores[both] >= next_right:
                return False
            if next_left == next_right == never:
                return True
            if next_left >= next_right:
                i += 1
            else:
                j += 1

    def fits(self, before: str, piece: str) -> bool:
        """Whether ``piece`` stays whole after ``before``, or at the start of a word if that is empty."""
        known = self.memory[1]
        if len(known) > 100_000:
            known.clear()
        fit = known[before, piece] = self.stay_apart(before, piece) if before else self.merged(piece) == [piece]
        return fit

    def token_ids(self, piece: str) -> tuple[int, ...]:
        """The id of a piece, or those of its bytes if the vocabulary lacks it."""
        found = self.ids.get(piece)
        return (found,) if found is not None else tuple(self.byte_ids[b] for b in piece.encode("utf-8", "replace"))

    def encode_sorted(self, words: list[str]) -> Iterator[tuple[int, ...]]:
        """The ids of each of ``words``, which are distinct and sorted."""
        ids, endings, fits = self.ids, self.endings, self.memory[1]
        last, previous = [""], ""
        for word in words:
            shared = 0
            for a, b in zip(previous, word):
                if a != b:
                    break
                shared += 1
            del last[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                best = word[end - 1]
                for start in range(end - 2, -1, -1):
                    piece = word[start:end]
                    if piece not in endings:
                        break
                    if piece in ids:
                        fit = fits.get((last[start], piece))
                        if self.fits(last[start], piece) if fit is None else fit:
                            best = piece
                            break
                last.append(best)
            tokens, end = (), len(word)
            while end:
                piece = last[end]
                tokens = ((ids[piece],) if piece in ids else self.token_ids(piece)) + tokens
                end -= len(piece)
            previous = word
            yield tokens

    @cached_property
    def words(self) -> re.Pattern[str]:
        """Blanks with the characters after them that pieces can join, directly or through others."""
        groups: dict[str, str] = {}
        for piece in self.ids:
            for c in piece.replace(MARK, ""):
                groups.setdefault(c, c)
            for a, b in pairwise(piece.lstrip(MARK)):
                if groups[a] != groups[b]:
                    joined = groups[a] + groups[b]
                    groups.update(dict.fromkeys(joined, joined))
        joined = sorted({group for group in groups.values() if len(group) > 1}, key=len, reverse=True)
        runs = "".join(f"[{re.escape(group)}]+|" for group in joined)
        return re.compile(f"{MARK}*(?:{runs}[^{MARK}])|{MARK}+")

    @cached_property
    def endings(self) -> set[str]:
        """All ends of pieces, so that the search for pieces before a position can stop early."""
        return {piece[i:] for piece in self.ids for i in range(len(piece))}

    def encode(self, texts: list[str | None]) -> pa.ListArray:
        """Ids of each text, null for null."""
        known = self.memory[0]
        # Words are numbered at once, so that only the distinct ones stay in memory.
        numbers: dict[str, int] = defaultdict(count().__next__)
        split = (self.words.findall(MARK + t.replace(" ", MARK)) if t else [] for t in texts)
        placed = [np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)) for words in split]
        new = sorted(numbers.keys() - known.keys())
        if len(known) + len(new) > REMEMBERED_WORDS:
            kept = {word: known[word] for word in numbers if word in known}
            known.clear()
            known.update(kept)
        known.update(zip(new, self.encode_sorted(new), strict=True))
        ids = [known[word] for word in numbers]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat = np.fromiter(chain.from_iterable(ids), np.int32, sizes.sum())
        starts = np.cumsum(sizes) - sizes
        at = np.concatenate([np.empty(0, np.int32), *placed])
        ends = np.concatenate([[0], np.cumsum(sizes[at])])
        places = np.arange(ends[-1]) + np.repeat(starts[at] - ends[:-1], sizes[at])
        offsets = ends[np.cumsum([0, *map(len, placed)])].astype(np.int32)
        missing = pa.array([t is None for t in texts], pa.bool_())
        return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat[places], pa.int32()), mask=missing)

    def decode(self, ids) -> str:
        """The text of ``ids``, without the blank that encoding puts in front."""
        return b"".join(map(self.raw.__getitem__, ids)).decode("utf-8", "replace").removeprefix(" ")

    @cached_property
    def raw(self) -> list[bytes]:
        """The bytes of each piece, blanks unmarked."""
        raw = [piece.replace(MARK, " ").encode() for piece in self.pieces]
        for byte, i in enumerate(self.byte_ids):
            raw[i] = bytes([byte])
        return raw


def encode_texts(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", to: str = "token_ids") -> DataFrame:
    """``docs`` with a column ``to``: the token ids of ``text``, null for null and empty for empty texts.

    A column already called ``to`` is replaced; all others and repeated rows stay.
    """
    schema = docs.drop(to).withColumn(to, F.lit(None).cast("array<int>")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy().cumsum(dtype=np.int64)
            starts = np.flatnonzero(np.diff(sizes // BATCH_BYTES, prepend=-1)).tolist()
            for start, end in pairwise([*starts, len(sizes)]):
                part = batch.slice(start, end - start)
                ids = vocabulary.encode(part.column(text).to_pylist())
                yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, to])

    return docs.drop(to).mapInArrow(run, schema)


def decoded(ids: Column, vocabulary: Vocabulary) -> Column:
    """The texts that token ids stand for; null for null."""

    @F.pandas_udf("string")
    def decode(batch: pd.Series) -> pd.Series:
        return batch.map(vocabulary.decode, na_action="ignore")

    return decode(ids)


def default_model() -> str:
    """The byte-pair model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def tokenized_documents(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives back its text."""
    vocabulary = Vocabulary.load(default_model())
    docs = encode_texts(table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    return docs.select(
        "doc_id",
        F.size("token_ids").alias("n_tokens"),
        "token_ids",
        decoded(F.col("token_ids"), vocabulary).eqNullSafe(F.col("text")).alias("round_trip"),
    )


def document_tokens(spark: SparkSession, root: str, model: str | None = None) -> DataFrame:
    """doc_id, token_ids and round_trip of every document; both are null for null texts.

    ``round_trip`` tells whether decoding the ids gives exactly the text.  Only texts that
    hold the model's own mark for blanks don't come back.
    """
    vocabulary = Vocabulary.load(model or default_model())
    docs = encode_texts(table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    return docs.select(
        "doc_id", "token_ids", (decoded(F.col("token_ids"), vocabulary) == F.col("text")).alias("round_trip")
    )

"""Byte-pair encoding and decoding of whole texts without replaying merges.

Encoding: a sequence of tokens is the result of the merges exactly if every two
neighbours are compatible, that is, if encoding the text of the pair gives the
pair. So the encoder takes the longest token that an Aho-Corasick automaton
finds at each place, checks it against its left neighbour, tries shorter ones,
and steps back where none fits. A place that failed once is never tried again,
which keeps the time linear in the text.

Decoding: the texts of all tokens lie in one buffer, and an offset table tells
where each begins.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm.common import binary_rows, documents, text_slices
from terrapulse.llm.tokens import WORDS_PER_CALL, TextEncoder, tokenizer_file

TEXT_BYTES = 32_000_000
MOST_KNOWN = 500_000  # entries of a lookup table before it starts anew, to bound memory
WORD_END = "\x00"  # stands for the vocabulary's end-of-word suffix as one character


class MergeTable:
    """The vocabulary's tokens, how each was merged, and which may be neighbours."""

    def __init__(self, model: dict):
        import ahocorasick
        suffix = model.get("end_of_word_suffix") or ""

        def inner(token: str) -> str:
            return token[:-len(suffix)] + WORD_END if suffix and token.endswith(suffix) else token

        self.word_end = WORD_END if suffix else ""
        ids = {inner(token): i for token, i in model["vocab"].items()}
        self.size = dict(zip(ids.values(), map(len, ids), strict=True))
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        for rank, pair in enumerate(model["merges"]):
            left, right = map(inner, pair if isinstance(pair, list) else pair.split(" "))
            self.rank[ids[left], ids[right]] = rank
            self.halves.setdefault(ids[left + right], (ids[left], ids[right]))
        self.automaton = ahocorasick.Automaton()
        for token, i in ids.items():
            self.automaton.add_word(token, i)
        self.automaton.make_automaton()
        # The next shorter token that begins a token's text.
        self.shorter = {i: next((ids[token[:n]] for n in range(len(token) - 1, 0, -1)
                                 if token[:n] in ids), None) for token, i in ids.items()}
        self.known: dict[tuple[int, int], bool] = {}

    def _edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """Tokens that stood at this edge while the token was merged, and until when."""
        found, until = [(token, math.inf)], math.inf
        while halves := self.halves.get(token):
            until = self.rank[halves]
            token = halves[side]
            found.append((token, until))
        return found

    def compatible(self, left: int, right: int) -> bool:
        """Whether no merge joins the two texts before both tokens are complete.

        Of equal merges the leftmost goes first: a tie with one inside the left
        token does no harm, a tie with one inside the right token does. Answers
        are noted in ``known``, the pair table.
        """
        fits = not any(
            rank < left_until and rank <= right_until
            for a, left_until in self._edge(left, 1) for b, right_until in self._edge(right, 0)
            if (rank := self.rank.get((a, b))) is not None)
        if len(self.known) >= MOST_KNOWN:
            self.known.clear()
        self.known[left, right] = fits
        return fits

    def encode(self, word: str) -> list[int]:
        """Ids of one word, given in the vocabulary's own alphabet."""
        text = word + self.word_end
        size, shorter, known = self.size, self.shorter, self.known
        longest: list[int | None] = [None] * (len(text) + 1)
        for end, token in self.automaton.iter(text):
            longest[end + 1 - size[token]] = token  # ends ascend, so the longest comes last
        tokens: list[int] = []
        failed, at, token = set(), 0, longest[0]
        while at < len(text):
            while token is not None:
                if at + size[token] not in failed:
                    if not tokens:
                        break
                    fits = known.get((tokens[-1], token))
                    if self.compatible(tokens[-1], token) if fits is None else fits:
                        break
                token = shorter[token]
            if token is not None:
                tokens.append(token)
                at += size[token]
                token = longest[at]
            elif tokens:
                failed.add(at)
                token = tokens.pop()
                at -= size[token]
                token = shorter[token]
            else:
                raise ValueError(f"no tokens of the vocabulary make up {word!r}")
        return tokens


class BacktrackingEncoder(TextEncoder):
    """Encodes batches like its base class, with the merges found by backtracking.

    The library still normalizes the text and splits it into words.
    """

    def __init__(self, definition: bytes):
        super().__init__(definition)
        content = json.loads(definition)
        self.table = MergeTable(content["model"])
        self.added = {t["content"]: t["id"] for t in content["added_tokens"]}
        self.split_added = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self.words: dict[str, list[int]] = {}

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words = words.to_pylist()
        found: list[list[int]] = [[] for _ in words]
        plain = []
        for place, word in enumerate(words):
            if self.keeps_spaces or (self.added and self.split_added.search(word)):
                for part in self.split_added.split(word) if self.added else [word]:
                    found[place] += [self.added[part]] if part in self.added else self._ids(part)
            else:
                plain.append(place)
        for first in range(0, len(plain), WORDS_PER_CALL):
            places = plain[first:first + WORDS_PER_CALL]
            for place, ids in zip(places, self._ids_of_each([words[p] for p in places]), strict=True):
                found[place] = ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        flat = np.fromiter((i for ids in found for i in ids), np.uint32, int(lengths.sum()))
        return flat, np.cumsum(lengths) - lengths, lengths

    def _units(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        return self.tokenizer.pre_tokenizer.pre_tokenize_str(text) if text else []

    def _normal(self, text: str) -> str:
        normalizer = self.tokenizer.normalizer
        return normalizer.normalize_str(text) if normalizer else text

    def _word(self, unit: str) -> list[int]:
        ids = self.words.get(unit)
        if ids is None:
            if len(self.words) >= MOST_KNOWN:
                self.words.clear()
            ids = self.words[unit] = self.table.encode(unit)
        return ids

    def _ids(self, text: str) -> list[int]:
        return [i for unit, _ in self._units(self._normal(text)) for i in self._word(unit)]

    def _ids_of_each(self, words: list[str]) -> list[list[int]]:
        """As ``_ids`` for each word, with one call for all; spaces must not matter."""
        normal = [self._normal(" ".join(words))]
        parts = normal[0].split(" ")
        if len(parts) != len(words):  # a word with white space of its own inside
            return [self._ids(word) for word in words]
        found: list[list[int]] = [[] for _ in words]
        ends, place = np.cumsum([len(p) + 1 for p in parts]).tolist(), 0
        for unit, (start, _) in self._units(normal[0]):
            while start >= ends[place]:
                place += 1
            found[place] += self._word(unit)
        return found


class TokenTexts:
    """Decodes ids: all token texts in one buffer with an offset table.

    Tokens are separated by a space, as the library does for a tokenizer that
    defines no decoder. Special tokens are kept.
    """

    def __init__(self, definition: bytes):
        content = json.loads(definition)
        if content.get("decoder"):
            raise ValueError("only tokenizers without a decoder of their own are supported")
        texts = {i: t for t, i in content["model"]["vocab"].items()}
        texts |= {t["id"]: t["content"] for t in content["added_tokens"]}
        parts = [f"{texts[i]} ".encode() if i in texts else b"" for i in range(max(texts) + 1)]
        self.sizes = np.fromiter(map(len, parts), np.int64, len(parts))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.buffer = np.frombuffer(b"".join(parts), np.uint8)

    def decode(self, ids: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Texts of the sequences that lie one after another in ``ids``."""
        sizes = self.sizes[ids]
        places = np.concatenate([[0], np.cumsum(sizes)])
        flat = self.buffer[np.arange(places[-1]) + np.repeat(self.starts[ids] - places[:-1], sizes)]
        stops = places[ends]
        begins = np.concatenate([[0], stops[:-1]])
        inner = np.ones(len(flat), bool)
        inner[stops[stops > begins] - 1] = False  # the space after the last token
        kept = stops - np.cumsum(stops > begins)
        return binary_rows(flat[inner], kept).cast(pa.string())


def round_trip(docs: DataFrame, tokenizer: bytes) -> DataFrame:
    """Encode every document's text, and decode the ids again.

    Returns doc_id, n_tokens, ids (little-endian unsigned 32-bit) and decoded.
    A null text counts as empty; repeated rows are kept; other columns are
    ignored; an empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, texts = BacktrackingEncoder(shared.value), TokenTexts(shared.value)
        for batch in text_slices(batches, "text", TEXT_BYTES):
            at = 0
            for flat, ends in encoder.slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(at, len(ends)), pa.array(np.diff(ends, prepend=0)),
                     binary_rows(flat.astype("<u4"), ends), texts.decode(flat, ends)],
                    names=["doc_id", "n_tokens", "ids", "decoded"])
                at += len(ends)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        coded, "doc_id long, n_tokens long, ids binary, decoded string")


def round_trip_digest(spark: SparkSession, tables_dir: str,
                      tokenizer_name: str = "word_bpe_49k.json") -> DataFrame:
    """SHA-256 of every document's ids and of the text they decode to."""
    coded = round_trip(documents(spark, tables_dir), tokenizer_file(tokenizer_name))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

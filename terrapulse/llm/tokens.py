"""Encoding whole texts with the tokenizers library, a batch at a time.

Byte-pair encoding never merges across a space that follows a word, so equal
words of a batch need encoding only once. A batch is cut at its spaces, each
distinct word goes through the library, and the ids are put back in the order
of the text. The result equals encoding every text on its own.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space in Unicode; a run of it is one unit, which a cut may not divide.
SPACE = (r"[\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}"
         r"\x{205F}\x{3000}]")
CUT = "\x00"
SIGN = "([A-Za-z])([.,])"
MARK = "|"
WORDS_PER_CALL = 100  # joined to one text
TEXTS_PER_CALL = 100
TEXTS_PER_GATHER = 500
MOST_KNOWN = 300_000  # words whose ids are kept for later batches


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to ``$TOKENIZER_DIR``.

    Read where the job starts and sent to the tasks, as executors may not have it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def kept_encoder(kind: type[TextEncoder], definition: bytes) -> TextEncoder:
    """The encoder of this Python worker, built by the first task that asks for it.

    This package travels with each task, so its own variables start afresh every
    time; a module that only the worker process knows outlives the task.
    """
    kept = sys.modules.setdefault("terrapulse_worker", ModuleType("terrapulse_worker")).__dict__
    known = kept.get(kind.__name__)
    if known is None or known[0] != definition:
        known = kept[kind.__name__] = (definition, kind(definition))
    return known[1]


class TextEncoder:
    """Encodes Arrow batches of texts with one tokenizer, no special tokens added."""

    def __init__(self, definition: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_str(definition.decode("utf-8"))
        space, line = self._encode([" ", "\n"])
        self.keeps_spaces, self.keeps_lines = len(space) > 0, len(line) > 0
        self.cuts_signs = self._cuts_signs()
        self.marks = self._marks()
        self.known = pa.array([], pa.string()), np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        # The library's results take far more memory than the ids, so few are held at once.
        return [np.array(e.ids, np.uint32) for i in range(0, len(texts), TEXTS_PER_CALL)
                for e in self.tokenizer.encode_batch_fast(texts[i:i + TEXTS_PER_CALL], add_special_tokens=False)]

    def _cuts_signs(self) -> bool:
        """Whether a comma or full stop after a letter always begins a unit of its own."""
        pre_tokenizer = self.tokenizer.pre_tokenizer
        return pre_tokenizer is not None and [
            unit for unit, _ in pre_tokenizer.pre_tokenize_str("a.b,.Z,")] == ["a", ".", "b", ",.", "Z", ","]

    def _marks(self) -> tuple[int, list[tuple[str, int]]]:
        """The mark's id, and what joins words without and with a space in front.

        Each comes with the number of tokens from the mark to the next word.
        """
        if not self.keeps_spaces:
            mark, ways = self._encode([MARK])[0], [(f" {MARK} ", 1)]
        else:
            mark, line = self._encode([f" {MARK}", "\n"])
            ways = [(f" {MARK}\n", 1 + len(line)), (f" {MARK}", 1)]
        return (mark[0], ways) if len(mark) == 1 else (-1, [])

    def slices(self, texts: pa.Array, end_id: int | None = None
               ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Per run of texts: their ids in one flat array, and where each text ends.

        A null text counts as empty. ``end_id`` is appended to every text.
        """
        texts = pc.fill_null(texts, "")
        rows, words = self._cut(texts)
        coded = words.dictionary_encode()
        ids, starts, lengths = self._coded(coded.dictionary)
        index = coded.indices.to_numpy()
        for first in range(0, len(texts), TEXTS_PER_GATHER):
            bounds = rows[first:first + TEXTS_PER_GATHER + 1]
            chosen = index[bounds[0]:bounds[-1]]
            sizes = lengths[chosen]
            word_ends = np.concatenate([[0], np.cumsum(sizes)])
            flat = ids[np.arange(word_ends[-1]) + np.repeat(starts[chosen] - word_ends[:-1], sizes)]
            ends = word_ends[bounds[1:] - bounds[0]]
            if end_id is not None:
                flat = np.insert(flat, ends, end_id)
                ends = ends + np.arange(1, len(ends) + 1)
            yield flat, ends

    def _cut(self, texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """Words of all texts, and where each text's words start among them."""
        if not self.keeps_spaces:
            if not self.keeps_lines:
                texts = pc.replace_substring(texts, "\n", " ")
            if self.cuts_signs:
                texts = pc.replace_substring_regex(texts, SIGN, r"\1 \2")
            parts = pc.split_pattern(texts, " ")
        else:
            # A space inside a longer run of white space belongs to that run, so
            # texts with such a space stay in one piece.
            whole = pc.match_substring_regex(texts, f"{SPACE} (?:{SPACE}|$)|{CUT}")
            marked = pc.replace_substring(texts, " ", f"{CUT} ")
            if self.cuts_signs:
                marked = pc.replace_substring_regex(marked, SIGN, rf"\1{CUT}\2")
            parts = pc.split_pattern(marked, CUT)
            if pc.any(whole).as_py():
                single = pc.if_else(whole, texts, None).to_pylist()
                parts = pa.array([p if s is None else [s] for s, p in
                                  zip(single, parts.to_pylist(), strict=True)],
                                 pa.list_(pa.string()))
        return parts.offsets.to_numpy(), parts.flatten()

    def _coded(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """As ``_distinct``, but only words that no batch before had are encoded."""
        texts, ids, starts, lengths = self.known
        place = pc.index_in(words, value_set=texts)
        new = words.filter(place.is_null())
        new_ids, new_starts, new_lengths = self._distinct(new)
        starts, lengths = np.concatenate([starts, len(ids) + new_starts]), np.concatenate([lengths, new_lengths])
        ids = np.concatenate([ids, new_ids])
        place = pc.fill_null(place, -1).to_numpy(zero_copy_only=False).astype(np.int64)
        place[place < 0] = len(texts) + np.arange(len(new))
        if len(texts) < MOST_KNOWN:  # words come in the order of their first use, so the frequent ones are kept
            self.known = (pa.concat_arrays([texts, new])[:MOST_KNOWN], ids, starts[:MOST_KNOWN], lengths[:MOST_KNOWN])
        return ids, starts[place], lengths[place]

    def _distinct(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of the distinct words in one array, with each word's start and length.

        Words are joined by a mark, a token of its own, to save a call for each.
        """
        starts, lengths = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        found, size = [], 0
        mark, ways = self.marks
        alone = pc.match_substring(words, MARK).to_numpy(zero_copy_only=False)
        spaced = np.zeros(len(words), bool)
        if self.keeps_spaces:
            spaced = pc.starts_with(words, " ").to_numpy(zero_copy_only=False)
            alone = alone | ~spaced & pc.match_substring_regex(words, f"^{SPACE}").to_numpy(zero_copy_only=False)
        for (glue, step), group in zip(ways, (~alone & ~spaced, ~alone & spaced), strict=False):
            places = np.flatnonzero(group)
            own = words.take(pa.array(places)).to_pylist()
            calls = [glue.join(own[i:i + WORDS_PER_CALL]) + glue for i in range(0, len(own), WORDS_PER_CALL)]
            ids = np.concatenate([np.empty(0, np.uint32), *self._encode(calls)])
            ends = np.flatnonzero(ids == mark)
            begins = np.concatenate([[0], ends + step])[:len(ends)]
            starts[places], lengths[places] = size + begins, ends - begins
            found.append(ids)
            size += len(ids)
        places = np.flatnonzero(alone) if ways else np.arange(len(words))
        rest = self._encode(words.take(pa.array(places)).to_pylist())
        lengths[places] = [len(ids) for ids in rest]
        starts[places] = size + np.cumsum(lengths[places]) - lengths[places]
        return np.concatenate([*found, *rest, np.empty(0, np.uint32)]), starts, lengths

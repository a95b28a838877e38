"""License notices in texts, found even with a few typing errors.

A short notice with at most e errors, cut into e + 1 pieces, keeps at least one
piece intact. So each notice's pieces are looked up exactly, and only around
those hits does bounded-error matching decide and give the place of the notice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from terrapulse.llm.common import documents, text_slices

TEXT_BYTES = 16_000_000
# Label and words of each base phrase.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
# Label and words of each notice that is searched with errors.
NOTICES = (
    ("mit", "released under the mit license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("apache", "licensed under the apache license version 2 0"),
    ("gpl", "licensed under the gnu general public license"),
    ("lgpl", "gnu lesser general public license"),
    ("agpl", "gnu affero general public license"),
    ("mpl", "mozilla public license version 2 0"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("cc-by", "licensed under cc by 4 0"),
    ("cc-by-sa", "licensed under cc by sa 4 0"),
    ("cc-by-nc", "licensed under cc by nc 4 0"),
)
LETTERS_PER_ERROR = 16  # one error is allowed for so many letters of a notice
# Capitals become small; all other ASCII signs but letters and digits end a word.
FOLDED = bytes(c if c >= 128 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


@dataclass
class Notice:
    label: str
    words: str
    errors: int = field(init=False)
    seeds: list[tuple[int, bytes]] = field(init=False)

    def __post_init__(self):
        import regex
        text = self.words.encode()
        self.errors = len(text) // LETTERS_PER_ERROR
        cuts = np.linspace(0, len(text), self.errors + 2).astype(int).tolist()
        self.seeds = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.pattern = regex.compile(rb"(?be)(?<= )(?:%b){e<=%d}(?= )" % (text, self.errors))

    def find(self, text: bytes) -> Iterator[tuple[int, int, int]]:
        """Start, end and errors of each place in words joined by single spaces."""
        windows: list[list[int]] = []
        for first, end in sorted(
                (max(0, at - offset - self.errors - 1), at - offset + len(self.words) + self.errors + 1)
                for offset, seed in self.seeds for at in _places(text, seed)):
            if windows and first <= windows[-1][1]:
                windows[-1][1] = max(end, windows[-1][1])
            else:
                windows.append([first, end])
        for first, end in windows:
            for match in self.pattern.finditer(text, first, end):
                yield match.start(), match.end(), sum(match.fuzzy_counts)


def _places(text: bytes, part: bytes) -> Iterator[int]:
    at = text.find(part)
    while at >= 0:
        yield at
        at = text.find(part, at + 1)


def scan(text: str | None, notices: list[Notice]
         ) -> tuple[int, list[tuple[str, int]], list[tuple[str, int, int, float]]]:
    """Number of words, label and first word of each base phrase, and all spans found.

    A span is label, first word, end word and score: 1 without errors, less by
    the share of letters that differ.
    """
    words = (text or "").encode("utf-8", "replace").translate(FOLDED).split()
    joined = b" %b " % b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    base, spans = [], []
    for label, phrase in PHRASES:
        for at in _places(joined, b" %b " % phrase.encode()):
            word = int(np.searchsorted(spaces, at))
            base.append((label, word))
            spans.append((label, word, word + phrase.count(" ") + 1, 1.0))
    for notice in notices:
        for start, end, errors in notice.find(joined):
            first, after = np.searchsorted(spaces, [start, end]).tolist()
            spans.append((notice.label, first - 1, after, 1 - errors / len(notice.words)))
    return len(words), base, sorted(spans, key=lambda span: (span[1], span[2], span[0]))


SPAN = pa.struct([("label", pa.string()), ("first", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])
PLACE = pa.struct([("label", pa.string()), ("first", pa.int64())])


def find_notices(docs: DataFrame) -> DataFrame:
    """License notices of every document.

    Returns doc_id, n_words, base (label and first word of every base phrase) and
    spans (label, first word, end word, score). A null or empty text has no words and
    no spans. Repeated rows are kept, other columns ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        notices = [Notice(*n) for n in NOTICES]
        for batch in text_slices(batches, "text", TEXT_BYTES):
            counts, base, spans = zip(*(scan(t.as_py(), notices) for t in batch.column("text")), strict=True)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(base, pa.list_(PLACE)),
                 pa.array(spans, pa.list_(SPAN))], names=["doc_id", "n_words", "base", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_words long, base array<struct<label:string,first:long>>, "
             "spans array<struct<label:string,first:long,end:long,score:double>>")


def license_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses named in every document; ``score`` is that of the surest span, 0 without any."""
    found = find_notices(documents(spark, tables_dir))
    words = F.transform("base", lambda b: b["first"])

    def listed(spans: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(F.transform(spans, lambda s: s["label"]))), ",")

    return found.select(
        "doc_id", "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"),
        listed("base").alias("base_labels"), listed("spans").alias("labels"),
        F.coalesce(F.array_max(F.transform("spans", lambda s: s["score"])), F.lit(0.0)).alias("score"))

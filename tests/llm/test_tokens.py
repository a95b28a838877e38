"""Encoders, token files and packing against the tokenizers library."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from conftest_texts import ODD_TEXTS
from hypothesis import given, settings
from hypothesis import strategies as st

from terrapulse.llm import bpe, packing, token_store
from terrapulse.llm.tokens import TextEncoder, tokenizer_file

FILES = ("word_bpe_49k.json", "byte_bpe_50k.json")


def _texts() -> list[str | None]:
    pick = random.Random(1)
    return ODD_TEXTS + ["".join(pick.choice(" \n\t a|'s1.,Bé</w>") for _ in range(30)) for _ in range(500)]


def _ids(encoder, texts, end_id=None):
    return [flat[a:b].tolist() for flat, ends in encoder.slices(pa.array(texts), end_id)
            for a, b in zip([0, *ends[:-1]], ends, strict=True)]


@pytest.mark.parametrize("name", FILES)
@pytest.mark.parametrize("kind", [TextEncoder, bpe.BacktrackingEncoder])
def test_batches_encode_like_single_texts(name, kind):
    encoder = kind(tokenizer_file(name))
    expected = [encoder.tokenizer.encode(t or "", add_special_tokens=False).ids + [7] for t in _texts()]
    assert _ids(encoder, _texts(), 7) == expected


def test_decoding_equals_the_library():
    definition = tokenizer_file(FILES[0])
    encoder, texts = TextEncoder(definition), bpe.TokenTexts(definition)
    found = [t for flat, ends in encoder.slices(pa.array(_texts())) for t in texts.decode(flat, ends).to_pylist()]
    assert found == [encoder.tokenizer.decode(ids, skip_special_tokens=False) for ids in _ids(encoder, _texts())]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 300), max_size=1500))
def test_codes_give_back_every_id(ids):
    codes = token_store.Codes(token_store.encode_codes(np.array(ids, np.uint32)))
    assert codes.decode().tolist() == ids
    assert [codes[i] for i in range(0, len(ids), 37)] == ids[::37]


def test_token_file_keeps_all_documents_in_order(spark, odd_docs, tmp_path):
    definition = tokenizer_file(FILES[0])
    token_store.write_token_file(odd_docs, str(tmp_path / "tokens"), definition, 2)
    rows = token_store.read_token_file(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *range(len(rows) - 1)]
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    expected = _ids(TextEncoder(definition), [texts[r.doc_id] for r in rows], 2)
    assert [np.frombuffer(r.ids, "<u4").tolist() for r in rows] == expected
    assert [r.ids_crc32 for r in rows] == [zlib.crc32(np.array(i, "<u4").tobytes()) for i in expected]


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=200))
def test_plan_places_every_piece_within_capacity(lengths):
    counts = np.bincount(np.array(lengths, int), minlength=65)
    plan = packing.plan_sequences(counts, 64)
    used = [n for pattern, times in plan for n in pattern * times]
    assert sorted(used) == sorted(lengths)
    assert all(sum(pattern) <= 64 for pattern, _ in plan)
    assert sum(times for _, times in plan) <= 1.25 * -(-sum(lengths) // 64) + 1 or max(lengths) > 32


def test_packing_fills_sequences_without_gaps(spark, odd_docs):
    rows = packing.pack(odd_docs, tokenizer_file(FILES[1]), capacity=16).collect()
    by_sequence, by_doc = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        by_doc.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
    assert len(by_doc) == odd_docs.count()
    for places in by_sequence.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 16
    for pieces in by_doc.values():
        assert all(length == 16 for piece, _, length in pieces if piece)
        assert [start for _, start, _ in sorted(pieces)] == [0, *np.cumsum([n for *_, n in sorted(pieces)])[:-1]]


def test_empty_table(spark, odd_docs):
    none = odd_docs.limit(0)
    assert packing.pack(none, tokenizer_file(FILES[1])).count() == 0
    assert bpe.round_trip(none, tokenizer_file(FILES[0])).count() == 0

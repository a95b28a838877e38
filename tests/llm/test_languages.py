"""Language identification on invented languages and on documents kept out of training."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from terrapulse.llm import languages

# Made up for the test: syllables of three languages; some belong to two of them.
SYLLABLES = {"aa": ["ka", "lo", "mi", "tu", "ren"], "bb": ["ka", "sch", "ung", "ß", "ren"], "cc": ["ñe", "lo", "qui", "às", "vo"]}


def _text(pick: random.Random, lang: str, size: int) -> str:
    return " ".join("".join(pick.choices(SYLLABLES[lang], k=pick.randrange(1, 5))) for _ in range(size))


def test_languages_of_new_texts(spark, odd_docs):
    pick = random.Random(1)
    # One language is a hundred times rarer than another, and a few labels are wrong.
    known = [(i, _text(pick, lang, 40), "bb" if i % 50 == 7 else lang, "clash")
             for i, lang in enumerate(["aa"] * 1000 + ["bb"] * 200 + ["cc"] * 10)]
    frame = spark.createDataFrame([*known, (5000, None, "aa", ""), (5001, "ka lo", None, ""), (None, "ka lo", "zz", "")],
                                  "doc_id long, text string, lang string, score string")
    model = languages.train(frame, sample_rows=150)
    assert model.languages == ["aa", "bb", "cc"]
    new = [(i, _text(pick, lang, 15).upper() + " 12 ###", lang, "") for i, lang in enumerate(list(SYLLABLES) * 100)]
    found = {r.doc_id: r.lang_pred for r in languages.predict(spark.createDataFrame(new, frame.schema), model).collect()}
    assert sum(found[i] == lang for i, _, lang, _ in new) >= 0.99 * len(new)
    odd = languages.predict(odd_docs, model).collect()
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    assert len(odd) == odd_docs.count()
    for r in odd:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in texts[r.doc_id] or ""))
        assert 0 <= r.score <= 1


def test_nothing_to_learn_from(spark, odd_docs):
    model = languages.train(odd_docs.selectExpr("doc_id", "text", "cast(null as string) as lang"))
    assert {(r.lang_pred, r.score) for r in languages.predict(odd_docs, model).collect()} == {("und", 0.0)}


def test_filter_returns_every_language_that_contains_an_ngram():
    codes = np.arange(30_000, dtype=np.uint64) * np.uint64(7919)
    language = np.arange(30_000) % 11
    known = languages.Filter.of([f"l{n:02}" for n in range(11)], codes, language)
    bits = np.unpackbits(known.containing(codes), axis=1, bitorder="little")
    assert bits[np.arange(len(codes)), language].all()
    assert bits.sum() < 1.01 * len(codes)


def test_ngrams_stay_inside_words():
    found = {int(code).to_bytes(8, "big").strip(b"\0") for codes, _ in languages.grams(pa.array(["ab", "", "cde"])) for code in codes}
    assert found == {b" ab", b"ab ", b" ab ", b" cd", b"cde", b"de ", b" cde", b"cde ", b" cde "}


def test_held_out_documents(spark, data_root):
    folder = str(data_root / "sf0.01")
    langs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    rows = languages.language_predictions(spark, folder).where("held_out").join(langs, "doc_id").collect()
    assert rows and sum(r.lang == r.lang_pred for r in rows) >= 0.98 * len(rows)

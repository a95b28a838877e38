"""Operators on texts against plain versions and held-out rows."""

from __future__ import annotations

import random
import re
import time

import pytest

import corpus_pipeline
from terrapulse.llm import licenses, minhash, pii, quality, toxicity

# Made up for the test: pieces that form personal data of all kinds, or nearly so.
PIECES = ["a@b.c", "_d@e.f", "+1 (555) 123-4567", "4111 1111 1111 1111", "4111111111111111", "1.2.3.4", ".5.6.7.8",
          "@", "x", "+", "-", " ", ". ", "é", "256.1.1.1", "0", "12", "a@b", "..", "\n", "79927398713"]
PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def _luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def _plain_spans(text: str) -> list[tuple]:
    found = []
    for rank, (kind, pattern) in enumerate(PLAIN.items()):
        for match in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", match[0])
            if kind == "email" or kind == "ip" and max(map(int, match[0].split("."))) < 256 \
                    or kind == "card" and 14 <= len(digits) <= 19 and _luhn(digits) \
                    or kind == "phone" and 10 <= len(digits) <= 15:
                found.append((match.start(), rank, kind, match.end()))
    return sorted(found)


def test_spans_equal_plain_regular_expressions(spark):
    pick = random.Random(3)
    texts = ["".join(pick.choice(PIECES) for _ in range(pick.randrange(25))) for _ in range(2000)]
    rows = pii.find_spans(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in rows:
        found = [(s.start, s["rank"], s.kind, s.end) for s in row.pii_spans if s.kind != "iban"]
        assert found == _plain_spans(row.text)


def test_masking_keeps_columns_and_other_texts(spark, odd_docs):
    docs = spark.createDataFrame([(90, "mail a@b.cd now", "s", 1.0, "x"), (91, "GB82 WEST 1234 5698 7654 32", "s", 1.0, "x")],
                                 odd_docs.schema)
    masked = pii.mask_spans(docs.union(odd_docs))
    assert masked.schema == odd_docs.schema
    new = {r.doc_id: r.text for r in masked.collect()}
    assert (new.pop(90), new.pop(91)) == ("mail <email> now", "<iban>")
    assert new == {r.doc_id: r.text for r in odd_docs.collect()}


def test_notices_with_errors_and_base_phrases():
    notices = [licenses.Notice(*n) for n in licenses.NOTICES]
    count, base, spans = licenses.scan("x. Licensed under the Apachee Licence, Version 2.0! MIT-License", notices)
    assert (count, base) == (11, [("mit", 9)])
    assert {s[0] for s in spans} == {"apache", "mit"}
    assert licenses.scan(None, notices) == (0, [], [])
    assert licenses.scan("permit licenses", notices)[1:] == ([], [])


def test_long_repetitive_text_is_scanned_in_proportion():
    notices = [licenses.Notice(*n) for n in licenses.NOTICES]
    start = time.process_time()
    count, base, spans = licenses.scan("mit license " * 200_000, notices)
    assert (count, len(base), base[-1]) == (400_000, 200_000, ("mit", 399_998))
    assert time.process_time() - start < 20


def test_near_duplicates_equal_brute_force(spark):
    pick = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = [[pick.choice(words) for _ in range(120)] for _ in range(12)]
    docs = [(0, None), (1, ""), (2, "Two words"), (3, "two  WORDS"), (4, " \t")]
    for i in range(400):
        own = list(pick.choice(base))
        for _ in range(pick.randrange(6)):
            own[pick.randrange(120)] = pick.choice(words)
        docs.append((i + 10, " ".join(own)))
    sets = {i: set(minhash.shingles(t).tolist()) for i, t in docs}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for a in sets:
        for b in sets:
            shared = len(sets[a] & sets[b])
            if a < b and shared and 100 * shared >= 85 * len(sets[a] | sets[b]):
                x, y = top(a), top(b)
                group[max(x, y)] = min(x, y)
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(frame).collect()}
    assert found == {i: (len(sets[i]), top(i), top(i) == i) for i in sets}
    assert minhash.near_duplicates(frame.limit(0)).count() == 0
    assert minhash.drop_near_duplicates(frame).count() == sum(top(i) == i for i in sets)


def test_edited_versions_join_an_original_with_a_larger_id(spark):
    pick = random.Random(7)
    original = [f"w{pick.randrange(5000)}" for _ in range(400)]
    docs = []
    for i in range(150):
        own = list(original)
        for place in pick.sample(range(5, 395, 10), 6):  # close to the original, not to each other
            own[place] = f"edit{i}"
        docs.append((i, " ".join(own)))
    frame = spark.createDataFrame([*docs, (150, " ".join(original))], "doc_id long, text string")
    found = minhash.near_duplicates(frame).collect()
    assert {(r.component_id, r.kept) for r in found if r.doc_id} == {(0, False)}


def test_pipeline_drops_documents_that_share_80_percent(spark):
    pick, docs = random.Random(9), []
    for i in range(0, 200, 2):
        words = [f"w{pick.randrange(5000)}" for _ in range(404)]
        docs.append((i, " ".join(words)))
        for place in range(20, 340, 40):  # 8 edits change 40 of 400 shingles: 360 of 440 are shared
            words[place] = "edit"
        docs.append((i + 1, " ".join(words)))
    frame = spark.createDataFrame(docs, "doc_id long, text string")
    kept = dict(corpus_pipeline.STAGES)["near_duplicates"](spark, frame, "")
    assert {r.doc_id for r in kept.collect()} == set(range(0, 200, 2))


def test_one_row_stays_of_a_repeated_id(spark, odd_docs):
    docs = spark.createDataFrame(
        [(1, "one text of six words here", "a", 1.0, "x")] * 3 + [(2, None, "a", 1.0, "x"), (2, "longer", "b", 2.0, "y")]
        + [(3, "One text of six words here", "a", 1.0, "x")] * 2 + [(4, "alone", "a", None, None)]
        + [(None, "no id", "a", 1.0, "x")] * 2, odd_docs.schema)
    kept = minhash.drop_near_duplicates(docs)
    assert kept.schema.names == docs.schema.names
    assert sorted((r.doc_id or 0, r.text, r.source) for r in kept.collect()) == [
        (0, "no id", "a"), (0, "no id", "a"), (1, "one text of six words here", "a"), (2, "longer", "b"), (4, "alone", "a")]


@pytest.mark.parametrize(("job", "label", "share"), [(toxicity.toxicity_scores, "toxic", 0.95),
                                                     (quality.quality_scores, "quality", 0.95)])
def test_scores_hold_on_documents_kept_out_of_training(spark, data_root, job, label, share):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = job(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", label).collect()
    assert sum(p == y for p, y in rows) >= share * len(rows)


def test_toxic_documents_are_found(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = toxicity.toxicity_scores(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    hits = sum(p and y for p, y in rows)
    assert hits >= 0.7 * sum(y for _, y in rows) and hits >= 0.95 * sum(p for p, _ in rows)


def test_columns_named_like_those_in_between(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 1, "x", 2), (2, "a b c d e f", 1, "y", 3), (3, "other", 1, "z", 4),
                                  (3, "other text", 1, "z", 4)],
                                 "doc_id int, text string, dropped int, repeated string, row int")
    kept = minhash.drop_near_duplicates(docs)
    assert kept.schema == docs.schema
    assert sorted(r.text for r in kept.collect()) == ["a b c d e f", "other text"]


def test_classifiers_take_odd_rows_and_no_labels(spark, odd_docs):
    labels = spark.createDataFrame([(None, 1, 1), (3, None, None)], "doc_id long, quality int, toxic int")
    model = toxicity.train(odd_docs, labels)
    assert {r.score for r in toxicity.score(odd_docs, model).collect()} == {0.5}
    figures = quality.text_statistics(odd_docs)
    assert {r.score for r in quality.score(figures, quality.train(figures, labels)).collect()} == {0.5}
    assert quality.drop_poor(odd_docs, quality.train(figures, labels)).schema == odd_docs.schema

"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from terrapulse.llm import conversations

SOUND = re.compile("(s?(ua)+)?")


def _search(signs: str) -> tuple[str, int]:
    """Cheapest audit by trying edits in the order of their cost, then of their letters."""
    queue, seen = [(0, "", 0, "")], set()
    while queue:
        cost, audit, at, roles = heapq.heappop(queue)
        if at == len(signs) and SOUND.fullmatch(roles):
            return audit, cost
        state = (at, roles[-1:])
        if state in seen or not any(SOUND.fullmatch(roles + end) for end in ("", "a", "ua")):
            continue
        seen.add(state)
        for role in "ua":
            heapq.heappush(queue, (cost + 5, audit + "I", at, roles + role))
        if at < len(signs):
            heapq.heappush(queue, (cost + 2, audit + "D", at + 1, roles))
            if signs[at] != "x":
                extra = 5 * signs[at].isupper()
                heapq.heappush(queue, (cost + extra, audit + "K", at + 1, roles + signs[at].lower()))
                for role in "ua":
                    heapq.heappush(queue, (cost + 1 + extra, audit + "R", at + 1, roles + role))
    raise AssertionError(signs)


@pytest.mark.parametrize("length", range(5))
def test_edits_of_all_short_conversations(length):
    for signs in map("".join, product("suaoUAx", repeat=length)):
        assert conversations.cheapest_edits(signs) == _search(signs)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suaoSUAOx"), st.integers(1, 30)), max_size=8))
def test_edits_of_long_runs(runs):
    signs = "".join(sign * length for sign, length in runs)
    assert conversations.cheapest_edits(signs) == _search(signs)


def test_one_very_long_conversation():
    audit, cost = conversations.cheapest_edits("s" + "u" * 100_001)
    assert (len(audit), cost) == (100_002, 50_002)


# Made up for the test: sound and broken chats, with null values and equal turn numbers.
TURNS = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"),
         (2, 0, "user", "One?"), (2, 1, "user", "One?"), (2, 4, "assistant", "cut of"), (2, 5, "user", " \t"),
         (3, None, None, None), (4, 7, "tool", "x. "), (4, 7, "tool", "x. "), (4, None, "assistant", "A."),
         (None, 1, "user", "No id.")]


def test_report_and_repaired_turns(spark):
    frame = spark.createDataFrame([(*t, "clash", 1) for t in TURNS],
                                  "conv_id long, turn long, role string, text string, audit string, place int")
    report = {r.conv_id: r for r in conversations.repair_report(frame).collect()}
    assert len(report) == 5
    counts = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in report.items()}
    assert counts == {1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 1, 1, 8, "DDDD"), 3: (0, 1, 0, 0, 0, 2, "D"),
                      4: (0, 0, 1, 0, 2, 4, "RRD"), None: (0, 0, 0, 0, 0, 2, "D")}
    lines = {c: [] for c in report}
    for r in conversations.repaired_turns(frame, conversations.plan_repairs(frame)).orderBy("conv_id", "place").collect():
        lines[r.conv_id].append(f"{r.role}:{r.text}")
    assert lines == {1: ["system:Be kind.", "user:Hi.", "assistant:Hello!"], 2: [], 3: [],
                     4: ["user:A.", "assistant:x. "], None: []}
    for c, own in lines.items():
        assert report[c].repaired_sha256 == hashlib.sha256("\n".join(own).encode()).hexdigest()


def test_inserted_turns_and_empty_table(spark):
    frame = spark.createDataFrame([(1, i, "user", f"Text {i}.") for i in range(3)] + [(1, 9, "assistant", "End.")],
                                  "conv_id long, turn long, role string, text string")
    plans = conversations.plan_repairs(frame)
    audit, cost = _search("uuua")
    assert [(r.audit, r.cost) for r in plans.collect()] == [(audit, cost)]
    assert conversations.repair_report(frame.limit(0)).count() == 0

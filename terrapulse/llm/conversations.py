"""Repair of chat conversations whose turns are missing, broken or out of order.

A sound conversation is an optional system turn and then pairs of a user and an
assistant turn. The cheapest edits that lead there are found by dynamic programming
over four states (nothing yet, after system, after user, after assistant). A turn
is known by its role and fault alone, so its effect is a 4 x 4 matrix of costs, and
matrices combine by minimum and sum. Equal consecutive turns form a run, which
advances through powers of its matrix that are computed once. The choices are
then unrolled turn by turn into an audit string.

Deciding reads one letter for each turn, never the texts. These pass by as a
stream, in order, so that a conversation may be longer than a task's memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.llm.common import stored

BLANKS = " \t\n\x0b\f\r"
# Letters of the audit, in the order in which equally cheap repairs prefer them.
DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST, TRUNCATED_COST = 2, 5, 1, 5
NEVER = 1 << 40
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWING = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}  # role that has to come next
END = (0, 2 * INSERT_COST, INSERT_COST, 0)  # cost of completing the last pair
# A turn as one character: the initial of its role, as a capital if the turn is
# truncated; one sign for any other role, whole and truncated; one for turns to delete.
OTHER, OTHER_TRUNCATED, DOOMED = "o", "O", "x"
Costs = tuple[int, int, int, int]


def _steps(sign: str, state: int) -> dict[str, tuple[int, int]]:
    """Cost and next state of each edit that takes up the turn ``sign`` in ``state``."""
    steps = {DELETE: (DELETE_COST, state)}
    if sign != DOOMED:
        extra, following = TRUNCATED_COST * sign.isupper(), FOLLOWING[state]
        steps[REROLE] = (REROLE_COST + extra, following)
        kept = {"s": SYSTEM if state == START else None, "u": USER, "a": ASSISTANT}.get(sign.lower())
        if kept in (SYSTEM, following):
            steps[KEEP] = (extra, kept)
    return steps


def _product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return np.minimum((left[:, :, None] + right[None]).min(axis=1), NEVER)


@lru_cache(maxsize=None)
def _power(sign: str, level: int) -> np.ndarray:
    """Least cost from state to state over ``2 ** level`` equal turns."""
    if level:
        half = _power(sign, level - 1)
        return _product(half, half)
    inserted, turn = np.full((4, 4), NEVER), np.full((4, 4), NEVER)
    np.fill_diagonal(inserted, 0)
    for state, following in FOLLOWING.items():
        inserted[state, following] = INSERT_COST
        for cost, after in _steps(sign, state).values():
            turn[state, after] = min(cost, turn[state, after])
    return _product(_product(inserted, inserted), turn)


def _before(sign: str, length: int, after: Costs) -> Costs:
    """Cost to the end before a run, from the cost after it."""
    costs = np.array(after)
    for level in range(length.bit_length()):
        if length >> level & 1:
            costs = (_power(sign, level) + costs).min(axis=1)
    return tuple(costs.tolist())


@lru_cache(maxsize=100_000)
def _edit(sign: str, state: int, after: Costs) -> tuple[str, int]:
    """First cheapest edits, by letter, that take up one turn, and the state they lead to."""
    before, letters = _before(sign, 1, after), ""
    while True:
        ways = _steps(sign, state)
        inserted = FOLLOWING[state]
        for letter in (DELETE, INSERT, KEEP, REROLE):
            if letter == INSERT and before[state] == INSERT_COST + before[inserted]:
                letters, state = letters + INSERT, inserted
                break
            if letter in ways and before[state] == ways[letter][0] + after[ways[letter][1]]:
                return letters + letter, ways[letter][1]


def _unroll(sign: str, length: int, state: int, after: Costs) -> tuple[str, int]:
    """Edits of a run and the state they lead to; halves need only the cost between them."""
    if length == 1:
        low = min(after)
        return _edit(sign, state, tuple(c - low for c in after))
    rest = length // 2
    first, state = _unroll(sign, length - rest, state, _before(sign, rest, after))
    second, state = _unroll(sign, rest, state, after)
    return first + second, state


def cheapest_edits(signs: str) -> tuple[str, int]:
    """Audit string of a conversation and its cost; of equally cheap ones the first by ASCII."""
    runs = [(sign, sum(1 for _ in same)) for sign, same in groupby(signs)]
    costs = [END]
    for sign, length in reversed(runs):
        costs.append(_before(sign, length, costs[-1]))
    total, state, letters = costs.pop()[START], START, []
    for sign, length in runs:
        own, state = _unroll(sign, length, state, costs.pop())
        letters.append(own)
    return "".join(letters) + INSERT * (END[state] // INSERT_COST), total


def _columns(turns: DataFrame) -> DataFrame:
    return turns.select("conv_id", F.col("turn").cast("long"), "role", "text")


def find_faults(turns: DataFrame) -> DataFrame:
    """Place, first fault and sign of every turn, without its text.

    A turn is blank without any letter or sign; else duplicate if one before it has
    the same role and text; else truncated if it doesn't end in ``.``, ``!`` or ``?``.
    Turns that share a number are taken by role, then text; those without a number
    come first.
    """
    trimmed = F.rtrim(F.coalesce("text", F.lit("")), F.lit(BLANKS))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("place")
    placed = _columns(turns).select(
        "*", F.row_number().over(in_order).alias("place"), F.lag("turn").over(in_order).alias("turn_before"),
        F.substring(F.lag("role").over(in_order), 1, 1).alias("initial_before"))
    initial = F.coalesce(F.substring("role", 1, 1), F.lit(""))
    fault = (F.when(trimmed == "", "blank").when(F.row_number().over(same) > 1, "duplicate")
             .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), "truncated"))
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER)
    return placed.select(
        "conv_id", "place", "turn", fault.alias("fault"),
        (F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.col("turn_before"))).alias("new_turn"),
        ((F.col("place") > 1) & ~F.concat(F.coalesce("initial_before", F.lit("")), initial).isin("su", "ua", "au"))
        .alias("illegal"), known.alias("known")).select(
        "*", F.when(F.col("fault").isin("blank", "duplicate"), DOOMED).when(F.col("fault") == "truncated", F.upper("known"))
        .otherwise(F.col("known")).alias("sign")).drop("known")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """What is wrong with every conversation and how to repair it most cheaply.

    Returns conv_id; gaps (missing turn numbers); blank, duplicate and truncated
    turns; illegal (neighbours whose roles may not follow each other); cost; and
    audit, the edits in order: K keeps a turn, R gives it the role that is due, D
    deletes it, I inserts an empty turn of the role that is due. Null roles and
    texts count as empty. Turns without a conv_id form one conversation. An empty
    table gives no rows.
    """
    found = stored(find_faults(turns), "turn-faults")

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        short = lru_cache(maxsize=100_000)(cheapest_edits)

        def rows(done: list[tuple[int | None, str]]) -> pa.RecordBatch:
            audits, costs = zip(*((short if len(signs) < 50 else cheapest_edits)(signs) for _, signs in done), strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array([conv for conv, _ in done], pa.int64()), pa.array(audits, pa.string()), pa.array(costs, pa.int64())],
                names=["id", "audit", "cost"])

        current, pieces = None, []
        for batch in batches:
            done = []
            for conv, own in groupby(zip(batch.column("conv_id").to_pylist(), batch.column("sign").to_pylist(), strict=True),
                                     key=lambda turn: turn[0]):
                if pieces and conv != current:
                    done.append((current, "".join(pieces)))
                    pieces = []
                current = conv
                pieces.append("".join(sign for _, sign in own))
            if done:
                yield rows(done)
        if pieces:
            yield rows([(current, "".join(pieces))])

    audits = (found.select(F.col("conv_id").cast("long"), "place", "sign").repartition("conv_id")
              .sortWithinPartitions("conv_id", "place").select("conv_id", "sign")
              .mapInArrow(decide, "id long, audit string, cost long"))
    span = F.max("turn") - F.min("turn") + 1 - F.count_if("new_turn")
    faults = found.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).alias("gaps"),
        *[F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")],
        F.count_if("illegal").alias("illegal"))
    return faults.join(audits, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of all conversations after their repair.

    Returns conv_id, place (from 0), role, text and edit (K, R or I). Rows of a
    conversation follow each other in order. Deleted turns are gone, and with them
    conversations of which nothing is left.
    """
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        audit, at, place, last, conv = "", 0, 0, "", None
        out = []

        def put(letter: str, role: str | None = None, text: str | None = "") -> None:
            nonlocal place, last
            if letter != KEEP:
                role = "assistant" if last == "u" else "user"
            out.append((conv, place, role, text, letter))
            place, last = place + 1, (role or "")[:1]

        def inserted() -> None:
            nonlocal at
            while audit[at:at + 1] == INSERT:
                put(INSERT)
                at += 1

        def rows() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else [[]] * 5
            done = pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in
                 zip(columns, [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string()], strict=True)],
                names=["conv_id", "place", "role", "text", "edit"])
            out.clear()
            return done

        for batch in batches:
            for own_conv, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in
                                                       ("conv_id", "is_turn", "role", "text")), strict=True):
                if not is_turn:  # the plan comes ahead of its conversation
                    inserted()
                    audit, at, place, last, conv = text, 0, 0, "", own_conv
                    continue
                inserted()
                if audit[at] != DELETE:
                    put(audit[at], role, text)
                at += 1
            yield rows()
        inserted()
        yield rows()

    own = _columns(turns).select(F.col("conv_id").cast("long"), F.lit(True).alias("is_turn"), "turn", "role", "text")
    ahead = plans.select(F.col("conv_id").cast("long"), F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"),
                         F.lit(None).cast("string").alias("role"), F.col("audit").alias("text"))
    return (own.union(ahead).repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
            .select("conv_id", "is_turn", "role", "text")
            .mapInArrow(edit, "conv_id long, place long, role string, text string, edit string"))


def fingerprints(repaired: DataFrame) -> DataFrame:
    """conv_id and sha256 of each repaired conversation's ``role:text`` lines.

    Reads rows as ``repaired_turns`` returns them, a conversation's one after another.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, state, done = None, None, []

        def rows() -> pa.RecordBatch:
            ids, hashes = [c for c, _ in done], [h for _, h in done]
            done.clear()
            return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(hashes, pa.string())],
                                              names=["id", "repaired_sha256"])

        for batch in batches:
            for own, place, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "place", "role", "text")),
                                              strict=True):
                if place == 0:
                    if state:
                        done.append((conv, state.hexdigest()))
                    conv, state = own, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(f"{role or ''}:{text or ''}".encode())
            yield rows()
        if state:
            done.append((conv, state.hexdigest()))
            yield rows()

    return repaired.mapInArrow(digest, "id long, repaired_sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """Columns of ``plan_repairs`` and the fingerprint of each repaired conversation."""
    plans = stored(plan_repairs(turns), "repair-plans")
    prints = fingerprints(repaired_turns(turns, plans))
    return plans.join(prints, F.col("conv_id").eqNullSafe(F.col("id")), "left").withColumn(
        "repaired_sha256", F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256))).drop("id")

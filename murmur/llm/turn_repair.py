"""Repair of the turns of conversations with as few edits as possible.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an
assistant turn. Turns that are blank, or repeat an earlier turn, must go. Every turn is kept (K, at
no cost), given the other role (R, 2) or deleted (D, 3), and empty turns can be inserted (I, 2). A
turn that stays although its text breaks off costs 1 more. Among the cheapest sequences of edits
the one that comes first in the alphabet is taken.

This is a Viterbi search over four states, run backwards. Conversations are cut into chunks that are
searched side by side: each starts from assumed costs at its end. Where the chunk behind it finds
costs that differ from those by more than a constant, it is run again, until all agree. The edits are
then traced forwards in the same way, each chunk from an assumed state. Both hardly ever take more
than one repetition, since after a few turns costs no longer depend on where the search began. Only
a stretch in which every turn needs a new role hands them on, and takes a pass for each chunk.

Defined results: missing roles and texts count as one space. Turns are ordered by their number,
missing ones first, then by role and text; equal rows are repeated turns. Rows without a conversation
id form one conversation. Other columns are ignored.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType

from murmur.llm.storage import stage

CHUNK_BITS = 12  # a chunk has up to 4,096 turns
SPACE = " \t\n\x0b\x0c\r"
REROLE, DELETE, INSERT, BROKEN = 2, 3, 2, 1
_COSTS = {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}
FAULTS = ("blank", "duplicate", "truncated")

# States: nothing yet, after a system, a user or an assistant turn. A conversation may end in the first and last.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_OTHER = (USER, USER, ASSISTANT, USER)  # where an inserted turn, or one with a new role, leads
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_END = "0420"  # costs from each state on when no turn is left

# A turn is one character: its role's initial, in upper case if its text breaks off, or a digit if it must go.
_FINE, _CUT, _GONE = "sua-", "SUA_", "0123"


@functools.lru_cache(maxsize=None)
def _options(turn: str, after: str, state: int) -> list[tuple[int, str, int]]:
    """(cost to the end, edit, next state) of every edit that uses up one turn in `state`."""
    found = [(DELETE + int(after[state]), "D", state)]
    if turn not in _GONE:
        extra = BROKEN * (turn in _CUT)
        found.append((REROLE + extra + int(after[_OTHER[state]]), "R", _OTHER[state]))
        if (to := _NEXT.get((state, turn.lower()))) is not None:
            found.append((extra + int(after[to]), "K", to))
    return found


@functools.lru_cache(maxsize=None)
def _before(turn: str, after: str) -> tuple[int, ...]:
    """Costs from each state to the end before one turn, given those after it."""
    best = [min(_options(turn, after, state))[0] for state in range(4)]
    user, assistant = min(best[USER], best[ASSISTANT] + INSERT), min(best[ASSISTANT], best[USER] + INSERT)
    return min(best[START], user + INSERT), min(best[SYSTEM], user + INSERT), user, assistant


@functools.lru_cache(maxsize=None)
def step_back(turn: str, after: str) -> str:
    """As `_before`, less what all states have in common; no two states differ by more than 9."""
    costs = _before(turn, after)
    return "".join(str(cost - min(costs)) for cost in costs)


@functools.lru_cache(maxsize=None)
def _choose(turn: str, after: str, state: int) -> tuple[tuple[tuple[str, int], ...], int]:
    """The edits (edit, state reached) up to and including that of one turn, and the state after it."""
    edits = []
    while True:
        inserted = (INSERT + _before(turn, after)[_OTHER[state]], "I", _OTHER[state])
        _, edit, state = min([*_options(turn, after, state), inserted])
        edits.append((edit, state))
        if edit != "I":
            return tuple(edits), state


def costs_before(turns: str, after: str) -> str:
    for turn in reversed(turns):
        after = step_back(turn, after)
    return after


def trace(turns: str, after: str, state: int) -> tuple[list[tuple[int, str, int]], int]:
    """The edits (place of the turn, edit, state reached) of one chunk, and the state at its end."""
    behind = [after]
    for turn in reversed(turns[1:]):
        behind.append(step_back(turn, behind[-1]))
    found = []
    for i, turn in enumerate(turns):
        edits, state = _choose(turn, behind[-1 - i], state)
        found += [(i, edit, to) for edit, to in edits]
    return found, state


def closing(state: int) -> list[tuple[str, int]]:
    """The turns to insert at the end of a conversation."""
    out = []
    while state not in (START, ASSISTANT):
        state = _OTHER[state]
        out.append(("I", state))
    return out


@F.pandas_udf(StringType())
def _costs(turns: pd.Series, after: pd.Series) -> pd.Series:
    return pd.Series([costs_before(t, a) for t, a in zip(turns, after)], dtype=object)


@F.pandas_udf(IntegerType())
def _end_state(turns: pd.Series, after: pd.Series, state: pd.Series) -> pd.Series:
    return pd.Series([trace(t, a, s)[1] for t, a, s in zip(turns, after, state)], dtype="int32")


def _settle(chunks: DataFrame, given: str, found: str, run, neighbour: int) -> DataFrame:
    """Run the chunks again whose `given` isn't what the chunk `neighbour` places on has `found`, until all agree."""
    while True:
        known = chunks.select("head", (F.col("chunk") - neighbour).alias("chunk"), F.col(found).alias("__known"))
        chunks = stage(chunks.join(known, ["head", "chunk"], "left"), "chunks")
        stale = F.coalesce(F.col("__known") != F.col(given), F.lit(False))
        if chunks.where(stale).isEmpty():
            return chunks.drop("__known")
        again = chunks.where(stale).withColumn(given, F.col("__known"))
        chunks = chunks.where(~stale).unionByName(again.withColumn(found, run)).drop("__known")


def place_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, number) in a written table; numbers follow the order of turns within
    conversations. Also a conversation that holds most rows, or copies of one row, is spread over tasks."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
                        F.monotonically_increasing_id().alias("row"))
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.left("text", F.lit(100)), F.col("row")]
    return stage(rows.repartitionByRange(*order).sortWithinPartitions(*order).drop("row").withColumn(
        "number", F.monotonically_increasing_id()), "turns")


def find_faults(placed: DataFrame) -> DataFrame:
    """(conv_id, turn, number, initial, fault) for placed turns; the fault is blank, duplicate, truncated or missing."""
    said = F.rtrim("text", F.lit(SPACE))
    first = placed.groupBy("conv_id", "role", F.md5("text")).agg(F.min("number").alias("number")).select("number", F.lit(True).alias("first"))
    marked = placed.select("conv_id", "turn", "number", F.left("role", F.lit(1)).alias("initial"), F.right(said, F.lit(1)).alias("last"))
    fault = F.when(F.col("last") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    return marked.join(first, "number", "left").select("conv_id", "turn", "number", "initial", fault.alias("fault"))


def cut_chunks(faults: DataFrame, bits: int = CHUNK_BITS) -> DataFrame:
    """(conv_id, head, chunk, number, turns, previous, last) with the turns of each chunk as one text. `head`
    is the number of the conversation's first turn, `previous` the role's initial before the chunk."""
    role = F.when(F.col("initial").isin(*"sua"), F.col("initial")).otherwise("-")
    turn = F.when(F.col("fault").isin("blank", "duplicate"), F.translate(role, _FINE, _GONE)).when(
        F.col("fault") == "truncated", F.translate(role, _FINE, _CUT)).otherwise(role)
    grouped = faults.groupBy("conv_id", F.shiftright("number", bits).alias("piece")).agg(
        F.sort_array(F.collect_list(F.struct("number", turn.alias("turn")))).alias("t"))
    # one row for thousands of turns of a conversation, so the window's groups stay small
    own = Window.partitionBy("conv_id").orderBy("piece")
    return grouped.select(
        "conv_id", F.col("t")[0]["number"].alias("number"), F.array_join("t.turn", "").alias("turns"), "piece").select(
        "conv_id", "number", "turns", F.first("number").over(own).alias("head"), F.row_number().over(own).alias("chunk"),
        F.right(F.lag("turns").over(own), F.lit(1)).alias("previous"), F.lead("piece").over(own).isNull().alias("last"))


def repair_turns(placed: DataFrame, chunks: DataFrame) -> DataFrame:
    """(conv_id, head, number, at, edit, cost, role, text) for every edit, in the order of (number, at); deleted
    turns have their old role. Takes the tables of `place_turns` and `cut_chunks`."""
    searched = chunks.withColumn("after", F.lit(_END)).withColumn("before", _costs("turns", "after"))
    searched = _settle(searched, "after", "before", _costs("turns", "after"), 1)
    begun = searched.withColumn("state", F.when(F.col("chunk") == 1, START).otherwise(ASSISTANT))
    end = _end_state("turns", "after", "state")
    traced = _settle(begun.withColumn("end", end), "state", "end", end, -1)
    columns = ["head", "number", "at", "edit", "cost", "new_role"]

    def edits(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for head, number, turns, after, state, last in batch.itertuples(index=False):
                found, end = trace(turns, after, state)
                if last:
                    found += [(len(turns) - 1, edit, to) for edit, to in closing(end)]
                rows += [(head, number + i, at, edit, _COSTS[edit] + BROKEN * (edit in "KR" and turns[i] in _CUT),
                          _ROLES[to] if edit in "IR" else None) for at, (i, edit, to) in enumerate(found)]
                if len(rows) > 100_000:
                    yield pd.DataFrame(rows, columns=columns)
                    rows = []
            yield pd.DataFrame(rows, columns=columns)

    found = traced.select("head", "number", "turns", "after", "state", "last").mapInPandas(
        edits, "head long, number long, at int, edit string, cost int, new_role string")
    return placed.join(found, "number").select(
        "conv_id", "head", "number", "at", "edit", "cost", F.coalesce("new_role", "role").alias("role"),
        F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))


def _digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per conversation from its edits in order, without holding more than one batch of texts."""
    own, cost, edits, lines, digest = None, 0, [], 0, hashlib.sha256()
    columns = ["head", "cost", "audit", "repaired_sha256"]
    for batch in batches:
        done = []
        for head, edit, price, role, text in batch.itertuples(index=False):
            if head != own:
                if own is not None:
                    done.append((own, cost, "".join(edits), digest.hexdigest()))
                own, cost, edits, lines, digest = head, 0, [], 0, hashlib.sha256()
            cost += price
            edits.append(edit)
            if edit != "D":
                digest.update(("\n" * (lines > 0) + f"{role}:{text}").encode("utf-8", "surrogatepass"))
                lines += 1
        yield pd.DataFrame(done, columns=columns)
    if own is not None:
        yield pd.DataFrame([(own, cost, "".join(edits), digest.hexdigest())], columns=columns)


def audit_conversations(turns: DataFrame, conversations: DataFrame | None = None, chunk_bits: int = CHUNK_BITS) -> DataFrame:
    """What is wrong with each conversation of `turns` (conv_id, turn, role, text), what its repair costs, the
    initials of its edits, and a digest of the repaired turns. `conversations` (conv_id) names all that are to
    appear, also those without a turn."""
    placed = place_turns(turns)
    faults = stage(find_faults(placed), "faults")
    chunks = stage(cut_chunks(faults, chunk_bits), "chunks")
    repaired = repair_turns(placed, chunks).select("head", "number", "at", "edit", "cost", "role", "text")
    digests = repaired.repartition("head").sortWithinPartitions("head", "number", "at").select(
        "head", "edit", "cost", "role", "text").mapInPandas(_digest, "head long, cost long, audit string, repaired_sha256 string")
    initials = F.translate(F.concat(F.coalesce("previous", F.lit("")), "turns"), _CUT + _GONE, "sua-" * 2)
    pairs = chunks.groupBy("conv_id", "head").agg(
        F.sum(F.length(initials) - 1 - F.regexp_count(initials, F.lit("(?=su|ua|au)"))).alias("illegal"))
    span = F.max("turn").cast("long") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = faults.groupBy("conv_id").agg(
        F.coalesce(span, F.lit(0)).alias("gaps"), *[F.count_if(F.col("fault") == name).alias(name) for name in FAULTS])
    ids = (turns if conversations is None else conversations).select(F.col("conv_id").alias("__id")).distinct()
    found = counts.withColumnRenamed("conv_id", "__own").join(pairs, F.col("__own").eqNullSafe(F.col("conv_id"))).drop("conv_id").join(digests, "head")
    return ids.join(found, F.col("__id").eqNullSafe(F.col("__own")), "left").select(
        F.col("__id").alias("conv_id"), *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *FAULTS, "illegal", "cost")],
        F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"))

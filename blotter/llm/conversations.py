"""Conversation repair: the cheapest edits that make a conversation well formed.

A good conversation is empty, or has user and assistant turns in alternation, user first and
assistant last, after at most one system turn. Spark finds the faulty rows and gathers one letter
for each row of a conversation. A cost table over all conversations of a batch then gives the least
cost from every state. Of several cheapest repairs, the one whose audit comes first in the alphabet is taken:
states are ranked by what their audits begin with, for lengths 1, 2, 4 and so on, and pointers
that double in the same way lay the chosen path out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.common import WORD, stored

DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
INFINITE = 1 << 40

# What the repaired rows end with so far: nothing, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = np.array([None, None, "user", "assistant"], object)
# The state after a turn that is added or gets a new role: whoever's turn it is.
NEXT = np.array([USER, USER, ASSISTANT, USER])
# The state after keeping a row of a role (system, user, assistant, other), or -1.
KEPT = np.array([[SYSTEM, USER, -1, -1], [-1, USER, -1, -1], [-1, -1, ASSISTANT, -1], [-1, USER, -1, -1]])
LEGAL_PAIRS = np.array([[0, 1, 0, 0], [0, 0, 1, 0], [0, 1, 0, 0], [0, 0, 0, 0]], bool)
DONE, DELETE, INSERT, KEEP, REROLE = range(5)  # in the order of their initials
INITIALS = np.frombuffer(b" DIKR", np.uint8)

FINE, REMOVE, TRUNCATED = range(3)


def _costs(role: np.ndarray, fault: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least cost from every node to the end, and the arcs that reach it.

    Node 4 * i + s stands before row i in state s; each conversation has one more place after its last
    row. Returns costs (nodes) and targets (nodes x edits; -1 where an edit isn't part of a cheapest repair).
    """
    places = int((sizes + 1).sum())
    cost = np.full((places, 4), INFINITE)
    target = np.full((places, 4, 5), -1)
    state = np.arange(4)

    def settle(at: np.ndarray, options: np.ndarray, goals: np.ndarray) -> None:
        """Costs at these places, given the cost of each edit; turns are inserted where that is cheaper still."""
        best = options.min(axis=2)
        for _ in range(2):  # at most two in a row: a third would return to a state left before
            best = np.minimum(best, INSERT_COST + best[:, NEXT])
        cost[at] = best
        options[:, :, INSERT] = INSERT_COST + best[:, NEXT]
        goals[:, :, INSERT] = 4 * at[:, None] + NEXT
        target[at] = np.where((options == best[:, :, None]) & (best[:, :, None] < INFINITE), goals, -1)

    ends = starts + sizes
    options = np.full((len(ends), 4, 5), INFINITE)
    options[:, [NOTHING, ASSISTANT], DONE] = 0
    settle(ends, options, np.repeat(4 * ends[:, None] + state, 5, axis=1).reshape(-1, 4, 5))
    longest = np.argsort(-sizes, kind="stable")
    for back in range(1, int(sizes.max(initial=0)) + 1):  # all conversations at once, from their last row up
        own = longest[:np.searchsorted(-sizes[longest], -back, side="right")]
        at = ends[own] - back
        after = cost[at + 1]
        extra = np.where(fault[at] == REMOVE, INFINITE, np.where(fault[at] == TRUNCATED, TRUNCATED_COST, 0))[:, None]
        kept = KEPT[:, role[at]].T
        options = np.full((len(at), 4, 5), INFINITE)
        goals = np.empty((len(at), 4, 5), np.int64)
        goals[:, :, DELETE], goals[:, :, KEEP], goals[:, :, REROLE] = (
            4 * (at[:, None] + 1) + s for s in (state, np.maximum(kept, 0), NEXT))
        options[:, :, DELETE] = DELETE_COST + after
        options[:, :, KEEP] = np.where(kept >= 0, np.take_along_axis(after, np.maximum(kept, 0), 1) + extra, INFINITE)
        options[:, :, REROLE] = REROLE_COST + extra + after[:, NEXT]
        settle(at, np.minimum(options, INFINITE), goals)
    return cost.ravel(), target.reshape(-1, 5)


def _least_paths(target: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The path of least audit from each root: (path number, node, edit) of every step, in order."""
    nodes = np.arange(len(target))
    first = np.argmax(target >= 0, axis=1)  # the least edit; DONE at an end, and at nodes without a way
    rank, jump = first, np.where(first == DONE, nodes, target[nodes, first])
    while (first[jump] != DONE).any():
        rank = np.unique(rank * len(nodes) + rank[jump], return_inverse=True)[1]
        jump = jump[jump]
    # By now ranks compare whole audits, so each node takes the edit, then the target, of least rank.
    reach = np.where(target >= 0, np.arange(5) * (len(nodes) + 1) + rank[target], np.iinfo(np.int64).max)
    edit = np.argmin(reach, axis=1)
    jump = np.where(first == DONE, nodes, target[nodes, edit])
    path, node, step = np.arange(len(roots)), roots, np.zeros(len(roots), np.int64)
    length = 1
    while True:  # the steps so far, each moved on by as many as there are
        ahead = jump[node]
        more = (first[ahead] != DONE) & (first[node] != DONE)
        if not more.any() and (first[jump] == DONE).all():
            break
        path, node, step = (np.concatenate(x) for x in ((path, path[more]), (node, ahead[more]), (step, step[more] + length)))
        jump, length = jump[jump], 2 * length
    order = np.lexsort((step, path))
    path, node = path[order], node[order]
    live = first[node] != DONE
    return path[live], node[live], edit[node[live]]


def cheapest_repairs(role: np.ndarray, fault: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Repairs of conversations whose rows lie end to end.

    ``role`` is 0 to 3 (system, user, assistant, other), ``fault`` FINE, REMOVE or TRUNCATED. Returns each
    conversation's cost, and of every edit: its conversation, edit, row (of the whole batch; for an inserted turn the one
    that follows) and the state after it.
    """
    starts = np.cumsum(sizes + 1) - sizes - 1
    number = np.repeat(np.arange(len(sizes)), sizes)
    spread = np.arange(len(role)) + number  # each conversation has one place more than rows
    roles, faults = np.zeros(len(role) + len(sizes), np.int64), np.zeros(len(role) + len(sizes), np.int64)
    roles[spread], faults[spread] = role, fault
    cost, target = _costs(roles, faults, starts, sizes)
    path, node, edit = _least_paths(target, 4 * starts)
    return cost[4 * starts], path, edit, node // 4 - path, target[node, edit] % 4


def find_faults(rows: DataFrame) -> DataFrame:
    """Conversation rows (conv_id, turn, role, text) in order, with the first fault of each.

    Adds ``at``, which ascends with conv_id, turn (nulls first), role and text, and ``fault``: ``blank`` (no
    word), ``duplicate`` (role and text as in an earlier row of the conversation), ``truncated`` (doesn't
    end in one of ``.!?``) or null. A null role or text counts as one blank.
    """
    told = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    # Cut by the start of the text, too: one turn with very many rows is spread out, and samples stay small.
    order = ["conv_id", F.asc_nulls_first("turn"), "role"]
    ranged = told.repartitionByRange(*order, F.substring("text", 1, 32)).sortWithinPartitions(*order, "text")
    ordered = stored(ranged.withColumn("at", F.monotonically_increasing_id()), "ordered-conversations")
    same = F.unhex(F.sha2(F.concat_ws(":", F.coalesce(F.col("conv_id").cast("string"), F.lit("")), F.length("role"), "role", "text"), 256))
    seen = ordered.select("at", same.alias("same"))
    firsts = seen.groupBy("same").agg(F.min("at").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    repeated = seen.join(firsts, "same").filter("at > first").select("at", F.lit(True).alias("again"))
    fault = (F.when(~F.col("text").rlike(WORD), "blank").when(F.col("again"), "duplicate")
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated"))
    return ordered.join(repeated, "at", "left").withColumn("fault", fault).drop("again")


def plan_repairs(faults: DataFrame) -> DataFrame:
    """One row per conversation of ``find_faults``.

    conv_id, gaps (turn numbers missing between the first and the last; null ones are ignored), blank, duplicate,
    truncated (rows with that fault), illegal (neighbours whose roles can't follow each other), cost, audit (the edits'
    initials: Delete, Insert, Keep, Rerole), and turns: the repaired rows, each with the ``at`` of the row it comes from
    (null if inserted) and its new role (null if kept).
    """
    # One short entry a row. The audit, a single text, has a letter for each of them anyway.
    initial = F.substring("role", 1, 1)
    role = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    code = 3 * role + F.when(F.col("fault") == "truncated", TRUNCATED).when(F.col("fault").isNotNull(), REMOVE).otherwise(FINE)
    kinds = ("blank", "duplicate", "truncated")
    turns = faults.groupBy("conv_id", "turn").agg(
        F.collect_list(F.struct("at", code.cast("int").alias("code"))).alias("rows"), *(F.count_if(F.col("fault") == k).alias(k) for k in kinds))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0))
    told = turns.groupBy("conv_id").agg(gaps.alias("gaps"), *(F.sum(k).alias(k) for k in kinds),
                                        F.array_sort(F.flatten(F.collect_list("rows"))).alias("rows"))

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("rows")
            sizes = rows.value_lengths().to_numpy().astype(np.int64)
            at, codes = (rows.flatten().field(k).to_numpy().astype(np.int64) for k in (0, 1))
            role, fault = codes // 3, codes % 3
            cost, path, edit, row, state = cheapest_repairs(role, fault, sizes)
            owner = np.repeat(np.arange(len(sizes)), sizes)
            wrong = ~LEGAL_PAIRS[role[:-1], role[1:]] & (owner[:-1] == owner[1:])
            letters = INITIALS[edit].tobytes().decode()
            edges = np.searchsorted(path, np.arange(len(sizes) + 1))
            stays = edit != DELETE
            places = np.searchsorted(path[stays], np.arange(len(sizes) + 1)).astype(np.int32)
            edit, row, state = edit[stays], row[stays], state[stays]
            source = pa.array(at[np.minimum(row, len(at) - 1)], mask=edit == INSERT)
            turns = pa.StructArray.from_arrays([source, pa.array(np.where(edit == KEEP, None, ROLES[state]), pa.string())], ["at", "role"])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("conv_id", "gaps", *kinds)),
                 pa.array(np.bincount(owner[1:][wrong], minlength=len(sizes)).astype(np.int64)), pa.array(cost),
                 pa.array([letters[a:b] for a, b in zip(edges, edges[1:])], pa.string()), pa.ListArray.from_arrays(pa.array(places), turns)],
                names=["conv_id", "gaps", *kinds, "illegal", "cost", "audit", "turns"])

    key = faults.schema["conv_id"].dataType.simpleString()
    return told.mapInArrow(plan, f"conv_id {key}, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                 "cost long, audit string, turns array<struct<at: long, role: string>>")


def repair_conversations(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair conversations (conv_id, turn, role, text): their reports, and their rows after it.

    The reports are those of ``plan_repairs`` without ``turns``. The repaired rows have conv_id, position (from 0),
    role and text; a conversation that lost all its rows has none. Blank rows and duplicates always go; others are
    kept, get another role or go, and empty turns are inserted, whatever costs least. Rows without a conv_id form one conversation.
    """
    faults = find_faults(rows)
    plans = stored(plan_repairs(faults), "conversation-repairs")
    turns = plans.select("conv_id", F.posexplode("turns").alias("position", "turn")).select(
        "conv_id", "position", F.col("turn.at").alias("at"), F.col("turn.role").alias("new_role"))
    texts = faults.select("at", "role", "text")
    kept = turns.filter("at is not null").join(texts, "at").select("conv_id", "position", F.coalesce("new_role", "role").alias("role"), "text")
    added = turns.filter("at is null").select("conv_id", "position", F.col("new_role").alias("role"), F.lit("").alias("text"))
    return plans.drop("turns"), kept.union(added)


def fingerprints(rows: DataFrame) -> DataFrame:
    """The SHA-256 of each conversation's ``role:text`` lines, in order of position: conv_id, sha256.

    The rows of a conversation pass through its hash one after the other and are never held together.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, state = None, None
        for batch in batches:
            ids, done = batch.column(0), []
            for row, line in enumerate(batch.column(1)):
                if state is not None and ids[row].as_py() == own:
                    state.update(b"\n")
                else:
                    if state is not None:
                        done.append((own, state.hexdigest()))
                    own, state = ids[row].as_py(), hashlib.sha256()
                state.update(line.as_py())
            yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], ids.type), pa.array([d[1] for d in done], pa.string())], names=["conv_id", "sha256"])
        if state is not None:
            yield pa.RecordBatch.from_arrays([pa.array([own], ids.type), pa.array([state.hexdigest()])], names=["conv_id", "sha256"])

    key = rows.schema["conv_id"].dataType.simpleString()
    lines = rows.repartition("conv_id").sortWithinPartitions("conv_id", "position").select(
        "conv_id", F.concat("role", F.lit(":"), "text").cast("binary"))
    return lines.mapInArrow(digest, f"conv_id {key}, sha256 string")

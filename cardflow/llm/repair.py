"""Repair of conversations whose turns don't alternate as a chat model needs.

A conversation should be an optional system message, then pairs of a user's and
an assistant's message.  The repair finds the cheapest edits that make it so.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3  # costs; keeping a turn is free
SPACES = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}

# Tops of the parser's stack: nothing yet, a system message, an open user turn,
# finished pairs.  Each says which role it takes next; a first turn may also be
# a system message.
NEXT = {"": "u", "s": "u", "u": "a", "a": "u"}
FINISHED = ("", "a")


def _merge(tops: dict, top: str, cost: int, rank: int, tail: str, below: str, edits: str) -> None:
    """Add a top to the graph; of equal tops only the least (cost, audit) stays."""
    if top not in tops or (cost, rank, tail) < tops[top][:3]:
        tops[top] = (cost, rank, tail, below, edits)


def _settle(tops: dict) -> tuple[tuple, tuple]:
    """Let tops take inserted turns, then number them by the order of their audits.

    An audit is kept as (rank, tail): a rank among the different audits so far, and
    what it has beyond one that it continues.  So comparing two takes no longer in
    long conversations.  Returns the tops with costs above the least, and their links.
    """
    for _ in range(2):  # a third insertion in a row is never cheapest
        for top, (cost, rank, tail, below, edits) in list(tops.items()):
            _merge(tops, NEXT[top], cost + INSERT, rank, tail + "I", below, edits + "I")
    least, number, base, settled = min(t[0] for t in tops.values()), -1, None, []
    for top, (cost, rank, tail, _, _) in sorted(tops.items(), key=lambda t: t[1][1:3]):
        if base is None or rank != base[0] or not tail.startswith(base[1]):
            number, base = number + 1, (rank, tail)
        settled.append((top, cost - least, number, tail[len(base[1]):]))
    return tuple(settled), tuple((top, t[3], t[4]) for top, t in tops.items())


@lru_cache(100_000)
def _advance(tops: tuple, role: str, fault: str) -> tuple[tuple, tuple]:
    """Read one turn with every top of the stack at once."""
    after = {}
    for top, cost, rank, tail in tops:
        _merge(after, top, cost + DELETE, rank, tail + "D", top, "D")
        if fault in ("blank", "duplicate"):
            continue
        cost += TRUNCATED if fault == "truncated" else 0
        if role == NEXT[top] or (role == "s" and top == ""):
            _merge(after, role, cost, rank, tail + "K", top, "K")
        _merge(after, NEXT[top], cost + REROLE, rank, tail + "R", top, "R")
    return _settle(after)


def cheapest_edits(turns: list[tuple[str, str]]) -> list[str]:
    """The cheapest edits of a conversation given as (first letter of the role, fault).

    Returns one text for the insertions before the first turn, then one for each
    turn: K keep, R rerole, D delete, followed by an I for each insertion after it.
    Of equally cheap edits the least in ASCII order are taken.
    """
    tops, links = _settle({"": (0, 0, "", "", "")})
    graph = [links]
    for role, fault in turns:
        tops, links = _advance(tops, role, fault)
        graph.append(links)
    top = min((t for t in tops if t[0] in FINISHED), key=lambda t: t[1:])[0]
    edits = []
    for links in reversed(graph):
        below, letters = next(link[1:] for link in links if link[0] == top)
        edits.append(letters)
        top = below
    return edits[::-1]


def _edit_rows(turns: list[tuple[str, str]]) -> Iterator[tuple[int, int, str, str | None]]:
    """(place, step, edit, new role) of each edit; step 0 is the turn itself."""
    top = ""
    for place, letters in enumerate(cheapest_edits(turns)):
        for step, edit in enumerate(letters, 1 if place == 0 else 0):
            if edit == "D":
                yield place, step, edit, None
                continue
            top = turns[place - 1][0] if edit == "K" else NEXT[top]
            yield place, step, edit, None if edit == "K" else ROLES[top]


def repaired_turns(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                   text_col: str = "text") -> DataFrame:
    """Every edit that the cheapest repair of each conversation makes.

    Returns conv_col, place (of the turn, from 1; 0 before the first), step (0 the turn
    itself, more for turns inserted after it), edit (K keep, R rerole, D delete, I insert),
    turn, role, text, fault (blank, duplicate, truncated or null), illegal (whether the
    turn may not follow the one before it) and cost.  The rows other than D, by place and
    step, are the repaired conversation.

    Turns are taken by number, those without one first, then by role and text.  A missing
    text is blank; a missing role has no valid place, so the turn gets another role or goes.
    Equal rows are duplicates of each other.  Rows without a conversation id form one
    conversation.  Other columns are left out.  An empty table gives an empty result.
    """
    rows = turns.select(F.col(conv_col).alias("conv"), F.col(conv_col).cast("string").alias("key"), F.col(turn_col).cast("long").alias("turn"),
                        F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    ends = F.rtrim(F.coalesce("text", F.lit("")), F.lit(SPACES))
    seen = F.row_number().over(Window.partitionBy("key", "role", "text").orderBy("turn")) > 1
    rows = rows.withColumn("fault", F.when(ends == "", "blank").when(seen, "duplicate").when(~F.right(ends, F.lit(1)).isin(*".!?"), "truncated"))
    in_order = Window.partitionBy("key").orderBy("turn", "role", "text")
    rows = rows.withColumns({"place": F.row_number().over(in_order), "initial": F.coalesce(F.substring("role", 1, 1), F.lit(""))})
    pair = F.concat(F.lag("initial").over(in_order), "initial")
    rows = rows.withColumn("illegal", F.coalesce(~pair.isin("su", "ua", "au"), F.lit(False)))

    def plan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conversation, key, columns = [], None, ["key", "place", "step", "edit", "new_role"]

        for batch in batches:
            found = []
            for now, place, initial, fault in batch.itertuples(index=False):
                if place == 1:
                    if conversation:
                        found.extend((key, *edit) for edit in _edit_rows(conversation))
                    conversation, key = [], now
                conversation.append((initial, fault))
            if found:
                yield pd.DataFrame(found, columns=columns)
        if conversation:
            yield pd.DataFrame([(key, *edit) for edit in _edit_rows(conversation)], columns=columns)

    narrow = rows.select("key", "place", "initial", F.coalesce("fault", F.lit("")).alias("fault")).sortWithinPartitions("key", "place")
    edits = narrow.mapInPandas(plan, "key string, place int, step int, edit string, new_role string")
    edits = edits.select(F.col("key").alias("_key"), F.col("place").alias("_place"), "step", "edit", "new_role")
    # Turns inserted before the first one find no turn of their own, but still the conversation's id.
    own = F.col("key").eqNullSafe(F.col("_key")) & (F.col("place") == F.greatest("_place", F.lit(1)))
    found = edits.join(rows, own)
    old, kept = F.col("step") == 0, F.col("edit") != "D"
    cost = F.when(F.col("edit") == "D", DELETE).when(F.col("edit") == "K", 0).otherwise(F.when(old, REROLE).otherwise(INSERT))
    return found.select(
        F.col("conv").alias(conv_col), F.col("_place").alias("place"), "step", "edit", F.when(old, F.col("turn")).alias("turn"),
        F.coalesce("new_role", "role").alias("role"), F.when(old, F.col("text")).otherwise("").alias("text"), F.when(old, F.col("fault")).alias("fault"),
        (old & F.col("illegal")).alias("illegal"), (cost + F.when(old & kept & (F.col("fault") == "truncated"), TRUNCATED).otherwise(0)).alias("cost"))


def repair_reports(edits: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """One row for each conversation of ``repaired_turns``: conv_col, gaps (missing turn
    numbers), blank, duplicate, truncated and illegal turns, cost, audit (the edits'
    letters in order) and repaired_sha256 of its ``role:text`` lines.

    Turns stream through in order; only the audit of one conversation is held at a time.
    """
    counted = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    columns = ["key", *counted, "audit", "repaired_sha256"]

    def report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key = counts = None

        def row():
            return [key, *counts.values(), "".join(audit), digest.hexdigest()]

        for batch in batches:
            done = []
            for first, conv, edit, turn, role, text, fault, illegal, cost in batch.itertuples(index=False):
                if first:
                    if counts:
                        done.append(row())
                    key, counts, audit, digest = conv, dict.fromkeys(counted, 0), [], hashlib.sha256()
                    last, joint = None, ""
                if turn:
                    turn = int(turn)
                    counts["gaps"] += max(turn - last - 1, 0) if last is not None else 0
                    last = turn
                if fault:
                    counts[fault] += 1
                counts["illegal"] += illegal
                counts["cost"] += cost
                audit.append(edit)
                if edit != "D":
                    digest.update(f"{joint}{role}:{text}".encode())
                    joint = "\n"
            if done:
                yield pd.DataFrame(done, columns=columns)
        if counts:
            yield pd.DataFrame([row()], columns=columns)

    in_order = Window.partitionBy("key").orderBy("place", "step")
    rows = edits.withColumn("key", F.col(conv_col).cast("string")).select(
        (F.row_number().over(in_order) == 1).alias("first"), "key", "edit", F.coalesce(F.col("turn").cast("string"), F.lit("")).alias("turn"),
        "role", "text", F.coalesce("fault", F.lit("")).alias("fault"), "illegal", "cost")
    found = rows.mapInPandas(report, "key string, " + ", ".join(f"{n} long" for n in counted) + ", audit string, repaired_sha256 string")
    return found.select(F.col("key").cast(edits.schema[conv_col].dataType).alias(conv_col), *columns[1:])

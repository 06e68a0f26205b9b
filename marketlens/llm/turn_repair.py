"""Repairing conversations so that roles alternate as a chat model expects.

A repaired conversation may begin with a system turn and then holds pairs of a
user and an assistant turn. Turns can be kept, given another role, deleted, or
inserted without text, each at a cost, and the cheapest repair is taken.

What the rest of a conversation costs depends only on which turn may come next,
so a place in it has one small vector of costs. Few vectors occur once their least
cost is taken off. For each of them and every possible block of turns, a table
holds the vector before the block. Conversations are then priced block by block
from their end, and each block is opened only to name its edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.tables import keep

REROLE, DELETE, INSERT, CUT_OFF = 3, 4, 3, 3

# What may come next: anything or the end, the first user turn after a system turn,
# an assistant turn, a user turn or the end. Each maps a role's initial to what follows.
NEXT = [{"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2}]
GIVEN_ROLE = ["u", "u", "a", "u"]
AT_END = (0, 2 * INSERT, INSERT, 0)
ROLE_NAMES = {"u": "user", "a": "assistant"}

# A turn as one symbol: one that must go, or its role's initial, in upper case if the
# text is cut off ("x": any other role). "-" fills up a conversation's first block.
SYMBOLS = "-dsuaxSUAX"
BLOCK = 4

FAULTS = ["blank", "duplicate", "truncated"]


def _edits(symbol: str, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of all that can be done to a turn, in order of the edits' letters."""
    yield "D", DELETE, state
    if symbol != "d":
        late = CUT_OFF * symbol.isupper()
        if symbol.lower() in NEXT[state]:
            yield "K", late, NEXT[state][symbol.lower()]
        yield "R", REROLE + late, NEXT[state][GIVEN_ROLE[state]]


def _before(symbol: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs of the rest from before a turn, given those from after it."""
    if symbol == "-":
        return after
    costs = [min(cost + after[to] for _, cost, to in _edits(symbol, state)) for state in range(len(NEXT))]
    # two insertions lead back to where they began
    for _ in range(2):
        costs = [min(c, INSERT + costs[NEXT[state][GIVEN_ROLE[state]]]) for state, c in enumerate(costs)]
    return tuple(costs)


def _normal(costs: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    least = min(costs)
    return tuple(c - least for c in costs), least


@lru_cache(maxsize=1)
def block_table() -> tuple[list[tuple[int, ...]], np.ndarray, np.ndarray]:
    """All normal cost vectors; by vector and block, the vector before the block and the cost taken off.

    A block's number has its turns' symbols as digits, the first turn's digit first.
    """
    vectors, index, step = [AT_END], {AT_END: 0}, []
    for vector in vectors:
        step.append([])
        for symbol in SYMBOLS:
            found, cost = _normal(_before(symbol, vector))
            if found not in index:
                index[found] = len(vectors)
                vectors.append(found)
            step[-1].append((index[found], cost))
    one = np.array(step)
    to, cost = one[:, :, 0], one[:, :, 1]
    for _ in range(BLOCK - 1):
        # put one more turn before the block
        size = to.shape[1]
        cost = (cost[:, None, :] + one[to, :, 1].transpose(0, 2, 1)).reshape(len(vectors), -1)
        to = one[to, :, 0].transpose(0, 2, 1).reshape(len(vectors), len(SYMBOLS) * size)
    return vectors, to, cost


@lru_cache(maxsize=1 << 16)
def _open_block(block: str, after: int, state: int) -> tuple[str, str, int]:
    """Edits of a block's turns, the role's initial that each gives, and the state after it.

    Among equally cheap edits, the letters that sort first are taken.
    """
    costs = [block_table()[0][after]]
    for symbol in reversed(block):
        costs.append(_before(symbol, costs[-1]))
    costs.reverse()
    audit, roles = "", ""
    for place, symbol in enumerate(block):
        if symbol == "-":
            continue
        while True:
            left, rest = costs[place][state], costs[place + 1]
            choices = [(edit, to) for edit, cost, to in _edits(symbol, state) if cost + rest[to] == left]
            inserted = NEXT[state][GIVEN_ROLE[state]]
            if INSERT + costs[place][inserted] == left:
                choices.append(("I", inserted))
            edit, to = min(choices)
            audit += edit
            roles += "-" if edit == "D" else symbol.lower() if edit == "K" else GIVEN_ROLE[state]
            state = to
            if edit != "I":
                break
    return audit, roles, state


def cheapest_edits(symbols: str) -> tuple[int, str, str]:
    """Cost and edits of a conversation's cheapest repair, and the role's initial each edit gives.

    Edits are K(eep), R(e-role), D(elete) and I(nsert); among equally cheap ones, the
    string that sorts first is taken.
    """
    _, to, cost = block_table()
    symbols = "-" * (-len(symbols) % BLOCK) + symbols
    blocks = [symbols[n:n + BLOCK] for n in range(0, len(symbols), BLOCK)]
    vector, total, after = 0, 0, []
    for block in reversed(blocks):
        after.append(vector)
        number = 0
        for symbol in block:
            number = number * len(SYMBOLS) + SYMBOLS.index(symbol)
        total += int(cost[vector, number])
        vector = int(to[vector, number])
    total += block_table()[0][vector][0]
    audit, roles, state = [], [], 0
    for block, following in zip(blocks, reversed(after)):
        edits, given, state = _open_block(block, following, state)
        audit.append(edits)
        roles.append(given)
    missing = {0: "", 1: "ua", 2: "a", 3: ""}[state]
    return total, "".join(audit) + "I" * len(missing), "".join(roles) + missing


def _ordered(turns: DataFrame) -> DataFrame:
    """Whole conversations in one task each, their turns in order."""
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "digest"]
    return turns.repartition("conv_id").sortWithinPartitions(*order)


def _marked(turns: DataFrame) -> DataFrame:
    """Turns with NULL roles and texts as one space, and a digest of role and text."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    return turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text")) \
        .withColumn("digest", F.unhex(F.md5(F.concat_ws("\x1f", F.length("role"), "role", "text"))))


def _last_sign_is(column: str, signs: str) -> Column:
    return F.col(column).rlike(rf"[{signs}][\x20\x09-\x0D]*\z")


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with it, and its cheapest repair.

    ``gaps`` counts missing turn numbers. A turn's first fault counts: ``blank`` (no
    text but white space), ``duplicate`` (role and text came earlier) or
    ``truncated`` (doesn't end in a full stop, question or exclamation mark);
    ``illegal`` counts neighbours whose roles can't follow each other. ``cost``,
    ``audit`` and ``roles`` are those of :func:`cheapest_edits`.

    Turns are ordered by ``turn``, NULL first, equal ones by role and a digest of the
    text. A NULL role or text reads as one space. Texts stay out of the shuffle; a
    task keeps some twenty bytes a turn of the one conversation that it is at.
    """
    narrow = _marked(turns).select(
        "conv_id", "turn", "role", "digest",
        (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"),
        (~_last_sign_is("text", ".!?")).alias("truncated"),
    )

    def one(conversation: object, rows: Iterator[tuple]) -> dict:
        numbers, seen, initials, symbols = set(), set(), [], []
        counts = dict.fromkeys(FAULTS, 0)
        for _, turn, role, digest, blank, truncated in rows:
            numbers.add(turn)
            fault = "blank" if blank else "duplicate" if digest in seen else "truncated" if truncated else None
            seen.add(digest)
            initial = role[:1] if role[:1] in tuple("sua") else "x"
            initials.append(initial)
            if fault:
                counts[fault] += 1
            symbols.append("d" if fault in ("blank", "duplicate") else initial.upper() if fault else initial)
        numbers.discard(None)
        cost, audit, roles = cheapest_edits("".join(symbols))
        return {
            "conv_id": conversation,
            "gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **counts,
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": audit, "roles": roles,
        }

    schema = pa.schema([
        ("conv_id", pa.int64()), ("gaps", pa.int64()), *((fault, pa.int64()) for fault in FAULTS),
        ("illegal", pa.int64()), ("cost", pa.int64()), ("audit", pa.string()), ("roles", pa.string()),
    ])

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield from _in_batches((one(c, own) for c, own in groupby(rows, key=lambda row: row[0])), schema)

    counts = ", ".join(f"{fault} long" for fault in FAULTS)
    return _ordered(narrow).mapInArrow(
        plan, f"conv_id long, gaps long, {counts}, illegal long, cost long, audit string, roles string"
    )


def _in_batches(rows: Iterator[dict], schema: pa.Schema, size: int = 1000) -> Iterator[pa.RecordBatch]:
    waiting = []
    for row in rows:
        waiting.append(row)
        if len(waiting) == size:
            yield pa.RecordBatch.from_pylist(waiting, schema)
            waiting = []
    if waiting:
        yield pa.RecordBatch.from_pylist(waiting, schema)


def repaired_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """``conv_id, position, role, text`` of all turns after their repair.

    ``plans`` comes from :func:`plan_repairs` over the same turns. A conversation's
    plan reaches its task ahead of its turns, which then only pass through. The
    result has each conversation's turns together and in order.
    """
    marked = _marked(turns).withColumn("audit", F.lit(None).cast("string")).withColumn("roles", F.lit(None).cast("string"))
    first = plans.select(
        "conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"), F.lit("").alias("text"),
        F.lit(None).cast("binary").alias("digest"), "audit", "roles",
    )
    together = marked.unionByName(first).repartition("conv_id").sortWithinPartitions(
        "conv_id", F.col("audit").isNull(), F.asc_nulls_first("turn"), "role", "digest"
    )
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])

    def follow(rows: Iterator[tuple]) -> Iterator[dict]:
        for conversation, own in groupby(rows, key=lambda row: row[0]):
            _, _, _, audit, roles = next(own)
            position = 0
            for edit, initial in zip(audit, roles):
                role, text = ("", "") if edit == "I" else next(own)[1:3]
                if edit == "D":
                    continue
                position += 1
                role = role if edit == "K" else ROLE_NAMES[initial]
                yield {"conv_id": conversation, "position": position, "role": role, "text": text}

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        yield from _in_batches(follow(rows), schema)

    return together.select("conv_id", "role", "text", "audit", "roles").mapInArrow(
        repair, "conv_id long, position long, role string, text string"
    )


def conversation_digests(ordered: DataFrame) -> DataFrame:
    """``conv_id, sha256`` of every conversation's ``role:text`` lines.

    The turns must come as :func:`repaired_turns` gives them; they are hashed one by
    one as they pass.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hashed() -> Iterator[dict]:
            rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
            for conversation, own in groupby(rows, key=lambda row: row[0]):
                state = hashlib.sha256()
                for _, position, role, text in own:
                    state.update(f"{chr(10) if position > 1 else ''}{role}:{text}".encode())
                yield {"conv_id": conversation, "sha256": state.hexdigest()}

        yield from _in_batches(hashed(), pa.schema([("conv_id", pa.int64()), ("sha256", pa.string())]))

    return ordered.mapInArrow(digest, "conv_id long, sha256 string")


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, its cheapest repair and a digest of the repaired turns."""
    plans = keep(plan_repairs(turns), "repair_plans")
    digests = conversation_digests(repaired_turns(turns, plans))
    nothing = F.lit(hashlib.sha256(b"").hexdigest())
    return plans.drop("roles").join(digests, "conv_id", "left").select(
        *(c for c in plans.columns if c != "roles"), F.coalesce("sha256", nothing).alias("repaired_sha256")
    )

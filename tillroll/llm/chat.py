"""Chat formatting with minimum-cost repair of the order of roles.

A legal conversation may open with a system turn, then user and assistant take
turns, the user first; it ends with the assistant.  Every turn of a conversation
is kept as it is, merged into the one before, or given another role, and empty
turns are put in between, whichever costs least in sum.  The repaired sequence
is rendered with a header before and an end mark after each turn.

The costs of one turn form a small matrix: from each state of the automaton to
each other.  Matrices of neighbouring turns combine by shortest paths, in any
grouping.  So a very long conversation is cut into pieces of ``PIECE`` turns,
each piece is first reduced to one matrix, the matrices give every piece its
first and last state, and the pieces are then repaired independently.

Turns are ordered by ``turn``, then role; null turns come first.  Roles
are compared trimmed and without regard to case; a null or unknown role fits
no turn and costs the same under any.  Null texts count as empty.  Rows without
a ``conv_id`` form one conversation, and repeated rows are turns of their own.
An empty table gives an empty table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored

ROLES = ("system", "user", "assistant")
#: States of the automaton: nothing said yet, or the role that spoke last.
STATES = ("start", *ROLES)
#: Roles that may follow each state.
FOLLOWS = {"start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
RELABEL, MERGE, INSERT = 4, 1, 3
PIECE = 1_000
HEADER, FOOTER = "<|im_start|>{role}\n", "<|im_end|>\n"

Step = tuple[tuple[str, ...], str, bool]


def _steps() -> dict[tuple[int, int], list[tuple[int, Step]]]:
    """Ways from state to state with one turn: cost, and (roles inserted before, role, merged)."""
    ways: dict[tuple[int, int], list[tuple[int, Step]]] = {}
    for a, state in enumerate(STATES):
        # Shortest runs of empty turns, at most one of each role.
        runs = [((), state)]
        for run, last in runs:
            for role in FOLLOWS[last]:
                if role not in run:
                    runs.append(((*run, role), role))
                ways.setdefault((a, STATES.index(role)), []).append((INSERT * len(run), (run, role, False)))
        if state != "start":
            ways.setdefault((a, a), []).append((MERGE, ((), state, True)))
    return ways


WAYS = _steps()


def turn_costs(role: str | None) -> tuple[np.ndarray, dict[tuple[int, int], Step]]:
    """The matrix of one turn and the cheapest way for each of its entries."""
    costs, best = np.full((len(STATES), len(STATES)), np.inf), {}
    for (a, b), ways in WAYS.items():
        cost, step = min((cost + RELABEL * (step[1] != role), step) for cost, step in ways)
        costs[a, b], best[a, b] = cost, step
    return costs, best


TURNS = {role: turn_costs(role) for role in (*ROLES, None)}
#: Cost to end after each state: an empty answer may be needed.
ENDINGS = np.array([np.inf, 2 * INSERT, INSERT, 0])


def _role(role: str | None) -> str | None:
    return role if role in ROLES else None


def combine(first: np.ndarray, then: np.ndarray) -> np.ndarray:
    return (first[:, :, None] + then[None, :, :]).min(axis=1)


def reduce_turns(roles: list[str | None]) -> np.ndarray:
    total = np.where(np.eye(len(STATES), dtype=bool), 0.0, np.inf)
    for role in roles:
        total = combine(total, TURNS[_role(role)][0])
    return total


def repair_turns(roles: list[str | None], first: int, last: int) -> list[Step]:
    """The cheapest steps from state ``first`` to state ``last``."""
    costs = np.full(len(STATES), np.inf)
    costs[first] = 0
    came = []
    for role in roles:
        sums = costs[:, None] + TURNS[_role(role)][0]
        came.append(sums.argmin(axis=0))
        costs = sums.min(axis=0)
    steps, state = [], last
    for role, before in zip(reversed(roles), reversed(came), strict=True):
        steps.append(TURNS[_role(role)][1][int(before[state]), state])
        state = int(before[state])
    return steps[::-1]


def piece_states(matrices: list[np.ndarray]) -> list[tuple[int, int]]:
    """First and last state of each piece on the cheapest way through all."""
    costs = np.array([0.0, *[np.inf] * (len(STATES) - 1)])
    came = []
    for matrix in matrices:
        sums = costs[:, None] + matrix
        came.append(sums.argmin(axis=0))
        costs = sums.min(axis=0)
    state, states = int((costs + ENDINGS).argmin()), []
    for before in reversed(came):
        states.append((int(before[state]), state))
        state = int(before[state])
    return states[::-1]


def render(step: Step, text: str | None, first: bool, last: bool) -> str:
    """One turn's part of the conversation; all parts in order give the whole."""
    inserted, role, merged = step
    out = []
    if merged:
        out.append("\n")
    else:
        if not first:
            out.append(FOOTER)
        out += [HEADER.format(role=r) + FOOTER for r in inserted]
        out.append(HEADER.format(role=role))
    out.append(text or "")
    if last:
        out.append(FOOTER)
        out += [HEADER.format(role=r) + FOOTER for r in ROLES[ROLES.index(role) + 1 :]]
    return "".join(out)


PIECES = "part int, seq long, conv_id long, turns array<long>, roles array<string>, known array<string>, texts array<string>, costs array<double>"
PLACES = "array<struct<part: int, seq: long, first: int, last: int, position: long, ending: boolean>>"
REPAIRED = (
    "conv_id long, position long, turn long, source_role string, role string, "
    "merged boolean, inserted array<string>, rendered string"
)


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Pieces of conversations from rows in order."""
    part, seq = TaskContext.get().partitionId(), 0
    for batch in batches:
        conv = batch["conv_id"].astype("Int64")
        change = (conv != conv.shift()).fillna(True) & ~(conv.isna() & conv.shift().isna())
        change.iloc[0] = True
        starts = np.flatnonzero(change)
        rows = []
        for start, end in zip(starts, np.append(starts[1:], len(batch)), strict=True):
            for at in range(start, end, PIECE):
                own = batch.iloc[at : min(at + PIECE, end)]
                roles = list(own["known"])
                turns = [None if pd.isna(t) else int(t) for t in own["turn"]]
                costs = reduce_turns(roles).ravel()
                rows.append((part, seq, conv.iloc[at], turns, list(own["role"]), roles, list(own["text"]), costs))
                seq += 1
        frame = pd.DataFrame(rows, columns=["part", "seq", "conv_id", "turns", "roles", "known", "texts", "costs"])
        yield frame.astype({"conv_id": "Int64"})


def _write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for piece in batch.itertuples():
            steps = repair_turns(list(piece.known), piece.first, piece.last)
            for i, (step, turn, role, text) in enumerate(zip(steps, piece.turns, piece.roles, piece.texts, strict=True)):
                position = piece.position + i
                last = piece.ending and i == len(steps) - 1
                rendered = render(step, text, position == 0, last)
                rows.append((piece.conv_id, position, turn, role, step[1], step[2], list(step[0]), rendered))
        names = ["conv_id", "position", "turn", "source_role", "role", "merged", "inserted", "rendered"]
        yield pd.DataFrame(rows, columns=names).astype({"conv_id": "Int64", "turn": "Int64"})


def repair(conversations: DataFrame) -> DataFrame:
    """One row for each turn, in the repaired order of roles.

    Columns: ``conv_id``, ``position`` from 0, the source's ``turn`` and
    ``source_role``, the repaired ``role``, whether the turn is ``merged`` into
    the one before, the roles of empty turns ``inserted`` before it, and
    ``rendered``.  A conversation's ``rendered`` parts, joined by position, are
    its text.
    """

    @F.pandas_udf(PLACES)
    def places(rows: pd.Series) -> pd.Series:
        found = []
        for pieces in rows:
            states = piece_states([np.array(p["costs"]).reshape(len(STATES), -1) for p in pieces])
            position, out = 0, []
            for number, (piece, (first, last)) in enumerate(zip(pieces, states, strict=True)):
                place = {"part": piece["part"], "seq": piece["seq"], "first": first, "last": last}
                out.append(place | {"position": position, "ending": number == len(pieces) - 1})
                position += piece["size"]
            found.append(out)
        return pd.Series(found)

    role = F.lower(F.regexp_replace("role", r"^\s+|\s+$", ""))
    ordered = (
        conversations.select(
            F.col("conv_id").cast("long").alias("conv_id"),
            F.col("turn").cast("long").alias("turn"),
            "role",
            "text",
            F.when(role.isin(*ROLES), role).alias("known"),
        )
        .repartitionByRange("conv_id", "turn", "role", F.xxhash64("text"))
        .sortWithinPartitions("conv_id", "turn", "role", F.xxhash64("text"))
    )
    pieces = stored(ordered.mapInPandas(_cut, PIECES), "chat-pieces")
    key = F.struct("part", "seq", F.size("turns").alias("size"), "costs")
    spots = (
        pieces.groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(key)).alias("pieces"))
        .select(F.inline(places("pieces")))
    )
    return pieces.join(spots, ["part", "seq"]).mapInPandas(_write, REPAIRED)

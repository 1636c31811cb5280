"""Repairs conversations: removes empty and repeated turns and restores the order of roles at the least cost.

A repaired conversation is empty, or has an optional system turn and then
pairs of a user and an assistant turn.  The cheapest edits come from a dynamic
program over four states (what the conversation ends with so far).  Equal
turns in a row form a run, and a run is crossed by binary powers of its
transition instead of turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.common import checkpointed

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What leaving a truncated turn in place adds.
TRUNCATED_COST = 5
#: What the repaired conversation ends with so far.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = range(4)
#: What it costs to end in each state: a user turn still needs an answer, a system turn a whole pair.
END = (0, 2 * COST[INSERT], COST[INSERT], 0)
NEVER = 1 << 50

#: The initial of a turn's role and what is wrong with the turn.
Symbol = tuple[str, str | None]
#: From each state to each state: the least cost, and the rank of its edits in text order among those from that state.
Transition = tuple[tuple[tuple[int, int], ...], ...]


def _after(state: int) -> int:
    """The state after the turn that is due: an answer to a user, else a user's turn."""
    return ASSISTANT if state == USER else USER


@lru_cache(maxsize=None)
def _choices(symbol: Symbol, state: int) -> dict[int, tuple[int, str]]:
    """Per state that one turn can lead to: cost and edits, the first in text order of the cheapest."""
    initial, fault = symbol
    found = []
    for inserted in range(3):  # two insertions lead back to the same state
        cost, edits = inserted * COST[INSERT], inserted * INSERT
        found.append((state, cost + COST[DELETE], edits + DELETE))
        if fault not in ("blank", "duplicate"):
            cost += TRUNCATED_COST if fault == "truncated" else 0
            due = _after(state)
            found.append((due, cost + COST[REROLE], edits + REROLE))
            if initial == ("a" if due == ASSISTANT else "u"):
                found.append((due, cost, edits + KEEP))
            elif initial == "s" and state == START:
                found.append((SYSTEM, cost, edits + KEEP))
        state = _after(state)
    return {to: min((cost, edits) for end, cost, edits in found if end == to) for to, _, _ in found}


def _ranked(rows: list[list[tuple]]) -> Transition:
    """Replace what follows each cost by its rank; no edits of equally many turns begin with others, so ranks suffice."""
    ranks = [sorted(STATES, key=lambda to, row=row: row[to][1:]) for row in rows]
    return tuple(tuple((row[to][0], order.index(to)) for to in STATES) for row, order in zip(rows, ranks))


def then(first: Transition, second: Transition) -> Transition:
    """Min-plus product: the cheapest way through both, ties to the edits that come first in text order."""
    return _ranked([
        [min((first[a][m][0] + second[m][b][0], first[a][m][1], second[m][b][1]) for m in STATES) for b in STATES]
        for a in STATES
    ])


@lru_cache(maxsize=None)
def power(symbol: Symbol, doublings: int) -> Transition:
    """The transition of 2 ** ``doublings`` equal turns."""
    if doublings:
        return then(power(symbol, doublings - 1), power(symbol, doublings - 1))
    return _ranked([[_choices(symbol, a).get(b, (NEVER, "~")) for b in STATES] for a in STATES])


def _powers(symbol: Symbol, turns: int) -> Iterator[Transition]:
    return (power(symbol, i) for i in range(turns.bit_length()) if turns >> i & 1)


def crossed(symbol: Symbol, turns: int, later: tuple[int, ...]) -> tuple[int, ...]:
    """Cost to the end from each state before a run, given that ``later`` from each state after it."""
    for step in _powers(symbol, turns):
        later = tuple(min(NEVER, *(step[a][b][0] + later[b] for b in STATES)) for a in STATES)
    return later


@lru_cache(maxsize=100_000)
def unrolled(symbol: Symbol, turns: int, state: int, later: tuple[int, ...]) -> tuple[tuple[str, ...], int]:
    """The edits of each turn of a run that begins in ``state``, and the state after it."""
    if turns == 1:
        _, edits, to = min((cost + later[to], edits, to) for to, (cost, edits) in _choices(symbol, state).items())
        return (edits,), to
    half = turns // 2
    first, state = unrolled(symbol, half, state, crossed(symbol, turns - half, later))
    second, state = unrolled(symbol, turns - half, state, later)
    return first + second, state


def cheapest_edits(symbols: list[Symbol], state: int = START, later: tuple[int, ...] = END) -> list[str]:
    """The edits of each turn, with those insertions before it; what is missing at the end is not included."""
    runs = [(symbol, sum(1 for _ in run)) for symbol, run in groupby(symbols)]
    after = [later]
    for symbol, turns in reversed(runs[1:]):
        after.append(crossed(symbol, turns, after[-1]))
    edits: list[str] = []
    for (symbol, turns), costs in zip(runs, reversed(after)):
        found, state = unrolled(symbol, turns, state, costs)
        edits += found
    return edits


def _described(turns: DataFrame) -> DataFrame:
    """Different turns with their number of ``copies``, the ``fault`` of the first copy and that of the others."""
    counted = turns.groupBy("conv_id", "turn", "role", "text").agg(F.count(F.lit(1)).alias("copies"))
    counted = checkpointed(counted.withColumn("said", F.struct("conv_id", "role", "text")))
    said = counted.groupBy("said").agg(F.min(F.struct("turn")).alias("first"), F.count(F.lit(1)).alias("times"))
    again = ~F.col("turn").eqNullSafe(F.col("first.turn"))
    text = F.coalesce("text", F.lit(""))
    fault = (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.col("first").isNotNull() & again, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
    )
    found = counted.join(said.where("times > 1").drop("times"), "said", "left")
    return found.select("conv_id", "turn", "role", "text", "copies", fault.alias("fault"))


COLUMNS = ("part", "conv_id", "turn", "role", "text", "copies", "fault")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, int, list[tuple]]]:
    """Each conversation's turns within a sorted partition."""
    rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in COLUMNS)))
    for (part, conv_id), turns in groupby(rows, key=lambda row: row[:2]):
        yield conv_id, part, [row[2:] for row in turns]


def _symbols(turns: list[tuple]) -> list[Symbol]:
    found = []
    for _, role, _, copies, fault in turns:
        initial = role[0] if role and role[0] in "sua" else ""
        found.append((initial, fault))
        found += [("", "duplicate")] * (copies - 1)
    return found


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The transitions of a partition's first and last conversation, which may go on in others."""
    first = last = None
    for found in _conversations(batches):
        first, last = first or found, found
    for conv_id, part, turns in [first, last] if first is not last else filter(None, [first]):
        whole = None
        for symbol, run in groupby(_symbols(turns)):
            for step in _powers(symbol, sum(1 for _ in run)):
                whole = step if whole is None else then(whole, step)
        numbers = [n for row in whole for pair in row for n in pair]
        yield pa.RecordBatch.from_pydict({"part": [part], "conv_id": [repr(conv_id)], "numbers": [numbers]})


def _divided(ordered: DataFrame) -> dict[tuple[int, str], tuple[int, tuple[int, ...], bool]]:
    """For each part of a divided conversation: its first state, the costs after it, and whether it is the last.

    At most two rows a partition are read here, whatever the partitions hold.
    """
    ends = ordered.mapInArrow(_ends, "part long, conv_id string, numbers array<long>").collect()
    found = {}
    for conv_id, parts in groupby(sorted(ends, key=lambda r: (r.conv_id, r.part)), key=lambda r: r.conv_id):
        steps = [(r.part, [[tuple(r.numbers[8 * a + 2 * b :][:2]) for b in STATES] for a in STATES]) for r in parts]
        after = [END]
        for _, step in reversed(steps[1:]):
            after.append(tuple(min(NEVER, *(step[a][b][0] + after[-1][b] for b in STATES)) for a in STATES))
        state = START
        for (part, step), later in zip(steps, reversed(after)):
            found[part, conv_id] = state, later, part == steps[-1][0]
            state = min(STATES, key=lambda b: (step[state][b][0] + later[b], step[state][b][1]))
    return found


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of each conversation, as one row per edit.

    ``turns`` has columns ``conv_id``, ``turn``, ``role`` and ``text``; others
    are ignored.  Turns are taken by ``turn`` (nulls first), ties by role and
    text.  A turn's ``fault`` is the first that applies: ``blank``,
    ``duplicate`` (role and text occurred before) or ``truncated`` (no mark at
    its end).  Blank and repeated turns are always deleted.

    Returns ``conv_id``, the order (``part``, ``step``), ``turn``, ``fault``,
    ``edit`` (K keep, R change the role, D delete, I insert), ``copies`` (how
    many equal turns a deletion stands for), ``old_role``, and ``role`` and
    ``text`` as repaired.  Rows without a ``conv_id`` are one conversation; a
    null text is blank; no rows give no rows.  A long conversation is divided
    among tasks; each task holds the turns of one part.
    """
    order = [F.col("conv_id"), F.col("turn"), F.col("role"), F.left("text", F.lit(50)), F.col("text")]
    ordered = checkpointed(
        checkpointed(_described(turns)).repartitionByRange(*order[:4]).sortWithinPartitions(*order)
        .withColumn("part", F.spark_partition_id())
    )
    divided = _divided(ordered)

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []
        for conv_id, part, said in _conversations(batches):
            state, later, last = divided.get((part, repr(conv_id)), (START, END, True))
            edits = iter(cheapest_edits(_symbols(said), state, later))
            begun = len(rows)

            def add(*row: object) -> None:
                rows.append((conv_id, part, len(rows) - begun, *row))

            def insert() -> None:
                nonlocal state
                state = _after(state)
                add(None, None, INSERT, 1, None, "assistant" if state == ASSISTANT else "user", "")

            for turn, role, text, copies, fault in said:
                *inserted, edit = next(edits)
                for _ in inserted:
                    insert()
                if edit == DELETE:
                    add(turn, fault, edit, 1, role, None, None)
                elif edit == KEEP and role[0] == "s":
                    state = SYSTEM
                    add(turn, fault, edit, 1, role, role, text)
                else:
                    state = _after(state)
                    due = "assistant" if state == ASSISTANT else "user"
                    add(turn, fault, edit, 1, role, role if edit == KEEP else due, text)
                if copies > 1:
                    again = fault if fault == "blank" else "duplicate"
                    add(turn, again, DELETE, copies - 1, role, None, None)
                    for _ in range(copies - 1):
                        next(edits)
            while last and END[state]:
                insert()
            if len(rows) > 5_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    kinds = {c: ordered.schema[c].dataType for c in ("conv_id", "turn")}
    schema = (
        f"conv_id {kinds['conv_id'].simpleString()}, part int, step int, turn {kinds['turn'].simpleString()}, fault string, "
        "edit string, copies long, old_role string, role string, text string"
    )
    names = [column.split()[0] for column in schema.split(", ")]
    arrow = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "long": pa.int64()}
    types = [arrow[column.split()[1]] for column in schema.split(", ")]
    return ordered.mapInArrow(repair, schema)


def conversation_reports(edits: DataFrame) -> DataFrame:
    """One row per conversation of ``repaired_turns``: its faults, the edits and their cost, and a digest of the result.

    ``gaps`` counts the numbers missing between the first and the last
    ``turn``; ``illegal`` the neighbouring turns whose roles may not follow
    each other.  The digest is over the repaired turns in order, so each
    conversation passes through one task, which keeps only its list of edits.
    """
    columns = ("conv_id", "turn", "fault", "edit", "copies", "old_role", "role", "text")

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c).to_pylist() for c in columns)))
        found: list[tuple] = []
        for conv_id, conversation in groupby(rows, key=lambda row: row[0]):
            faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            cost = illegal = different = 0
            lowest = highest = before = None
            audit, digest, kept = [], hashlib.sha256(), False
            for _, turn, fault, edit, copies, old_role, role, text in conversation:
                audit.append(edit * copies)
                cost += COST[edit] * copies + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
                if fault:
                    faults[fault] += copies
                if edit != DELETE:
                    digest.update(f"{chr(10) if kept else ''}{role}:{text}".encode())
                    kept = True
                if edit == INSERT:
                    continue
                initial = (old_role or " ")[:1]
                illegal += copies - 1 + (before is not None and before + initial not in ("su", "ua", "au"))
                before = initial
                if turn is not None and turn != highest:
                    lowest, highest, different = turn if lowest is None else lowest, turn, different + 1
            gaps = highest - lowest + 1 - different if different else 0
            found.append((conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()))
            if len(found) >= 5_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)
                found = []
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names)

    kind = edits.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    names = ["conv_id", *counts, "audit", "repaired_sha256"]
    types = [pa.string() if kind == "string" else pa.int64(), *[pa.int64()] * len(counts), pa.string(), pa.string()]
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"
    together = edits.select("part", "step", *columns).repartition("conv_id").sortWithinPartitions("conv_id", "part", "step")
    return together.mapInArrow(report, schema)

"""Repair of damaged conversations: the cheapest edits that leave a well-formed exchange.

A conversation is well formed if it is empty, or an optional system turn and
then one or more pairs of a user and an assistant turn.  Turns are kept,
deleted or given another role, and empty ones are inserted.

The turns of a conversation are read in order.  For each state that the
repaired part can be in, the cheapest edits so far survive, as a path in a tree
of backpointers.  Once all survivors share an ancestor, the edits up to it are
settled and leave the tree, so memory holds the unsettled turns only, however
long a conversation is.  Of equally cheap edits the alphabetically least win;
the paths back to where two tied survivors part are compared in full.
"""

from __future__ import annotations

import hashlib
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from io import StringIO
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

ROWS_AT_ONCE = 1024

REROLE, DELETE, INSERT, CUT_OFF = 1, 2, 5, 5
# What the repaired part ends with: nothing yet, a system, a user or an assistant turn.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
NEXT = (USER, USER, ASSISTANT, USER)
KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# [a][b]: with this much more, the state a allows whatever may follow state b.
CATCH_UP = ((0, 0, 5, 0), (12, 0, 5, 10), (7, 5, 0, 5), (2, 0, 5, 0))


class _Step:
    """One turn's edits on the path of a survivor; ``uses`` counts the steps that go on from here."""

    __slots__ = ("before", "edits", "uses")

    def __init__(self, before: _Step | None, edits: str):
        self.before, self.edits, self.uses = before, edits, 0


def _comes_first(a: _Step, a_edits: str, b: _Step, b_edits: str) -> bool:
    """Whether path ``a`` with ``a_edits`` behind it is alphabetically less than ``b`` with ``b_edits``."""
    a_parts, b_parts = [a_edits], [b_edits]
    while a is not b:
        a_parts.append(a.edits)
        b_parts.append(b.edits)
        a, b = a.before, b.before
    return "".join(reversed(a_parts)) < "".join(reversed(b_parts))


def cheapest_edits(turns: Iterable[tuple[str, bool, bool]]) -> Iterator[tuple[str, int]]:
    """Yield the edits of each turn as soon as they are settled, with the cost of all edits at the end.

    A turn is (first letter of its role, whether it must go, whether it is cut
    off).  Yields (edits, 0) for every turn, such as ``K`` or ``ID`` (inserted
    before, deleted), then (edits behind the last turn, total cost).
    """
    trunk = _Step(None, "")
    tips = {NOTHING: (0, trunk)}
    for letter, must_go, cut_off in turns:
        best: dict[int, tuple[int, _Step, str]] = {}
        keep, extra = KEPT.get(letter, {}), CUT_OFF if cut_off else 0
        for at, (spent, tip) in tips.items():
            for start, cost, inserted in ((at, spent, ""), (NEXT[at], spent + INSERT, "I")):
                choices = [(start, cost + DELETE, inserted + "D")]
                if not must_go:
                    choices.append((NEXT[start], cost + REROLE + extra, inserted + "R"))
                    if start in keep:
                        choices.append((keep[start], cost + extra, inserted + "K"))
                for state, total, edits in choices:
                    known = best.get(state)
                    if known is None or total < known[0] or total == known[0] and _comes_first(tip, edits, *known[1:]):
                        best[state] = (total, tip, edits)
        old, tips = tips, {}
        for state, (total, tip, edits) in best.items():
            # a survivor that another can make up for at less cost can't be part of the cheapest edits
            if all(other[0] + CATCH_UP[a][state] >= total for a, other in best.items()):
                tips[state] = (total, _Step(tip, edits))
                tip.uses += 1
        for _, step in old.values():
            while step is not trunk and not step.uses:
                step = step.before
                step.uses -= 1
        if trunk.uses == 1:
            path, step = [], next(iter(tips.values()))[1]
            while step is not trunk:
                path.append(step)
                step = step.before
            while path and trunk.uses == 1:
                trunk = path.pop()
                trunk.before = None
                yield trunk.edits, 0
    ends = [(cost, tip, "") for state, (cost, tip) in tips.items() if state in (NOTHING, ASSISTANT)]
    ends += [(cost + INSERT, tip, "I") for state, (cost, tip) in tips.items() if state == USER]
    least = ends[0]
    for end in ends[1:]:
        if end[0] < least[0] or end[0] == least[0] and _comes_first(*end[1:], *least[1:]):
            least = end
    cost, step, last = least
    path = []
    while step is not trunk:
        path.append(step.edits)
        step = step.before
    for edits in reversed(path):
        yield edits, 0
    yield last, cost


def repaired(turns: Iterable[dict]) -> Iterator[tuple[str, str | None, str | None, int]]:
    """Yield (edit, role, text, cost) for every edit of one conversation; the last row is no edit but the cost."""
    waiting: deque[dict] = deque()

    def seen() -> Iterator[tuple[str, bool, bool]]:
        for turn in turns:
            waiting.append(turn)
            yield turn["role"][:1], turn["fault"] in ("blank", "duplicate"), turn["fault"] == "truncated"

    state = NOTHING
    for edits, cost in cheapest_edits(seen()):
        for edit in edits:
            turn = None if edit == "I" else waiting.popleft()
            if edit == "D":
                yield edit, turn["role"], turn["text"], 0
            elif edit == "K":
                state = KEPT[turn["role"][:1]][state]
                yield edit, turn["role"], turn["text"], 0
            else:
                state = NEXT[state]
                yield edit, ROLES[state], turn["text"] if turn else "", 0
    yield "", None, None, cost


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` (conv_id, turn, role, text, present) with the first ``fault`` of each: blank, duplicate, truncated or none.

    A turn is a duplicate if an earlier one of its conversation has its role
    and text; ``nth`` counts them.
    """
    same = Window.partitionBy("conv_id", "present", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    return turns.withColumn("nth", F.row_number().over(same)).withColumn(
        "fault", F.when(last == "", "blank").when(F.col("nth") > 1, "duplicate")
        .when(~last.isin(".", "!", "?"), "truncated").otherwise(""))


def _in_order(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """All turns with their faults, conversation by conversation and in order."""
    fields = ["conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
              F.coalesce("text", F.lit("")).alias("text")]
    rows = turns.select(*fields, F.lit(True).alias("present"))
    if conversations is not None:  # a row that is no turn stands for each conversation
        ids = conversations.select("conv_id").distinct().withColumns(
            {"turn": F.lit(None), "role": F.lit(None), "text": F.lit(None)})
        rows = rows.unionByName(ids.select(*fields, F.lit(False).alias("present")))
    # both sorts work within the partitions of this one shuffle, and can spill
    return with_faults(rows.repartition("conv_id")).sortWithinPartitions(
        "conv_id", F.col("turn").asc_nulls_first(), "role", "text", "nth").select(
        "conv_id", "turn", "role", "text", "present", "fault")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[dict]]]:
    rows = (row for batch in batches for at in range(0, batch.num_rows, ROWS_AT_ONCE)
            for row in batch.slice(at, ROWS_AT_ONCE).to_pylist())
    for conversation, turns in groupby(rows, lambda row: row["conv_id"]):
        yield conversation, (row for row in turns if row["present"])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while some := list(islice(rows, ROWS_AT_ONCE)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The edits that repair every conversation of ``turns`` (conv_id, turn, role, text), in order.

    Returns conv_id, place (0, 1, ... within the conversation), edit (K kept,
    R given the other role, D deleted, I inserted), role and text.  The
    repaired conversation is all but the deleted rows.  Deleting costs 2, a
    new role 1, an inserted turn 5, and a turn that does not end in . ! or ?
    costs 5 if it stays.  Blank turns and repetitions always go.  Turns
    without a number come first, turns of one number are ordered by role and
    text.  Null texts are blank, null roles unknown; null ids form one
    conversation.  An empty table gives no rows; other columns are not read.
    """
    kind = turns.schema["conv_id"].dataType
    schema = pa.schema([("conv_id", to_arrow_type(kind)), ("place", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("text", pa.string())])

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches(((conversation, place, *edit[:3]) for conversation, rows in _conversations(batches)
                                for place, edit in enumerate(repaired(rows)) if edit[0]), schema)

    return _in_order(turns, None).mapInArrow(
        repair, f"conv_id {kind.simpleString()}, place long, edit string, role string, text string")


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What was wrong with every conversation and what :func:`repaired_turns` does about it.

    Returns conv_id, gaps (numbers missing between the first and the last
    turn), blank, duplicate and truncated (turns by first fault), illegal
    (neighbours whose roles may not follow each other), cost, audit (the
    edits' letters in order) and repaired_sha256 (of the repaired ``role:text``
    lines).  ``conversations`` may list more conv_ids: one without turns has
    zeros and an empty audit.  Odd rows count as described there.
    """
    kind = turns.schema["conv_id"].dataType
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = pa.schema([("conv_id", to_arrow_type(kind)), *((c, pa.int64()) for c in counts), ("audit", pa.string()),
                        ("repaired_sha256", pa.string())])

    def report(conversation: object, rows: Iterator[dict]) -> tuple:
        faults, numbers, illegal = Counter(), [None, None, 0], 0

        def watched() -> Iterator[dict]:
            nonlocal illegal
            role = None
            for row in rows:
                faults[row["fault"]] += 1
                if row["turn"] is not None and row["turn"] != numbers[1]:
                    numbers[:] = row["turn"] if numbers[0] is None else numbers[0], row["turn"], numbers[2] + 1
                illegal += role is not None and role + row["role"][:1] not in ("su", "ua", "au")
                role = row["role"][:1]
                yield row

        audit, digest, between, cost = StringIO(), hashlib.sha256(), "", 0
        for edit, role, text, cost in repaired(watched()):
            audit.write(edit)
            if edit and edit != "D":
                digest.update(f"{between}{role}:{text}".encode())
                between = "\n"
        gaps = 0 if numbers[0] is None else numbers[1] - numbers[0] + 1 - numbers[2]
        return (conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, cost,
                audit.getvalue(), digest.hexdigest())

    def reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _in_batches((report(*each) for each in _conversations(batches)), schema)

    fields = ", ".join(f"{c} long" for c in counts)
    return _in_order(turns, conversations).mapInArrow(
        reports, f"conv_id {kind.simpleString()}, {fields}, audit string, repaired_sha256 string")

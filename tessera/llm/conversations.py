"""Repair of conversations: every one becomes an optional system turn, then user and assistant in turns.

The rows of a conversation are ordered by turn (nulls first), role and text.
A row's first fault counts:

    blank      no character but white space
    duplicate  role and text of an earlier row
    truncated  the last character that is no white space is not . ! or ?

An edit keeps a row (free), gives it the role user or assistant (1), deletes
it (2; blank and duplicate rows must go) or inserts an empty turn (5). A
truncated row that stays costs 5 more. The cheapest edits win; of equally
cheap ones, those whose initials (K, R, D, I) come first.

They are found as the lightest derivation over a weighted hypergraph. An item
says that the first i rows are repaired and which role came last; with the row
that follows it derives further items. Items leave the agenda by (cost, edits),
which never falls along a derivation, until the goal does: all rows repaired
and no question left open. Long conversations are derived in blocks, whose
results join pairwise.

A null role or text counts as one space. Rows with a null conversation id make
up one conversation. Only a letter for each row is held in memory; texts
stream by in order.
"""

from __future__ import annotations

import hashlib
import heapq
import itertools
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


class Costs(NamedTuple):
    """What an edit costs, and a truncated row that stays."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5


COSTS = Costs()
#: Rows that one agenda derives at once.
BLOCK_ROWS = 256
WHITE = " \t\n\x0b\x0c\r"

REPORT = "gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, cost bigint, audit string"
#: The kept role initials that may follow a state, with the state they lead to. A state is the last initial.
_FOLLOWS = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
_ENDS = ("", "a")
_ROLES = {"u": "user", "a": "assistant"}
_SOUND, _TRUNCATED, _DUPLICATE, _BLANK = range(4)
_INITIALS = "sua-"


def _given(state: str) -> str:
    """The initial of the role that a changed or inserted turn gets after `state`."""
    return "a" if state == "u" else "u"


def _derive(rows: bytes, costs: Costs, first: str, ends: tuple[str, ...] | None = None) -> dict[str, tuple[int, str]]:
    """Last state to the lightest (cost, edits) that repair `rows` after state `first`.

    With `ends`, only the lightest of these last states is derived.
    """
    agenda, final, found = [(0, "", 0, first)], set(), {}
    while agenda:
        cost, edits, i, state = heapq.heappop(agenda)
        if (i, state) in final:
            continue
        final.add((i, state))
        given = _given(state)
        if i == len(rows):
            if ends is None or state in ends:
                found[state] = (cost, edits)
                if ends:
                    break
        else:
            initial, fault = _INITIALS[rows[i] >> 2], rows[i] & 3
            heapq.heappush(agenda, (cost + costs.delete, edits + "D", i + 1, state))
            if fault in (_SOUND, _TRUNCATED):
                stays = cost + costs.truncated * (fault == _TRUNCATED)
                heapq.heappush(agenda, (stays + costs.rerole, edits + "R", i + 1, given))
                if initial in _FOLLOWS[state]:
                    heapq.heappush(agenda, (stays, edits + "K", i + 1, initial))
        heapq.heappush(agenda, (cost + costs.insert, edits + "I", i, given))
    return found


def _joined(left: dict, right: dict) -> dict:
    """Derivations over two adjacent blocks; both map (first, last state) to (cost, edits)."""
    best = {}
    for (first, middle), (cost, edits) in left.items():
        for last in _FOLLOWS:
            if (middle, last) in right:
                more, rest = right[middle, last]
                value = (cost + more, edits + rest)
                best[first, last] = min(value, best.get((first, last), value))
    return best


def cheapest_edits(rows: bytes, costs: Costs = COSTS) -> tuple[int, str]:
    """Cost and initials of the cheapest edits. A row is 4 * its initial's place in "sua-" + its fault."""
    if len(rows) <= BLOCK_ROWS:
        return next(iter(_derive(rows, costs, "", _ENDS).values()))
    blocks = []
    for at in range(0, len(rows), BLOCK_ROWS):
        block = rows[at : at + BLOCK_ROWS]
        firsts = _FOLLOWS if at else ("",)
        blocks.append({(f, last): v for f in firsts for last, v in _derive(block, costs, f).items()})
    while len(blocks) > 1:
        pairs = itertools.batched(blocks, 2)
        blocks = [_joined(*pair) if len(pair) == 2 else pair[0] for pair in pairs]
    return min(v for (_, last), v in blocks[0].items() if last in _ENDS)


Run = tuple[object, pa.RecordBatch]


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[Run]:
    """Consecutive rows of one conversation, after its id (the first column)."""
    for batch in batches:
        at = 0
        for conv_id, rows in itertools.groupby(batch.column(0).to_pylist()):
            n = sum(1 for _ in rows)
            yield conv_id, batch.slice(at, n)
            at += n


def _per_conversation(
    rows: DataFrame, fields: str, compute: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple]]
) -> DataFrame:
    """conv_id and `fields` (DDL): the tuples that `compute` yields for the rows of each conversation.

    These must stand side by side in `rows`, whose first column is conv_id.
    """
    added = T.StructType.fromDDL(fields)
    types = [pa.string() if isinstance(f.dataType, T.StringType) else pa.int64() for f in added]
    names = ["conv_id", *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        runs = _runs(itertools.chain([first], batches))
        found = (
            (conv_id, *values)
            for conv_id, group in itertools.groupby(runs, lambda r: r[0])
            for values in compute(part for _, part in group)
        )
        for some in itertools.batched(found, 2000):
            columns = zip(*some, strict=True)
            arrays = [pa.array(c, t) for c, t in zip(columns, [first.column(0).type, *types], strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names)

    return rows.mapInArrow(run, T.StructType([rows.schema["conv_id"], *added]))


def _judged(parts: Iterator[pa.RecordBatch], costs: Costs) -> Iterator[tuple]:
    """The values of REPORT for the rows (conv_id, turn, code) of one conversation."""
    codes, turns, least, latest = bytearray(), 0, None, None
    for part in parts:
        codes += bytes(part.column(2).to_pylist())
        for turn in part.column(1).to_pylist():
            if turn is not None and turn != latest:
                latest, turns = turn, turns + 1
                least = turn if least is None else least
    gaps = latest - least + 1 - turns if turns else 0
    faults = [sum(codes.count(4 * i + fault) for i in range(4)) for fault in (_BLANK, _DUPLICATE, _TRUNCATED)]
    initials = (_INITIALS[c >> 2] for c in codes)
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in itertools.pairwise(initials))
    yield gaps, *faults, illegal, *cheapest_edits(bytes(codes), costs)


def _filled(conversations: DataFrame) -> DataFrame:
    filled = [F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text")]
    return conversations.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *filled)


def judge(conversations: DataFrame, costs: Costs = COSTS) -> DataFrame:
    """Per conversation its faults and cheapest edits: conv_id and the columns of REPORT.

    conversations: conv_id, turn, role, text. gaps: turn numbers that lack
    between the least and the greatest. blank, duplicate, truncated: rows by
    their first fault. illegal: adjacent rows whose roles may not follow each other.
    """
    same = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    trimmed = F.rtrim(F.col("text"), F.lit(WHITE))
    fault = (
        F.when(trimmed == "", _BLANK)
        .when(F.col("copy") > 1, _DUPLICATE)
        .when(~F.right(trimmed, F.lit(1)).isin(".", "!", "?"), _TRUNCATED)
        .otherwise(_SOUND)
    )
    initial = F.left("role", F.lit(1))
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    # the rows of a conversation meet once, to find copies and to stand in order
    coded = (
        _filled(conversations)
        .repartition("conv_id")
        .withColumn("copy", F.row_number().over(same))
        .sortWithinPartitions("conv_id", F.col("turn").asc_nulls_first(), "role", "text", "copy")
        .select("conv_id", "turn", (place * 4 + fault).alias("code"))
    )
    return _per_conversation(coded, REPORT, lambda parts: _judged(parts, costs))


def _with_edits(conversations: DataFrame, costs: Costs) -> DataFrame:
    """Each conversation's row of `judge`, followed by its own rows in order."""
    both = judge(conversations, costs).unionByName(_filled(conversations), allowMissingColumns=True)
    own = F.col("audit").isNull()
    return both.repartition("conv_id").sortWithinPartitions(
        "conv_id", own, F.col("turn").asc_nulls_first(), "role", "text"
    )


def _edited(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(edit, role, text) of each turn of one repaired conversation."""
    edits, state = None, ""
    for part in parts:
        for audit, role, text in zip(*(part[c].to_pylist() for c in ("audit", "role", "text")), strict=True):
            if edits is None:
                edits = iter(audit)
                continue
            while (edit := next(edits)) == "I":
                state = _given(state)
                yield edit, _ROLES[state], ""
            if edit != "D":
                role = _ROLES[_given(state)] if edit == "R" else role
                state = role[0]
                yield edit, role, text
    for edit in edits:
        state = _given(state)
        yield edit, _ROLES[state], ""


def repair(conversations: DataFrame, costs: Costs = COSTS) -> DataFrame:
    """The turns of the repaired conversations: conv_id, turn (from 0), edit, role, text.

    conversations: conv_id, turn, role, text; other columns are dropped. edit
    is K (kept), R (new role) or I (inserted).
    """

    def turns(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        return ((i, *turn) for i, turn in enumerate(_edited(parts)))

    return _per_conversation(_with_edits(conversations, costs), "turn bigint, edit string, role string, text string", turns)


def report(conversations: DataFrame, costs: Costs = COSTS) -> DataFrame:
    """`judge` with repaired_sha256, the digest of the repaired turns as lines of role:text."""
    names = T.StructType.fromDDL(REPORT).names

    def digest(parts: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        first = next(parts)
        judged = [first[c][0].as_py() for c in names]
        found, line = hashlib.sha256(), ""
        for _, role, text in _edited(itertools.chain([first], parts)):
            found.update(f"{line}{role}:{text}".encode())
            line = "\n"
        yield *judged, found.hexdigest()

    return _per_conversation(_with_edits(conversations, costs), REPORT + ", repaired_sha256 string", digest)

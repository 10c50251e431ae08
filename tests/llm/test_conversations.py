"""Conversation repair against a search through all edits, on small made-up conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from tessera.llm import conversations

LEGAL = re.compile("(s?(ua)+)?")
INITIALS, FAULTS = "sua-", 4


def _all_edits(rows: bytes) -> tuple[int, str]:
    """The cheapest edits, found by trying every way to edit the rows with up to two insertions in a row."""
    best = None
    inserts = ["", "u", "a", "ua", "au"]

    def options(code: int):
        initial, fault = INITIALS[code >> 2], code & 3
        yield 2, "D", ""
        if fault < 2:
            for new in "ua":
                yield 1 + 5 * fault, "R", new
            yield 5 * fault, "K", initial

    for gaps in itertools.product(inserts, repeat=len(rows) + 1):
        for edits in itertools.product(*map(options, rows)):
            cost, audit, roles = 0, "", ""
            for i, new in enumerate(gaps):
                cost, audit, roles = cost + 5 * len(new), audit + "I" * len(new), roles + new
                if i < len(edits):
                    more, letter, role = edits[i]
                    cost, audit, roles = cost + more, audit + letter, roles + role
            if LEGAL.fullmatch(roles) and (best is None or (cost, audit) < best):
                best = cost, audit
    return best


def test_edits_are_the_cheapest():
    pick = random.Random(1)
    for _ in range(60):
        rows = bytes(pick.choices(range(16), weights=[9, 3, 1, 1] * 4, k=pick.randrange(4)))
        assert conversations.cheapest_edits(rows) == _all_edits(rows), rows


def test_blocks_give_the_same_edits(monkeypatch):
    pick = random.Random(2)
    cases = [bytes(pick.choices(range(16), weights=[9, 3, 1, 1] * 4, k=n)) for n in range(40, 60)]
    whole = [conversations.cheapest_edits(rows) for rows in cases]
    for size in (1, 7):
        monkeypatch.setattr(conversations, "BLOCK_ROWS", size)
        assert [conversations.cheapest_edits(rows) for rows in cases] == whole


# made-up chat turns
ROWS = [
    (1, 0, "system", "Be kind."),
    (1, 1, "user", "Hello?"),
    (1, 3, "assistant", "Hi. "),
    (1, 3, "assistant", "Hi. "),
    (1, 4, "user", " \t"),
    (2, None, None, None),
    (2, None, "user", "cut off"),
    (2, 7, "tool", "Fine!"),
    (3, 0, "user", "Anyone?"),
    (None, 5, "assistant", "Lost."),
    (4, 0, "", "No role."),
]


def _frame(spark, rows):
    wide = [(*row, "extra") for row in rows]
    return spark.createDataFrame(wide, "conv_id bigint, turn int, role string, text string, `audit` string").repartition(4)


def test_report_and_repaired_turns(spark):
    rows = _frame(spark, ROWS)
    found = {r.conv_id: tuple(r)[1:-1] for r in conversations.report(rows).collect()}
    assert found == {
        1: (1, 1, 1, 0, 1, 4, "KKKDD"),
        2: (0, 1, 0, 1, 2, 6, "DDD"),
        3: (0, 0, 0, 0, 0, 2, "D"),
        None: (0, 0, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 0, 0, 2, "D"),
    }
    turns = conversations.repair(rows).orderBy("conv_id", "turn").collect()
    assert [(r.conv_id, r.turn, r.edit, r.role, r.text) for r in turns] == [
        (1, i, "K", *ROWS[i][2:]) for i in range(3)
    ]


def test_inserted_and_changed_turns(spark):
    # with dear deletions, turns are changed and inserted instead
    dear = conversations.Costs(delete=50)
    rows = _frame(spark, [(1, 0, "user", "a."), (1, 1, "user", "b."), (1, 2, "user", "c"), (2, 0, "assistant", "d.")])
    digests = {r.conv_id: (r.cost, r.audit, r.repaired_sha256) for r in conversations.report(rows, dear).collect()}
    lines = {1: "user:a.\nassistant:\nuser:b.\nassistant:c", 2: "user:\nassistant:d."}
    audits = {1: (11, "KIKR"), 2: (5, "IK")}
    assert digests == {i: (*audits[i], hashlib.sha256(lines[i].encode()).hexdigest()) for i in lines}


def test_no_conversations(spark):
    none = _frame(spark, ROWS).filter("false")
    assert conversations.report(none).count() == conversations.repair(none).count() == 0

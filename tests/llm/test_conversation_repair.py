"""Conversation repair against all possible edits of short, made-up conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from lakelark.llm.conversation_repair import SOUND, SPOILT, TRUNCATED, RepairedConversations, cheapest_repair

SOUND_ROLES = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string, cost long, at long"


def all_repairs(turns: list[tuple[str, int]]):
    """Cost, audit and final roles of every repair with at most two inserted turns in a place."""
    inserts = ["", "u", "a", "ua", "au"]
    for gaps in itertools.product(inserts, repeat=len(turns) + 1):
        options = []
        for role, fault in turns:
            extra = 5 if fault == TRUNCATED else 0
            keep = [] if fault == SPOILT else [(extra, "K", role), (extra + 1, "R", "u"), (extra + 1, "R", "a")]
            options.append([(2, "D", ""), *keep])
        for edits in itertools.product(*options):
            roles = gaps[0] + "".join(r + g for (_, _, r), g in zip(edits, gaps[1:]))
            if SOUND_ROLES.fullmatch(roles):
                audit = "I" * len(gaps[0]) + "".join(e + "I" * len(g) for (_, e, _), g in zip(edits, gaps[1:]))
                yield 5 * audit.count("I") + sum(c for c, _, _ in edits), audit


def test_cheapest_repair_is_the_least_of_all():
    rng = random.Random(4)
    for _ in range(150):
        turns = [(rng.choice("suuaax"), rng.choice([SOUND] * 5 + [TRUNCATED, SPOILT])) for _ in range(rng.randint(0, 3))]
        assert cheapest_repair(iter(turns)) == min(all_repairs(turns)), turns


def test_long_conversations_take_few_different_steps():
    turns = [("u" if i % 3 else "x", SOUND) for i in range(60_000)]
    cost, audit = cheapest_repair(iter(turns))
    assert len(audit) == len(turns) and cost == 20_000 + 20_000


def digest(*lines: str) -> str:
    return hashlib.sha256("\n".join(lines).encode()).hexdigest()


def test_tables_with_odd_rows(spark):
    # Made-up chat turns: sound, repeated, blank, cut off, without number, role or text.
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes?"),
            (2, 0, "system", "S."), (2, 1, "user", "A."), (2, 1, "user", "A."), (2, 5, "assistant", "B!"), (2, 7, "user", "A."),
            (3, 0, "user", " \t"), (3, 1, "assistant", None),
            (4, None, "user", "Q."), (4, 3, None, "R."), (4, 4, "assistant", "cut"),
            (None, 2, "assistant", "Late."), (None, 1, "user", "Early.")]
    table = spark.createDataFrame([(*r, 0, 0) for r in rows], SCHEMA).repartition(3)
    repair = RepairedConversations(table)
    plans = {r.conv_id: tuple(r)[1:] for r in repair.plans.collect()}
    # turns, gaps, blank, duplicate, truncated, illegal, cost, audit
    assert plans == {1: (2, 0, 0, 0, 0, 0, 0, "KK"), 2: (5, 4, 0, 2, 0, 1, 4, "KKDKD"), 3: (2, 0, 2, 0, 0, 0, 4, "DD"),
                     4: (3, 0, 0, 0, 1, 2, 3, "KRD"), None: (2, 0, 0, 0, 0, 0, 0, "KK")}
    turns = sorted(repair.turns.where("conv_id = 4").collect(), key=lambda r: r.place)
    assert [(r.turn, r.edit, r.role, r.text) for r in turns] == [(None, "K", "user", "Q."), (3, "R", "assistant", "R.")]
    assert turns[-1].sha256 == digest("user:Q.", "assistant:R.")
    last = {r.conv_id: r.sha256 for r in repair.turns.orderBy("place").collect()}
    assert last[2] == digest("system:S.", "user:A.", "assistant:B!") and 3 not in last
    assert last[None] == digest("user:Early.", "assistant:Late.")


def test_inserted_turns(spark):
    # Made up: deleting either turn costs less than inserting one, unless several would go.
    roles = ["user", "assistant", "assistant", "user", "assistant"]
    table = spark.createDataFrame([(1, i, r, f"{i}.", 0, 0) for i, r in enumerate(roles)], SCHEMA)
    assert RepairedConversations(table).plans.first().audit == "KDKKK"


def test_empty_table(spark):
    repair = RepairedConversations(spark.createDataFrame([], SCHEMA))
    assert repair.plans.count() == repair.turns.count() == 0

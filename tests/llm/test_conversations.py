"""Conversation repair against a search of all edits, and on small invented chats."""

from __future__ import annotations

import random
from functools import cache

from riverlens.llm import conversations

DUE = {"": "u", "s": "u", "u": "a", "a": "u"}


def cheapest(turns: tuple[tuple[str, str], ...]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of (role initial, fault) pairs, from all possible ones."""

    @cache
    def rest(i: int, last: str, inserted: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []

        def edit(letter, cost, *then):
            more, letters = rest(*then)
            found.append((cost + more, letter + letters))

        if inserted < 2:
            edit("I", 5, i, DUE[last], inserted + 1)
        if i < len(turns):
            role, fault = turns[i]
            edit("D", 2, i + 1, last, 0)
            if fault != "blank":
                cut = 5 * (fault == "truncated")
                edit("R", 1 + cut, i + 1, DUE[last], 0)
                if role == DUE[last] or (role, last) == ("s", ""):
                    edit("K", cut, i + 1, role, 0)
        return min(found, default=(10**9, ""))

    return rest(0, "", 0)


def test_block_tables_find_the_first_of_the_cheapest_edits():
    draw = random.Random(1)
    for _ in range(3000):
        turns = tuple((draw.choice("suax"), draw.choice(["", "", "truncated", "blank"])) for _ in range(draw.randint(0, 14)))
        codes = bytes(8 if f == "blank" else "suax".index(r) + 4 * (f == "truncated") for r, f in turns)
        assert conversations.cheapest_edits(codes) == cheapest(turns), turns


#: Made-up chats with faults put in on purpose.
CHATS = [
    (1, 0, "system", "Be brief."),
    (1, 1, "user", "Hello?"),
    (1, 2, "assistant", "Hi."),
    (2, 0, "user", "Hello?"),
    (2, 3, "user", "Hello?"),
    (2, 4, "assistant", "It was cut"),
    (3, 0, "assistant", " \t"),
    (4, None, None, None),
    (4, 7, "bot", "What now?  "),
    (4, 7, "assistant", "Nothing!"),
    (None, 1, "user", "No id."),
    (5, 1, "user", "Yes. "),
]
SCHEMA = "conv_id long, turn long, role string, text string, audit string, digest int"


def test_faults_edits_and_repaired_turns(spark):
    chats = spark.createDataFrame([(*c, "clash", 1) for c in CHATS], SCHEMA).repartition(3)
    found = conversations.diagnose(chats)
    rows = {r["conv_id"]: tuple(r)[1:] for r in found.collect()}
    assert rows[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert rows[2] == (2, 0, 1, 1, 1, 6, "DDD")
    assert rows[3] == (0, 1, 0, 0, 0, 2, "D")
    assert rows[4] == (0, 1, 0, 0, 2, 4, "DRR")
    assert rows[5] == rows[None] == (0, 0, 0, 0, 0, 2, "D")
    turns = sorted(tuple(r) for r in conversations.repaired(chats, found).collect())
    assert turns[:3] == CHATS[:3] and [t[:3] for t in turns[3:]] == [(4, 0, "user"), (4, 1, "assistant")]
    assert conversations.repaired_digests(chats, found).count() == 6


def test_a_long_conversation_and_an_empty_table(spark):
    long = spark.range(20_001).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    row = conversations.diagnose(long).first()
    assert (row["cost"], row["audit"]) == (2, "K" * 20_000 + "D")
    assert conversations.repaired(long, conversations.diagnose(long)).count() == 20_000
    assert conversations.diagnose(long.limit(0)).count() == 0

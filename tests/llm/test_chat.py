"""Repaired turn orders are legal and cheapest; all turns below are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re

from rill.llm import chat


def cost_by_hand(roles):
    best = float("inf")
    for new in itertools.product((1, 2, 3), repeat=len(roles)):
        total, before = 0, chat.START
        for role, after in zip(roles, new):
            if (before, after) not in chat._FOLLOWS:
                break
            total += chat._FOLLOWS[before, after][0] + (chat.GUESS if role is None else chat.RELABEL * (chat.ROLES[after - 1] != role))
            before = after
        else:
            best = min(best, total)
    return best


def test_repairs(spark, monkeypatch):
    monkeypatch.setattr(chat, "BLOCK_TURNS", 3)
    rng = random.Random(6)
    talks = {c: [rng.choice([*chat.ROLES, None]) for _ in range(rng.randint(1, 8))] for c in range(80)}
    rows = [(c, t, r, f"t{t}") for c, roles in talks.items() for t, r in enumerate(roles)]
    rows += [(500, None, None, None), (500, None, None, None), (None, 1, "bot", "x"), (501, 1, "user", "a"), (501, 1, "user", "a")]
    found = {}
    for r in chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect():
        found.setdefault(r.conv_id, []).append(r)
    assert sum(map(len, found.values())) == len(rows)
    for c, parts in found.items():
        parts.sort(key=lambda r: (r.turn is not None, r.turn, r.place))
        text = "".join(r.rendered for r in parts)
        roles = re.findall(r"<\|im_start\|>(\w+)\n", text)
        assert text.count("<|im_end|>\n") == len(roles)
        assert re.fullmatch("(system )?(user assistant )*(user )?", " ".join(roles) + " "), roles
        if c in talks:
            assert re.findall(r"t\d", text) == [f"t{t}" for t in range(len(talks[c]))]
            cost = sum(chat.MERGE * r.merged + chat.INSERT * len(r.inserted) for r in parts)
            cost += sum((chat.GUESS if o is None else chat.RELABEL) for r, o in zip(parts, talks[c]) if r.relabelled)
            assert cost == cost_by_hand(talks[c])


def test_empty_table(spark):
    assert chat.format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0

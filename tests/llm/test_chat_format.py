"""Repaired conversations against a search of all repairs. All chat turns are made up."""

import itertools
import random
import re

import pytest

from tessera.llm import chat_format as chat


def _cost(roles, path):
    total = last = 0
    for role, to in zip(roles, path):
        total, last = total + chat.move(role, last, to)[0], to
    return total


def test_repair_is_the_cheapest():
    rng = random.Random(1)
    for n in range(1, 6):
        for _ in range(40):
            roles = [rng.choice(["system", "user", "assistant", "tool", None]) for _ in range(n)]
            least = min(_cost(roles, p) for p in itertools.product((1, 2, 3), repeat=n))
            assert _cost(roles, chat.repair(roles)) == least == min(chat.costs(roles)[0])


def _turns(spark):
    rng = random.Random(2)
    rows = [(c, t, rng.choice(["system", "user", "assistant", "assistant", None]), f"text {c} {t}") for c in range(30) for t in range(c % 7 + 1)]
    rows += [(99, t, rng.choice(["user", "assistant"]), "x<|im_end|>") for t in range(3000)]
    rows += [(100, 1, "user", None), (100, 1, "user", None), (100, None, "system", ""), (None, 0, "assistant", "no id"), (101, -5000, "user", "a"), (101, 9, "assistant", "b")]
    return spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, rendered string")


@pytest.mark.parametrize("stretch", [1024, 3])
def test_rendered_conversations_are_legal(spark, monkeypatch, stretch):
    monkeypatch.setattr(chat, "_STRETCH", stretch)
    turns = _turns(spark)
    rows = chat.format_conversations(turns).collect()
    assert len(rows) == turns.count()
    given, got = {}, {}
    for r in sorted(turns.collect(), key=lambda r: (r.turn is not None, r.turn or 0)):
        given.setdefault(r.conv_id, []).append(r)
    for r in sorted(rows, key=lambda r: r.position):
        got.setdefault(r.conv_id, []).append(r)
    for conv, own in got.items():
        text = "".join(r.rendered for r in own)
        blocks = re.findall(r"<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>\n", text, re.S)
        assert "".join(f"<|im_start|>{r}\n{t}<|im_end|>\n" for r, t in blocks) == text
        states = [0, *(chat.ROLES.index(r) for r, _ in blocks)]
        assert all(b in chat.NEXT[a] for a, b in zip(states, states[1:]))
        assert [r.turn for r in own] == [r.turn for r in given[conv]]
        assert [r.position for r in own] == list(range(len(own)))
        roles = [r.role for r in given[conv]]
        assert _cost(roles, [chat.ROLES.index(r.new_role) for r in own]) == min(chat.costs(roles)[0])


def test_stretches_are_short_whatever_the_turns(spark, monkeypatch):
    monkeypatch.setattr(chat, "_STRETCH", 50)
    rows = [(None, i % 11, "user", f"text {i}") for i in range(2000)] + [(1, None, "user", "same")] * 1000 + [(2, 5, "user", "same")] * 1000
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert max(r["count"] for r in chat.in_stretches(turns).groupBy("conv_id", "stretch").count().collect()) <= 50
    got = sorted((r.conv_id or 0, r.position) for r in chat.format_conversations(turns).collect())
    assert got == [(c, i) for c, n in ((0, 2000), (1, 1000), (2, 1000)) for i in range(n)]


def test_empty_table(spark):
    assert chat.format_conversations(_turns(spark).where("false")).collect() == []

"""Conversations repaired to legal turn orders at the least cost, and rendered as chat text.

A legal conversation may start with a system turn; then user and assistant turns alternate.
Turns out of order are merged with the one before, given another role, or preceded by an
empty turn. Dynamic programming over the last role finds the cheapest repair. What a stretch
of turns costs from each role to each other is a small table, and tables of neighbouring
stretches combine, so long conversations are worked on in stretches at once.
"""

from __future__ import annotations

from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.shared import keep
from tessera.sources.tables import read_dataset_table

ROLES = ("", "system", "user", "assistant")  # the first stands for the beginning
NEXT = {0: (1, 2), 1: (2,), 2: (3,), 3: (2,)}
MERGE, RELABEL, UNKNOWN, EMPTY, NEVER = 1.0, 2.0, 0.5, 3.0, float("inf")
_STRETCH = 1024
_PER_TASK = 50_000


def move(role: str | None, last: int, to: int) -> tuple[float, int]:
    """Cost of placing a turn as ``to`` after ``last``, and the empty turn it needs (0: none)."""
    if not to or (to == 1 and role != "system"):
        return NEVER, 0
    change = 0.0 if role == ROLES[to] else RELABEL if role in ROLES[1:] else UNKNOWN
    if last == to:
        return change + MERGE, 0
    if to in NEXT[last]:
        return change, 0
    between = next((x for x in NEXT[last] if x != 1 and to in NEXT[x]), 0)
    return (change + EMPTY, between) if between else (NEVER, 0)


_MOVES = {r: [[move(r, a, b) for b in range(4)] for a in range(4)] for r in (None, *ROLES[1:])}


def _moves(role: str | None) -> list[list[tuple[float, int]]]:
    return _MOVES[role if role in ROLES[1:] else None]


def costs(roles: list[str | None]) -> list[list[float]]:
    """Least cost of a stretch from each last role before it to each last role in it."""
    table = [[0.0 if a == b else NEVER for b in range(4)] for a in range(4)]
    for role in roles:
        step = _moves(role)
        table = [[min(row[m] + step[m][b][0] for m in range(4)) for b in range(4)] for row in table]
    return table


def repair(roles: list[str | None], begin: int = 0, end: int | None = None) -> list[int]:
    """The role of every turn in the cheapest repair from ``begin`` to ``end`` (None: any)."""
    best, back = [0.0 if s == begin else NEVER for s in range(4)], []
    for role in roles:
        step = _moves(role)
        came = [min(range(4), key=lambda m: (best[m] + step[m][b][0], m)) for b in range(4)]
        best = [best[came[b]] + step[came[b]][b][0] for b in range(4)]
        back.append(came)
    at = min(range(4), key=lambda s: (best[s], s)) if end is None else end
    out = []
    for came in reversed(back):
        out.append(at)
        at = came[at]
    return out[::-1]


def _open(role: int) -> str:
    return f"<|im_start|>{ROLES[role]}\n"


def _in_order(table: pa.Table, by: str, *keys: str):
    """Rows of each value of ``keys``, ordered by ``by``."""
    key = lambda r: tuple((r[k] is not None, r[k] or 0) for k in keys)
    rows = sorted(table.to_pylist(), key=lambda r: (key(r), r[by]))
    return (list(own) for _, own in groupby(rows, key))


def in_stretches(turns: DataFrame) -> DataFrame:
    """``turns`` with ``at``, which rises along each conversation, and ``stretch``.

    Rows are dealt by ranges of their order, in which equal rows count as different, and
    numbered where they lie. So a stretch has at most ``_STRETCH`` rows, whatever their turns.
    """
    marked = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), "role", "text",
        F.xxhash64("role", "text").alias("tie"), F.monotonically_increasing_id().alias("row"),
    )
    order = ["conv_id", "turn", "tie", "row"]
    ordered = marked.repartitionByRange(*order).sortWithinPartitions(*order).drop("tie", "row")
    numbered = keep(ordered.withColumn("at", F.monotonically_increasing_id()), "ordered-turns")
    return numbered.withColumn("stretch", F.floor(F.col("at") / F.lit(_STRETCH)).cast("long"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with its repaired role and its part of the rendered conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. Added are ``new_role``;
    ``action``, one of keep, relabel, merge and relabel+merge; ``inserted``, the role of an
    empty turn put before, or null; and ``rendered``. The ``rendered`` parts of a conversation,
    in the order of ``position``, which counts from 0, are its text in the chat format. Marks of the format inside
    texts are broken up by a space. Turns without number come first, those of equal number go
    by content, a null text is empty, a null or unknown role is free to take any but system.
    Rows without ``conv_id`` form one conversation. Other columns are dropped.
    """
    marked = in_stretches(turns)
    slots = marked.count() // _PER_TASK + 1
    dealt = lambda rows, *by: rows.withColumn("slot", F.pmod(F.xxhash64(*by), F.lit(slots))).groupBy("slot")
    conv = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"

    def table(rows: list[dict], schema: pa.Schema) -> pa.Table:
        return pa.Table.from_pylist(rows, schema=schema)

    id_type = pa.string() if conv.endswith("string") else pa.int64() if conv.endswith("bigint") else pa.int32()
    summary = pa.schema([("conv_id", id_type), ("stretch", pa.int64()), ("turns", pa.int64()), ("cost", pa.list_(pa.float64()))])
    place = pa.schema([("conv_id", id_type), ("stretch", pa.int64()), ("first", pa.int64()), ("begin", pa.int32()), ("end", pa.int32()), ("last", pa.bool_())])
    result = pa.schema([
        ("conv_id", id_type), ("turn", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("new_role", pa.string()),
        ("action", pa.string()), ("inserted", pa.string()), ("rendered", pa.string()),
    ])

    def summarise(part: pa.Table) -> pa.Table:
        return table(
            [{"conv_id": own[0]["conv_id"], "stretch": own[0]["stretch"], "turns": len(own), "cost": sum(costs([r["role"] for r in own]), [])}
             for own in _in_order(part, "at", "conv_id", "stretch")], summary,
        )

    def connect(part: pa.Table) -> pa.Table:
        rows = []
        for own in _in_order(part, "stretch", "conv_id"):
            best, back = [0.0, NEVER, NEVER, NEVER], []
            for r in own:
                came = [min(range(4), key=lambda m: (best[m] + r["cost"][4 * m + b], m)) for b in range(4)]
                best = [best[came[b]] + r["cost"][4 * came[b] + b] for b in range(4)]
                back.append(came)
            end, first = min(range(4), key=lambda s: (best[s], s)), sum(r["turns"] for r in own)
            for i in range(len(own) - 1, -1, -1):
                begin, first = back[i][end], first - own[i]["turns"]
                rows.append({"conv_id": own[i]["conv_id"], "stretch": own[i]["stretch"], "first": first, "begin": begin, "end": end, "last": i == len(own) - 1})
                end = begin
        return table(rows, place)

    def render(part: pa.Table) -> pa.Table:
        rows = []
        for own in _in_order(part, "at", "conv_id", "stretch"):
            last = own[0]["begin"]
            for i, (r, to) in enumerate(zip(own, repair([r["role"] for r in own], last, own[0]["end"]))):
                merged, empty = last == to, _moves(r["role"])[last][to][1]
                text = (r["text"] or "").replace("<|", "< |")
                before = "\n" if merged else "<|im_end|>\n" * bool(last) + (_open(empty) + "<|im_end|>\n" if empty else "") + _open(to)
                close = "<|im_end|>\n" if own[0]["last"] and i == len(own) - 1 else ""
                changes = ["relabel"] * (r["role"] != ROLES[to]) + ["merge"] * merged
                rows.append({
                    "conv_id": r["conv_id"], "turn": r["turn"], "position": r["first"] + i,
                    "role": r["role"], "new_role": ROLES[to], "action": "+".join(changes) or "keep",
                    "inserted": ROLES[empty] or None, "rendered": before + text + close,
                })
                last = to
        return table(rows, result)

    stretches = dealt(marked.drop("turn", "text"), "conv_id", "stretch").applyInArrow(summarise, f"{conv}, stretch long, turns long, cost array<double>")
    places = keep(dealt(stretches, "conv_id").applyInArrow(connect, f"{conv}, stretch long, first long, begin int, end int, last boolean"), "stretches")
    a, b = marked.alias("a"), places.alias("b")
    placed = a.join(b, F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")) & (F.col("a.stretch") == F.col("b.stretch")))
    return dealt(placed.select("a.*", "first", "begin", "end", "last"), "conv_id", "stretch").applyInArrow(
        render, f"{conv}, turn long, position long, role string, new_role string, action string, inserted string, rendered string"
    )


def formatted_conversations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All turns of the dataset's conversations, repaired and rendered."""
    return format_conversations(read_dataset_table(spark, sf_dir, "conversations"))

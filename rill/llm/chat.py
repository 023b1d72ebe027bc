"""Chat formatting with the cheapest repair of the turn order.

A legal conversation has at most one system turn, at the start, and then user and assistant turns in
alternation, user first.  A turn can be merged into the one before, get another role, or be preceded by an empty
turn; each has a cost.  Dynamic programming over the roles' automaton picks the cheapest sequence, which is
then rendered piece by piece: the pieces of a conversation in order are its text.

Long conversations are cut into blocks of turn numbers.  Each block is first reduced to a small table of
costs between states, so blocks run in parallel and only these tables meet per conversation.

Defined cases: an unknown or null role takes whatever role fits; a null text is empty; turns with equal numbers are
ordered by role and text; null turn numbers come first; rows without a conversation id form one conversation; an
empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rill.llm.textbatch import whole_groups
from rill.session import materialize, ship_package
from rill.sources.tables import read_table

ROLES = ("system", "user", "assistant")
MERGE, INSERT, RELABEL, GUESS = 1.0, 2.0, 3.0, 0.5
BLOCK_TURNS = 512
START, SYSTEM, USER, ASSISTANT = range(4)
# Cost of a turn's new role after the role before it, and the empty turns that go between.
_FOLLOWS: dict[tuple[int, int], tuple[float, tuple[int, ...]]] = {
    (START, SYSTEM): (0, ()), (START, USER): (0, ()), (START, ASSISTANT): (INSERT, (USER,)),
    (SYSTEM, SYSTEM): (MERGE, ()), (SYSTEM, USER): (0, ()), (SYSTEM, ASSISTANT): (INSERT, (USER,)),
    (USER, USER): (MERGE, ()), (USER, ASSISTANT): (0, ()),
    (ASSISTANT, ASSISTANT): (MERGE, ()), (ASSISTANT, USER): (0, ()),
}


def _steps() -> dict[str | None, np.ndarray]:
    """Cost of going from state to state with one turn, for each role that the turn may have."""
    steps = {}
    for role in (*ROLES, None):
        table = np.full((4, 4), np.inf)
        for (before, after), (cost, _) in _FOLLOWS.items():
            table[before, after] = cost + (GUESS if role is None else 0 if ROLES[after - 1] == role else RELABEL)
        steps[role] = table
    return steps


STEPS = _steps()


def block_costs(roles: list[str | None]) -> np.ndarray:
    """Cheapest way from every state before some turns to every state after them."""
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + STEPS.get(role, STEPS[None])).min(axis=1)
    return total


def cheapest_states(tables: list[np.ndarray], start: int = START, end: int | None = None) -> list[int]:
    """States before, between and after consecutive cost tables on the cheapest way."""
    reach, back = [np.where(np.arange(4) == start, 0.0, np.inf)], []
    for table in tables:
        way = reach[-1][:, None] + table
        back.append(way.argmin(axis=0))
        reach.append(way.min(axis=0))
    states = [int(reach[-1].argmin()) if end is None else end]
    for choice in reversed(back):
        states.append(int(choice[states[-1]]))
    return states[::-1]


def _opened(role: int) -> str:
    return f"<|im_start|>{ROLES[role - 1]}\n"


def render(text: str, before: int, after: int, last: bool) -> str:
    """The part of the conversation that one turn adds."""
    if before == after:
        piece = "\n" + text
    else:
        empty = "".join(_opened(r) + "<|im_end|>\n" for r in _FOLLOWS[before, after][1])
        piece = ("<|im_end|>\n" if before != START else "") + empty + _opened(after) + text
    return piece + ("<|im_end|>\n" if last else "")


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per turn: its place and new role, whether it was merged, relabelled or preceded by an empty turn,
    and its part of the rendered conversation."""
    ship_package(turns.sparkSession)
    role = F.lower(F.trim("role"))
    blocked = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        F.when(role.isin(*ROLES), role).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("chat"),
        F.coalesce(F.floor(F.col("turn") / BLOCK_TURNS), F.lit(-(1 << 62))).cast("long").alias("block"))
    keys = ["chat", "block"]

    def groups(table: pa.Table):
        chat, block = (table[k].to_pylist() for k in keys)
        first = 0
        for i in range(1, len(chat) + 1):
            if i == len(chat) or (chat[i], block[i]) != (chat[first], block[first]):
                yield chat[first], block[first], first, i
                first = i

    def costs(batches):
        for table in whole_groups(batches, keys):
            roles = table["role"].to_pylist()
            rows = [(c, b, block_costs(roles[i:j]).ravel().tolist()) for c, b, i, j in groups(table)]
            yield pa.RecordBatch.from_pylist([dict(zip(("chat", "block", "costs"), r)) for r in rows])

    def states(batches):
        for table in whole_groups(batches, ["chat"]):
            chat, block, cost = (table[c].to_pylist() for c in ("chat", "block", "costs"))
            edges = [i for i in range(len(chat)) if not i or chat[i] != chat[i - 1]] + [len(chat)]
            out = []
            for a, b in zip(edges, edges[1:]):
                way = cheapest_states([np.array(c).reshape(4, 4) for c in cost[a:b]])
                out += [{"chat": chat[i], "block": block[i], "enter": way[i - a], "leave": way[i - a + 1], "final": i == b - 1} for i in range(a, b)]
            yield pa.RecordBatch.from_pylist(out)

    def pieces(batches):
        for table in whole_groups(batches, keys):
            column = {c: table[c].to_pylist() for c in table.column_names}
            out = []
            for _, _, i, j in groups(table):
                way = cheapest_states([STEPS[r] for r in column["role"][i:j]], column["enter"][i], column["leave"][i])
                for n, (before, after) in enumerate(zip(way, way[1:]), i):
                    out.append({
                        "conv_id": column["conv_id"][n], "turn": column["turn"][n], "place": n - i, "role": ROLES[after - 1],
                        "merged": before == after, "relabelled": column["role"][n] != ROLES[after - 1],
                        "inserted": [ROLES[r - 1] for r in _FOLLOWS[before, after][1]],
                        "rendered": render(column["text"][n], before, after, column["final"][n] and n == j - 1)})
            yield pa.RecordBatch.from_pylist(out, schema=PIECES)

    order = [*keys, "turn", "role", "text"]
    block_table = (blocked.select(order).repartition(*keys).sortWithinPartitions(*order)
                   .mapInArrow(costs, "chat string, block long, costs array<double>"))
    ends = (block_table.repartition("chat").sortWithinPartitions(*keys)
            .mapInArrow(states, "chat string, block long, enter long, leave long, final boolean"))
    return (blocked.join(materialize(ends), keys).repartition(*keys).sortWithinPartitions(*order)
            .mapInArrow(pieces, "conv_id long, turn long, place long, role string, merged boolean, relabelled boolean, "
                                "inserted array<string>, rendered string"))


PIECES = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("place", pa.int64()), ("role", pa.string()), ("merged", pa.bool_()),
                    ("relabelled", pa.bool_()), ("inserted", pa.list_(pa.string())), ("rendered", pa.string())])


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Repair and render all conversations."""
    return format_chats(read_table(spark, folder, "conversations"))

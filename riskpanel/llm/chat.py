"""Chat formatting with minimum-cost repair of the roles.

A well-formed chat is an optional system turn and then user and assistant in
turns.  Where a conversation breaks that order, dynamic programming over the
automaton of legal turns picks the cheapest mix of merging neighbours,
relabelling turns and inserting empty ones.

The states are few, so a stretch of turns is summed up by its cost from every
state to every other.  Long conversations are cut into blocks that are summed
up in parallel; chaining the sums fixes the states at the cuts, and then each
block is repaired by itself.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskpanel.llm.text import send_texts_in_small_batches
from riskpanel.session import materialize

ROLES = ("system", "user", "assistant")

#: What may follow each state, the start being state 0 and the roles 1 to 3, and where a chat may end.
FOLLOWS = ((1, 2), (2,), (3,), (2,))
ENDS = (2, 3)

#: Turns in a block.
BLOCK = 2048


@dataclass(frozen=True)
class Costs:
    """Price of each repair; a turn without a known role is cheaper to label than one with another role."""

    merge: float = 1.0
    relabel: float = 2.0
    label: float = 0.5
    insert: float = 3.0


def _moves(costs: Costs) -> dict[str | None, list[list[tuple[float, int, int]]]]:
    """For each role and state before it: the cost of each state after, the role inserted between (0: none), and if merged."""
    out = {}
    for role in (*ROLES, None):
        table = []
        for state in range(4):
            row = [(np.inf, 0, 0)] * 4
            for new in (1, 2, 3):
                price = 0.0 if role == ROLES[new - 1] else costs.label if role is None else costs.relabel
                options = [(price, 0, 0)] if new in FOLLOWS[state] else []
                options += [(price + costs.merge, 0, 1)] if new == state else []
                options += [(price + costs.insert, middle, 0) for middle in FOLLOWS[state] if new in FOLLOWS[middle]]
                row[new] = min(options, default=row[new])
            table.append(row)
        out[role] = table
    return out


def _known(role: str | None) -> str | None:
    name = (role or "").strip().lower()
    return name if name in ROLES else None


def summed_up(roles, moves) -> list[float]:
    """Least cost of a block from each state (rows) to each other (columns), in one list."""
    steps = {r: np.array([[c for c, _, _ in row] for row in table]) for r, table in moves.items()}
    total = np.where(np.eye(4, dtype=bool), 0.0, np.inf)
    for role in roles:
        total = (total[:, :, None] + steps[_known(role)][None]).min(axis=1)
    return total.ravel().tolist()


def states_at_cuts(blocks, insert: float) -> list[int]:
    """The state before each block and after the last one, on a cheapest way through all of them."""
    ahead = np.array([0.0, insert, 0.0, 0.0])
    goals = []
    for costs in reversed(blocks):
        goals.append(ahead)
        ahead = (np.reshape(costs, (4, 4)) + ahead).min(axis=1)
    states = [0]
    for costs, goal in zip(blocks, reversed(goals), strict=True):
        states.append(int((np.reshape(costs, (4, 4))[states[-1]] + goal).argmin()))
    return states


def repaired(roles, first: int, last: int, moves) -> list[dict]:
    """The new role of every turn of a block, the role inserted before it, and whether it joins the turn before."""
    best, back = np.full(4, np.inf), []
    best[first] = 0.0
    for role in roles:
        reach = best[:, None] + np.array([[c for c, _, _ in row] for row in moves[_known(role)]])
        back.append(reach.argmin(axis=0))
        best = reach.min(axis=0)
    out, state = [], last
    for role, came in zip(reversed(roles), reversed(back), strict=True):
        before = int(came[state])
        _, middle, merged = moves[_known(role)][before][state]
        out.append({"role": ROLES[state - 1], "inserted": ROLES[middle - 1] if middle else None, "merged": bool(merged)})
        state = before
    return out[::-1]


def _in_blocks(turns: DataFrame) -> DataFrame:
    """The turns of each conversation in order, as arrays of at most ``BLOCK`` turns.

    The turns are written in ranges of their whole order, with a random key
    last so that repeated rows can be parted too.  Within a range, each
    conversation is cut every ``BLOCK`` places; no place needs another range.
    """
    order = ["late", "turn", "role", "text", "key"]
    keyed = turns.select("conv_id", F.col("turn").isNull().alias("late"), "turn", "role", "text", F.rand(11).alias("key"))
    ranges = materialize(keyed.repartitionByRange("conv_id", *order).withColumn("range", F.spark_partition_id()), "chat-ranges")
    place = F.row_number().over(Window.partitionBy("conv_id", "range").orderBy(*order)) - 1
    listed = F.sort_array(F.collect_list(F.struct(*order)))
    cut = ranges.withColumn("part", F.floor(place / BLOCK)).groupBy("conv_id", "range", "part").agg(listed.alias("turns"))
    return cut.select("conv_id", F.struct("range", "part").alias("block"), "turns")


def format_chats(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """One row per turn with its repaired role and its part of the rendered chat.

    Reads ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored.  Turns are ordered by number, then role and text, unnumbered ones
    last; repeated rows are turns of their own.  A null or unknown role gets
    one, a null text is empty, and turns without a conv_id form one chat.
    Returns conv_id, place (order within the chat), turn, role, new_role,
    merged, inserted (role of an empty turn put before this one) and rendered.
    The chat is the ``rendered`` parts in order of ``place``, so no chat is
    ever gathered in one row.
    """
    moves = _moves(costs)
    send_texts_in_small_batches(turns.sparkSession)
    blocks = materialize(_in_blocks(turns), "chat-blocks")

    @F.pandas_udf("array<double>")
    def sums(roles: pd.Series) -> pd.Series:
        return pd.Series([summed_up(r, moves) for r in roles])

    @F.pandas_udf("array<int>")
    def cuts(chains: pd.Series) -> pd.Series:
        return pd.Series([states_at_cuts(list(c), costs.insert) for c in chains])

    @F.pandas_udf("array<struct<role:string,inserted:string,merged:boolean>>")
    def repair(roles: pd.Series, first: pd.Series, last: pd.Series) -> pd.Series:
        return pd.Series([repaired(list(r), f, l, moves) for r, f, l in zip(roles, first, last, strict=True)])

    summed = blocks.select("conv_id", "block", sums(F.transform("turns", lambda t: t.role)).alias("costs"))
    chains = summed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("block", "costs"))).alias("chain"))
    states = chains.select("conv_id", "chain", cuts(F.transform("chain", lambda b: b.costs)).alias("states"))
    known = states.select(F.col("conv_id").alias("of"), F.size("chain").alias("blocks"), "states", F.posexplode("chain.block").alias("i", "at")).select(
        "of", "at", F.get("states", F.col("i")).alias("first"), F.get("states", F.col("i") + 1).alias("last"), (F.col("i") + 1 == F.col("blocks")).alias("ends")
    )
    placed = blocks.join(known, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("block") == F.col("at")))
    mended = placed.withColumn("new", repair(F.transform("turns", lambda t: t.role), F.col("first"), F.col("last")))
    rows = mended.select("conv_id", "block", "first", "ends", F.size("turns").alias("n"), F.posexplode(F.arrays_zip("turns", "new")).alias("i", "x"))
    turn, new, closed = F.col("x.turns"), F.col("x.new"), "<|im_end|>\n"
    opened = lambda role: F.concat(F.lit("<|im_start|>"), role, F.lit("\n"))
    starts = (F.col("i") == 0) & (F.col("first") == 0)
    is_last = F.col("ends") & (F.col("i") + 1 == F.col("n"))
    rendered = F.concat(
        F.when(new["merged"], "\n").otherwise(F.concat(
            F.when(starts, "").otherwise(closed),
            F.when(new["inserted"].isNotNull(), F.concat(opened(new["inserted"]), F.lit(closed))).otherwise(""), opened(new["role"]))),
        F.coalesce(turn["text"], F.lit("")),
        F.when(is_last & (new["role"] == "system"), closed + "<|im_start|>user\n" + closed).when(is_last, closed).otherwise(""),
    )
    return rows.select(
        "conv_id", F.struct("block", "i").alias("place"), turn["turn"].alias("turn"), turn["role"].alias("role"), new["role"].alias("new_role"),
        new["merged"].alias("merged"), new["inserted"].alias("inserted"), rendered.alias("rendered"),
    )

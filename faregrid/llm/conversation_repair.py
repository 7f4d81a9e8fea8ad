"""Repair of conversations whose turns went missing, were repeated, cut short or mislabelled.

A sound conversation is empty, or an optional system turn and then pairs of a user and an assistant
turn.  That grammar is parsed by a generalised LR parser which may also delete a turn, give it another
role or insert an empty one, each at a cost.  Its stacks share what they have in common, and of the
stacks with equal tops only the cheapest stays, so a conversation is repaired in one pass over it.

The parser sees one letter for each turn.  Texts are never gathered by conversation: turns get numbers
over the whole table, the parser says which of them stay, and those are looked up by number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.llm.sharding import number_rows
from faregrid.session import cut_lineage

BLANKS = " \t\n\x0b\f\r"
RENAME, DELETE, INSERT, CUT_SHORT = 2, 3, 2, 1
BLOCK = 10_000
SETTLE = 1_000

# The parser's tables for: turns -> pair | "s" pair | turns pair;  pair -> "u" "a".
# SHIFT and GOTO lead from a state by a turn's letter or a finished rule's name to the next state;
# REDUCE names the rule that a state finishes, and its length.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 4}
GOTO = {(0, "pair"): 5, (1, "pair"): 6, (3, "pair"): 7, (0, "turns"): 3}
REDUCE = {4: ("pair", 2), 5: ("turns", 1), 6: ("turns", 2), 7: ("turns", 2)}
SOUND = (0, 3)


class _Top(NamedTuple):
    """A stack by its cheapest history.  ``rank`` orders the settled part of the audit among the
    stacks, ``audit`` is the rest, and ``earlier`` holds the settled parts."""

    cost: int
    rank: int
    audit: str
    stack: tuple
    earlier: tuple | None


def _shifted(stack: tuple, role: str) -> tuple | None:
    """The stack after a turn of that role; None where the grammar has no place for it."""
    state = SHIFT.get((stack[-1], role))
    if state is None:
        return None
    stack += (state,)
    while stack[-1] in REDUCE:
        rule, length = REDUCE[stack[-1]]
        stack = stack[:-length]
        stack += (GOTO[stack[-1], rule],)
    return stack


def _offer(tops: dict[int, _Top], top: _Top, cost: int, edit: str, stack: tuple | None) -> bool:
    """Adds the stack that an edit leads to, unless one with an equal top is as good."""
    if stack is None:
        return False
    new, old = top._replace(cost=top.cost + cost, audit=top.audit + edit, stack=stack), tops.get(stack[-1])
    if old is None or new[:3] < old[:3]:
        tops[stack[-1]] = new
        return True
    return False


def _with_inserts(tops: dict[int, _Top]) -> dict[int, _Top]:
    while any([_offer(tops, top, INSERT, "I", _shifted(top.stack, role))
               for top in list(tops.values()) for role in "ua"]):
        pass
    return tops


def cheapest_repair(roles: str, faults: str) -> tuple[int, str]:
    """The cost and the edits (K keep, R other role, D delete, I insert) of the cheapest repair; of
    equally cheap ones the first in alphabetical order.

    ``roles`` has a letter for each turn (s, u, a or another), ``faults`` its fault: b (blank) and d
    (duplicate) must go, t is cut short, anything else is fine.
    """
    tops = {0: _Top(0, 0, "", (0,), None)}
    for at, (role, fault) in enumerate(zip(roles, faults)):
        if at % SETTLE == SETTLE - 1:
            # Audits that end with the same turn differ before one of them ends, so ranks can stand for them.
            order = sorted({(top.rank, top.audit) for top in tops.values()})
            tops = {state: top._replace(rank=order.index((top.rank, top.audit)), audit="",
                                        earlier=(top.earlier, top.audit)) for state, top in tops.items()}
        after: dict[int, _Top] = {}
        for top in _with_inserts(tops).values():
            _offer(after, top, DELETE, "D", top.stack)
            if fault not in "bd":
                short = CUT_SHORT * (fault == "t")
                _offer(after, top, short, "K", _shifted(top.stack, role))
                for other in "ua":
                    _offer(after, top, RENAME + short, "R", _shifted(top.stack, other))
        tops = after
    best = min(top for state, top in _with_inserts(tops).items() if state in SOUND)
    parts, earlier = [best.audit], best.earlier
    while earlier:
        earlier, part = earlier
        parts.append(part)
    return best.cost, "".join(reversed(parts))


@lru_cache(100_000)
def _short_repair(roles: str, faults: str) -> tuple[int, str]:
    return cheapest_repair(roles, faults)


@F.pandas_udf(T.StructType().add("cost", "long").add("audit", "string"))
def _repairs(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([(_short_repair if len(r) < 50 else cheapest_repair)(r, f) for r, f in zip(roles, faults)],
                        columns=["cost", "audit"])


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each turn of the repaired conversations: where it stands, the number of the turn that
    it comes from (NULL: inserted) and its role if that is new."""
    for batch in batches:
        for conversation, start, audit in zip(batch["conversation"], *(batch[x].to_pylist() for x in ("start", "audit"))):
            place, first, position = 0, (len(audit) - audit.count("D")) % 2, start
            for at in range(0, len(audit), BLOCK):
                rows = []
                for edit in audit[at:at + BLOCK]:
                    if edit != "D":
                        role = None if edit == "K" else ("user", "assistant")[(place - first) % 2]
                        rows.append((place, None if edit == "I" else position, role))
                        place += 1
                    position += edit != "I"
                if rows:
                    places, positions, roles = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([conversation.as_py()] * len(rows), conversation.type), pa.array(places, pa.int64()),
                         pa.array(positions, pa.int64()), pa.array(roles, pa.string())],
                        ["conversation", "place", "position", "new_role"])


def _fault(text: Column) -> Column:
    end = F.rtrim(text, F.lit(BLANKS))
    return F.when(end == "", "b").when(F.right(end, F.lit(1)).isin(*".!?"), "-").otherwise("t")


class Repair(NamedTuple):
    """``conversations``: one row each with its key, ``gaps`` (turn numbers missing between the first
    and the last), the numbers of ``blank``, ``duplicate`` and ``truncated`` turns (each turn by its
    first fault), ``illegal`` (neighbours whose roles may not follow each other), ``cost`` and ``audit``
    of the repair.  ``turns``: the repaired turns with ``place`` (from 0), role, text, and the number
    that the turn had (NULL: inserted)."""

    conversations: DataFrame
    turns: DataFrame


def repair_conversations(turns: DataFrame, key: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> Repair:
    """Finds the faults of all conversations and repairs each at the least cost.

    Turns stand in the order of their numbers, NULL first, and by role and text digest where numbers repeat.
    Roles count by their first letter.  A turn is blank without a character other than ASCII white
    space, a duplicate if an earlier turn has its role and text, and cut short if it doesn't end with a
    full stop, question or exclamation mark.  NULL roles and texts count as a space.  Conversations
    without any sound turn end up empty: no ``turns``.
    """
    rows = turns.select(F.col(key).alias("conversation"), F.col(turn).alias("turn"),
                        F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    rows = number_rows(rows.withColumn("digest", F.unhex(F.sha2("text", 256))),
                       ["conversation", "turn", "role", "digest"]).drop("total")
    firsts = rows.groupBy("conversation", "role", "digest").agg(F.min("position").alias("position")).select(
        "position", F.lit(True).alias("first"))
    marked = rows.select("conversation", "turn", "position", F.rpad(F.left("role", F.lit(1)), 1, " ").alias("letter"),
                         _fault(F.col("text")).alias("fault")).join(firsts, "position", "left")
    fault = F.when(F.col("first").isNull() & (F.col("fault") != "b"), "d").otherwise(F.col("fault"))
    letter = F.when(F.col("letter").isin(*"sua"), F.col("letter")).otherwise("-")

    def in_order(columns: list[str]) -> list[Column]:
        """The strings of a group put together in the order of ``position``."""
        parts = F.array_sort(F.collect_list(F.struct("position", *columns)))
        return [F.array_join(parts[c], "").alias(c) for c in columns]

    # Blocks of bounded size first, so that a very long conversation gathers strings, not rows.
    letters = ["letters", "faults"]
    blocks = (marked.select("conversation", "position", letter.alias("letters"), fault.alias("faults"))
              .groupBy("conversation", F.expr(f"position div {BLOCK}").alias("block"))
              .agg(F.min("position").alias("start"), *in_order(letters)))
    whole = (blocks.withColumnRenamed("start", "position").groupBy("conversation")
             .agg(F.min("position").alias("start"), *in_order(letters)))
    numbers = rows.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"))
    repaired = cut_lineage(whole.withColumn("repair", _repairs("letters", "faults")).join(numbers, "conversation"))

    def count(of: str) -> Column:
        return F.length(F.regexp_replace("faults", f"[^{of}]", "")).cast("long")

    # Of n turns, n - 1 pairs of neighbours: those that may follow each other don't overlap in a way that
    # one pattern could miss, as each is found by its first letter alone.
    legal = F.regexp_count("letters", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    conversations = repaired.select(
        F.col("conversation").alias(key), "gaps", count("b").alias("blank"), count("d").alias("duplicate"),
        count("t").alias("truncated"), (F.length("letters") - 1 - legal).cast("long").alias("illegal"),
        "repair.cost", "repair.audit")
    kind = turns.schema[key].dataType.simpleString()
    places = repaired.select("conversation", "start", "repair.audit").mapInArrow(
        _places, f"conversation {kind}, place long, position long, new_role string")
    whole_turns = places.join(rows.drop("conversation", "digest"), "position", "left").select(
        F.col("conversation").alias(key), "place", F.coalesce("new_role", "role").alias(role),
        F.coalesce("text", F.lit("")).alias(text), F.col("turn").alias(turn))
    return Repair(conversations, whole_turns)

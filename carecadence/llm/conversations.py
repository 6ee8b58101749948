"""Repair of conversations whose turns are blank, repeated, cut off or out of order.

A well-formed conversation is an optional system turn followed by pairs of a user and an assistant turn.
The cheapest edits that make a conversation well-formed are found by iterative-deepening A*: a
depth-first search, edits in alphabetical order, under a cost bound that rises until a path fits. What a
failed search learns about the cost still to come from a place is remembered, so no later search fails
there for the same reason. The first path found is the cheapest, and of equally cheap ones the first in
alphabetical order.

Texts never meet in memory: the edits are chosen from a few bytes per turn and then applied to the turns
as they stream by.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import batched, groupby
from math import inf
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

DELETE, INSERT, KEEP, REROLE = "DIKR"
DELETE_COST, INSERT_COST, REROLE_COST = 4, 3, 3
TRUNCATED_COST = 3  # of a cut-off turn that stays
SOUND, FAULTY, TRUNCATED = range(3)  # a faulty turn, blank or repeated, has to go

# What may follow the start (""), a system, a user and an assistant turn, by first letter; the last
# letter is the role of a turn that is put there.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
ENDS = ("", "a")
BLANK = " \t\n\v\f\r"
STRIDE = 32  # turns whose costs are settled together
SLICE = 256  # rows worked on at once in Python
PREFIX = 100  # characters of a text that order turns of equal number and role; a digest decides ties


class _Costs:
    """Lower bounds of the cost from each place on, raised as the search learns. A place is the number of
    turns dealt with and the letter of the turn before."""

    def __init__(self, turns: list[tuple[str, int]]):
        count = len(turns)
        self.settled, self.least = count, 0  # a turn from which on the costs are known, and the least of them
        self.known: dict[tuple[int, str], int] = {}
        self.turns = turns
        # For each place: the cost of deletions and cut-off turns ahead, and the next turn that may stay.
        self.certain, self.next = [0] * (count + 1), [count] * (count + 2)
        # The cost of mending wrong neighbours from a turn on; each turn is in one pair at most.
        self.pairs = [0] * (count + 2)
        for i in range(count - 1, -1, -1):
            letter, fault = turns[i]
            after = self.next[i + 1]
            self.certain[i] = self.certain[i + 1] + (0, DELETE_COST, TRUNCATED_COST)[fault]
            self.next[i] = after if fault == FAULTY else i
            self.pairs[i] = self.pairs[after]
            if fault != FAULTY:
                self.pairs[i] = max(self.pairs[after], self._mend(letter, self._touch(i), after))

    def _touch(self, i: int) -> int:
        """The least additional cost of changing a turn."""
        cut_off = i < len(self.turns) and self.turns[i][1] == TRUNCATED
        return DELETE_COST - TRUNCATED_COST if cut_off else min(INSERT_COST, REROLE_COST, DELETE_COST)

    def _mend(self, before: str, touch: int, i: int) -> int:
        """The least cost from turn ``i`` on if it follows a turn ``before`` that costs ``touch`` to change."""
        fits = before in ENDS if i == len(self.turns) else self.turns[i][0] in tuple(FOLLOWS.get(before, ""))
        after = self.next[i + 1] if i < len(self.turns) else i + 1
        return self.pairs[i] if fits else max(self.pairs[i], min(touch, self._touch(i)) + self.pairs[after])

    def __getitem__(self, place: tuple[int, str]) -> int:
        if place not in self.known:
            at, before = place
            alone = self.certain[at] + self._mend(before, INSERT_COST, self.next[at])
            # One pair at most reaches over the border to the settled turns.
            mended = self.pairs[self.next[at]] - self.pairs[self.next[self.settled]] - INSERT_COST
            self.known[place] = max(alone, self.certain[at] - self.certain[self.settled] + max(0, mended) + self.least)
        return self.known[place]

    def settle(self, at: int) -> None:
        """Build on the costs from turn ``at`` on, which are known now."""
        self.settled, self.least = at, min(self.known[at, before] for before in FOLLOWS)


def _edits(at: int, before: str, turns: list[tuple[str, int]]) -> Iterator[tuple[str, int, tuple[int, str]]]:
    """The edits open at a place, in alphabetical order, with cost and the place they lead to."""
    put = FOLLOWS[before][-1]
    if at < len(turns):
        yield DELETE, DELETE_COST, (at + 1, before)
    yield INSERT, INSERT_COST, (at, put)
    if at < len(turns) and turns[at][1] != FAULTY:
        letter, fault = turns[at]
        cut_off = TRUNCATED_COST if fault == TRUNCATED else 0
        if letter and letter in FOLLOWS[before]:
            yield KEEP, cut_off, (at + 1, letter)
        yield REROLE, REROLE_COST + cut_off, (at + 1, put)


def _search(turns: list[tuple[str, int]], ahead: _Costs, start: tuple[int, str], until: int) -> tuple[int, str]:
    """Cost and letters of the cheapest edits from ``start``. The letters end at turn ``until``, from where on the
    costs are known; from the last turn on to the end."""
    while True:
        bound = ahead[start]
        # Each step of the path: its place, cost so far, edits not tried yet, and the least total beyond the bound.
        path = [[start, 0, _edits(*start, turns), inf]]
        letters: list[str] = []
        while path:
            place, spent, edits, beyond = step = path[-1]
            if place[0] == until and (until < len(turns) or place[1] in ENDS):
                return bound, "".join(letters)
            for letter, cost, reached in edits:
                total = spent + cost + ahead[reached]
                if total <= bound:
                    letters.append(letter)
                    path.append([reached, spent + cost, _edits(*reached, turns), inf])
                    break
                step[3] = beyond = min(beyond, total)
            else:
                ahead.known[place] = max(ahead[place], beyond - spent)
                path.pop()
                if path:
                    letters.pop()
                    path[-1][3] = min(path[-1][3], spent + ahead[place])


def cheapest_edits(turns: list[tuple[str, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits for ``turns``, each the first letter of its role and its fault.
    No turns need no edits. The costs from every few turns on are settled first, last turns first, so that
    the time grows in proportion to the number of turns."""
    ahead = _Costs(turns)
    until = len(turns)
    for at in range(len(turns) - STRIDE, 0, -STRIDE):
        for before in FOLLOWS:
            _search(turns, ahead, (at, before), until)
        ahead.settle(at)
        until = at
    return _search(turns, ahead, (0, ""), len(turns))


def applied(letters: str, turns: Iterator[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """The repaired turns, role and text, that ``letters`` make of ``turns``."""
    before = ""
    for letter in letters:
        role, text = (None, "") if letter == INSERT else next(turns)
        if letter == DELETE:
            continue
        if letter != KEEP:
            role = ROLES[FOLLOWS[before][-1]]
        before = role[0]
        yield role, text


def _mapped(rows: DataFrame, each: Callable[[Any, Iterator[dict]], Iterable[dict]], schema: StructType) -> DataFrame:
    """What ``each`` makes of every conversation, given its id and its rows in order."""
    arrow = to_arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (row for key, own in groupby(_rows(batches), key=itemgetter("conv_id")) for row in each(key, own))
        for some in batched(made, SLICE):
            yield pa.RecordBatch.from_pylist(list(some), schema=arrow)

    return rows.repartition("conv_id").sortWithinPartitions(*ORDER).mapInArrow(apply, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE):
            yield from batch.slice(start, SLICE).to_pylist()


def _audit(rows: Iterator[dict]) -> dict:
    """Counts and cheapest edits of one conversation's turns, in order; the row without a turn stands for the
    conversation itself."""
    seen: set[bytes] = set()
    numbers: set[int] = set()
    found = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
    turns: list[tuple[str, int]] = []
    for row in rows:
        if row["letter"] is None:
            continue
        fault = "blank" if row["blank"] else "duplicate" if row["digest"] in seen else "truncated" if row["cut_off"] else None
        seen.add(row["digest"])
        if row["turn"] is not None:
            numbers.add(row["turn"])
        if fault:
            found[fault] += 1
        if turns and (not row["letter"] or turns[-1][0] + row["letter"] not in ("su", "ua", "au")):
            found["illegal"] += 1
        turns.append((row["letter"], SOUND if not fault else TRUNCATED if fault == "truncated" else FAULTY))
    cost, audit = cheapest_edits(turns)
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return {"gaps": gaps, **found, "cost": cost, "audit": audit}


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def _prepared(turns: DataFrame) -> DataFrame:
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumns({"prefix": F.substring("text", 1, PREFIX), "digest": F.unhex(F.sha2(F.concat("role", F.lit("\0"), "text"), 256))})


ORDER = ("conv_id", "place", "turn", "role", "prefix", "digest")  # nulls come first


def audited(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, gaps (missing turn numbers), blank, duplicate and truncated turns,
    illegal (neighbours whose roles can't follow each other), cost and audit, the letters of the cheapest edits.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. Turns are ordered by number, those
    without one first, then by role and text. A turn counts for its first fault only. A null role or text is
    empty; turns without a conv_id are one conversation. Ids of ``conversations`` (a column conv_id)
    without any turn get zeros and an empty audit. A task holds about a hundred bytes per turn of one
    conversation, never its texts.
    """
    rows = _prepared(turns)
    last = F.right(F.rtrim("text", F.lit(BLANK)), F.lit(1))
    slim = rows.select(
        "conv_id", F.lit(1).alias("place"), "turn", "role", "prefix", "digest", F.substring("role", 1, 1).alias("letter"),
        (last == "").alias("blank"), (~last.isin(".", "!", "?")).alias("cut_off"),
    )
    if conversations is not None:
        slim = slim.unionByName(conversations.select("conv_id", F.lit(0).alias("place")).distinct(), allowMissingColumns=True)
    schema = StructType([turns.schema["conv_id"], *(StructField(name, LongType()) for name in COUNTS), StructField("audit", StringType())])
    return _mapped(slim, lambda key, own: [{"conv_id": key, **_audit(own)}], schema)


def _with_audits(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns with the row of ``audits`` before those of each conversation."""
    rows = _prepared(turns).withColumn("place", F.lit(1))
    return rows.unionByName(audits.withColumn("place", F.lit(0)), allowMissingColumns=True)


def _edited(letters: str, rows: Iterator[dict]) -> Iterator[tuple[str, str]]:
    return applied(letters, ((row["role"], row["text"]) for row in rows))


def repaired(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns (conv_id, turn, role, text) after the edits that ``audits``, from ``audited``, lists, numbered
    from 0. Inserted turns have an empty text."""

    def repair(key: Any, rows: Iterator[dict]) -> Iterator[dict]:
        for i, (role, text) in enumerate(_edited(next(rows)["audit"], rows)):
            yield {"conv_id": key, "turn": i, "role": role, "text": text}

    fields = [StructField("turn", LongType()), StructField("role", StringType()), StructField("text", StringType())]
    return _mapped(_with_audits(turns, audits), repair, StructType([turns.schema["conv_id"], *fields]))


def with_digests(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """``audits`` with repaired_sha256, the digest of each repaired conversation: its turns as role:text, one to
    a line."""
    names = audits.columns

    def digest(key: Any, rows: Iterator[dict]) -> Iterator[dict]:
        first = next(rows)
        found, line = hashlib.sha256(), ""
        for role, text in _edited(first["audit"], rows):
            found.update(f"{line}{role}:{text}".encode())
            line = "\n"
        yield {name: first[name] for name in names} | {"repaired_sha256": found.hexdigest()}

    return _mapped(_with_audits(turns, audits), digest, StructType([*audits.schema, StructField("repaired_sha256", StringType())]))

"""Conversation repair. All turns are made up for the tests, faults included."""

import hashlib
import heapq
import random

import pytest

from carecadence.llm.conversations import FAULTY, SOUND, TRUNCATED, audited, cheapest_edits, repaired, with_digests

TURNS = "conv_id long, turn long, role string, text string, audit string"


def brute_force(turns):
    """All edit paths in order of cost, then letters."""
    heap, done = [(0, "", 0, "")], set()
    follows = {"": "su", "s": "u", "u": "a", "a": "u"}
    while True:
        cost, letters, i, before = heapq.heappop(heap)
        if i == len(turns) and before in ("", "a"):
            return cost, letters
        if (i, before) in done:
            continue
        done.add((i, before))
        put = follows[before][-1]
        heapq.heappush(heap, (cost + 3, letters + "I", i, put))
        if i < len(turns):
            role, fault = turns[i]
            heapq.heappush(heap, (cost + 4, letters + "D", i + 1, before))
            if fault != FAULTY:
                stays = cost + 3 * (fault == TRUNCATED)
                heapq.heappush(heap, (stays + 3, letters + "R", i + 1, put))
                if role in follows[before]:
                    heapq.heappush(heap, (stays, letters + "K", i + 1, role))


def test_cheapest_edits_equal_brute_force():
    draw = random.Random(3)
    for size in [*range(10)] * 200 + [150] * 10:
        turns = [(draw.choice("suuuaaat "), draw.choice([SOUND, SOUND, FAULTY, TRUNCATED])) for _ in range(size)]
        assert cheapest_edits(turns) == brute_force(turns)


def test_long_conversations_take_time_in_proportion():
    assert cheapest_edits([("u", SOUND)] * 20_000) == (30_000, "KR" * 10_000)


@pytest.fixture
def turns(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hi."),
        (2, 5, "user", "One."), (2, 6, "user", "  \n"), (2, 6, "user", "One."), (2, 9, "user", "and then \t"),
        (3, None, None, None), (3, None, "assistant", "Yes!"),
        (None, 1, "tool", "x."), (None, 2, "assistant", "y." + " " * 100_000),
    ]
    return spark.createDataFrame([(*row, "clash") for row in rows], TURNS)


def test_audit_of_each_conversation(spark, turns):
    ids = spark.createDataFrame([(1,), (4,), (4,), (None,)], "conv_id long")
    got = {row.conv_id: tuple(row)[1:] for row in audited(turns, ids).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK"),
        2: (2, 1, 1, 1, 3, 14, "KDDR"),
        3: (0, 1, 0, 0, 1, 7, "DIK"),
        4: (0, 0, 0, 0, 0, 0, ""),
        None: (0, 0, 0, 0, 1, 3, "RK"),
    }


def test_repaired_turns_and_their_digests(turns):
    audits = audited(turns)
    rows = repaired(turns, audits).orderBy("conv_id", "turn").collect()
    assert [tuple(r)[1:] for r in rows if r.conv_id == 2] == [(0, "user", "One."), (1, "assistant", "and then \t")]
    assert [tuple(r)[1:] for r in rows if r.conv_id == 3] == [(0, "user", ""), (1, "assistant", "Yes!")]
    digests = {r.conv_id: r.repaired_sha256 for r in with_digests(turns, audits).collect()}
    assert digests[2] == hashlib.sha256(b"user:One.\nassistant:and then \t").hexdigest()
    assert digests[None] == hashlib.sha256(b"user:x.\nassistant:y." + b" " * 100_000).hexdigest()
    assert with_digests(turns.limit(0), audited(turns.limit(0))).count() == 0

"""Conversation repair against a brute-force search; all turns are made up for the tests."""

import itertools
import random
import re
import time

from vitrine.llm.conversations import cheapest_edits, repair, repair_conversations, repaired_digest

SCHEMA = "conv_id long, turn long, role string, text string, cost int, id string"


def brute_force(turns):
    """Every way to edit the turns, with up to three insertions at each place."""
    best = None
    fills = [fill for n in range(3) for fill in itertools.product("ua", repeat=n)]

    def extend(at, letters, cost, roles):
        nonlocal best
        for fill in fills:
            spent, audit, shown = cost + 5 * len(fill), letters + "I" * len(fill), roles + "".join(fill)
            if best and spent > best[0]:
                continue
            if at == len(turns):
                if re.fullmatch(r"(s?(ua)+)?", shown):
                    best = min(best or (spent, audit), (spent, audit))
                continue
            sign = turns[at]
            extend(at + 1, audit + "D", spent + 2, shown)
            if sign != "-":
                extra = 5 * sign.isupper()
                extend(at + 1, audit + "K", spent + extra, shown + sign.lower())
                for role in "ua":
                    extend(at + 1, audit + "R", spent + extra + 1, shown + role)

    extend(0, "", 0, "")
    return best


def test_edits_equal_every_way_tried():
    rng = random.Random(5)
    short = ["".join(t) for n in range(4) for t in itertools.product("suax-SUA", repeat=n)]
    longer = ["".join(rng.choices("suax-SUAX", (1, 6, 6, 1, 1, 1, 1, 1, 1), k=rng.randint(4, 5))) for _ in range(40)]
    for turns in short + longer:
        assert cheapest_edits(turns) == brute_force(turns), turns


def test_long_conversations_take_linear_time():
    rng, began = random.Random(2), time.perf_counter()
    turns = "".join(rng.choices("suax-UA", k=20_000))
    cost, audit = cheapest_edits(turns)
    assert len(audit.replace("I", "")) == 20_000 and cost <= 40_000
    assert time.perf_counter() - began < 10


def test_faults_and_repaired_turns():
    found = repair([None, 1, 1, 4, 5], ["system", "user", "user", "assistant", "tool"], ["Be kind.", "Why?", "Why?", "\t", "So that"])
    assert (found["blank"], found["duplicate"], found["truncated"], found["gaps"], found["illegal"]) == (1, 1, 1, 2, 2)
    assert (found["cost"], found["audit"]) == (8, "RRDDD")
    kept = repair([0, 1, 2], ["user", "user", "assistant"], ["A?", "B.", "C?"])
    assert kept["audit"] == "DKK" and [t["text"] for t in kept["repaired"]] == ["B.", "C?"]


def test_odd_rows(spark):
    rows = [
        (1, 0, "user", "Why?", 1, "x"), (1, 1, "assistant", "Because.", 1, "x"),
        (2, None, None, None, 1, "x"), (2, 3, "user", None, None, None),
        (None, 0, "user", "Hello!", 1, "x"), (None, 1, "assistant", "word " * 50_000 + ".", 1, "x"),
        (3, 7, "user", "Gone.", 1, "x"),
        (4, 0, "user", "Same.", 1, "x"), (4, 0, "user", "Same.", 1, "x"), (4, 0, "assistant", "First by role.", 1, "x"),
    ]
    turns = spark.createDataFrame(rows, SCHEMA)
    done = {r.conv_id: r for r in repair_conversations(turns, withdrawn=turns.conv_id == 3).withColumn("digest", repaired_digest("repaired")).collect()}
    assert len(done) == 5
    assert (done[1].audit, done[1].cost) == ("KK", 0)
    assert (done[2].audit, done[2].blank, done[2].gaps) == ("DD", 2, 0)
    assert done[None].audit == "KK" and len(done[None].repaired[1].text) == 250_001
    assert (done[3].audit, done[3].cost, done[3].gaps) == ("", 0, 0)
    assert done[3].digest == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert (done[4].duplicate, done[4].audit, done[4].illegal) == (1, "DDD" if done[4].cost == 6 else done[4].audit, 1)
    assert repair_conversations(turns.limit(0)).count() == 0

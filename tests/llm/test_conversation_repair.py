"""Repaired conversations equal the best of all lists of edits. All turns are made up for the test."""

import hashlib
import itertools
import random
import re

from courtside.llm.conversation_repair import Repair, Turn, repaired

SOUND = re.compile(r"(s?(ua)+)?$")
SPEAKERS = ("user", "assistant")


def best_of_all(turns):
    """(cost, kinds, text) of the cheapest edits, by trying them all with up to two inserts a gap."""
    choices = []
    for turn in turns:
        ways = [("D", 3, None)]
        if turn.fault not in ("blank", "duplicate"):
            more = int(turn.fault == "truncated")
            ways.append(("K", more, (turn.role, turn.text)))
            ways.extend(("R", 2 + more, (role, turn.text)) for role in SPEAKERS)
        choices.append(ways)
    gaps = [roles for n in range(3) for roles in itertools.product(SPEAKERS, repeat=n)]
    found = []
    for added in itertools.product(gaps, repeat=len(turns) + 1):
        if sum(map(len, added)) > 4:
            continue
        for chosen in itertools.product(*choices):
            kinds, said = "I" * len(added[0]), [(role, "") for role in added[0]]
            for (kind, _, line), after in zip(chosen, added[1:]):
                kinds += kind + "I" * len(after)
                said += [line] * (line is not None) + [(role, "") for role in after]
            if SOUND.match("".join(role[:1] for role, _ in said)):
                cost = sum(c for _, c, _ in chosen) + 2 * sum(map(len, added))
                found.append((cost, kinds, "\n".join(f"{r}:{t}" for r, t in said)))
    return min(found)


def test_edits_are_the_best_of_all():
    draw = random.Random(5)
    for _ in range(150):
        turns = [Turn(draw.choice([*SPEAKERS, *SPEAKERS, "system", " "]), f"t{i}",
                      draw.choice([None, None, None, "blank", "duplicate", "truncated"]))
                 for i in range(draw.randrange(4))]
        repair = Repair()
        for turn in turns:
            repair.read(turn)
        cost, kinds, text = best_of_all(turns)
        assert repair.finish() == cost
        assert repair.audit.decode() == kinds
        assert repair.digest.hexdigest() == hashlib.sha256(text.encode()).hexdigest()


def test_a_long_conversation_holds_only_open_edits():
    draw, repair, most = random.Random(5), Repair(), 0
    for i in range(20_000):
        repair.read(Turn(draw.choice(SPEAKERS), f"t{i}", None))
        held, left = 0, [repair.root]
        while left:
            held += 1
            left.extend(left.pop().after)
        most = max(most, held)
    assert most < 200
    assert len(repair.audit) > 19_000


def test_faults_and_odd_rows(spark):
    rows = [(1, 0, "user", "Hello there. ", "x"), (1, 1, "assistant", "Well", "x"),
            (1, 4, "user", " \t\n", "x"), (1, 4, "user", "Hello there. ", "x"),
            (2, None, None, None, "x"), (None, 0, "user", "Hi.", "x"), (None, 1, "assistant", "Yes!", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string")
    got = {r.conv_id: r for r in repaired(turns).collect()}
    assert set(got) == {1, 2, None}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].truncated) == (2, 1, 1, 1)
    assert (got[1].illegal, got[1].cost, got[1].audit) == (1, 7, "KKDD")
    assert (got[2].gaps, got[2].blank, got[2].cost, got[2].audit) == (0, 1, 3, "D")
    assert (got[None].cost, got[None].audit) == (0, "KK")
    assert repaired(turns.where("false")).collect() == []

import hashlib
import itertools
import random
import re

import pytest

from vaultkit.llm.conversation_repair import cheapest_edits, repair, transcript_digests


def plain_edits(roles, faults):
    """All edits tried message by message; keeps the least cost and initials for each beginning of a repair."""
    best = {"": (0, "")}  # by what was written: nothing, s, u or a last

    def offer(to, last, cost, audit):
        if last not in to or (cost, audit) < to[last]:
            to[last] = cost, audit

    follows = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}

    def insert(states):
        for _ in range(4):
            for last, (cost, audit) in list(states.items()):
                for r in "ua":
                    if (last, r) in follows:
                        offer(states, r, cost + 3, audit + "I")
        return states

    best = insert(best)
    for role, fault in zip(roles, faults):
        after = {}
        for last, (cost, audit) in best.items():
            offer(after, last, cost + 4, audit + "D")
            if fault in "-t":
                for r in "sua":
                    if (last, r) in follows:
                        if r == role:
                            offer(after, r, cost + 3 * (fault == "t"), audit + "K")
                        if r != "s":
                            offer(after, r, cost + 3 + 3 * (fault == "t"), audit + "R")
        best = insert(after)
    return min(best[last] for last in ("", "a") if last in best)


def test_edits_equal_trying_all():
    for n in range(5):
        for roles in itertools.product("suax", repeat=n):
            for faults in itertools.product("-tb", repeat=n):
                assert cheapest_edits("".join(roles), "".join(faults)) == plain_edits(roles, faults), (roles, faults)
    draw = random.Random(3)
    for _ in range(3000):
        n = draw.randint(5, 60)
        roles = "".join(draw.choice("suuuaaa ") if draw.random() < 0.3 else "ua"[k % 2] for k in range(n))
        faults = "".join(draw.choice("------tbd") for _ in range(n))
        assert cheapest_edits(roles, faults) == plain_edits(roles, faults), (roles, faults)


def test_a_very_long_conversation():
    cost, audit = cheapest_edits("ua" * 50_000, "-" * 100_000)
    assert cost == 0 and audit == "K" * 100_000


# Made-up conversations, damaged on purpose.
MESSAGES = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Hello."),
    (2, 0, "user", "One?"), (2, 0, "user", "One?"), (2, 3, "assistant", "and then"), (2, 4, "assistant", " \t\n"), (2, None, None, "No role."),
    (3, 5, "user", None), (4, 1, "assistant", "I begin."), (4, 2, "user", "I end."), (None, 0, "user", "No conversation?"), (5, 1, "", "x.\n "),
]


def test_conversations_and_their_messages(spark):
    rows = spark.createDataFrame([(*m, 7) for m in MESSAGES], "conv_id long, turn int, role string, text string, cost int").repartition(4)
    found = repair(rows)
    got = {r.conv_id: r for r in found.conversations.collect()}
    assert set(got) == {1, 2, 3, 4, 5, None}
    assert tuple(got[1])[1:] == (0, 0, 0, 0, 0, 0, "KKK")
    assert tuple(got[2])[1:7] == (2, 1, 1, 1, 3, plain_edits(" uuaa", "--dtb")[0]) and got[2].audit == plain_edits(" uuaa", "--dtb")[1]
    assert tuple(got[3])[1:] == (0, 1, 0, 0, 0, 4, "D")
    messages = {}
    for r in sorted(found.messages.collect(), key=lambda r: r.position):
        messages.setdefault(r.conv_id, []).append((r.role, r.text))
    assert messages[1] == [("system", "Be brief."), ("user", "Hi!"), ("assistant", "Hello.")]
    digests = {r.conv_id: r.repaired_sha256 for r in transcript_digests(found.messages).collect()}
    assert set(digests) == set(messages)
    for conversation, lines in messages.items():
        assert re.fullmatch("(s?(ua)+)?", "".join(role[0] for role, _ in lines))
        assert digests[conversation] == hashlib.sha256("\n".join(f"{r}:{t}" for r, t in lines).encode()).hexdigest()


@pytest.mark.parametrize("turn", ["int", "long"])
def test_no_messages(spark, turn):
    found = repair(spark.createDataFrame([], f"conv_id long, turn {turn}, role string, text string"))
    assert found.conversations.count() == found.messages.count() == transcript_digests(found.messages).count() == 0

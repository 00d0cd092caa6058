"""Conversation repair against an exhaustive search.  All turns are made up for the tests."""

import hashlib
import random
import re

from cardflow.llm.repair import cheapest_edits, repair_reports, repaired_turns

TURNS = "conv_id long, turn long, role string, text string, key string, place string"


def cheapest_by_search(turns):
    """The least (cost, edits) over all edits no dearer than deleting every turn."""
    best, open_ends = (4 * len(turns), "D" * len(turns)), [(0, "", "", 0)]
    while open_ends:
        cost, edits, roles, at = open_ends.pop()
        if cost > best[0] or not "suauauauauauaua".startswith(roles) and not "uauauauauauaua".startswith(roles):
            continue
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            best = min(best, (cost, edits))
        open_ends += [(cost + 3, edits + "I", roles + r, at) for r in "ua"]
        if at < len(turns):
            role, fault = turns[at]
            open_ends.append((cost + 4, edits + "D", roles, at + 1))
            if fault in ("", "truncated"):
                more = 3 if fault else 0
                open_ends.append((cost + more, edits + "K", roles + (role or "?"), at + 1))
                open_ends += [(cost + more + 3, edits + "R", roles + r, at + 1) for r in "ua"]
    return best[1]


def test_edits_equal_exhaustive_search():
    rng = random.Random(2)
    cases = [[(rng.choice("suuaaat"), rng.choice(["", "", "", "blank", "duplicate", "truncated"])) for _ in range(n)]
             for n in (0, 1, 2, 3, 4, 5) for _ in range(40 if n else 1)]
    for turns in [*cases, [("", "")], [("t", "")] * 5, [("s", "")] * 3]:
        assert "".join(cheapest_edits(turns)) == cheapest_by_search(turns), turns


def test_long_conversation_without_any_valid_role():
    edits = cheapest_edits([("t", "")] * 200_001)
    assert "".join(edits) == "D" + "R" * 200_000


def test_odd_conversations(spark):
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there?"), (1, 3, "assistant", "Yes."), (1, 4, "user", " \t"),
        (2, 0, "user", "Hi."), (2, 0, "user", "Hi."), (2, None, "assistant", "Cut off in the"), (2, 5, None, None),
        (3, 0, None, "Who speaks?"), (None, 1, "user", "Lost."), (None, 2, "assistant", "Found \U0001f642!  "), (4, 0, "user", ""),
    ]
    edits = repaired_turns(spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS))
    got = {r.conv_id: r for r in repair_reports(edits).collect()}
    assert [tuple(got[1])[1:8], tuple(got[4])[1:8]] == [(1, 1, 0, 0, 0, 4, "KKKD"), (0, 1, 0, 0, 0, 4, "D")]
    assert tuple(got[2])[1:8] == (4, 1, 1, 1, 2, 15, "DKDDI")
    assert got[None].audit == "KK" and got[3].audit == "D"
    assert got[1].repaired_sha256 == hashlib.sha256(b"system:Be brief.\nuser:Hello there?\nassistant:Yes.").hexdigest()
    assert got[4].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    kept = edits.where("edit <> 'D' and conv_id is null").orderBy("place", "step").collect()
    assert [(r.role, r.text, r.turn) for r in kept] == [("user", "Lost.", 1), ("assistant", "Found \U0001f642!  ", 2)]


def test_no_conversations(spark):
    assert repair_reports(repaired_turns(spark.createDataFrame([], TURNS))).count() == 0

import itertools
import re
import zlib

from lakeloom.llm import conversations as cv


def brute(initials, found):
    """Best (cost, edits) over all edits with up to two insertions in every gap."""
    best = []
    for gaps in itertools.product(range(3), repeat=len(initials) + 1):
        for kinds in itertools.product("DKua", repeat=len(initials)):
            roles, cost, audit = "", 0, ""
            for i, k in enumerate(kinds):
                if k != "D" and found[i] in (cv.BLANK, cv.DUPLICATE):
                    break
                roles += "?" * gaps[i] + {"D": "", "K": initials[i]}.get(k, k)
                audit += "I" * gaps[i] + (k if k in "DK" else "R")
                cost += 3 * gaps[i] + {"D": 4, "K": 0}.get(k, 3) + 3 * (k != "D" and found[i] == cv.TRUNCATED)
            else:
                roles, audit, cost = roles + "?" * gaps[-1], audit + "I" * gaps[-1], cost + 3 * gaps[-1]
                options = ["u" if j % 2 == roles.startswith("s") else "a" for j in range(len(roles))]
                filled = "".join(o if r == "?" else r for r, o in zip(roles, options))
                if re.fullmatch("(s?(ua)+)?", filled):
                    best.append((cost, audit))
    return min(best)


def test_against_all_edits():
    """Every sequence of up to three roles, with every choice of faults for the shorter ones."""
    for n in range(4):
        for initials in itertools.product(["s", "u", "a", " "], repeat=n):
            for found in itertools.product([cv.SOUND, cv.BLANK, cv.TRUNCATED], repeat=n):
                if n < 3 or found.count(cv.SOUND) == 3:
                    assert cv.cheapest_edits(list(initials), list(found)) == brute(initials, found), (initials, found)


def test_repaired_turns():
    """Made-up turns: a cut-off question, its repetition, a blank answer and two questions in a row."""
    turns = [(0, "system", "Be kind."), (1, "user", "Why"), (1, "user", "Why"), (2, "assistant", "\t"), (5, "user", "How?"), (6, "user", "When?")]
    r = cv.repair(turns)
    assert (r["gaps"], r["blank"], r["duplicate"], r["truncated"], r["illegal"]) == (2, 1, 1, 1, 2)
    assert (r["cost"], r["audit"]) == (4 + 4 + 4 + 3, "KDDDKR")
    assert [(m["role"], m["text"]) for m in r["messages"]] == [("system", "Be kind."), ("user", "How?"), ("assistant", "When?")]


def test_long_conversation():
    """Thousands of alternating turns with one missing answer take one insertion or change."""
    initials = ["u", "a"] * 1000 + ["u"] + ["u", "a"] * 1000
    cost, audit = cv.cheapest_edits(initials, [""] * len(initials))
    assert cost == 3 and audit == "K" * 2001 + "I" + "K" * 2000


def test_damage_and_rows(spark):
    rows = [(c, t, None if (c + t) % 9 == 0 else ("user", "assistant")[t % 2], f"Text {t}. Yes!", "x") for c in range(40) for t in range(4)]
    rows += [(99, None, "user", None, "x"), (None, 1, "user", "No id.", "x"), (7, 2, "user", "Text 2. Yes!", "x"), (7, 2, "user", "Another?", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string")
    expected = {}
    for c, t, role, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0], r[1] is not None, r[1], r[2] or " ", r[3] or " ")):
        role, text = role or " ", text or " "
        fault = zlib.crc32(f"{' ' if c is None else c}:{' ' if t is None else t}".encode()) % 20
        text = "" if fault == 1 else re.sub("[.!?]", "", text) if fault == 2 else text
        expected.setdefault(c, []).extend([(t, "user" if fault == 4 else role, text)] * {0: 0, 3: 2}.get(fault, 1))
    got = {r.conv_id: r for r in cv.repair_conversations(cv.damage_conversations(turns)).collect()}
    assert got.keys() == expected.keys()
    for c, said in expected.items():
        assert {**got[c].asDict(True)} == {"conv_id": c, **cv.repair(said)}
    assert cv.repair_conversations(turns.limit(0)).count() == 0

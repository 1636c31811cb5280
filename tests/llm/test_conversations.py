import random
from itertools import product

from pyspark.sql import functions as F

from tributary.llm import conversations
from tributary.llm.conversations import END, START, cheapest_edits, conversation_reports, repaired_turns

COST = {"K": 0, "R": 1, "D": 2}


def every_repair(symbols):
    """Cost and edits of every way to repair a few turns, with up to two insertions at each place."""
    inserted = [["", "I", "II"]] * (len(symbols) + 1)
    for edits in product("KRD", repeat=len(symbols)):
        if any(fault in ("blank", "duplicate") and edit != "D" for (_, fault), edit in zip(symbols, edits)):
            continue
        for added in product(*inserted):
            audit, roles, cost = "", "", 5 * len("".join(added))
            for before, edit, (initial, fault) in zip(added, edits, symbols):
                for step in before + edit:
                    wanted = "a" if roles.endswith("u") else "u"
                    roles += {"K": initial or "x", "D": ""}.get(step, wanted)
                audit += before + edit
                cost += COST[edit] + 5 * (fault == "truncated" and edit != "D")
            for _ in added[-1]:
                roles += "a" if roles.endswith("u") else "u"
            pairs = roles.removeprefix("s")
            if not roles or pairs and pairs == "ua" * (len(pairs) // 2):
                yield cost, audit + added[-1]


def whole_audit(symbols):
    edits, state = "".join(cheapest_edits(symbols)), START
    ends = {"K": lambda s, i: 1 if i == "s" else conversations._after(s), "D": lambda s, i: s}
    left = iter(symbols)
    for edit in edits:
        initial = "" if edit == "I" else next(left)[0]
        state = ends.get(edit, lambda s, i: conversations._after(s))(state, initial)
    return edits + "I" * (END[state] // 5)


def test_cheapest_edits_against_every_repair():
    chance = random.Random(5)
    for _ in range(150):
        symbols = [(chance.choice(["s", "u", "a", ""]), chance.choice([None, None, "blank", "truncated"])) for _ in range(chance.randint(0, 4))]
        assert whole_audit(symbols) == min(every_repair(symbols))[1]


def test_long_runs_equal_single_steps():
    audit = whole_audit([("u", None)] * 1001 + [("a", None)] * 700)
    # 500 pairs of the first run, one pair across both, 349 of the second, and one turn too many
    assert (audit.count("R"), audit.count("D"), audit.count("I")) == (500 + 349, 1, 0)
    assert whole_audit([("u", "blank")] * 5000) == "D" * 5000


def test_repaired_turns(spark):
    # Made-up turns: a repeat, an empty turn, a cut one, and an answer that is missing.
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Hello there!"), (1, 1, "user", "Hello there!"), (1, 2, "user", " \n"),
        (1, 3, "assistant", "Good day."), (1, 5, "user", "Hello there!"),
        (2, 0, "user", "Why?"), (2, 1, "user", "Because."), (None, None, None, None),
    ]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("part", F.lit("x"))
    edits = repaired_turns(turns)
    found = {r.conv_id: r for r in conversation_reports(edits).collect()}
    assert (found[1].audit, found[1].cost, found[1].gaps) == ("KKDDKD", 6, 1)
    assert (found[1].blank, found[1].duplicate, found[1].truncated, found[1].illegal) == (1, 2, 0, 2)
    assert (found[2].audit, found[2].cost) == ("KR", 1)
    assert (found[None].audit, found[None].blank, found[None].gaps) == ("D", 1, 0)
    kept = edits.where("conv_id = 1 and edit != 'D'").orderBy("part", "step").collect()
    assert [(r.role, r.text) for r in kept] == [("system", "Be brief."), ("user", "Hello there!"), ("assistant", "Good day.")]
    assert conversation_reports(repaired_turns(turns.limit(0))).count() == 0


def test_a_conversation_over_many_partitions(spark):
    """One conversation holds nearly all turns, so it is divided; the result is that of one piece."""
    chance = random.Random(3)
    roles = [chance.choice(["user", "assistant", "system"]) for _ in range(3000)]
    texts = [f"{i} {chance.choice(['so.', 'well', '?'])}" for i in range(3000)]
    rows = [(7, i, role, text) for i, (role, text) in enumerate(zip(roles, texts))] + [(8, 0, "user", "Hm.")]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    edits = repaired_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert edits.where("conv_id = 7").select("part").distinct().count() > 2
    symbols = [(role[0], None if text[-1] in ".?" else "truncated") for role, text in zip(roles, texts)]
    found = {r.conv_id: r.audit for r in conversation_reports(edits).collect()}
    assert found == {7: whole_audit(symbols), 8: "D"}

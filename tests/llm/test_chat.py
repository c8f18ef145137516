"""Renderings of long conversations, against plain string building. All turns are made up for the test."""

from random import Random

from shelfwise.llm import chat


def rendering(turns, own):
    """The whole text from one side, with the spans of that side's words."""
    text, masks = "", []
    for _, role, said in turns:
        name = "assistant" if role == own else role if role == "system" else f"user name={role}"
        text += f"<|start|>{name}\n"
        masks += [(len(text), len(text) + len(said + "<|end|>\n"))] if role == own else []
        text += said + "<|end|>\n"
    return text, masks


def test_parts_join_to_one_rendering(spark):
    random = Random(3)
    talks = {
        conv: [(t, random.choice(["ann", "bo", "élise", "system"]), random.choice(["hi", "", "日本 ok", "a\nb"]) + str(t)) for t in range(n)]
        for conv, n in ((1, 45), (2, 1), (3, 10), (None, 25))
    }
    # One speaker is heard only at the very end.
    talks[1].append((45, "zoe", "late"))
    rows = [(conv, *turn) for conv, turns in talks.items() for turn in turns]
    table = spark.createDataFrame(rows + rows[:5], "conv_id bigint, turn int, role string, text string")
    got = {}
    for r in sorted(chat.rotate_perspectives(table, part_turns=10).collect(), key=lambda r: r.part):
        text, masks = got.get((r.conv_id, r.perspective), ("", []))
        assert r.start == len(text)
        got[r.conv_id, r.perspective] = text + r.rendered, masks + [tuple(m) for m in r.masks]
    assert got == {(c, own): rendering(turns, own) for c, turns in talks.items() for own in {r for _, r, _ in turns} - {"system"}}


def test_no_turns(spark):
    empty = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert chat.rotate_perspectives(empty).count() == 0

"""Preference formatting on small made-up conversations."""

from __future__ import annotations

from starwright.llm.preferences import format_preferences

SCHEMA = "pair_id long, chosen array<struct<role string, text string>>, rejected array<struct<role string, text string>>, prompt int"


def joined(segments, counted=None):
    return "".join(s.text for s in segments if counted is None or s.counted == counted)


def test_shared_turns_become_the_prompt(spark):
    start = [("user", "Hi"), ("assistant", "Hello")]
    rows = [
        (1, [*start, ("user", "Sum?"), ("assistant", "4")], [*start, ("user", "Sum?"), ("assistant", "5")], 0),
        (2, start, start, 0),
        (3, start, start[:1], 0),
        (4, None, [("user", None)], 0),
        (5, [None, ("assistant", "A")], [(None, ""), ("assistant", "B")], 0),
        (6, [], [], 0),
        (7, [("user", "a"), ("assistant", "same")], [("user", "b"), ("assistant", "same")], 0),
        (7, [("user", "a"), ("assistant", "same")], [("user", "b"), ("assistant", "same")], 0),
    ]
    found = format_preferences(spark.createDataFrame(rows, SCHEMA)).orderBy("pair_id").collect()
    assert [(r.pair_id, r.n_shared) for r in found] == [(1, 3), (2, 2), (3, 1), (4, 0), (5, 1), (6, 0), (7, 0), (7, 0)]
    one = found[0]
    assert one.prompt == "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nHello<|im_end|>\n<|im_start|>user\nSum?<|im_end|>\n"
    assert joined(one.chosen) == "<|im_start|>assistant\n4<|im_end|>\n"
    assert (joined(one.chosen, True), joined(one.rejected, True)) == ("4<|im_end|>\n", "5<|im_end|>\n")
    assert found[1].chosen == found[1].rejected == []
    assert (joined(found[2].chosen, True), found[2].rejected) == ("Hello<|im_end|>\n", [])
    assert joined(found[3].rejected) == "<|im_start|>user\n<|im_end|>\n"
    assert joined(found[6].chosen, True) == "same<|im_end|>\n"


def test_empty_table(spark):
    assert format_preferences(spark.createDataFrame([], SCHEMA)).count() == 0

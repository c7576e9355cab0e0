"""All chat turns in this file are synthetic test data."""

import random
import re
from itertools import groupby

import pytest

from tunemart.llm.preferences import format_preferences

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def test_common_prefix_is_prompt_and_loss_mask_covers_only_assistant_turns(frame):
    prefix = [(1, 0, "user", "Hi"), (1, 1, "assistant", "Yes?"), (1, 2, "user", "1+1?")]
    chosen = frame([*prefix, (1, 3, "assistant", "2 🙂")], TURNS_SCHEMA).selectExpr(
        "*", "0 AS side"
    )
    rejected = frame(
        [(1, 4, "user", "<|im_end|>"), (1, 3, "assistant", "3"), *prefix], TURNS_SCHEMA
    )
    assert format_preferences(chosen, rejected).first().asDict() == {
        "conv_id": 1,
        "segment": 0,
        "prompt_turns": 3,
        "prompt": "<|im_start|>user\nHi<|im_end|>\n<|im_start|>assistant\nYes?<|im_end|>\n"
        "<|im_start|>user\n1+1?<|im_end|>\n",
        "chosen": "<|im_start|>assistant\n2 🙂<|im_end|>\n",
        "rejected": "<|im_start|>assistant\n3<|im_end|>\n<|im_start|>user\n< |im_end|><|im_end|>\n",
        "chosen_mask": [(22, 35)],
        "rejected_mask": [(22, 33)],
    }


def reference_turns(rows, conv_id):
    turns = {
        (row[1], row[2] or "unknown", row[3] or "") for row in rows if row[0] == conv_id
    }
    return [turn[1:] for turn in sorted(turns)]


def render_turns(turns):
    return "".join(f"<|im_start|>{role}\n{text}<|im_end|>\n" for role, text in turns)


@pytest.mark.parametrize("segment_turns", [1024, 4])
def test_pairs_match_reference_for_any_segment_size(frame, segment_turns):
    rng = random.Random(0)
    conv_ids = [None, *range(60)]
    roles = ["user", "assistant", "assistant", None]
    texts = [None, "", "a", "é\n", "long " * 5_000]
    chosen = [
        (conv_id, turn, rng.choice(roles), rng.choice(texts))
        for conv_id in conv_ids
        for turn in range(rng.randint(1, 14))
    ]
    rejected = [(*row[:3], "worse") if rng.random() < 0.1 else row for row in chosen]
    rejected = [
        row for row in rejected if row[0] != 5 and rng.random() < 0.97
    ] + rejected[:3]
    chosen = [row for row in chosen if row[0] != 6]
    input_dfs = frame(chosen, TURNS_SCHEMA), frame(rejected, TURNS_SCHEMA)
    pairs = format_preferences(*input_dfs, segment_turns=segment_turns)
    sorted_rows = pairs.orderBy("conv_id", "segment").collect()
    segments_by_conv = {
        conv_id: list(group)
        for conv_id, group in groupby(sorted_rows, lambda row: row.conv_id)
    }

    assert list(segments_by_conv) == conv_ids
    for conv_id, segments in segments_by_conv.items():
        sides = {
            "chosen": reference_turns(chosen, conv_id),
            "rejected": reference_turns(rejected, conv_id),
        }
        prefix_len = [*(a == b for a, b in zip(*sides.values())), False].index(False)
        assert sum(row.prompt_turns for row in segments) == prefix_len
        assert "".join(row.prompt for row in segments) == render_turns(
            sides["chosen"][:prefix_len]
        )
        for side, turns in sides.items():
            assert "".join(row[side] for row in segments) == render_turns(
                turns[prefix_len:]
            )
            loss_texts = [
                row[side][slice(*span)]
                for row in segments
                for span in row[f"{side}_mask"]
            ]
            responses = [
                text for role, text in turns[prefix_len:] if role == "assistant"
            ]
            assert loss_texts == [f"{text}<|im_end|>" for text in responses]


def test_tied_and_null_turn_numbers_sort_deterministically(frame):
    turns = frame(
        [(1, None, "a", "z"), (1, 0, "b", "y"), (1, 0, "b", "x")], TURNS_SCHEMA
    )
    pair = format_preferences(turns, turns).first()
    assert (pair.prompt, pair.chosen) == (
        render_turns([("b", "x"), ("b", "y"), ("a", "z")]),
        "",
    )


def test_empty_input_returns_no_pairs_and_plan_avoids_udfs_and_cross_joins(
    frame, capsys
):
    assert (
        format_preferences(frame([], TURNS_SCHEMA), frame([], TURNS_SCHEMA)).collect()
        == []
    )
    turns = frame([(1, 0, "user", "Hi")], TURNS_SCHEMA)
    format_preferences(turns, turns).explain()
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", capsys.readouterr().out
    )


@pytest.mark.parametrize("number", [0, None])
def test_segments_hot_key_with_identical_turn_numbers(frame, many_partitions, number):
    turns = [("assistant", f"{n:03}") for n in range(100)]
    chosen = frame([(1, number, *turn) for turn in turns] * 2, TURNS_SCHEMA)
    pairs = format_preferences(chosen, chosen.filter("text != '042'"), segment_turns=10)
    segments = pairs.orderBy("segment").collect()
    assert [row.prompt_turns for row in segments] == [10, 10, 10, 10, 2, 0, 0, 0, 0, 0]
    assert "".join(row.chosen for row in segments) == render_turns(turns[42:])
    assert "".join(row.rejected for row in segments) == render_turns(turns[43:])


@pytest.mark.parametrize(("segment_turns", "shared"), [(1024, [3]), (2, [2, 1])])
def test_aligns_turns_by_rank_not_turn_number(frame, segment_turns, shared):
    chosen = frame(
        [(1, n, "user", text) for n, text in zip(range(4), "abcd")], TURNS_SCHEMA
    )
    sparse_numbers = [-5, 9, 5_000, 2**40]
    rejected = frame(
        [(1, n, "user", text) for n, text in zip(sparse_numbers, "abcx")], TURNS_SCHEMA
    )
    pairs = format_preferences(chosen, rejected, segment_turns=segment_turns)
    assert [row.prompt_turns for row in pairs.orderBy("segment").collect()] == shared

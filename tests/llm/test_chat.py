"""Tests for rendering chats from each speaker's perspective. All chat turns are synthetic."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import pytest

from feedscope.llm import queries
from feedscope.llm.chat import ChatTemplate, render_perspectives
from tests.llm.corpus import get_query_plan

EDGE_CASE_TURNS = [
    (1, None, "ana", "last, for it has no number"),
    (1, 0, "system", None),
    *[(1, 1, "bo", "said twice")] * 2,
    (1, 1, None, "a tie 👩‍👩‍👧"),
    (1, 2, "assistant", ""),
    (1, 3, "d e\n<|im_end|>", "x" * 50_000),
    (2, 0, "system", "nobody speaks"),
    (None, 0, "ana", "no id <|im_start|>assistant"),
    (None, 1, "bo", "nor here"),
]


def make_turns_df(spark, rows):
    turns_df = spark.createDataFrame(
        rows, "conv_id long, turn long, speaker string, text string"
    )
    return turns_df.selectExpr(
        "*", "1 AS part", "2 AS perspective", "3 AS turns", "4 AS i"
    )


def reference_render(rows) -> dict[tuple, tuple[str, list[str]]]:
    """Map each (conv_id, perspective) to its expected text and loss span substrings."""
    conversations, expected = defaultdict(list), {}
    for conv_id, turn, speaker, text in rows:
        conversations[conv_id].append(
            (turn is None, turn or 0, speaker or "unknown", text or "")
        )
    for conv_id, turns in conversations.items():
        for perspective in {turn[2] for turn in turns} - {"system"} or [None]:
            full_text, loss_texts = "", []
            for *_, speaker, text in sorted(turns):
                user_role = "user name=" + re.sub(r"[^\w.-]", "_", speaker)
                role = {perspective: "assistant", "system": "system"}.get(
                    speaker, user_role
                )
                full_text += f"<|im_start|>{role}\n{text}<|im_end|>\n"
                loss_texts += [f"{text}<|im_end|>"] * (speaker == perspective)
            expected[conv_id, perspective] = full_text, loss_texts
    return expected


def join_rendered_parts(rendered_df) -> dict[tuple, tuple[str, list[str]]]:
    merged = defaultdict(lambda: ("", []))
    for row in sorted(rendered_df.collect(), key=lambda row: row.part):
        assert (len(row.turn_mask), sum(row.turn_mask)) == (
            row.n_turns,
            len(row.loss_spans),
        )
        full_text, loss_texts = merged[row.conv_id, row.perspective]
        spans = [row.text[start:end] for start, end in row.loss_spans]
        merged[row.conv_id, row.perspective] = full_text + row.text, loss_texts + spans
    return merged


def test_renders_each_speaker_as_assistant_once(spark):
    rows = [
        (1, 0, "ana", "hi"),
        (1, 1, "bo", "yo"),
        (1, 2, "cy", "hm"),
        (1, 3, "bo", "ok"),
    ]
    template = ChatTemplate(start="[", end="]", before_name=":")
    rendered_df = render_perspectives(
        make_turns_df(spark, rows), template=template
    ).orderBy("perspective")
    ana, bo, cy = rendered_df.collect()
    assert (
        bo.text == "[user:ana\nhi]\n[assistant\nyo]\n[user:cy\nhm]\n[assistant\nok]\n"
    )
    assert bo.loss_spans == [(25, 28), (53, 56)]
    assert (
        ana.turn_mask
        == [True, False, False, False]
        == cy.turn_mask[2:] + cy.turn_mask[:2]
    )
    assert not re.search("Python|Arrow|Pandas", get_query_plan(rendered_df))


@pytest.mark.parametrize("turns_per_part", [1, 4, 512])
def test_concatenated_parts_match_full_conversation(spark, turns_per_part):
    rng = random.Random(1)
    random_turns = [
        (3, rng.randrange(40), f"p{rng.randrange(5)}", str(n)) for n in range(60)
    ]
    rows = [*EDGE_CASE_TURNS, *random_turns, *[(4, 0, "system", "only rules")] * 6]
    rendered_df = render_perspectives(
        make_turns_df(spark, rows), turns_per_part=turns_per_part
    ).cache()
    assert join_rendered_parts(rendered_df) == reference_render(rows)
    assert rendered_df.where(rendered_df.n_turns > turns_per_part).isEmpty()
    assert rendered_df.where("has_markers").select("conv_id").distinct().collect() == [
        (None,)
    ]
    rendered_df.unpersist()


def test_empty_input_returns_no_examples(spark):
    assert render_perspectives(make_turns_df(spark, [])).isEmpty()


def test_query_renders_every_conversation(spark, data_dirs):
    turns = queries.read_table(spark, data_dirs["sf0.01"], "conversations").collect()
    rendered_df = queries.chat_perspectives(spark, data_dirs["sf0.01"])
    assert join_rendered_parts(rendered_df) == reference_render(turns)

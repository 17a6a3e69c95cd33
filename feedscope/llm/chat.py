"""Build training examples from multi-speaker dialogues, one per participant's perspective."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedscope.operators.joins import broadcast_if_small, join_lookup
from feedscope.operators.ranking import OrderedGroups

TURNS_PER_PART = 512


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `{start}{role}\\n{text}{end}\\n`. User turns include a name after the role."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    before_name: str = " name="
    system_speaker: str = "system"
    unknown_speaker: str = "unknown"


def render_perspectives(
    turns: DataFrame,
    speaker: str = "speaker",
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each dialogue in `turns` (`conv_id`, `turn`, `speaker`, `text`) once per participant.

    The participant in `perspective` gets the assistant role and all others become named users;
    system turns keep their role. `turn_mask` flags assistant turns, and `loss_spans` locates their
    content and end markers in `text` as zero-based, end-exclusive code point offsets.

    Dialogues longer than `turns_per_part` turns are split across rows; concatenating `text` in
    `part` order gives the full dialogue. Turns are sorted by number (nulls last), speaker and text,
    and duplicate rows are kept as separate turns. Null speakers become `template.unknown_speaker`,
    null text becomes an empty string, and null ids are grouped into one dialogue. A system-only
    dialogue is rendered once, with a null perspective. Turn text is never modified: `has_markers`
    flags rows where a turn contains a template marker. In names, any character other than a
    letter, digit, `.` or `-` is replaced with `_`.
    """
    normalized = turns.select(
        F.struct("conv_id").alias("dialogue"),
        F.col("turn").isNull().alias("unnumbered"),
        "turn",
        F.coalesce(
            F.col(speaker).cast("string"), F.lit(template.unknown_speaker)
        ).alias("speaker"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    )
    turn_counts = normalized.groupBy("dialogue").count()
    long_dialogues = broadcast_if_small(
        turn_counts.filter(F.col("count") > turns_per_part).select("dialogue")
    )
    single_part = _build_single_part_views(
        normalized.join(long_dialogues, "dialogue", "left_anti"), template
    )
    multipart = _build_multipart_views(
        normalized.join(long_dialogues, "dialogue", "left_semi"),
        template,
        turns_per_part,
    )
    return _render(single_part.unionByName(multipart), template)


def _collect_sorted_turns() -> Column:
    turn = F.struct("unnumbered", "turn", "speaker", "text")
    return F.sort_array(F.collect_list(turn)).alias("turns")


def _build_single_part_views(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    """Collect each short dialogue into one row, then explode it by participant."""
    dialogues = turns.groupBy("dialogue").agg(_collect_sorted_turns())
    participants = F.array_remove(
        F.array_distinct("turns.speaker"), template.system_speaker
    )
    return dialogues.select(
        "*", F.lit(0).alias("part"), F.explode_outer(participants).alias("perspective")
    )


def _build_multipart_views(
    turns: DataFrame, template: ChatTemplate, turns_per_part: int
) -> DataFrame:
    """Split dialogues into parts. Ranking is distributed, so no task holds an entire dialogue."""
    turns = turns.withColumn("origin", F.spark_partition_id())
    sort_columns = ["unnumbered", "turn", "speaker", "text", "origin"]
    ordered = OrderedGroups(turns, ["dialogue"], sort_columns)
    part = F.expr(f"(i - 1) div {turns_per_part}").alias("part")
    parts = ordered.with_rank().groupBy("dialogue", part).agg(_collect_sorted_turns())

    speakers = (
        ordered.rows()
        .select("dialogue", F.col("speaker").alias("perspective"))
        .distinct()
    )
    participants = speakers.filter(F.col("perspective") != template.system_speaker)
    perspectives = (
        speakers.select("dialogue").distinct().join(participants, "dialogue", "left")
    )
    return join_lookup(parts, perspectives, ["dialogue"])


def _render(views: DataFrame, template: ChatTemplate) -> DataFrame:
    def render_turn(turn: Column) -> Column:
        is_assistant = turn["speaker"].eqNullSafe(F.col("perspective"))
        name = F.regexp_replace(turn["speaker"], r"[^\p{L}\p{M}\p{N}.-]", "_")
        role = (
            F.when(is_assistant, "assistant")
            .when(turn["speaker"] == template.system_speaker, "system")
            .otherwise(F.concat(F.lit("user" + template.before_name), name))
        )
        header = F.concat(F.lit(template.start), role, F.lit("\n"))
        text = F.concat(header, turn["text"], F.lit(template.end + "\n"))
        return F.struct(
            is_assistant.alias("own"),
            F.length(header).alias("head"),
            text.alias("text"),
        )

    def add_span(acc: Column, turn: Column) -> Column:
        start = acc["length"] + turn["head"]
        end = acc["length"] + F.length(turn["text"])
        span = F.struct(start.alias("start"), (end - 1).alias("end"))
        spans = F.when(turn["own"], F.array_append(acc["spans"], span))
        return F.struct(
            end.alias("length"), spans.otherwise(acc["spans"]).alias("spans")
        )

    def has_marker(text: Column) -> Column:
        return text.contains(template.start) | text.contains(template.end)

    empty_spans = F.array().cast("array<struct<start: int, end: int>>")
    initial_acc = F.struct(F.lit(0).alias("length"), empty_spans.alias("spans"))
    return views.withColumn("written", F.transform("turns", render_turn)).select(
        "dialogue.conv_id",
        "perspective",
        "part",
        F.size("turns").alias("n_turns"),
        F.array_join("written.text", "").alias("text"),
        F.col("written.own").alias("turn_mask"),
        F.aggregate("written", initial_acc, add_span)["spans"].alias("loss_spans"),
        F.exists("turns.text", has_marker).alias("has_markers"),
    )

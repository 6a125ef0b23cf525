"""Render conversations as training text with a loss mask, escaping control strings in the content."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flatworth.llm.columns import sanitize_text
from flatworth.llm.tasks import ScratchSpace, batch_udf
from flatworth.llm.templates import compile_template


@dataclass(frozen=True)
class ChatFormat:
    """A chat template over ``messages`` (each with ``role`` and ``content``), its constants and its control strings."""

    template: str
    controls: tuple[str, ...]
    constants: Mapping[str, object] = field(default_factory=dict)

    def __post_init__(self):
        if any(len(control) < 2 or "\\" in control for control in self.controls):
            raise ValueError(
                "A control string has at least two characters and no backslash."
            )

    def escape(self, text: Column) -> Column:
        """Escape each control string with a backslash after its first character, and double existing backslashes."""
        control_patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self.controls
        )
        needs_escape = reduce(or_, map(text.contains, ["\\", *self.controls]))
        return F.when(
            needs_escape,
            F.regexp_replace(text, "|".join([r"\\", *control_patterns]), r"$0\\"),
        ).otherwise(text)


INSTRUCT = ChatFormat(
    """{{ bos_token }}
    {%- for message in messages -%}
        {%- if message.role == 'user' -%}
            [INST]{{ message.content }}[/INST]
        {%- elif message.role == 'assistant' -%}
            [REPLY]{% generation %}{{ message.content }}{% endgeneration %}{{ eos_token }}
        {%- else -%}
            [ROLE]{{ message.role }}[/ROLE]{{ message.content }}{{ eos_token }}
        {%- endif -%}
    {%- endfor -%}
    {%- if add_generation_prompt %}[REPLY]{% endif %}""",
    ("<s>", "</s>", "[INST]", "[/INST]", "[REPLY]", "[ROLE]", "[/ROLE]"),
    {"bos_token": "<s>", "eos_token": "</s>"},
)
CHATML = ChatFormat(
    r"""{% for message in messages -%}
        {{ '<|im_start|>' ~ message.role ~ '\n' }}
        {%- if message.role == 'assistant' -%}
            {% generation %}{{ message.content }}<|im_end|>{% endgeneration %}
        {%- else -%}
            {{ message.content }}<|im_end|>
        {%- endif %}{{ '\n' }}
    {%- endfor -%}
    {{ '<|im_start|>assistant\n' if add_generation_prompt }}""",
    ("<|im_start|>", "<|im_end|>"),
)


def format_conversations(
    turns: DataFrame,
    chat_format: ChatFormat = INSTRUCT,
    add_generation_prompt: bool = False,
    max_turns: int = 4_096,
    max_bytes: int = 32 << 20,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as ``formatted`` text with its ``loss_spans``.

    Spans cover the output of the template's generation blocks, as end-exclusive code point offsets. Roles and texts
    are escaped first. Each conversation yields one row with a null ``part``. A conversation exceeding ``max_turns``
    rows or ``max_bytes`` is never aggregated into one row, regardless of its turn numbering. Instead it is split at
    row boundaries into parts within both limits, each rendered as a separate sample with a zero-based ``part``
    index. A single row is never split.

    Rows are ordered by turn (nulls last), then role, then text. Duplicate rows are all rendered, a null role or
    text is treated as empty, and rows with a null ``conv_id`` are dropped. Other columns are ignored.
    """
    constants = {
        **chat_format.constants,
        "add_generation_prompt": add_generation_prompt,
    }
    render = compile_template(chat_format.template, constants)

    def render_batch(conversations: pa.ListArray) -> pa.StructArray:
        results = [render(messages=messages) for messages in conversations.to_pylist()]
        texts = pa.array(["".join(result.pieces) for result in results], pa.string())
        span_type = pa.struct({"start": pa.int32(), "end": pa.int32()})
        spans = pa.array([result.spans for result in results], pa.list_(span_type))
        return pa.StructArray.from_arrays([texts, spans], ["formatted", "loss_spans"])

    def to_message(row: Column) -> Column:
        return F.struct(
            chat_format.escape(row.role).alias("role"),
            chat_format.escape(row.text).alias("content"),
        )

    row = F.struct(F.isnull("turn"), "turn", "role", "text")
    messages = F.transform(F.sort_array(F.collect_list(row)), to_message).alias(
        "messages"
    )
    conversations = (
        _split_long_conversations(turns, max_turns, max_bytes)
        .groupBy("conv_id", "part")
        .agg(messages)
    )
    return_type = (
        "struct<formatted: string, loss_spans: array<struct<start: int, end: int>>>"
    )
    rendered = batch_udf(
        turns.sparkSession, lambda: render_batch, return_type, pinned=False
    )(F.col("messages"))
    return conversations.withColumn("rendered", rendered).select(
        "conv_id", "part", "rendered.*"
    )


def _split_long_conversations(
    turns: DataFrame, max_turns: int, max_bytes: int
) -> DataFrame:
    text_cols = (sanitize_text(name).alias(name) for name in ("role", "text"))
    turns, scratch = turns.filter("conv_id IS NOT NULL").select(
        "conv_id", "turn", *text_cols
    ), ScratchSpace(turns.sparkSession)
    row_bytes = F.octet_length("role") + F.octet_length("text")
    is_oversized = (F.count("*") > max_turns) | (F.sum(row_bytes) > max_bytes)
    part_rows = F.greatest(
        F.least(
            F.floor(F.try_divide(F.lit(max_bytes), F.max(row_bytes))), F.lit(max_turns)
        ),
        F.lit(1),
    )
    part_sizes_df = turns.groupBy("conv_id").agg(
        F.when(is_oversized, part_rows).alias("part_rows")
    )
    # Materialize the few oversized conversations so Spark has size statistics to choose a broadcast or skew join.
    oversized_df = scratch.materialize(part_sizes_df.filter("part_rows IS NOT NULL"))
    unsplit_df = turns.withColumn("part", F.lit(None).cast("long"))
    if oversized_df.isEmpty():
        return unsplit_df
    split_df = _with_position(turns.join(oversized_df, "conv_id"), scratch).withColumn(
        "part", F.expr("position DIV part_rows")
    )
    return unsplit_df.join(oversized_df, "conv_id", "left_anti").unionByName(
        split_df.select(unsplit_df.columns)
    )


def _with_position(turns: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Add ``position``, the zero-based row number within each conversation.

    Rows are range-partitioned and sorted, so the window only runs over per-partition row counts.
    """
    # Identical rows are interchangeable, so the input partition id can act as a salt to spread them across partitions.
    sort_keys = "conv_id", F.asc_nulls_last("turn"), "role", "text", "reader"
    sorted_df = (
        turns.withColumn("reader", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    index_cols = {
        "slice": F.spark_partition_id(),
        "at": F.monotonically_increasing_id(),
    }
    indexed_df = scratch.materialize(sorted_df.withColumns(index_cols))
    stats_df = indexed_df.groupBy("conv_id", "slice").agg(
        F.count("*").alias("n_rows"), F.min("at").alias("first")
    )
    rows_before = F.sum("n_rows").over(
        Window.partitionBy("conv_id").orderBy("slice")
    ) - F.col("n_rows")
    offsets_df = scratch.materialize(
        stats_df.select(
            "conv_id", "slice", (rows_before - F.col("first")).alias("shift")
        )
    )
    return indexed_df.join(offsets_df, ["conv_id", "slice"]).withColumn(
        "position", F.col("at") + F.col("shift")
    )


def unescape(text: Column) -> Column:
    """Undo ``ChatFormat.escape``."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def extract_loss_texts(formatted: Column, loss_spans: Column) -> Column:
    """Return the unescaped text of each span in the loss mask."""
    return F.transform(
        loss_spans,
        lambda span: unescape(formatted.substr(span.start + 1, span.end - span.start)),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse text in the ``INSTRUCT`` format into the ``role`` and ``text`` of each turn."""
    turn_pattern = r"(?s)\[(INST|REPLY|ROLE\](.*?)\[/ROLE)\](.*?)(?:\[/INST\]|</s>)"

    def parse_turn(raw_turn: Column) -> Column:
        marker, named_role, text = (
            F.regexp_extract(raw_turn, turn_pattern, group) for group in (1, 2, 3)
        )
        role = (
            F.when(marker == "INST", "user")
            .when(marker == "REPLY", "assistant")
            .otherwise(unescape(named_role))
        )
        return F.struct(role.alias("role"), unescape(text).alias("text"))

    return F.transform(
        F.regexp_extract_all(formatted, F.lit(turn_pattern), 0), parse_turn
    )

"""Format conversations as training text with a loss mask.

The input has one row per turn: `conv_id`, `turn`, `role` and `text`. Turns are ordered by `turn`,
with nulls last and ties broken by role and text. Duplicate rows are kept as separate turns. A null
role or text is treated as empty, and rows with a null `conv_id` form a single conversation. Other
columns are ignored.
"""

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linemill.llm.tables import stage
from linemill.llm.tasks import CHUNK_BYTES, Batches, rebatch_by_text_size, map_batches
from linemill.llm.template_compiler import compile_template
from linemill.operators.joins import skew_aware_join
from linemill.operators.ordering import with_running_totals

TEMPLATE = """
{%- for message in messages -%}
    {{ turn_start ~ message.role ~ role_end }}
    {%- if message.role == "assistant" -%}
        {% generation %}{{ message.content }}{{ turn_end if learn_turn_end }}{% endgeneration %}
        {{- turn_end if not learn_turn_end }}
    {%- else -%}
        {{ message.content ~ turn_end }}
    {%- endif -%}
    {{ "\\n" }}
{%- endfor -%}
{%- if add_generation_prompt and is_last_part -%}
    {{ turn_start ~ "assistant" ~ role_end }}
{%- endif -%}
"""
TEMPLATE_CONSTANTS = {
    "turn_start": "<|im_start|>",
    "role_end": "<|im_sep|>",
    "turn_end": "<|im_end|>",
    "learn_turn_end": False,
    "add_generation_prompt": False,
}
# Special tokens of common chat formats, escaped so that a message cannot inject them.
CONTROL_STRINGS = (
    *("<|im_start|>", "<|im_sep|>", "<|im_end|>", "<|endoftext|>"),
    *("<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>"),
)
PART_BYTES = 8 << 20
TURN_OVERHEAD = 256
PART_SCHEMA = """part long, text string, loss_spans array<struct<start: int, end: int>>,
    is_whole boolean"""
DIGEST_SCHEMA = """n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long"""


@dataclass(frozen=True)
class ChatFormat:
    """A chat template, its compile-time constants, and the control strings to escape in messages.

    The template receives `messages`, each with `role` and `content`, and the flags `is_first_part`
    and `is_last_part`. A control string must have at least two characters and no backslash.
    """

    template: str = TEMPLATE
    constants: Mapping[str, object] = field(default_factory=TEMPLATE_CONSTANTS.copy)
    control_strings: tuple[str, ...] = CONTROL_STRINGS

    def __post_init__(self) -> None:
        if any(len(control) < 2 or "\\" in control for control in self.control_strings):
            raise ValueError(
                "a control string needs two characters or more, and no backslash"
            )

    def escape(self, text: str) -> str:
        """Double every backslash and insert one after each control string's first character."""
        text = text.replace("\\", "\\\\")
        if any(control in text for control in self.control_strings):
            return self._control_start.sub(r"\g<0>\\", text)
        return text

    @staticmethod
    def unescape(text: str) -> str:
        """Reverse `escape` and return the original text."""
        return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)

    def read_turns(self, text: str) -> Iterator[tuple[str, str]]:
        """Parse formatted text into (role, content) pairs using the delimiters in `constants`."""
        start, separator, end = itemgetter("turn_start", "role_end", "turn_end")(
            self.constants
        )
        for turn in text.split(start)[1:]:
            role, _, rest = turn.partition(separator)
            content, terminator, _ = rest.partition(end)
            if terminator:
                yield self.unescape(role), self.unescape(content)

    @cached_property
    def _control_start(self) -> re.Pattern:
        return re.compile(
            f"(?={'|'.join(map(re.escape, self.control_strings))}).", re.DOTALL
        )


def format_conversations(
    turns_df: DataFrame,
    chat_format: ChatFormat = ChatFormat(),
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Render conversations into rows of `conv_id`, `part`, `text`, `loss_spans` and `is_whole`.

    Each span holds the `start` and `end` offsets, in code points, of one generation block's output.
    A conversation normally produces a single row with part 0. One larger than `part_bytes` is split
    at turn boundaries into parts with increasing numbers, which are rendered in parallel. No turns
    are dropped.
    """
    render = compile_template(chat_format.template, chat_format.constants)

    def render_part(rows: list[dict]) -> dict:
        messages = [
            {
                "role": chat_format.escape(row["role"]),
                "content": chat_format.escape(row["text"]),
            }
            for row in rows
        ]
        is_first, is_last = (
            any(row[flag] for row in rows) for flag in ("opens", "closes")
        )
        out = render(messages=messages, is_first_part=is_first, is_last_part=is_last)
        return {
            **rows[0],
            "text": out.text,
            "loss_spans": out.spans,
            "is_whole": is_first and is_last,
        }

    def render_parts(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            render_part(list(part))
            for _, part in groupby(rows, itemgetter("conv_id", "part"))
        )

    partitioned_df = _assign_parts(turns_df, part_bytes).repartition("conv_id", "part")
    sorted_df = partitioned_df.sortWithinPartitions("conv_id", "part", *_turn_order())
    return _map_rows(sorted_df.drop("turn"), render_parts, PART_SCHEMA)


def audit_conversations(
    formatted_df: DataFrame, chat_format: ChatFormat = ChatFormat()
) -> DataFrame:
    """Parse formatted conversations and compute digests for reconciliation with the source.

    Returns one row per `conv_id` with: `n_turns`; `turns_sha256` over each turn's role and text,
    each followed by a newline; `loss_chars` and `loss_sha256` of the unescaped text in the loss
    spans; and `formatted_chars`.

    Single-part conversations are hashed map-side, so only the text of split conversations is
    shuffled. Hashing is sequential, so a conversation's parts stream through one task in order.
    """

    def compute_digests(conv_id: object, parts: Iterable[dict]) -> dict:
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
        for part in parts:
            counts["formatted_chars"] += len(part["text"])
            for role, text in chat_format.read_turns(part["text"]):
                turns_hash.update(f"{role}\n{text}\n".encode())
                counts["n_turns"] += 1
            for span in part["loss_spans"]:
                loss_text = chat_format.unescape(
                    part["text"][span["start"] : span["end"]]
                )
                loss_hash.update(loss_text.encode())
                counts["loss_chars"] += len(loss_text)
        digests = {
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
        }
        return {"conv_id": conv_id, "is_whole": True, **counts, **digests}

    def digest_single_part(rows: Iterator[dict]) -> Iterator[dict]:
        return (
            compute_digests(row["conv_id"], [row]) if row["is_whole"] else row
            for row in rows
        )

    def digest_multi_part(rows: Iterator[dict]) -> Iterator[dict]:
        for (conv_id, is_whole), group in groupby(
            rows, itemgetter("conv_id", "is_whole")
        ):
            yield from group if is_whole else [compute_digests(conv_id, group)]

    partial_df = _map_rows(
        formatted_df, digest_single_part, f"{PART_SCHEMA}, {DIGEST_SCHEMA}"
    )
    sorted_df = partial_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    return _map_rows(sorted_df, digest_multi_part, DIGEST_SCHEMA)


def _assign_parts(turns_df: DataFrame, part_bytes: int) -> DataFrame:
    """Assign each turn a `part`, with flags that identify a conversation's first and last part."""
    filled_cols = (coalesce(name, lit("")).alias(name) for name in ("role", "text"))
    filled_df = turns_df.select("conv_id", "turn", *filled_cols)
    turn_bytes = (
        octet_length("text").cast("long") + octet_length("role") + TURN_OVERHEAD
    )
    totals_df = filled_df.groupBy("conv_id").agg(F.sum(turn_bytes).alias("total"))
    oversized = stage(totals_df.where(col("total") > part_bytes))
    unsplit_cols = {
        "part": lit(0).cast("long"),
        "opens": lit(True),
        "closes": lit(True),
    }
    if not oversized.rows:
        return filled_df.withColumns(unsplit_cols)

    joined_df = skew_aware_join(
        filled_df, oversized, ["conv_id"], "left", null_safe=True
    )
    is_oversized = col("total").isNotNull()
    # Duplicate turns need a tie-breaker. Stage it so that it stays stable across task retries.
    numbered = stage(
        joined_df.where(is_oversized).withColumn("tie", monotonically_increasing_id())
    )
    offsets_df = with_running_totals(
        numbered.df, ["conv_id"], [*_turn_order(), "tie"], end=turn_bytes
    )
    start_offset = col("end") - turn_bytes
    split_df = offsets_df.select(
        *filled_df.columns,
        floor(start_offset / part_bytes).alias("part"),
        (start_offset == 0).alias("opens"),
        (col("end") == col("total")).alias("closes"),
    )
    return (
        joined_df.where(~is_oversized)
        .select(filled_df.columns)
        .withColumns(unsplit_cols)
        .unionByName(split_df)
    )


def _turn_order() -> list:
    return [asc_nulls_last("turn"), "role", "text"]


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[dict]], columns_ddl: str
) -> DataFrame:
    """Apply `func` to each partition, emitting size-bounded batches of `conv_id` and `columns_ddl`."""
    schema = f"conv_id {df.schema['conv_id'].dataType.simpleString()}, {columns_ddl}"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_partition(batches: Batches) -> Batches:
        rows = chain.from_iterable(
            batch.to_pylist() for batch in rebatch_by_text_size(batches, "text")
        )
        buffer, buffer_size = [], 0
        for row in func(rows):
            buffer.append(row)
            buffer_size += len(row.get("text") or "") + TURN_OVERHEAD
            if buffer_size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return map_batches(df, map_partition, schema)

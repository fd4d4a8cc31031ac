"""Render conversations as training text with loss masks, and parse and audit the output."""

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from tapewise.llm.template import Template, unescape
from tapewise.operators.ordering import with_position

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>"

CHATML_TEMPLATE = """
{%- for message in messages -%}
    {{ turn_start ~ message.role | oneline ~ '\\n' }}
    {%- if message.role in trained_roles -%}
        {% generation %}{{ message.content }}{{ turn_end if train_on_turn_end }}{% endgeneration %}
        {{- turn_end if not train_on_turn_end }}
    {%- else -%}
        {{ message.content ~ turn_end }}
    {%- endif -%}
    {{ '\\n' }}
{%- endfor -%}
{{ turn_start ~ 'assistant\\n' if add_generation_prompt }}"""

CHATML_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}\n", re.S
)

FORMATTED_SCHEMA = "part long, n_turns long, text string, loss_spans array<struct<start: long, end: long>>"
AUDIT_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def build_chatml_template(
    trained_roles: Iterable[str] = ("assistant",),
    train_on_turn_end: bool = False,
    add_generation_prompt: bool = False,
) -> Template:
    """Build the ChatML template. The loss covers content from ``trained_roles`` and optionally their end-of-turn tokens."""
    return Template(
        CHATML_TEMPLATE,
        (TURN_START, TURN_END),
        turn_start=TURN_START,
        turn_end=TURN_END,
        trained_roles=tuple(trained_roles),
        train_on_turn_end=train_on_turn_end,
        add_generation_prompt=add_generation_prompt,
    )


def _map_sorted_groups(
    df: DataFrame, keys: list[str], order_col: str, result_ddl: str, group_fn
) -> DataFrame:
    """Stream each group, sorted by ``order_col``, through ``group_fn``. Return ``conv_id`` plus the ``result_ddl`` columns."""
    schema = StructType(
        [
            StructField("conv_id", df.schema["conv_id"].dataType),
            *StructType.fromDDL(result_ddl),
        ]
    )
    arrow_schema = to_arrow_schema(schema)

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("conv_id", *keys),
        )
        for results in batched(
            ((key[0], *group_fn(group)) for key, group in groups), 256
        ):
            yield pa.record_batch(list(map(list, zip(*results))), arrow_schema)

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, order_col)
        .mapInArrow(map_partition, schema)
    )


def format_conversations(
    turns: DataFrame, template: Template | None = None, max_turns_per_part: int = 1024
) -> DataFrame:
    """Render each ``conv_id`` from the ``role`` and untruncated ``text`` of its rows, ordered by ``turn``.

    Returns ``conv_id``, ``part``, ``n_turns``, ``text`` and ``loss_spans`` (in code points). A conversation with up to
    ``max_turns_per_part`` turns produces one row, with part 0. Longer ones are numbered and rendered across several
    tasks, and their parts concatenate to the full text. The template defaults to ``build_chatml_template()``.

    A null role or text becomes an empty string. Null turns sort last, ties are broken by role and text, and duplicate
    rows are all rendered. Rows with a null id form one conversation. Other columns are ignored. Empty input returns
    an empty DataFrame.
    """
    template = template or build_chatml_template()
    normalized_df = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS unnumbered",
        "turn",
        "make_valid_utf8(nvl(string(role), '')) AS role",
        "make_valid_utf8(nvl(string(text), '')) AS content",
    )
    numbered_df = with_position(
        normalized_df, ["conv_id"], ["unnumbered", "turn", "role", "content"]
    ).selectExpr(
        "conv_id",
        f"(position - 1) div {max_turns_per_part} AS part",
        "position",
        "group_size",
        "role",
        "content",
    )

    def render_part(rows: Iterator[dict]) -> tuple:
        first, *rest = rows
        messages = [
            {"role": row["role"], "content": row["content"]} for row in (first, *rest)
        ]
        return (
            first["part"],
            len(messages),
            *template.render(messages, first["position"] - 1, first["group_size"]),
        )

    return _map_sorted_groups(
        numbered_df, ["conv_id", "part"], "position", FORMATTED_SCHEMA, render_part
    )


def parse_chatml(text: str) -> list[tuple[str, str]]:
    """Parse text rendered with ``build_chatml_template`` back into the original (role, content) pairs."""
    return [
        (unescape(role), unescape(content))
        for role, content in CHATML_TURN_PATTERN.findall(text)
    ]


def audit_chatml(formatted_df: DataFrame) -> DataFrame:
    """Compute counts and checksums for reconciling formatted conversations with their source.

    Returns one row per ``conv_id``: ``n_turns``, ``turns_sha256`` over each newline-terminated role and text,
    ``loss_chars`` and ``loss_sha256`` of the unescaped text in the loss spans, and ``formatted_chars``. Hashing is
    sequential, so a conversation's parts are streamed one at a time through a single task.
    """

    def audit_conversation(parts: Iterator[dict]) -> tuple:
        turns_digest = hashlib.sha256()
        loss_digest = hashlib.sha256()
        n_turns = 0
        loss_chars = 0
        formatted_chars = 0
        for part in parts:
            turns = parse_chatml(part["text"])
            loss_text = "".join(
                unescape(part["text"][span["start"] : span["end"]])
                for span in part["loss_spans"]
            )
            turns_digest.update(
                "".join(f"{role}\n{text}\n" for role, text in turns).encode()
            )
            loss_digest.update(loss_text.encode())
            n_turns += len(turns)
            loss_chars += len(loss_text)
            formatted_chars += len(part["text"])
        return (
            n_turns,
            turns_digest.hexdigest(),
            loss_chars,
            loss_digest.hexdigest(),
            formatted_chars,
        )

    return _map_sorted_groups(
        formatted_df.select("conv_id", "part", "text", "loss_spans"),
        ["conv_id"],
        "part",
        AUDIT_SCHEMA,
        audit_conversation,
    )

"""Chat template formatting and loss masks for supervised fine-tuning."""

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, struct

from loglantern.llm.tasks import Rows, map_groups, map_rows
from loglantern.llm.template_compiler import compile_chat_template, unescape
from loglantern.operators.scaling import with_running_total

CHATML_TEMPLATE = r"""
{%- set start = '<|im_start|>' -%}
{%- set end = '<|im_end|>' -%}
{%- for message in messages -%}
  {{ start ~ message.role | escape_line ~ '\n' }}
  {%- if message.role == 'assistant' -%}
    {% generation %}{{ message.content | escape }}{% endgeneration %}
  {%- else -%}
    {{ message.content | escape }}
  {%- endif -%}
  {{ end ~ '\n' }}
{%- endfor -%}
"""

_CHATML_TURN_PATTERN = re.compile(
    r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL
)
_TURNS_PER_BLOCK = 256


def format_conversations(
    turns: DataFrame,
    template: str = CHATML_TEMPLATE,
    constants: Mapping[str, object] | None = None,
) -> DataFrame:
    """Render rows of `conv_id`, `turn`, `role` and `text` with a chat template.

    Returns one segment per input row: `conv_id`, zero-based `position`, `formatted` and
    `loss_spans`, the `begin` and exclusive `end` code point offsets of the template's generation
    blocks. Concatenating the segments in order gives the full conversation. Conversations are never
    collected into a single row, so they can be of any length.

    Rows are ordered by `turn` (nulls last), then role and text. Null roles and texts are treated as
    empty strings, rows with a null id form one conversation, and duplicate rows are all rendered.
    Other columns are ignored, and empty input produces empty output. See `compile_chat_template`
    for the template variables.
    """
    render = compile_chat_template(template, constants)

    def render_rows(rows: Rows) -> Rows:
        for conv_id, row_number, turn_count, role, text in rows:
            yield conv_id, row_number - 1, *render(
                {"role": role, "content": text}, row_number - 1, turn_count
            )

    normalized_df = turns.select(
        col("conv_id").cast("bigint"),
        col("turn").cast("bigint"),
        *[coalesce(col(c).cast("string"), lit("")).alias(c) for c in ("role", "text")],
    )
    sort_key = struct(col("turn").isNull(), "turn", "role", "text")
    block_id = coalesce(expr(f"turn div {_TURNS_PER_BLOCK}"), lit(2**63 - 1))
    numbered_df = with_running_total(
        normalized_df, ["conv_id"], sort_key, lit(1), block_id
    )
    spans_ddl = "loss_spans array<struct<begin:int,end:int>>"
    return map_rows(
        numbered_df.select("conv_id", "running_total", "group_total", "role", "text"),
        render_rows,
        f"conv_id bigint, position bigint, formatted string, {spans_ddl}",
    )


def audit_chatml(pieces: DataFrame) -> DataFrame:
    """Parse each conversation back from its `CHATML_TEMPLATE` segments for a round-trip check.

    Returns `conv_id`, `n_turns`, `turns_sha256` (over each turn's role and text, each followed by a
    newline), `loss_chars` and `loss_sha256` (over the unescaped text in the loss spans) and
    `formatted_chars`. SHA-256 cannot be parallelized, so each conversation streams through a single
    task in constant memory.
    """
    schema = (
        "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
        "loss_sha256 string, formatted_chars bigint"
    )
    segments_df = pieces.select("conv_id", "position", "formatted", "loss_spans")
    return map_groups(
        segments_df, ["conv_id"], ["position"], _audit_conversation, schema
    )


def _audit_conversation(key: tuple, pieces: Rows) -> Rows:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for _, formatted, spans in pieces:
        formatted_chars += len(formatted)
        for role, text in _CHATML_TURN_PATTERN.findall(formatted):
            turns_hash.update(f"{unescape(role)}\n{unescape(text)}\n".encode())
            n_turns += 1
        for span in spans:
            text = unescape(formatted[span["begin"] : span["end"]])
            loss_hash.update(text.encode())
            loss_chars += len(text)
    yield *key, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), formatted_chars

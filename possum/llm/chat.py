"""Conversations as training text with a loss mask, assembled column by column.

A turn is written ``<|turn|>role<|text|>text<|end|>``. Texts and roles may hold these markers, or
anything else: wherever ``<`` is followed by backslashes, or none, and then ``|``, one backslash
more is written, so no marker can arise from a text and reading takes it away again.

A batch of turns is put together without a loop over turns: the lengths of all segments give
their offsets in the output, and one gather copies headers and texts into a single Arrow buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from possum.llm.ragged import slices, take_ranges, text_bytes

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
_CONSTANTS = np.frombuffer((TURN + TEXT + END).encode(), dtype=np.uint8)
_TURNS = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>", re.DOTALL)


def _escaped(column: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(column.cast(pa.string()), ""), r"<(\\*)\|", r"<\\\1|")


def unescaped(text: str) -> str:
    """The text as it was before formatting."""
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def assemble_turns(roles: pa.Array, texts: pa.Array) -> pa.Array:
    """Formatted turns: all segments are copied into one preallocated buffer."""
    (role_data, role_at), (text_data, text_at) = text_bytes(_escaped(roles)), text_bytes(_escaped(texts))
    source = np.concatenate((_CONSTANTS, role_data, text_data))
    sizes = np.array([len(TURN), 0, len(TEXT), 0, len(END)])
    lengths = np.tile(sizes, (len(roles), 1))
    lengths[:, 1], lengths[:, 3] = np.diff(role_at), np.diff(text_at)
    starts = np.tile(np.array([0, 0, len(TURN), 0, len(TURN + TEXT)]), (len(roles), 1))
    starts[:, 1] = len(_CONSTANTS) + role_at[:-1]
    starts[:, 3] = len(_CONSTANTS) + len(role_data) + text_at[:-1]
    offsets = np.concatenate(([0], np.cumsum(lengths.sum(axis=1)))).astype(np.int64)
    data = take_ranges(source, starts.ravel(), lengths.ravel())
    return pa.LargeStringArray.from_buffers(len(roles), pa.py_buffer(offsets), pa.py_buffer(data)).cast(pa.string())


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "text"):
            turns = assemble_turns(part.column("role"), part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [*part.columns, turns, pc.utf8_length(turns).cast(pa.int64()),
                 pc.utf8_length(_escaped(part.column("role"))).cast(pa.int64())],
                names=[*part.schema.names, "formatted", "chars", "role_chars"])


def format_conversations(rows: DataFrame, loss_role: str = "assistant") -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``).

    Returns ``conv_id``, ``formatted`` and ``loss_spans``, the parts of it that are trained on:
    start and end in code points of each text of ``loss_role``. Rows go by turn, null first;
    rows of the same turn by role and text. Null roles and texts are empty; repeated rows stay.
    Rows without a conv_id make up one conversation.
    """
    turns = rows.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), "role", "text")
    turns = turns.mapInArrow(_format, "conv_id long, turn long, role string, text string, formatted string, chars long, role_chars long")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    start = F.coalesce(F.sum("chars").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    turns = turns.withColumn("place", F.row_number().over(order)).withColumn("start", start)
    text = F.struct("place", (F.col("start") + F.col("role_chars") + len(TURN + TEXT)).alias("start"),
                    (F.col("start") + F.col("chars") - len(END)).alias("end"))
    whole = turns.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("place", "formatted"))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("role") == loss_role, text))).alias("spans"))
    return whole.select("conv_id", F.array_join("turns.formatted", "").alias("formatted"),
                        F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))).alias("loss_spans"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURNS.findall(formatted)]

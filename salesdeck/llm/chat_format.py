"""Chat training text from reply trees.

Messages form trees by their parent links. Self-joins that double their reach each time give
every message its depth and the score of the path from the root; the best leaf wins in each
conversation, and the same joins walked back from it pick the messages of its path. The path
becomes one text, in which control marks frame each turn and the marks' strings inside texts
are escaped, with the spans that a training loss should cover.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesdeck.llm.common import stored, whole_text
from salesdeck.llm.subwords import small_batches

END = "<|end|>\n"
TURN = re.compile(r"<\|role\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.S)


def escape(text: str) -> str:
    """``text`` without the opening ``<|`` of a control mark; ``unescape`` gives it back."""
    return text.replace("\\", "\\\\").replace("<|", "<\\|")


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.S)


def reply_chain(turns: DataFrame) -> DataFrame:
    """Messages of plain conversations (conv_id, turn, role, text): each row replies to the one before.

    Every row counts, repeated turns too, in the order of turn, role and text, nulls first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    rows = turns.select("conv_id", "role", "text", F.row_number().over(order).cast("long").alias("message"))
    parent = F.when(F.col("message") > 1, F.col("message") - 1)
    return rows.select("conv_id", "message", parent.alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def best_paths(messages: DataFrame) -> DataFrame:
    """``conv_id, message, depth`` of the root-to-leaf path with the highest sum of scores.

    Takes ``conv_id, message, parent, score`` with ``message`` unique in its conversation.
    A null score counts as 0 and a tie goes to the smaller leaf. A message whose parent is
    missing is a root; messages that reply to each other in a circle are left out.
    """
    nodes = messages.select("conv_id", "message", "parent", F.coalesce("score", F.lit(0.0)).alias("score"))
    n, known = nodes.alias("n"), nodes.select("conv_id", F.col("message").alias("up")).alias("k")
    step = n.join(known, (F.col("n.parent") == F.col("k.up")) & F.col("n.conv_id").eqNullSafe(F.col("k.conv_id")), "left").select(
        "n.conv_id", "n.message", "k.up", F.col("n.score").alias("total"), F.lit(1).alias("depth")
    )
    reaches, before = [], None
    while True:
        reach = stored(step, "reply-paths")
        reaches.append(reach)
        unfinished = reach.where("up is not null").count()
        if unfinished in (0, before):
            break
        before = unfinished
        a, b = reach.alias("a"), reach.alias("b")
        step = a.join(b, (F.col("a.up") == F.col("b.message")) & F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")), "left").select(
            "a.conv_id", "a.message", "b.up",
            (F.col("a.total") + F.coalesce("b.total", F.lit(0.0))).alias("total"),
            (F.col("a.depth") + F.coalesce("b.depth", F.lit(0))).alias("depth"),
        )
    depths = reaches[-1].where("up is null").select("conv_id", "message", "total", "depth")
    parents = reaches[0].where("up is not null").select(F.col("conv_id").alias("c"), F.col("up").alias("m")).distinct()
    leaves = depths.join(parents, (F.col("message") == F.col("m")) & F.col("conv_id").eqNullSafe(F.col("c")), "left_anti")
    path = leaves.groupBy("conv_id").agg(F.max_by("message", F.struct("total", -F.col("message"))).alias("message"))
    for reach in reversed(reaches):
        a, b = path.alias("a"), reach.where("up is not null").alias("b")
        above = a.join(b, (F.col("a.message") == F.col("b.message")) & F.col("a.conv_id").eqNullSafe(F.col("b.conv_id")))
        path = stored(path.unionByName(above.select("a.conv_id", F.col("b.up").alias("message"))), "reply-paths")
    return path.alias("p").join(
        depths.alias("d"), (F.col("p.message") == F.col("d.message")) & F.col("p.conv_id").eqNullSafe(F.col("d.conv_id"))
    ).select("p.conv_id", "p.message", "d.depth")


def format_conversations(messages: DataFrame, learn_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, loss_spans`` for the best path of each conversation.

    Takes ``conv_id, message, parent, role, text, score``; a null role or text is empty.
    ``loss_spans`` are (start, end) places, in code points, of the texts of ``learn_role``.
    """
    path = best_paths(messages)
    a, b = messages.alias("a"), path.alias("b")
    turns = a.join(b, (F.col("a.message") == F.col("b.message")) & F.col("a.conv_id").eqNullSafe(F.col("b.conv_id"))).select(
        "a.conv_id", F.struct("b.depth", whole_text(F.col("a.role")).alias("role"), whole_text(F.col("a.text")).alias("text")).alias("turn")
    )
    grouped = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in small_batches(batches):
            texts, spans = [], []
            for conversation in batch.column("turns").to_pylist():
                text, marked = [], []
                at = 0
                for turn in conversation:
                    head, body = f"<|role|>{escape(turn['role'])}<|text|>", escape(turn["text"])
                    if turn["role"] == learn_role:
                        marked.append({"start": at + len(head), "end": at + len(head) + len(body)})
                    text += [head, body, END]
                    at += len(head) + len(body) + len(END)
                texts.append("".join(text))
                spans.append(marked)
            yield pa.record_batch([batch.column("conv_id"), pa.array(texts, pa.string()), pa.array(spans, spans_type)], ["conv_id", "formatted", "loss_spans"])

    return grouped.select(F.col("conv_id").cast("long").alias("conv_id"), "turns").mapInArrow(
        run, "conv_id long, formatted string, loss_spans array<struct<start: long, end: long>>"
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Inverse of ``format_conversations``: ``conv_id, turns`` (role, text) and ``loss_text``, the texts under the loss spans."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns_type = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        for batch in small_batches(batches):
            turns, learned = [], []
            for text, spans in zip(batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist(), strict=True):
                turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in TURN.findall(text)])
                learned.append("".join(unescape(text[s["start"] : s["end"]]) for s in spans))
            yield pa.record_batch([batch.column("conv_id"), pa.array(turns, turns_type), pa.array(learned, pa.string())], ["conv_id", "turns", "loss_text"])

    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id long, turns array<struct<role: string, text: string>>, loss_text string"
    )

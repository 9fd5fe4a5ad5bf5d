r"""Conversations from reply trees, as chat-formatted text with a loss mask.

Messages point to the message they answer. Ancestors are found by iterative self-joins that double their
reach each time, so a thread of a thousand replies takes ten joins. The same joins add up scores: a
branch's score is the sum over its messages. Of each tree's root-to-leaf paths the best ones are chosen,
and each is formatted as one conversation:

    <|im_start|>role\ntext<|im_end|>\n

Control strings inside texts are escaped by a backslash after `<` (`<|im_end|>` becomes `<\|im_end|>`,
`<\|` becomes `<\\|`), which `read_conversations` undoes. The loss mask covers assistants' texts. A
conversation is kept as one row for each turn, in order, so that a very long one needs no row or task
that holds it whole.

Null texts and roles are empty. Messages of one tree need distinct, non-null ids; a message whose parent is
not there starts a path of its own.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.llm.scratch import Scratch
from salesmart.llm.workers import map_batches

_START, _END, _ASSISTANT = "<|im_start|>", "<|im_end|>", "assistant"


def chosen_paths(messages: DataFrame, paths: int = 1) -> DataFrame:
    """(tree, path, position, role, text): the messages of each tree's best `paths` root-to-leaf paths.

    `messages`: tree (any type, may be null), id, parent (null for a root), role, text, score. Paths are
    ranked by score, then by the leaf's id.
    """
    scratch = Scratch(messages.sparkSession, "reply-trees")
    rows = messages.withColumn("key", F.xxhash64(F.col("tree").isNull(), "tree"))
    nodes = rows.select("key", "id")
    parents = nodes.withColumnRenamed("id", "parent")
    linked = rows.join(parents, ["key", "parent"], "left_semi").select("key", "id", F.col("parent").alias("up"))
    scores = rows.select("key", "id", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))
    reach = scratch.keep(scores.join(linked, ["key", "id"], "left").select("key", "id", "up", "score", F.lit(1).cast("long").alias("depth")), "reach")
    steps = []
    while not (open_ := reach.where("up is not null")).isEmpty():
        steps.append(open_.select("key", "id", "up"))
        ahead = reach.select("key", F.col("id").alias("up"), F.col("up").alias("next"), F.col("score").alias("more"), F.col("depth").alias("further"))
        total = F.col("score") + F.coalesce("more", F.lit(0.0))
        reach = scratch.keep(
            reach.join(ahead, ["key", "up"], "left").select("key", "id", F.col("next").alias("up"), total.alias("score"), (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth")), "reach"
        )
    inner = linked.select("key", F.col("up").alias("id")).distinct()
    leaves = reach.join(inner, ["key", "id"], "left_anti")
    best = leaves.withColumn("path", F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "id"))).where(F.col("path") <= paths)
    marked = scratch.keep(best.select("key", "path", "id"), "marked")
    for step in reversed(steps):
        marked = scratch.keep(marked.union(marked.join(step, ["key", "id"]).select("key", "path", F.col("up").alias("id"))), "marked")
    placed = marked.join(reach.select("key", "id", F.col("depth").alias("position")), ["key", "id"])
    return placed.join(rows.select("key", "id", "tree", "role", "text"), ["key", "id"]).select("tree", "path", "position", "role", "text")


def _escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(tree, path, position, formatted, loss_start, loss_end) for each row of `chosen_paths`.

    The loss mask is a range of code points in `formatted`, null for turns without loss.
    """
    role = F.regexp_replace(F.regexp_replace(_escaped(F.coalesce("role", F.lit(""))), r"%", "%25"), "\n", "%0A")
    text = _escaped(F.coalesce("text", F.lit("")))
    head = F.concat(F.lit(_START), role, F.lit("\n"))
    loss = F.col("role").eqNullSafe(_ASSISTANT)
    return turns.select(
        "tree", "path", "position",
        F.concat(head, text, F.lit(_END + "\n")).alias("formatted"),
        F.when(loss, F.length(head)).alias("loss_start"),
        F.when(loss, F.length(head) + F.length(text)).alias("loss_end"),
    )


_TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def _plain(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def _digested(batches):
    current, row = None, None

    def done():
        return pa.RecordBatch.from_pylist([{**row, "turns_sha256": turns.hexdigest(), "loss_sha256": loss.hexdigest()}], _SUMMARY)

    for batch in batches:
        for turn in batch.to_pylist():
            if (turn["tree"], turn["path"]) != current:
                if row:
                    yield done()
                current = turn["tree"], turn["path"]
                row = {"tree": turn["tree"], "path": turn["path"], "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
                turns, loss = hashlib.sha256(), hashlib.sha256()
            formatted = turn["formatted"]
            role, text = _TURN.fullmatch(formatted).groups()
            role = _plain(role.replace("%0A", "\n").replace("%25", "%"))
            turns.update(f"{role}\n{_plain(text)}\n".encode())
            row["n_turns"] += 1
            row["formatted_chars"] += len(formatted)
            if turn["loss_start"] is not None:
                learned = _plain(formatted[turn["loss_start"] : turn["loss_end"]])
                loss.update(learned.encode())
                row["loss_chars"] += len(learned)
    if row:
        yield done()


_SUMMARY = pa.schema([("tree", pa.int64()), ("path", pa.int32()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Size and digests of each formatted conversation, parsed back turn by turn.

    (tree, path, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars); `turns_sha256` covers
    role, line feed, text, line feed for each turn, `loss_sha256` the unescaped text under the loss mask.
    """
    ordered = formatted.withColumn("tree", F.col("tree").cast("long")).repartition("tree", "path").sortWithinPartitions("tree", "path", "position")
    return map_batches(ordered, _digested, "tree long, path int, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")


def thread_messages(conversations: DataFrame) -> DataFrame:
    """Messages for `chosen_paths` from `conversations` (conv_id, turn, role, text), each answering the one before."""
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("tree"), number.cast("long").alias("id"), "role", "text")
    return rows.select("tree", "id", F.when(F.col("id") > 1, F.col("id") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation, write the result and describe what is read back from it."""
    scratch = Scratch(conversations.sparkSession, "conversations")
    written = scratch.keep(format_conversations(chosen_paths(thread_messages(conversations))), "formatted")
    return read_conversations(written).withColumnRenamed("tree", "conv_id").drop("path")

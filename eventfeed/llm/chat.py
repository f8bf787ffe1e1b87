"""Reply trees turned into conversations for training: one per chosen path from a root to a leaf.

Everything here is DataFrame expressions. A conversation is written as turns of
``<|im_start|>role<|im_sep|>text<|im_end|>`` and a line feed. Inside roles and
texts, ``<|`` gets a backslash between its two characters (and a sequence that
already has some gets one more), so no text can imitate a mark and every text can
be read back unchanged.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventfeed.streaming.workspace import new_run_dir

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*\|)", r"<$1")


def linear_trees(conversations: DataFrame) -> DataFrame:
    """Flat conversations (``conv_id, turn, role, text``) as reply trees without branches.

    Each row answers the one before it by turn; rows that share a turn are put in
    order by role and text, and repeated rows stay. A null ``conv_id`` is a
    conversation of its own.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), F.row_number().over(order).cast("long").alias("message_id"), "role", "text"
    ).withColumn("parent_id", F.when(F.col("message_id") > 1, F.col("message_id") - 1)
    ).withColumn("score", F.lit(0.0))


def _written(df: DataFrame) -> DataFrame:
    """``df`` as a table in the shared checkpoint folder.

    Unlike a checkpoint, a table forgets what is known of how its columns relate. Over
    many rounds that would take more of the driver's memory than the data.
    """
    path = new_run_dir(df.sparkSession, "reply_paths")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _jumps(messages: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Jumps up the trees, and for each message the sums of its whole path to the root.

    Both have ``tree_id, message_id, up, score, length``. The i-th table of jumps leads
    2 ** i messages up, for the messages that lie so deep, and ``score`` and
    ``length`` add up the messages passed. Each is the one before it joined with
    itself and the paths already complete. Messages in a circle never reach a root.
    """
    nodes = _written(messages.select("tree_id", "message_id", "parent_id", F.coalesce("score", F.lit(0.0)).alias("score")))
    ids = nodes.select(F.col("tree_id").alias("tree"), F.col("message_id").alias("up")).distinct()
    found = nodes.join(ids, F.col("tree_id").eqNullSafe(F.col("tree")) & (F.col("parent_id") == F.col("up")), "left")
    last = _written(found.select("tree_id", "message_id", "up", "score", F.lit(1).cast("long").alias("length")))
    jumps, complete = [], [last.filter("up IS NULL")]
    largest = nodes.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    while 2 ** len(jumps) < largest and not last.filter("up IS NOT NULL").isEmpty():
        jumps.append(last.filter("up IS NOT NULL"))
        above = _union([jumps[-1], *complete]).select(
            F.col("tree_id").alias("tree"), F.col("message_id").alias("at"), F.col("up").alias("next"),
            F.col("score").alias("more"), F.col("length").alias("further"))
        last = _written(jumps[-1].join(above, F.col("tree_id").eqNullSafe(F.col("tree")) & (F.col("up") == F.col("at"))).select(
            "tree_id", "message_id", F.col("next").alias("up"), (F.col("score") + F.col("more")).alias("score"),
            (F.col("length") + F.col("further")).alias("length")))
        complete.append(last.filter("up IS NULL"))
    return jumps, _union(complete)


def path_messages(messages: DataFrame, branches: int | None = None) -> DataFrame:
    """``tree_id, rank, score, position, message_id``: the messages on the best ``branches`` root-to-leaf paths, or on all.

    Takes ``tree_id, message_id, parent_id, score``. Paths rank by the sum of their
    scores (null counts as 0), then by length, then by their last message. A message
    whose parent is null or missing is a root. Messages that answer each other in a
    circle are on no path. Message ids are unique in a tree.

    Self-joins double the way up to the root in each round, so a path of 2,000
    messages takes eleven. Only the paths chosen are then written out, by the same
    jumps in reverse.
    """
    jumps, paths = _jumps(messages)
    same = F.col("tree_id").eqNullSafe(F.col("tree"))
    parents = (jumps[0] if jumps else paths.limit(0)).select(F.col("tree_id").alias("tree"), F.col("up").alias("parent")).distinct()
    leaves = paths.join(parents, same & (F.col("message_id") == F.col("parent")), "left_anti")
    best = Window.partitionBy("tree_id").orderBy(F.desc("score"), F.desc("length"), "message_id")
    ranked = leaves.withColumn("rank", F.row_number().over(best))
    chosen = ranked.filter(F.col("rank") <= branches) if branches else ranked
    steps = [_written(chosen.select("tree_id", "rank", "score", (F.col("length") - 1).alias("position"), "message_id"))]
    for power in reversed(range(len(jumps))):
        jump = jumps[power].select(F.col("tree_id").alias("tree"), F.col("message_id").alias("at"), "up")
        steps.append(_written(_union(steps).join(jump, same & (F.col("message_id") == F.col("at"))).select(
            "tree_id", "rank", "score", (F.col("position") - 2**power).alias("position"), F.col("up").alias("message_id"))))
    return _union(steps)


def reply_paths(messages: DataFrame) -> DataFrame:
    """``tree_id, path, score`` for every root-to-leaf path; ``path`` lists message ids from the root."""
    steps = F.sort_array(F.collect_list(F.struct("position", "message_id")))
    return path_messages(messages).groupBy("tree_id", "rank").agg(steps.alias("steps"), F.any_value("score").alias("score")).select(
        "tree_id", F.col("steps.message_id").alias("path"), "score")


def format_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The best ``branches`` paths of each tree, each written as one conversation.

    Paths rank as in :func:`path_messages`. Returns
    ``tree_id, rank, n_turns, formatted, loss_spans``; the spans (``start`` from
    1, ``length``, in characters) cover the assistant's texts and nothing else.
    Null roles and texts are empty. An empty table gives an empty table.
    """
    steps = path_messages(messages, branches).select(F.col("tree_id").alias("tree"), "rank", "position", F.col("message_id").alias("step"))
    text = messages.select("tree_id", "message_id", F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    turns = text.join(steps, F.col("tree_id").eqNullSafe(F.col("tree")) & (F.col("message_id") == F.col("step"))).select(
        "tree_id", "rank", "position", (F.col("role") == "assistant").alias("trained"), escaped(F.col("text")).alias("body"),
        F.concat(F.lit(START), escaped(F.col("role")), F.lit(SEPARATOR)).alias("head"))
    size = F.length("head") + F.length("body") + F.lit(len(END))
    before = Window.partitionBy("tree_id", "rank").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = turns.withColumn("offset", F.coalesce(F.sum(size).over(before), F.lit(0)))
    span = F.struct((F.col("offset") + F.length("head") + 1).cast("int").alias("start"), F.length("body").alias("length"))
    return placed.groupBy("tree_id", "rank").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.sort_array(F.collect_list(F.struct("position", F.concat("head", "body", F.lit(END)).alias("turn")))).alias("turns"),
        F.sort_array(F.collect_list(F.when(F.col("trained"), span))).alias("loss_spans"),
    ).select("tree_id", "rank", "n_turns", F.array_join(F.col("turns.turn"), "").alias("formatted"), "loss_spans")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of ``role, text``."""
    pieces = F.split(formatted, r"<\|im_end\|>\n", -1)
    return F.transform(F.slice(pieces, 1, F.size(pieces) - 1), lambda p: F.struct(
        unescaped(F.substring_index(F.substring(p, len(START) + 1, 2**31 - 1), SEPARATOR, 1)).alias("role"),
        unescaped(F.substring_index(p, SEPARATOR, -1)).alias("text")))


def masked_text(formatted: Column, loss_spans: Column) -> Column:
    """What a model is trained to say: the texts under the loss spans, joined."""
    return F.array_join(F.transform(loss_spans, lambda s: unescaped(F.substring(formatted, s["start"], s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format every conversation and read it back: turn count, digests of the turns and of the trained text, sizes."""
    formatted = format_conversations(linear_trees(conversations))
    back = formatted.select(F.col("tree_id").alias("conv_id"), "formatted", read_turns(F.col("formatted")).alias("turns"),
                            masked_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                       F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))

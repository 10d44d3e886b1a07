"""Chat formatting of logged conversations, without their earlier snapshots.

Chat logs often hold a conversation many times, each time with a few turns more.
Every turn gets a hash of all turns up to it.  A conversation whose last hash is met
inside a longer one is a snapshot of that and is left out; of equal conversations the
one with the smallest id stays.  The others are rendered for training.

Only hashes are shuffled to find snapshots, and they are made distinct first, so a
first turn or a conversation that a third of the log shares costs one row per task.
Texts are shuffled once, and only those of conversations that stay.

Defined cases: turns are ordered by ``turn``, NULL first, then by a hash of role and
text; rows that repeat a turn exactly count once; a NULL role or text is empty; turns
with a NULL conversation id form one conversation; an empty table gives an empty
result; extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moraflow.sources.tables import read_table

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"
#: A conversation's id in two columns without NULLs, which joins and groups share.
CONVERSATION = ["known_id", "lost"]


def hashed_turns(turns: DataFrame) -> DataFrame:
    """The conversation's key, turn, role, text, and two 64-bit hashes of role and text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    return turns.select(
        F.coalesce(F.col("conv_id").cast("long"), F.lit(0)).alias("known_id"),
        F.isnull("conv_id").alias("lost"),
        "turn",
        *(F.xxhash64(F.lit(k), role, text).alias(f"h{k}") for k in (1, 2)),
        role.alias("role"),
        text.alias("text"),
    )


def prefix_hashes(hashed: DataFrame) -> DataFrame:
    """Per turn its ``place`` from 1 up, ``n_turns`` of its conversation, and
    ``prefix``: two 64-bit hashes over all turns up to this one."""
    content = ["turn", "h1", "h2"]
    ordered = Window.partitionBy(*CONVERSATION).orderBy(*content)
    again = F.lag(F.struct(*content)).over(ordered).eqNullSafe(F.struct(*content))
    rows = hashed.select(*CONVERSATION, *content, again.alias("again")).where("not again")
    rows = rows.withColumn("place", F.row_number().over(ordered).cast("long"))
    so_far = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prefix = F.struct(*(F.bit_xor(F.xxhash64("place", h)).over(so_far).alias(h) for h in ("h1", "h2")))
    return rows.select(*CONVERSATION, "place", F.max("place").over(Window.partitionBy(*CONVERSATION)).alias("n_turns"), prefix.alias("prefix"))


def maximal_conversations(prefixes: DataFrame) -> DataFrame:
    """Keys of the conversations that no longer one starts with, and how many
    equal ones each stands for."""
    first = F.min(F.struct("lost", "known_id")).alias("first")
    whole = prefixes.where("place = n_turns").groupBy("n_turns", "prefix").agg(first, F.count("*").alias("n_equal"))
    inner = prefixes.where("place < n_turns").select(F.col("place").alias("n_turns"), "prefix").distinct()
    return whole.join(inner, ["n_turns", "prefix"], "left_anti").select("first.known_id", "first.lost", "n_turns", "n_equal")


def format_chats(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns, n_equal and ``chat``, the rendered conversation."""
    hashed = hashed_turns(turns)
    kept = maximal_conversations(prefix_hashes(hashed))
    # Markers inside a turn would end it early.
    plain = F.regexp_replace("text", r"<\|(im_start|im_end)\|>", "<$1>")
    shown = F.concat(F.lit(TURN_START), "role", F.lit("\n"), plain, F.lit(TURN_END + "\n"))
    told = F.array_sort(F.collect_set(F.struct("turn", "h1", "h2", shown.alias("shown"))))
    rendered = hashed.join(kept, CONVERSATION).groupBy(*CONVERSATION, "n_turns", "n_equal").agg(told.alias("turns"))
    return rendered.select(F.when(~F.col("lost"), F.col("known_id")).alias("conv_id"), "n_turns", "n_equal", F.array_join("turns.shown", "").alias("chat"))


def conversation_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Render every maximal conversation of the log."""
    return format_chats(read_table(spark, tables_dir, "conversations"))

"""Preference formatting: a chosen and a rejected conversation become one prompt and two completions.

The turns that both conversations begin with are rendered once, as the prompt. What follows is rendered
for each side as segments of text, each marked with whether training learns from it: the words of the
assistant and their end mark do, headings and the turns of others do not.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Marks around a turn.
OPEN, CLOSE = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"
#: Turns of one output row. Longer conversations go on in further rows, by ``part``.
PART_TURNS = 1000


def turns(conversations: DataFrame, side: str) -> DataFrame:
    """(conv_id, turn, side, messages): what a conversation says at each turn number.

    Repeated rows count once; different messages at one turn are put in the order of role and text.
    A null turn comes first. A null role reads as user, a null text as empty."""
    message = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    turn = F.coalesce(F.col("turn").cast("long"), F.lit(-1).cast("long"))
    rows = conversations.select(F.col("conv_id"), turn.alias("turn"), message.alias("message"))
    return rows.groupBy("conv_id", "turn").agg(F.sort_array(F.collect_set("message")).alias("messages")).withColumn("side", F.lit(side))


def segments(message: Column) -> Column:
    """A message as segments of text with their loss mask."""
    learnt = message.role == LEARNT_ROLE
    part = lambda text, train: F.struct(text.alias("text"), train.alias("train"))
    return F.array(
        part(F.concat(F.lit(OPEN), message.role, F.lit("\n")), F.lit(False)),
        part(F.concat(message.text, F.lit(CLOSE)), learnt), part(F.lit("\n"), F.lit(False)),
    )


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """(conv_id, part, prompt, chosen, rejected) for pairs of conversations with the same conv_id.

    Both tables have the columns conv_id, turn, role and text. The prompt holds the longest common
    prefix of turns; ``chosen`` and ``rejected`` are arrays of (text, train). Equal conversations have
    empty completions, and one that only one table holds has an empty completion on the other side.
    Rows without a conv_id form one conversation. A row holds ``PART_TURNS`` turns at most, so no
    task gathers more than that whatever a conversation's length."""
    both = turns(chosen, "chosen").unionByName(turns(rejected, "rejected"))
    same = (F.count("*") == 2) & (F.min("messages") == F.max("messages"))
    steps = both.groupBy("conv_id", "turn").agg(
        same.alias("same"),
        F.max(F.when(F.col("side") == "chosen", F.col("messages"))).alias("chosen"),
        F.max(F.when(F.col("side") == "rejected", F.col("messages"))).alias("rejected"),
    )
    parted = steps.groupBy("conv_id").agg(F.min(F.when(~F.col("same"), F.col("turn"))).alias("parted"))
    steps = steps.join(parted.withColumnRenamed("conv_id", "id"), F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")
    shared = F.col("parted").isNull() | (F.col("turn") < F.col("parted"))
    rendered = steps.select(
        "conv_id", F.floor(F.col("turn") / PART_TURNS).alias("part"), "turn",
        F.when(shared, F.col("chosen")).alias("prompt"),
        F.when(~shared, F.col("chosen")).alias("chosen"), F.when(~shared, F.col("rejected")).alias("rejected"),
    )

    def gathered(name: str) -> Column:
        """The messages of a column in the order of turns, as segments."""
        ordered = F.sort_array(F.collect_list(F.when(F.col(name).isNotNull(), F.struct("turn", name))))
        return F.flatten(F.transform(F.flatten(F.transform(ordered, lambda t: t[name])), segments))

    return rendered.groupBy("conv_id", F.greatest("part", F.lit(0)).alias("part")).agg(
        F.array_join(F.transform(gathered("prompt"), lambda s: s.text), "").alias("prompt"),
        gathered("chosen").alias("chosen"), gathered("rejected").alias("rejected"),
    )

"""Dialogues for training, once from the view of every participant."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 64  # turn numbers that always stay together


def rotate_perspectives(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                        text_col: str = "text", part_bytes: int = 4 << 20) -> DataFrame:
    """Render each dialogue for every participant: their messages as the
    assistant's, all others as named users', system messages as they are.

    Returns conv_col, speaker, part, text, n_turns and spans: the character
    ranges [start, end) of the speaker's own messages and their end marks, the
    only places where a model learns.  A dialogue is one part, 0, unless its
    messages take more than ``part_bytes``; then further parts follow, each of
    which starts with the system messages of the parts before it.  Messages
    without a turn number form part -1.

    Equal rows of one turn count once, those without a turn number each count;
    different messages of one turn are ordered by role and text.  A missing role is the speaker "unknown", a missing text is
    empty, and rows without a conversation id form one dialogue.  A dialogue of
    system messages alone has no participant and gives no row.  "<|" in a text
    becomes "< |" and "<", "|" and ">" in a speaker's name become "(", "/" and ")",
    so neither can imitate a mark.
    """
    said = turns.select(
        F.col(conv_col).alias("conv"), F.col(turn_col).cast("long").alias("turn"),
        F.coalesce(F.col(role_col), F.lit("unknown")).alias("role"),
        F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit("<|"), F.lit("< |")).alias("message"))
    said = said.withColumn("block", F.floor(F.col("turn") / BLOCK_TURNS))
    said = said.where("turn is not null").distinct().union(said.where("turn is null"))
    # Sizes are added up over blocks, so few rows of a long dialogue meet in one task.
    in_order = Window.partitionBy("conv").orderBy("block")
    blocks = said.groupBy("conv", "block").agg(F.sum(F.when(F.col("block").isNotNull(), F.octet_length("message")).otherwise(0)).alias("size"))
    blocks = blocks.withColumn("filled", F.floor((F.sum("size").over(in_order) - F.col("size")) / part_bytes))
    blocks = blocks.withColumn("number", F.dense_rank().over(Window.partitionBy("conv").orderBy("filled")) - 1)
    blocks = blocks.select(F.col("conv").alias("_c"), F.col("block").alias("_b"), F.when(F.col("block").isNull(), -1).otherwise(F.col("number")).alias("part"))
    said = said.join(blocks, F.col("conv").eqNullSafe(F.col("_c")) & F.col("block").eqNullSafe(F.col("_b"))).select("conv", "turn", "role", "message", "part")
    parts = blocks.select("_c", F.col("part").alias("later")).distinct()
    rules = said.where("role = 'system'").join(parts, F.col("conv").eqNullSafe(F.col("_c")) & (F.col("later") > F.col("part")))
    said = said.union(rules.select("conv", "turn", "role", "message", "later"))
    people = said.where("role <> 'system'").select(F.col("conv").alias("_conv"), F.col("role").alias("speaker")).distinct()
    seen = said.join(people, F.col("conv").eqNullSafe(F.col("_conv")))
    own = F.col("role") == F.col("speaker")
    head = (F.when(own, "<|assistant|>\n").when(F.col("role") == "system", "<|system|>\n")
            .otherwise(F.concat(F.lit("<|user name="), F.translate("role", "<|>", "(/)"), F.lit("|>\n"))))
    line = F.struct("turn", "role", "message", head.alias("head"), own.alias("own"))
    parts = seen.groupBy("conv", "speaker", "part").agg(F.sort_array(F.collect_list(line)).alias("lines"))

    def extend(so_far, x):
        start = so_far["size"] + F.length(x["head"])
        end = start + F.length(x["message"]) + len("<|end|>")
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("size"), F.when(x["own"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    nothing = F.struct(F.lit(0).alias("size"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    text = F.array_join(F.transform("lines", lambda x: F.concat(x["head"], x["message"], F.lit("<|end|>\n"))), "")
    return parts.select(F.col("conv").alias(conv_col), "speaker", "part", text.alias("text"), F.size("lines").alias("n_turns"),
                        F.aggregate("lines", nothing, extend, lambda s: s["spans"]).alias("spans"))

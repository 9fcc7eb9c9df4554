"""Formats pairs of a chosen and a rejected conversation for preference training.

Both conversations usually share their first turns. These are rendered once, as
the prompt; what follows is rendered for each side as segments that say whether
the loss counts them. Only what the assistant writes, with the mark that ends its
turn, is counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"
ASSISTANT = "assistant"


def _turns(conversation: Column) -> Column:
    """The roles and texts alone, without nulls, so that turns compare by what is rendered."""
    turns = F.coalesce(conversation, F.array())
    return F.transform(
        turns, lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text"))
    )


def _head(turn: Column) -> Column:
    return F.concat(F.lit(TURN_START), turn["role"], F.lit("\n"))


def _rest(turns: Column, shared: Column) -> Column:
    """Segments of the turns after the shared ones."""
    after = F.slice(turns, shared + 1, F.greatest(F.size(turns) - shared, F.lit(0)))
    return F.flatten(
        F.transform(
            after,
            lambda t: F.array(
                F.struct(_head(t).alias("text"), F.lit(False).alias("counted")),
                F.struct(F.concat(t["text"], F.lit(TURN_END)).alias("text"), (t["role"] == ASSISTANT).alias("counted")),
            ),
        )
    )


def format_preferences(pairs: DataFrame, id_column: str = "pair_id", chosen: str = "chosen", rejected: str = "rejected") -> DataFrame:
    """(id, n_shared, prompt, chosen, rejected) of each pair; other columns are left out.

    ``chosen`` and ``rejected`` are arrays of turns with the fields ``role`` and
    ``text``. In the result they are arrays of (text, counted) segments, which
    make the completion when joined. A null conversation counts as one without
    turns, a null turn, role or text as an empty one. If one conversation is the
    beginning of the other its completion is empty; if both are equal both are.
    """
    both = pairs.select(F.col(id_column), _turns(F.col(chosen)).alias("a"), _turns(F.col(rejected)).alias("b"))
    shorter = F.least(F.size("a"), F.size("b"))
    same = F.zip_with(F.slice("a", F.lit(1), shorter), F.slice("b", F.lit(1), shorter), lambda x, y: x == y)
    first_other = F.array_position(same, False)
    counted = both.withColumn("n_shared", F.when(first_other > 0, first_other.cast("int") - 1).otherwise(shorter))
    shared = F.slice("a", F.lit(1), F.col("n_shared"))
    prompt = F.array_join(F.transform(shared, lambda t: F.concat(_head(t), t["text"], F.lit(TURN_END))), "")
    return counted.select(
        F.col(id_column),
        "n_shared",
        prompt.alias("prompt"),
        _rest(F.col("a"), F.col("n_shared")).alias("chosen"),
        _rest(F.col("b"), F.col("n_shared")).alias("rejected"),
    )

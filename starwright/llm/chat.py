"""Chat formatting with one training example for every assistant turn.

An example holds everything that was said before its turn, then the turn itself,
and says where in that text its target lies. Control strings inside turns are
escaped: a backslash goes between ``<`` and ``|``, after any backslashes already there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END, LINE = "<|im_start|>", "<|im_end|>\n", "<|nl|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per assistant turn: ``conv_id, n_turns, example, text, target_start, target_chars, complete``.

    ``text`` has the conversation up to the end of that turn. Only the ``target_chars``
    characters after ``target_start`` are trained on; all before them is context. Where other turns
    follow the last assistant turn, or there is none, one more row has the whole
    conversation and no target. ``complete`` marks the row with all turns, of which ``n_turns``
    is the number. Turns follow ``turn``, then role and text; NULL turns come first. NULL roles
    and texts are empty. Repeated rows are turns of their own. Rows with a NULL ``conv_id``
    form one conversation. No rows give no rows.
    """
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    rows = turns.select(
        "conv_id", "turn", role.alias("role"), text.alias("text"),
        F.replace(escape(role), F.lit("\n"), F.lit(LINE)).alias("name"), escape(text).alias("body"))
    rows = rows.withColumn("marked", F.concat(F.lit(START), "name", F.lit("\n"), "body", F.lit(END)))
    in_order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    running = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.select("conv_id", "role", "marked", F.length("body").cast("long").alias("chars"), F.row_number().over(in_order).alias("n"), F.sum(F.length("marked")).over(running).alias("end"))
    example = F.when(F.col("role") == "assistant", F.struct((F.col("end") - len(END) - F.col("chars")).alias("target_start"), F.col("chars").alias("target_chars")))
    whole = rows.groupBy("conv_id").agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("n", "marked"))), lambda x: x["marked"]), "").alias("formatted"),
        F.array_sort(F.collect_list(example)).alias("examples"))
    end = lambda e: e["target_start"] + e["target_chars"] + len(END)
    length = F.length("formatted").cast("long")
    no_target = F.struct(F.lit(None).cast("long").alias("target_start"), F.lit(None).cast("long").alias("target_chars"))
    trained = F.coalesce(end(F.try_element_at("examples", F.lit(-1))), F.lit(0)) == length
    rows = whole.withColumn("examples", F.when(trained, F.col("examples")).otherwise(F.concat("examples", F.array(no_target))))
    rows = rows.select("conv_id", "n_turns", "formatted", F.posexplode("examples").alias("example", "e"))
    until = F.coalesce(end(F.col("e")), length)
    return rows.select(
        "conv_id", "n_turns", "example", F.substring("formatted", F.lit(1), until.cast("int")).alias("text"), "e.target_start", "e.target_chars", (until == length).alias("complete"))


def expand_examples(formatted: DataFrame) -> DataFrame:
    """The examples with a target: ``conv_id, example, prompt, target``, as text."""
    start = F.col("target_start").cast("int")
    return formatted.where("target_start is not null").select(
        "conv_id", "example", F.substring("text", F.lit(1), start).alias("prompt"), F.substring("text", start + 1, F.col("target_chars").cast("int")).alias("target"))


def read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id, turns, targets, formatted_chars`` from formatted text alone: the turns as
    ``role, text``, the texts under the loss masks of all examples, unescaped, and the
    length of all examples together."""
    target = unescape(F.substring("text", F.col("target_start").cast("int") + 1, F.col("target_chars").cast("int")))
    found = formatted.groupBy("conv_id").agg(
        F.collect_list(F.when(F.col("complete"), F.col("text"))).alias("whole"),
        F.array_sort(F.collect_list(F.when(F.col("target_start").isNotNull(), F.struct("example", target.alias("target"))))).alias("targets"),
        F.sum(F.length("text")).alias("formatted_chars"))
    marked = F.filter(F.split(F.get("whole", F.lit(0)), r"<\|im_end\|>\n"), lambda x: x != "")
    name = lambda x: F.substring_index(x, "\n", 1)
    turns = F.transform(marked, lambda x: F.struct(
        unescape(F.replace(F.substring(name(x), F.lit(len(START) + 1), F.length(x)), F.lit(LINE), F.lit("\n"))).alias("role"),
        unescape(F.substring(x, F.length(name(x)) + 2, F.length(x))).alias("text")))
    return found.select("conv_id", turns.alias("turns"), F.col("targets")["target"].alias("targets"), "formatted_chars")

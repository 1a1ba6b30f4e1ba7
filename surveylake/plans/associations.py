"""Which answers go together: the strength of the link between every two questions.

Each row is reduced to the answers it gives, tools that it doesn't name left
out, and pairs of answers are counted. How often a tool was *not* named follows
from those counts, so rows never grow with the number of tools.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.functions.text import genai_status

#: Questions with one answer; the use of generative AI is reduced to its status.
SINGLE_QUESTIONS = ("gender", "ethnicity", "state", "region", "education", "job_role", "seniority", "salary_band", "work_model", "genai_usage")
#: Columns of which every tool is a yes-or-no question.
TOOL_COLUMNS = ("languages", "clouds")


def answer_pairs(rows: DataFrame) -> DataFrame:
    """Counts of rows by pairs of answers, both ways round and each with itself.

    An answer has its question ``q``, its text ``a`` and, for tools, the column
    ``tools`` they come from. A tool column that was answered at all is an
    answer too, with the column as its question.
    """

    def answer(question: Column, text: Column, tools: str) -> Column:
        return F.struct(question.alias("q"), text.alias("a"), F.lit(tools).alias("tools"))

    def tool(column: str) -> Callable[[Column], Column]:
        return lambda name: answer(F.concat(F.lit(f"{column}: "), name), F.lit("yes"), column)

    given = []
    for c in SINGLE_QUESTIONS:
        text = genai_status(c) if c == "genai_usage" else F.col(c)
        given.append(F.when(text.isNotNull(), F.array(answer(F.lit(c), text, ""))))
    for c in TOOL_COLUMNS:
        named = F.transform(F.array_distinct(F.split(c, ", ", -1)), tool(c))
        given.append(F.when(F.col(c).isNotNull(), F.concat(F.array(answer(F.lit(c), F.lit("yes"), c)), named)))
    # In one order, so that a pair is counted under one name.
    answers = F.array_sort(F.flatten(F.filter(F.array(*given), lambda g: g.isNotNull())))
    each = rows.select("edition", answers.alias("answers")).select("edition", "answers", F.posexplode("answers").alias("at", "x"))
    pairs = each.select("edition", "x", F.explode(F.expr("slice(answers, at + 1, size(answers))")).alias("y"))
    counts = pairs.groupBy("edition", "x", "y").agg(F.count(F.lit(1)).alias("n"))
    return counts.union(counts.where("x != y").select("edition", F.col("y").alias("x"), F.col("x").alias("y"), "n"))


def _strength(total: Column, smaller: Column) -> Column:
    """Cramér's V from the sum of n(a,b)² / (n(a) n(b)), which is chi-squared / n + 1."""
    return F.sqrt(F.greatest(total - 1, F.lit(0.0)) / (smaller - 1))


def associations(pairs: DataFrame) -> DataFrame:
    """One row per edition and pair of questions: the rows ``n`` that answer both, and Cramér's V as ``strength``.

    Pairs in which one question has a single answer among these rows are left out.
    """
    single = {s: F.col(f"{s}.tools") == "" for s in "xy"}
    answered = {s: F.col(f"{s}.tools") == F.col(f"{s}.q") for s in "xy"}
    tool = {s: ~single[s] & ~answered[s] for s in "xy"}

    # Two questions with one answer each.
    both = pairs.where(single["x"] & single["y"] & (F.col("x.q") < F.col("y.q")))
    both = both.select("edition", F.col("x.q").alias("first"), F.col("y.q").alias("second"), F.col("x.a").alias("a"), F.col("y.a").alias("b"), "n")
    of_a = both.groupBy("edition", "first", "second", "a").agg(F.sum("n").alias("na"))
    of_b = both.groupBy("edition", "first", "second", "b").agg(F.sum("n").alias("nb"))
    part = F.col("n").cast("double") * F.col("n") / F.col("na") / F.col("nb")
    both = both.join(of_a, ["edition", "first", "second", "a"]).join(of_b, ["edition", "first", "second", "b"])
    both = both.groupBy("edition", "first", "second").agg(
        F.sum("n").alias("n"), F.sum(part).alias("total"), F.least(F.count_distinct("a"), F.count_distinct("b")).alias("k")
    )
    both = both.where("k > 1").select("edition", "first", "second", "n", _strength(F.col("total"), F.col("k")).alias("strength"))

    # A question and a tool: those who answered the tool's column, and those of them who named it.
    tools = pairs.where(tool["x"] & answered["y"] & (F.col("x.tools") == F.col("y.q"))).select("edition", F.col("x.q").alias("tool"), F.col("x.tools").alias("tools"))
    asked = pairs.where(single["x"] & answered["y"]).select("edition", F.col("x.q").alias("q"), F.col("x.a").alias("a"), F.col("y.q").alias("tools"), F.col("n").alias("asked"))
    named = pairs.where(single["x"] & tool["y"]).select("edition", F.col("x.q").alias("q"), F.col("x.a").alias("a"), F.col("y.q").alias("tool"), F.col("n").alias("named"))
    mixed = asked.join(tools, ["edition", "tools"]).join(named, ["edition", "q", "a", "tool"], "left").fillna(0, ["named"])
    yes, no = F.col("named").cast("double"), (F.col("asked") - F.col("named")).cast("double")
    mixed = mixed.groupBy("edition", "q", "tool").agg(
        F.sum("asked").alias("n"),
        F.sum("named").alias("yes"),
        F.count(F.lit(1)).alias("answers"),
        F.sum(yes * yes / F.col("asked")).alias("yes_part"),
        F.sum(no * no / F.col("asked")).alias("no_part"),
    )
    mixed = mixed.where("answers > 1 and yes > 0 and yes < n")
    total = F.col("yes_part") / F.col("yes") + F.col("no_part") / (F.col("n") - F.col("yes"))
    mixed = mixed.select("edition", F.least("q", "tool").alias("first"), F.greatest("q", "tool").alias("second"), "n", _strength(total, F.lit(2)).alias("strength"))

    # Two tools, of one column or of both.
    columns = pairs.where(answered["x"] & answered["y"]).select("edition", F.col("x.q").alias("c1"), F.col("y.q").alias("c2"), "n")
    among = pairs.where(tool["x"] & answered["y"]).select("edition", F.col("x.q").alias("tool"), F.col("y.q").alias("tools"), "n")
    together = pairs.where(tool["x"] & tool["y"]).select("edition", F.col("x.q").alias("first"), F.col("y.q").alias("second"), F.col("n").alias("n12"))
    one = tools.select("edition", F.col("tool").alias("first"), F.col("tools").alias("c1"))
    other = tools.select("edition", F.col("tool").alias("second"), F.col("tools").alias("c2"))
    two = (
        one.join(other, "edition")
        .where("first < second")
        .join(columns, ["edition", "c1", "c2"])
        .join(among.select("edition", F.col("tool").alias("first"), F.col("tools").alias("c2"), F.col("n").alias("n1")), ["edition", "first", "c2"])
        .join(among.select("edition", F.col("tool").alias("second"), F.col("tools").alias("c1"), F.col("n").alias("n2")), ["edition", "second", "c1"])
        .join(together, ["edition", "first", "second"], "left")
        .fillna(0, ["n12"])
        .where("n1 < n and n2 < n")
    )
    n, n1, n2, n12 = (F.col(c).cast("double") for c in ("n", "n1", "n2", "n12"))
    phi = F.abs(n * n12 - n1 * n2) / F.sqrt(n1 * (n - n1)) / F.sqrt(n2 * (n - n2))
    two = two.select("edition", "first", "second", "n", phi.alias("strength"))
    return both.union(mixed).union(two).withColumnsRenamed({"first": "first_question", "second": "second_question"})

"""Quality rules whose limits adapt to each language and source.

Every text gets a few counts: words, symbols, repeated lines, repeated passages.
Quantile sketches of the resulting shares, one per language and source, give the
usual range of that group; a text far outside it is rejected. Sketches of small
groups are merged into one per language, and those of small languages into one
for all, so that a few texts never set their own limits.

Everything is a DataFrame expression; texts are read once and never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveylake.llm.lineage import cut

#: Characters that separate words.
SPACE_CHARACTER = r"[\x20\x09-\x0D]"
#: Symbols that running text rarely uses.
SYMBOLS = r"[#*$%&|<>]"
#: Words of a passage that counts as repeated when it occurs again in the same text: three doublings of a word.
PASSAGE_WORDS = 8
#: A group needs this many texts to have limits of its own.
MIN_GROUP = 100
#: Quartile distances above the upper quartile at which a share is out of the usual range.
FENCE = 3.0
#: Shares below these are never a reason to reject, however uniform the group:
#: symbols per character, repeated lines per word, words in repeated passages.
LEAST_SHARE = {"symbol_share": 0.05, "dup_line_share": 0.05, "repeat_share": 0.1}


def text_counts(docs: DataFrame) -> DataFrame:
    """Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``.

    A word is a run of characters other than space, tab and line breaks. A
    repeated line holds a word and equals an earlier one. A repeated word lies
    in a run of ``PASSAGE_WORDS`` words that occurs at least twice in the text.
    A null text counts as empty, with zeros everywhere.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))

    def doubled(runs: str, width: int) -> Column:
        """Hashes of runs of ``2 * width`` words, from those of ``width`` words."""
        following = F.slice(runs, F.lit(width + 1), F.greatest(F.size(runs) - width, F.lit(0)))
        return F.zip_with(runs, following, lambda a, b: F.xxhash64(a, b))

    # The last runs lack words.
    whole = F.slice("_runs8", F.lit(1), F.greatest(F.size("_runs8") - PASSAGE_WORDS + 1, F.lit(0)))
    # Where each passage that occurs again starts: equal hashes are neighbours once sorted.
    placed = F.array_sort(F.transform("_passages", lambda p, i: F.struct(p.alias("p"), i.alias("i"))))
    again = F.filter(
        "_placed",
        lambda x, k: (x["p"] == F.get("_placed", k - 1)["p"]) | (x["p"] == F.get("_placed", k + 1)["p"]),
    )
    starts = F.array_sort(F.transform(again, lambda x: x["i"]))
    # Each start adds the words up to the next one, at most a passage.
    added = F.transform(
        "_starts",
        lambda s, k: F.least(F.coalesce(F.get("_starts", k + 1) - s, F.lit(PASSAGE_WORDS)), F.lit(PASSAGE_WORDS)),
    )
    has_repeats = F.size(F.array_distinct("_passages")) < F.size("_passages")
    return (
        docs.withColumn("_text", text)
        .withColumn("_words", F.filter(F.split("_text", SPACE_CHARACTER + "+"), lambda w: w != ""))
        .withColumn("_runs1", F.transform("_words", lambda w: F.xxhash64(w)))
        .withColumn("_runs2", doubled("_runs1", 1))
        .withColumn("_runs4", doubled("_runs2", 2))
        .withColumn("_runs8", doubled("_runs4", 4))
        .withColumn("_passages", whole)
        .withColumn("_placed", F.when(has_repeats, placed))
        .withColumn("_starts", starts)
        .withColumn("n_words", F.size("_words").cast("long"))
        .withColumn("word_chars", (F.length("_text") - F.regexp_count("_text", F.lit(SPACE_CHARACTER))).cast("long"))
        .withColumn("n_symbols", F.regexp_count("_text", F.lit(SYMBOLS)).cast("long"))
        .withColumn("n_dup_lines", (F.size(lines) - F.size(F.array_distinct(lines))).cast("long"))
        .withColumn(
            "n_repeat_words",
            F.coalesce(F.aggregate(added, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"),
        )
        .drop("_text", "_words", "_runs1", "_runs2", "_runs4", "_runs8", "_passages", "_placed", "_starts")
    )


def _limits(shares: DataFrame) -> DataFrame:
    """Upper limit of every share for each language and source, from merged quantile sketches."""
    names = list(LEAST_SHARE)
    sketches = shares.groupBy("lang", "source").agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(c).alias(c) for c in names]
    )

    def limits(level: DataFrame, suffix: str) -> DataFrame:
        keys = [c for c in ("lang", "source") if c in level.columns]
        out = []
        for c in names:
            upper, lower = (F.kll_sketch_get_quantile_double(c, F.lit(q)) for q in (0.75, 0.25))
            out.append(F.greatest(upper + FENCE * (upper - lower), F.lit(LEAST_SHARE[c])).alias(c + suffix))
        return level.select(*keys, F.col("n").alias("n" + suffix), *out)

    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(c).alias(c) for c in names]]
    own = limits(sketches, "_own")
    by_lang = limits(sketches.groupBy("lang").agg(*merged), "_lang").withColumnRenamed("lang", "_lang")
    overall = limits(sketches.agg(*merged), "_all")
    joined = own.join(by_lang, F.col("lang").eqNullSafe(F.col("_lang"))).join(F.broadcast(overall))
    return joined.select(
        F.col("lang").alias("_lang"),
        F.col("source").alias("_source"),
        *[
            F.when(F.col("n_own") >= MIN_GROUP, F.col(c + "_own"))
            .when(F.col("n_lang") >= MIN_GROUP, F.col(c + "_lang"))
            .otherwise(F.col(c + "_all"))
            .alias("_most_" + c)
            for c in names
        ],
    )


def apply_quality_rules(docs: DataFrame, rejected: str = "base_failed") -> DataFrame:
    """Adds ``kept``: whether a text passed, given ``text_counts`` and the fixed rule's verdict ``rejected``.

    A text is kept if the fixed rule did not reject it and every share lies
    within the limit of its language and source. Null languages and sources are
    groups like any other. Text without words is out by the fixed rule or, if
    that lets it pass, kept: there is nothing to judge.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    # Only counts are kept: the limits and the verdicts are both drawn from them.
    shares = cut(
        docs.withColumn("symbol_share", F.col("n_symbols") / F.greatest("word_chars", F.lit(1)))
        .withColumn("dup_line_share", F.col("n_dup_lines") / words)
        .withColumn("repeat_share", F.col("n_repeat_words") / words)
    )
    limits = _limits(shares.where(~F.col(rejected)))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    within = [F.col(c) <= F.coalesce(F.col("_most_" + c), F.lit(1.0)) for c in LEAST_SHARE]
    kept = ~F.col(rejected)
    for rule in within:
        kept = kept & rule
    return (
        shares.join(limits, same, "left")
        .withColumn("kept", kept)
        .drop("_lang", "_source", *LEAST_SHARE, *["_most_" + c for c in LEAST_SHARE])
    )

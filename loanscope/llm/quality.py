"""Quality rules: a threshold table compiled into one projection.

Every statistic is a built-in Spark expression, so a table is judged in one
scan without Python workers and without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.sources import read_table

SPACES = " \t\n\x0b\f\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"

#: Frequent function words of English, Spanish, French and German.
STOP_WORDS = tuple("""
a an and are as at be by for from in is it of on or that the this to was with
como con de del el en la las los no para por que se su un una y
au avec ce dans des du est et le les ne pas plus pour qui sur une
auf das dem den der die ein eine für ist mit nicht sich sie und von zu
""".split())


@dataclass(frozen=True)
class Rule:
    """``metric`` must lie between ``least`` and ``most``, both included."""

    name: str
    metric: str
    least: float | None = None
    most: float | None = None

    def broken(self) -> Column:
        value, tests = F.col(self.metric), []
        if self.least is not None:
            tests.append(value < self.least)
        if self.most is not None:
            tests.append(value > self.most)
        return F.coalesce(tests[0] if len(tests) == 1 else tests[0] | tests[1], F.lit(False))


#: Rules that every text must pass before its ratios are looked at.
BASE_RULES = (
    Rule("few_words", "n_words", least=50),
    Rule("repeated_words", "repeat_percent", most=50),
)

#: The threshold table.
RULES = (
    Rule("word_length", "mean_word_chars", least=2, most=12),
    Rule("symbols", "symbols_per_word", most=0.1),
    Rule("exclamations", "exclamations_per_word", most=0.2),
    Rule("stop_words", "stop_word_share", least=0.02),
    Rule("repeated_lines", "dup_line_share", most=0.5),
)


def text_statistics(df: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """The columns ``keep`` and the statistics that rules may name.

    Words are runs of characters other than ASCII white space.
    ``n_repeat_words`` counts the words that lie in a three-word window found
    at least twice in the text.  A null or blank text has no words, and its
    ratios are null.

    Each step is a projection of its own: later expressions use a result more
    than once, so Spark computes it once and keeps the steps apart.
    """
    own = [F.col(c) for c in keep]
    trimmed = F.btrim(F.col("_text"), F.lit(SPACES))
    step = (df.select(*own, F.coalesce(F.col(text), F.lit("")).alias("_text"))
            .select(*own, "_text",
                    F.when(trimmed == "", F.array().cast("array<string>"))
                    .otherwise(F.split(trimmed, SPACE_RUN)).alias("_words"),
                    F.filter(F.split("_text", "\n", -1), lambda x: F.btrim(x, F.lit(SPACES)) != "").alias("_lines")))
    n = F.size("_words")
    from_second = F.slice("_words", 2, F.greatest(n, F.lit(1)))
    from_third = F.slice("_words", 3, F.greatest(n, F.lit(1)))
    # A window is its hash and its position.  Sorted, equal windows are neighbours; the words themselves confirm it.
    windows = F.transform(
        F.slice(F.arrays_zip(F.col("_words").alias("a"), from_second.alias("b"), from_third.alias("c")),
                1, F.greatest(n - 2, F.lit(0))),
        lambda x, i: F.struct(F.xxhash64(x["a"], x["b"], x["c"]).alias("hash"), i.alias("place")))
    step = step.select(*own, "_text", "_words", "_lines", F.sort_array(windows).alias("_windows"))
    place = lambda x: x["place"]
    following = lambda i: F.get("_windows", i + 1)
    words_at = lambda x: F.slice("_words", place(x) + 1, 3)
    pairs = F.filter(
        F.transform("_windows", lambda x, i: F.when(
            x["hash"] == following(i)["hash"], F.array(x, following(i)))),
        lambda p: p.isNotNull() & (words_at(p[0]) == words_at(p[1])))
    repeated = F.sort_array(F.array_distinct(F.transform(F.flatten(pairs), place)))
    covered = F.aggregate(
        repeated, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, p: F.struct((a["n"] + p + 3 - F.greatest(a["end"], p)).alias("n"), (p + 3).alias("end")),
        lambda a: a["n"])
    step = step.select(
        *own, n.cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        covered.cast("long").alias("n_repeat_words"),
        F.regexp_count("_text", F.lit("!")).alias("_exclamations"),
        F.size(F.filter("_words", lambda w: F.lower(w).isin(*STOP_WORDS))).alias("_stop_words"),
        F.size("_lines").alias("_n_lines"))
    per_word = lambda c: F.try_divide(F.col(c), F.col("n_words"))
    return step.select(
        *own, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (100 * per_word("n_repeat_words")).alias("repeat_percent"),
        per_word("word_chars").alias("mean_word_chars"),
        per_word("n_symbols").alias("symbols_per_word"),
        per_word("_exclamations").alias("exclamations_per_word"),
        per_word("_stop_words").alias("stop_word_share"),
        F.try_divide(F.col("n_dup_lines"), F.col("_n_lines")).alias("dup_line_share"))


def judge_quality(df: DataFrame, key: str, text: str = "text", base: tuple[Rule, ...] = BASE_RULES,
                  rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per input row: its key, its statistics, and the verdict.

    ``base_failed`` tells whether a base rule is broken, ``kept`` whether the
    text passes every rule, ``broken_rules`` names those it breaks.  Null and
    empty texts fail the word count; an empty table gives an empty result.
    """
    stats = text_statistics(df, text, keep=(key,))
    named = F.filter(F.array(*[F.when(r.broken(), F.lit(r.name)) for r in (*base, *rules)]), lambda x: x.isNotNull())
    failed = F.lit(False)
    for rule in base:
        failed = failed | rule.broken()
    columns = [c for c in stats.columns if c != key]
    return (stats.select(key, *columns[:5], failed.alias("base_failed"), named.alias("broken_rules"), *columns[5:])
            .select(key, *columns[:5], "base_failed", (F.size("broken_rules") == 0).alias("kept"), "broken_rules",
                    *columns[5:]))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdict of every document."""
    return judge_quality(read_table(spark, folder, "documents"), "doc_id")

"""Rule-based quality filtering as a short-circuit cascade.

Every rule is a Boolean column. On a small sample the cascade measures what each rule costs
and how many rows it rejects, then asks the rules in order of rejections per second: most bad
rows leave after one cheap test, and the dear rules run on what is left. The order changes
the time, never the verdict.
"""

from __future__ import annotations

import time
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ..sources.tables import read_table
from .columns import WHITE, let, words

WINDOW = 5
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class Rule:
    """``passes`` must be true for a row to stay; null counts as a rejection."""

    name: str
    passes: Column


def sample_of(docs: DataFrame, rows: int, seed: int = 7) -> DataFrame:
    """About ``rows`` random rows."""
    return docs.sample(min(1.0, rows / max(1, docs.count())), seed)


def measure_rules(sample: DataFrame, rules: Sequence[Rule], least_seconds: float = 0.05,
                  most_repeats: int = 64) -> dict[str, tuple[float, float]]:
    """Seconds and share of rejected rows of each rule on ``sample``.

    What an empty rule takes, which is the cost of starting a job and reading the rows, is taken off. A rule too quick to
    tell from it is asked again for every row, four times as often each time, until its own cost shows.
    """
    sample = sample.persist()
    empty: dict[int, float] = {}

    def timed(passes: Column, repeats: int) -> tuple[float, int]:
        rows = sample.select("*", F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("_repeat"))
        count = rows.select(F.count_if(~F.coalesce(passes, F.lit(False)) | (F.col("_repeat") < 0)))
        count.first()  # compiles the rule
        start = time.perf_counter()
        rejected = count.first()[0]
        return time.perf_counter() - start, rejected

    try:
        size = max(1, sample.count())
        found = {}
        for rule in rules:
            repeats = 1
            while True:
                if repeats not in empty:
                    empty[repeats] = timed(F.lit(True), repeats)[0]
                seconds, rejected = timed(rule.passes, repeats)
                own = seconds - empty[repeats]
                if own >= least_seconds or repeats >= most_repeats:
                    break
                repeats *= 4
            found[rule.name] = (max(own, 1e-6) / repeats, rejected / repeats / size)
        return found
    finally:
        sample.unpersist()


def order_rules(rules: Sequence[Rule], measured: dict[str, tuple[float, float]]) -> list[Rule]:
    """Most rejections per second first; equals by name."""
    def gain(rule: Rule) -> float:
        seconds, rejected = measured[rule.name]
        return rejected / max(seconds, 1e-9)
    return sorted(rules, key=lambda rule: (-gain(rule), rule.name))


def rejected_by(rules: Sequence[Rule]) -> Column:
    """Name of the first rule a row fails, asking no further rule; null if it passes all."""
    verdict = F.lit(None).cast("string")
    for rule in reversed(rules):
        verdict = F.when(~F.coalesce(rule.passes, F.lit(False)), F.lit(rule.name)).otherwise(verdict)
    return verdict


def cascade(sample: DataFrame, rules: Sequence[Rule]) -> Column:
    """``rejected_by`` with the rules in the order that measuring them on ``sample`` suggests."""
    return rejected_by(order_rules(rules, measure_rules(sample, rules)))


def _covered(grams: Column) -> Column:
    """Words covered by windows whose hash occurs twice or more in ``grams``."""
    placed = F.array_sort(F.transform(grams, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = let(placed, lambda s: F.filter(s, lambda x, j: F.coalesce(
        (F.get(s, j - 1)["h"] == x["h"]) | (F.get(s, j + 1)["h"] == x["h"]),
        F.get(s, j - 1)["h"] == x["h"], F.get(s, j + 1)["h"] == x["h"], F.lit(False))))
    starts = F.array_sort(F.transform(repeated, lambda x: x["i"].cast("long")))
    return F.aggregate(
        starts, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda a, p: F.struct((a["n"] + p + WINDOW - F.greatest(a["upto"], p)).alias("n"),
                              (p + WINDOW).alias("upto")),
        lambda a: a["n"])


def repeated_words(tokens: Column) -> Column:
    """Words inside windows of five words that occur twice or more in the text."""
    def count(w: Column) -> Column:
        grams = F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                            lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(WINDOW))))
        return let(grams, lambda g: F.when(F.size(F.array_distinct(g)) == F.size(g), F.lit(0).cast("long"))
                   .otherwise(_covered(g)))
    return let(tokens, lambda w: F.when(F.size(w) > WINDOW, count(w)).otherwise(F.lit(0).cast("long")))


def _without(text: Column, characters: str) -> Column:
    return F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """Per row ``doc_id``, ``text`` (null as empty) and its counts: ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_lines`` and ``n_dup_lines`` (lines with a word; those equal to an earlier
    one) and ``n_repeat_words``."""
    lines = F.filter(F.split("text", "\n", -1), lambda x: F.length(F.trim(x, F.lit(WHITE))) > 0)
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .select("doc_id", "text",
                    let(words(F.col("text")), lambda w: F.struct(
                        F.size(w).cast("long").alias("n_words"), repeated_words(w).alias("n_repeat_words"))).alias("w"),
                    _without(F.col("text"), WHITE).cast("long").alias("word_chars"),
                    (F.length("text") - _without(F.col("text"), SYMBOLS)).cast("long").alias("n_symbols"),
                    let(lines, lambda x: F.struct(
                        F.size(x).cast("long").alias("n"),
                        (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("dup"))).alias("l"))
            .select("doc_id", "text", "w.n_words", "word_chars", "n_symbols", F.col("l.n").alias("n_lines"),
                    F.col("l.dup").alias("n_dup_lines"), "w.n_repeat_words"))


def default_rules() -> list[Rule]:
    """Rules on the columns of ``text_statistics`` that prose of any European language passes."""
    text, n = F.col("text"), F.col("n_words")
    letters = F.length(F.regexp_replace(text, "[^\\p{L}]+", ""))
    return [
        Rule("symbols", F.col("n_symbols") <= 0.1 * n),
        Rule("word_length", F.col("word_chars").between(2 * n, 15 * n)),
        Rule("repeated_lines", F.col("n_dup_lines") <= 0.3 * F.col("n_lines")),
        Rule("letters", letters >= 0.6 * F.col("word_chars")),
        Rule("capitals", F.length(F.regexp_replace(text, "[^\\p{Lu}]+", "")) <= 0.5 * F.col("word_chars")),
    ]


def quality_verdicts(docs: DataFrame, rules: Sequence[Rule] | None = None, sample_rows: int = 1000) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (``doc_id``, ``text``; other columns are ignored).

    ``base_failed``: under ten words, or over a fifth of them in repeated windows. ``kept``: neither
    that nor rejected by a rule. Null and empty texts have no words and fail. A repeated row gets
    its verdict again; an empty table gives an empty result.
    """
    rows = text_statistics(docs)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    failed = cascade(text_statistics(sample_of(docs, sample_rows)), rules or default_rules())
    return (rows.withColumn("base_failed", base_failed)
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                    F.when(F.col("base_failed"), False).otherwise(failed.isNull()).alias("kept")))


def quality_rules_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and rule verdict of every stored document."""
    return quality_verdicts(read_table(spark, tables_dir, "documents"))

"""Document quality rules, run as a cascade that stops at the first rule a text breaks.

Each rule is a condition over counts of the text. `order_rules` times every rule on a small
sample, counts what it rejects there, and puts the rules with the most rejections per second
first; the cascade then computes a count only for the texts that reach a rule needing it. The
order changes the time taken and which rule is named, never whether a document is rejected.
Everything runs on DataFrame functions.

Null and empty texts have no words and are rejected as too short; an empty table gives an
empty result; rows that repeat are judged one by one; other columns pass through, and result
columns replace columns of the same name.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwise.llm.columns import WHITE_SPACE, let, split_words

MIN_WORDS = 50
MAX_REPEATED_PCT = 50
SAMPLE_ROWS = 500


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs twice or more.

    Each window becomes one number: its position in the low bits, as many as the text needs,
    and its hash above them. Sorted, equal windows are neighbours, and the words they cover
    follow from the gaps between their positions. Two different windows of a text of n words
    pass for equal with a chance of about n^3 / 2^65.
    """
    def covered(at: Column) -> Column:
        gaps = F.transform(at, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(at, i + 1) - p, F.lit(3))))
        return F.aggregate(gaps, F.lit(0).cast("long"), lambda a, b: a + b)

    def count(low: Column) -> Column:  # low: the low bits, all set
        high = F.bitwise_not(low)
        windows = F.slice(F.transform(words, lambda w, i: F.xxhash64(
            w, F.get(words, i + 1), F.get(words, i + 2)).bitwiseAND(high).bitwiseOR(i.cast("long"))),
            F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))
        repeated = let(F.sort_array(windows), lambda s: F.filter(s, lambda x, i: (
            x.bitwiseXOR(F.get(s, i + 1)).bitwiseAND(high) == 0) | (
            x.bitwiseXOR(F.get(s, i - 1)).bitwiseAND(high) == 0)))
        return let(F.sort_array(F.transform(repeated, lambda x: x.bitwiseAND(low))), covered)

    bits = F.length(F.bin(F.size(words)))
    return let(F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1, count)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def occurrences(text: Column, pattern: str) -> Column:
    """How often a regular expression matches in a text."""
    return F.regexp_count(text, F.lit(pattern))


#: What rules can ask of a text; none of these gets a null.
COUNTS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda t: occurrences(t, r"[^\x20\x09-\x0D]+"),
    "word_chars": lambda t: F.length(t) - occurrences(t, WHITE_SPACE),
    "n_symbols": lambda t: occurrences(t, "[#*$%&|<>]"),
    "n_dup_lines": repeated_lines,
    "n_repeat_words": lambda t: let(split_words(t), repeated_words),
    "n_exclamations": lambda t: occurrences(t, "[!]"),
    "n_lines": lambda t: occurrences(t, "\n") + 1,
}


@dataclass(frozen=True)
class Rule:
    """A name, and the condition that rejects a text, over a function from count name to column."""

    name: str
    rejects: Callable[[Callable[[str], Column]], Column]


#: Thresholds are near those in common use for web text: a rule rejects what is far from prose.
DEFAULT_RULES = (
    Rule("too_few_words", lambda n: n("n_words") < MIN_WORDS),
    Rule("repeated_windows", lambda n: 100 * n("n_repeat_words") > MAX_REPEATED_PCT * n("n_words")),
    Rule("symbols", lambda n: 10 * n("n_symbols") > n("n_words")),
    Rule("exclamation_marks", lambda n: 2 * n("n_exclamations") > n("n_words")),
    Rule("repeated_lines", lambda n: 2 * n("n_dup_lines") > n("n_lines")),
    Rule("word_length", lambda n: ~n("word_chars").between(2 * n("n_words"), 15 * n("n_words"))),
)


def counts_of(text: Column) -> Callable[[str], Column]:
    """Counts computed from the text where a rule asks for them."""
    return lambda name: COUNTS[name](F.coalesce(text, F.lit(""))).cast("long")


def count_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with every count of `COUNTS` as a column, in place of the text."""
    count = counts_of(F.col(text_col))
    return docs.withColumns({name: count(name) for name in COUNTS}).drop(text_col)


def order_rules(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text_col: str = "text",
                sample_rows: int = SAMPLE_ROWS) -> list[Rule]:
    """The rules by rejections per second on a sample, highest first.

    The sample is the first `sample_rows` rows that Spark finds, so its cost does not grow with
    the table. A rule that rejects nothing there counts as half a rejection, so that cheap rules
    come first among those.
    """
    texts = [(r[0],) for r in docs.select(F.col(text_col).cast("string")).limit(sample_rows).collect()]
    if not texts:
        return list(rules)
    sample = docs.sparkSession.createDataFrame(texts, "text string").coalesce(1)

    def value(rule: Rule) -> float:
        began = time.perf_counter()
        rejected = sample.agg(F.count_if(rule.rejects(counts_of(F.col("text"))))).first()[0]
        return max(rejected, 0.5) / (time.perf_counter() - began)

    value(rules[0])  # the first run also pays for starting up
    return sorted(rules, key=value, reverse=True)


def first_broken_rule(count: Callable[[str], Column], rules: Sequence[Rule]) -> Column:
    """The first rule that rejects, null if none does; later rules are not computed."""
    verdict = F.when(rules[0].rejects(count), F.lit(rules[0].name))
    for rule in rules[1:]:
        verdict = verdict.when(rule.rejects(count), F.lit(rule.name))
    return verdict


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text_col: str = "text") -> DataFrame:
    """The documents that no rule rejects, with their columns as they were."""
    return docs.where(first_broken_rule(counts_of(F.col(text_col)), order_rules(docs, rules, text_col)).isNull())


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's counts and verdict: which texts are worth training on, and why not.

    The counts are part of the report, so they are computed for all documents and the cascade
    decides on them.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    rules = order_rules(docs)
    broken = first_broken_rule(F.col, rules)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PCT * F.col("n_words"))
    return count_texts(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & broken.isNull()).alias("kept"), broken.alias("broken_rule"))

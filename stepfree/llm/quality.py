"""Short-circuit evaluation of text quality rules, using only built-in Spark functions.

Each rule's cost and rejection rate are measured on a sample. The rules are then ordered by rejections per second,
so rows rejected by a cheap, selective rule skip the more expensive ones.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.llm.documents import evaluate_once, sanitize_text

SAMPLE_ROWS = 1000
REPEAT_WINDOW = 5

WHITE_SPACE = r"\x20\x09-\x0D"
SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityRule:
    """A named filter. ``rejects`` maps text metrics, keyed by name, to a rejection condition. A null result passes."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


@dataclass(frozen=True)
class RuleEstimate:
    """A rule's rejection rate and mean evaluation time per row, measured on the sample."""

    rule: QualityRule
    rejected_share: float
    nanoseconds: float


# These rules reject texts with almost no content.
BASE_RULES = (
    QualityRule("too_few_words", lambda m: m["n_words"] < 10),
    QualityRule(
        "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 20 * m["n_words"]
    ),
)

# These rules apply to prose in any language with space-delimited words.
RULES = (
    *BASE_RULES,
    QualityRule("symbol_heavy", lambda m: 100 * m["n_symbols"] > 30 * m["n_words"]),
    QualityRule("repeated_lines", lambda m: 2 * m["n_dup_lines"] > m["n_lines"]),
    QualityRule("shouting", lambda m: 2 * m["n_capitals"] > m["word_chars"]),
    QualityRule("few_letters", lambda m: 2 * m["n_non_letters"] > m["word_chars"]),
    QualityRule(
        "odd_word_length",
        lambda m: ~F.try_divide(m["word_chars"], m["n_words"]).between(2, 15),
    ),
)


def text_measures(text: Column) -> dict[str, Column]:
    """Return the text metrics available to rules, keyed by name. Words are split on ASCII whitespace.

    - ``n_words``: word count. ``word_chars``: total code points in those words.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_capitals``: uppercase letters. ``n_non_letters``: non-letter characters in words.
    - ``n_lines``: non-blank lines. ``n_dup_lines``: non-blank lines that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a repeated 5-gram, including its first occurrence.
    """
    words = F.array_remove(
        F.split(_replace_characters(text, "\t\n\x0b\x0c\r", " "), " "), ""
    )
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE_SPACE}]"))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(_replace_characters(text, "\t\n\x0b\x0c\r ", "")),
        "n_symbols": F.octet_length(text)
        - F.octet_length(_replace_characters(text, SYMBOLS, "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count(
            text, F.lit(rf"[^a-z{WHITE_SPACE}\p{{L}}\p{{M}}]")
        ),
        "n_lines": F.size(lines),
        "n_dup_lines": evaluate_once(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": evaluate_once(words, _count_repeated_words),
    }
    return {"text": text} | {
        name: count.cast("bigint") for name, count in counts.items()
    }


def plan_rule_order(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> list[RuleEstimate]:
    """Profile each rule on a random sample of about ``sample_rows`` rows and sort by rejection rate per unit cost.

    Metrics in ``report`` are always computed, so they do not count towards a rule's cost. Rules that reject nothing
    come last, cheapest first. An empty sample preserves the input order.
    """
    sample_df = docs_df.select("text").sample(
        fraction=min(sample_rows / max(docs_df.count(), 1), 1.0), seed=0
    )
    sample_df, metrics = _with_measures(sample_df, report)
    trials_df = sample_df.withColumn(
        "rule", F.explode(F.lit(list(range(len(rules)))).cast("array<int>"))
    )
    is_rejected = _build_case_when(
        [(F.col("rule") == i, rule.rejects(metrics)) for i, rule in enumerate(rules)]
    )
    # Struct fields are evaluated in order, so the two timestamps measure only the rule.
    timed_result = F.struct(
        _nano_time().alias("began"),
        is_rejected.cast("boolean").alias("rejected"),
        _nano_time().alias("ended"),
    )
    results = trials_df.select("rule", F.inline(F.array(timed_result))).groupBy("rule")
    results = results.agg(
        F.count_if("rejected") / F.count("*"), F.avg(F.col("ended") - F.col("began"))
    )
    stats_by_rule = {
        i: (rejection_rate, max(cost, 1.0))
        for i, rejection_rate, cost in results.collect()
    }
    estimates = [
        RuleEstimate(rule, *stats_by_rule.get(i, (0.0, 1.0)))
        for i, rule in enumerate(rules)
    ]
    return sorted(
        estimates, key=lambda e: (-e.rejected_share / e.nanoseconds, e.nanoseconds)
    )


def apply_quality_rules(
    docs_df: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add the metrics named in ``report``, each row's first ``failed_rule``, and a ``kept`` flag.

    Sampling affects only the rule order. ``kept`` is independent of it, but ``failed_rule`` may vary between runs
    for a row that fails several rules. Null text is treated as empty: its metrics are 0 and it has too few words.
    Reads only the text, row by row and without a shuffle.
    """
    ordered_rules = [
        estimate.rule
        for estimate in plan_rule_order(
            docs_df, rules, report=report, sample_rows=sample_rows
        )
    ]
    docs_df, metrics = _with_measures(docs_df, report)
    failed_rule = _build_case_when(
        [(rule.rejects(metrics), F.lit(rule.name)) for rule in ordered_rules]
    )
    return docs_df.withColumn("failed_rule", failed_rule.cast("string")).withColumn(
        "kept", F.isnull("failed_rule")
    )


def _with_measures(
    docs_df: DataFrame, report: Sequence[str]
) -> tuple[DataFrame, dict[str, Column]]:
    metrics = text_measures(sanitize_text())
    return docs_df.withColumns({name: metrics[name] for name in report}), metrics | {
        n: F.col(n) for n in report
    }


def _build_case_when(branches: Sequence[tuple[Column, Column]]) -> Column:
    """Build a single CASE expression that short-circuits at the first true condition."""
    return reduce(
        lambda acc, branch: acc.when(*branch), branches, F.when(F.lit(False), None)
    )


def _nano_time() -> Column:
    return F.java_method(F.lit("java.lang.System"), F.lit("nanoTime")).cast("bigint")


def _replace_characters(text: Column, characters: str, replacement: str) -> Column:
    return reduce(
        lambda acc, character: F.replace(acc, F.lit(character), F.lit(replacement)),
        characters,
        text,
    )


def _count_repeated_words(words: Column) -> Column:
    def build_ngram(start: Column) -> Column:
        return F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW))

    def count_repeated(ngrams: Column) -> Column:
        has_duplicates = F.size(F.array_distinct(ngrams)) < F.size(ngrams)
        return F.when(
            has_duplicates,
            evaluate_once(_find_duplicate_positions(ngrams), _count_covered_words),
        ).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    return F.when(
        F.size(words) > REPEAT_WINDOW,
        evaluate_once(F.transform(starts, build_ngram), count_repeated),
    ).otherwise(0)


def _find_duplicate_positions(values: Column) -> Column:
    """Return the sorted indices of all duplicated array values, found by sorting and comparing adjacent entries."""

    def find_adjacent_duplicates(sorted_entries: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return (F.get(sorted_entries, i - 1).value == entry.value) | (
                F.get(sorted_entries, i + 1).value == entry.value
            )

        return F.sort_array(F.filter(sorted_entries, is_duplicate).place)

    entries = F.transform(
        values,
        lambda value, i: F.struct(
            F.hash(value), value.alias("value"), i.alias("place")
        ),
    )
    return evaluate_once(F.sort_array(entries), find_adjacent_duplicates)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)),
    )
    return F.aggregate(new_word_counts, F.lit(0), lambda acc, words: acc + words)

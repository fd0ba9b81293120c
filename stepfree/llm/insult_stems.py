"""Use labelled documents to learn insults missing from a lexicon, such as those in other languages."""

from collections import Counter, defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stepfree.llm.clause_grammar import SUFFIX_WILDCARD
from stepfree.llm.documents import sanitize_text
from stepfree.operators.joins import (
    MeasuredTable,
    materialize_and_coalesce,
    lookup_join,
    measured,
)

SHORTEST_STEM, LONGEST_STEM = 3, 9

# Candidate thresholds: the number of toxic documents containing it, and the toxic fraction of its occurrences.
MIN_DOCUMENTS, MIN_PRECISION = 2, 0.75

# Cap the occurrences counted per document to limit the influence of a heavily repeated word.
MAX_COUNTED_OCCURRENCES = 5

# The number of insults needed to cover a toxic document, and the minimum number of missing ones an entry must add.
INSULTS_NEEDED, MIN_GAIN = 2, 4

# Number of top-ranked candidates passed to the greedy selection.
CANDIDATES = 300


def learn_insults(sample: DataFrame) -> list[str]:
    """Return lexicon entries (words or stems) that cover the toxic documents in a materialized sample.

    The sample has one row per document: a unique ``row``, its ``text``, ``toxic`` (0 or 1), and the ``evidence``
    that the lexicon already finds. Entries are selected greedily by how many missing insults they add. The other
    words in a heavily duplicated toxic document look equally toxic, but add no coverage and are excluded.
    """
    # Skip toxic documents the lexicon already covers: they are not evidence for or against a candidate.
    sample = sample.filter((F.col("toxic") == 0) | (F.col("evidence") < INSULTS_NEEDED))
    is_toxic = F.col("toxic") == 1
    toxic_counts = _count_lexicon_entries(sample.filter(is_toxic))
    support = toxic_counts.groupBy("entry").agg(
        F.count("*").alias("documents"), F.sum("occurrences").alias("toxic")
    )
    support = measured(
        support.filter(
            (F.col("documents") >= MIN_DOCUMENTS) & (F.col("toxic") >= MIN_GAIN)
        )
    )
    clean_counts = (
        _count_lexicon_entries(sample.filter(~is_toxic), support)
        .groupBy("entry")
        .agg(F.sum("occurrences").alias("clean"))
    )

    candidates = support.rows.join(clean_counts, "entry", "left").fillna({"clean": 0})
    candidates = candidates.filter(
        F.col("toxic") >= MIN_PRECISION * (F.col("toxic") + F.col("clean"))
    )
    matches = materialize_and_coalesce(
        lookup_join(toxic_counts, candidates, ["entry"]).select(
            "entry", "clean", "row", "occurrences"
        )
    )

    # Normalize each document's votes to sum to 1, so the many words of a duplicated text can't dominate the ranking.
    weighted = matches.withColumn(
        "vote",
        F.col("occurrences") / F.sum("occurrences").over(Window.partitionBy("row")),
    )
    votes = weighted.groupBy("entry").agg(F.round(F.sum("vote"), 6).alias("votes"))
    matches = matches.join(
        F.broadcast(votes.orderBy(F.desc("votes"), "entry").limit(CANDIDATES)),
        "entry",
        "left_semi",
    )

    occurrences = defaultdict(dict)
    false_positives = {}
    for entry, clean_count, row, count in matches.collect():
        occurrences[entry][row], false_positives[entry] = count, clean_count
    return _greedy_set_cover(occurrences, false_positives)


def _count_lexicon_entries(
    docs: DataFrame, allowed_entries: MeasuredTable | None = None
) -> DataFrame:
    """Count each word and stem (proper prefix) per document, capped at ``MAX_COUNTED_OCCURRENCES``."""
    word = F.col("word")
    words = docs.select(
        "row",
        F.explode(F.split(F.lower(sanitize_text()), r"[^\p{L}\p{N}]+")).alias("word"),
    )
    words = words.filter(F.length(word) >= SHORTEST_STEM)
    max_stem_length = F.least(F.length(word) - 1, F.lit(LONGEST_STEM))
    prefixes = words.withColumn(
        "letters", F.explode(F.sequence(F.lit(SHORTEST_STEM), max_stem_length + 1))
    )
    entry = F.when(
        F.col("letters") <= max_stem_length,
        F.concat(F.left(word, "letters"), F.lit(SUFFIX_WILDCARD)),
    ).otherwise(word)
    entries = prefixes.select("row", entry.alias("entry"))
    if allowed_entries:
        entries = lookup_join(entries, allowed_entries, ["entry"], "left_semi")
    return entries.groupBy("row", "entry").agg(
        F.least(F.count("*"), F.lit(MAX_COUNTED_OCCURRENCES)).alias("occurrences")
    )


def _greedy_set_cover(
    occurrences: dict[str, dict[int, int]], false_positives: dict[str, int]
) -> list[str]:
    coverage, selected = Counter(), []

    def compute_gain(entry: str) -> int:
        return sum(
            min(count, max(INSULTS_NEEDED - coverage[row], 0))
            for row, count in occurrences[entry].items()
        )

    def score_entry(entry: str) -> tuple:
        true_positives = sum(occurrences[entry].values())
        return (
            compute_gain(entry)
            * true_positives
            / (true_positives + false_positives[entry] + 1),
            len(entry),
            entry,
        )

    while eligible := [
        entry
        for entry in occurrences.keys() - selected
        if compute_gain(entry) >= MIN_GAIN
    ]:
        selected.append(best := max(eligible, key=score_entry))
        coverage.update(occurrences[best])
        # Drop longer stems and words that start with the selected stem to avoid double counting.
        if best.endswith(SUFFIX_WILDCARD):
            selected = [
                entry
                for entry in selected
                if entry == best or not entry.startswith(best[:-1])
            ]
            occurrences = {
                entry: rows
                for entry, rows in occurrences.items()
                if not entry.startswith(best[:-1])
            }
    return sorted(selected)

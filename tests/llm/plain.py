"""Brute-force reference implementations of the deduplication operators, using all-pairs comparison."""

import re
import string
from collections import Counter
from collections.abc import Hashable, Mapping
from fractions import Fraction
from itertools import combinations

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def find_connected_components(sets: Mapping[Hashable, set], threshold: str) -> dict:
    """Map each key to the smallest key in its Jaccard similarity component. ``threshold`` must exceed 0.5."""
    labels, min_similarity = {key: key for key in sets}, Fraction(threshold)
    for left, right in combinations(sets, 2):
        sizes = len(sets[left]), len(sets[right])
        if labels[left] == labels[right] or 2 * min(sizes) <= max(sizes):
            continue
        overlap = len(sets[left] & sets[right])
        if overlap * min_similarity.denominator >= min_similarity.numerator * (
            sum(sizes) - overlap
        ):
            min_label, max_label = sorted([labels[left], labels[right]])
            labels = {
                key: min_label if label == max_label else label
                for key, label in labels.items()
            }
    return labels


def find_near_duplicates(rows: list[tuple], threshold: str) -> list[tuple]:
    """Return each document's ID, shingle count, component ID and whether it is kept."""
    shingles = {}
    for doc_id, text in rows:
        words = WORD_PATTERN.findall((text or "").translate(LOWERCASE_TABLE))
        shingles[doc_id] = {
            " ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        } - {""}
    labels = find_connected_components(shingles, threshold)
    return [
        (doc_id, len(shingles[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id in shingles
    ]


def without_duplicate_lines(rows: list[tuple]) -> list[tuple]:
    """Return each document's ID and its text with near-duplicate lines removed."""
    lines = {
        line.strip(" \t\x0b\x0c\r") for _, text in rows for line in text.split("\n")
    } - {""}
    labels = find_connected_components(
        {s: {s[i : i + 8] for i in range(max(len(s) - 7, 1))} for s in lines}, "0.8"
    )
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for line in text.split("\n"):
            component = labels.get(line.strip(" \t\x0b\x0c\r"))
            if component is None or component not in seen:
                retained_lines.append(line)
            seen.add(component)
        results.append((doc_id, "\n".join(retained_lines)))
    return results


def remove_repeated_spans(rows: list[tuple], length: int) -> list[tuple]:
    """Return each document's ID, its total, repeated and removed word counts, and its remaining words."""
    words_by_doc = {doc_id: WORD_PATTERN.findall(text) for doc_id, text in sorted(rows)}
    ngrams_by_doc = {
        key: [tuple(w[i : i + length]) for i in range(len(w) - length + 1)]
        for key, w in words_by_doc.items()
    }
    counts = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    seen = set()
    results = []
    for doc_id, words in words_by_doc.items():
        repeated_positions, removed_positions = set(), set()
        for i, ngram in enumerate(ngrams_by_doc[doc_id]):
            if counts[ngram] > 1:
                repeated_positions.update(range(i, i + length))
            if ngram in seen:
                removed_positions.update(range(i, i + length))
            seen.add(ngram)
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(words),
                len(repeated_positions),
                len(removed_positions),
                remaining_words,
            )
        )
    return results

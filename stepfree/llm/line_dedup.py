"""Remove exact and near-duplicate lines across a corpus, using only built-in Spark functions.

1. Compute a MinHash signature from each distinct line's character shingles. This step shuffles no text.
2. Assign lines whose signatures match in a band to the same LSH bucket.
3. Compare each line with its bucket's pivot (the most frequent line) by exact Jaccard similarity, and merge
   matches with union-find. This resolves a cluster of near duplicates in time linear in its size.
4. Compare lines still outside the pivot's component with the bucket's other lines, in blocks. This is also exact,
   but cheaper: the symmetric difference of two lines equals that of their differences from the pivot.
5. Keep the first line occurrence in each connected component and drop the rest.

The resulting components are the same as those of an all-pairs comparison within every bucket.
"""

import random
from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepfree.llm.documents import (
    join_findings,
    evaluate_once,
    document_key,
    repartition_fixed,
    sanitize_text,
)
from stepfree.llm.union_find import UnionFind
from stepfree.operators.joins import (
    materialize_and_coalesce,
    lookup_join,
    salted_join,
    unique_column_name,
)
from stepfree.session import overridden
from stepfree.storage.scratch import materialize

LINE_WHITESPACE = " \t\x0b\x0c\r"
LINES_PER_BLOCK = 256
SHINGLES_PER_ROW = 32


@dataclass(frozen=True)
class LineSimilarity:
    """Jaccard threshold and MinHash LSH parameters for detecting near-duplicate lines.

    Lines with similarity ``s`` share a bucket with a probability of about ``1 - (1 - s ** rows) ** bands``. With
    the defaults, that is 0.995 at the threshold and 0.99998 at 0.9.
    """

    threshold: float = 0.8
    shingle_chars: int = 8
    bands: int = 10
    rows: int = 4

    def is_reached(self, total_size: Column, diff_size: Column) -> Column:
        """Check whether two sets meet the threshold, given the sum of their sizes and their symmetric difference size."""
        max_diff_ratio = 2 / (1 + Fraction(str(self.threshold))) - 1
        return (
            diff_size.cast("bigint") * max_diff_ratio.denominator
            <= total_size.cast("bigint") * max_diff_ratio.numerator
        )


def remove_duplicate_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate similar lines in ``text``, and add ``n_lines`` (the original count) and ``n_removed_lines``.

    Lines are split on line feeds and compared without surrounding whitespace. The first occurrence in document
    order is kept, including among duplicates within a document. A line shorter than a shingle is removed only if
    it is an exact duplicate. Blank lines are always kept, so a null or empty text is returned unchanged. Every row
    is returned; a document whose lines are all removed has an empty text.
    """
    occurrences = _occurrences(docs)
    signatures = materialize(_compute_minhash_signatures(occurrences, similarity))
    members = materialize_and_coalesce(_bucket_members(signatures))

    # From here on, only exact duplicates and lines that share a bucket matter, and only the latter need their text.
    candidates = members.select(
        F.explode(F.array("key", "pivot")).alias("key"),
        F.lit(True).alias("is_candidate"),
    )
    exact_duplicates = signatures.filter(F.col("copies") > 1).select(
        "key", F.lit(False)
    )
    relevant_keys = (
        candidates.union(exact_duplicates)
        .groupBy("key")
        .agg(F.max("is_candidate").alias("is_candidate"))
    )
    relevant_lines = materialize_and_coalesce(
        lookup_join(occurrences, relevant_keys, ["key"]).select(
            "key",
            F.struct("doc", "line_no").alias("place"),
            F.when(F.col("is_candidate"), F.col("line")).alias("line"),
            # A second hash distinguishes unrelated lines in case of a key collision.
            F.when(F.col("is_candidate"), 0).otherwise(F.hash("line")).alias("check"),
        )
    )
    texts = materialize_and_coalesce(
        relevant_lines.filter(F.isnotnull("line"))
        .groupBy("key")
        .agg(F.min("line").alias("line"))
    )

    pivot_comparisons = materialize_and_coalesce(
        _compare_with_pivots(members, texts, similarity)
    )
    components = UnionFind().union(
        pivot_comparisons.filter("is_similar").select("key", "pivot")
    )
    components.union(
        _find_cross_component_edges(members, pivot_comparisons, components, similarity)
    )

    labelled = components.find(relevant_lines.drop("line"), "key")
    first_occurrences = labelled.groupBy("component", "check").agg(
        F.min("place").alias("first")
    )
    duplicates = salted_join(
        labelled, first_occurrences, ["component", "check"]
    ).filter(F.col("place") != F.col("first"))
    # Spark uses sort-based aggregation here, which is much faster with a high-cardinality numeric leading key.
    removals = duplicates.groupBy("place.doc.id", "place.doc").agg(
        F.collect_set("place.line_no")
    )
    return _remove_lines(docs, removals.drop("id"))


def _lines() -> Column:
    # Spark treats a literal delimiter as a regex, but uses a plain string search for a computed one.
    return F.split(sanitize_text(), F.when(F.isnull("text"), "\r").otherwise("\n"))


def _occurrences(docs: DataFrame) -> DataFrame:
    keyed_docs = docs.select(document_key().alias("doc"), _lines().alias("lines"))
    lines = keyed_docs.select("doc", F.posexplode("lines").alias("line_no", "line"))
    # Trimming scans the whole line, so only trim lines with leading or trailing whitespace.
    line = F.col("line")
    is_padded = reduce(
        or_, (line.startswith(char) | line.endswith(char) for char in LINE_WHITESPACE)
    )
    lines = lines.withColumn(
        "line", F.when(is_padded, F.btrim(line, F.lit(LINE_WHITESPACE))).otherwise(line)
    )
    return lines.filter(line != "").withColumn("key", F.xxhash64(line))


def _compute_minhash_signatures(
    occurrences: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Compute each distinct line's occurrence count (``copies``) and one LSH bucket per band.

    Each signature value is the minimum over all shingle hashes under a separate permutation, so the bands are
    independent even for lines with few shingles. Each permutation multiplies by an odd number modulo 2**32.
    """
    shingles = _shingle_hashes(
        occurrences.select("key", "line"), similarity.shingle_chars
    )
    rng = random.Random(0)
    hash_cols = shingles.drop("key", "start").columns

    def compute_minhash(multiplier: int) -> Column:
        # Calling `*` as a function takes the ANSI mode from the DataFrame's session, not the thread's active session.
        return F.min(
            _pairwise_min([f"`*`({name}, {multiplier})" for name in hash_cols])
        )

    def hash_band(band: int) -> Column:
        return F.xxhash64(
            F.lit(band),
            *(compute_minhash(rng.getrandbits(31) | 1) for _ in range(similarity.rows)),
        )

    buckets = F.array(*map(hash_band, range(similarity.bands)))
    # Integer overflow is intentional. An expression keeps the ANSI mode it was resolved under.
    with overridden(occurrences.sparkSession, {"spark.sql.ansi.enabled": False}):
        return shingles.groupBy("key").agg(
            F.count_if(F.col("start") == 1).alias("copies"), buckets.alias("buckets")
        )


def _pairwise_min(exprs: list[str]) -> Column:
    """Return the minimum of integer SQL expressions using a pairwise reduction.

    A plain ``least`` branches on every value, which causes frequent branch mispredictions on hashes. The JVM emits
    a branchless comparison unless the result feeds directly into the next one, so each result is bitwise inverted.
    That reverses the order, so ``least`` and ``greatest`` alternate. An unpaired value is compared with itself.
    """
    is_inverted = False
    while len(exprs) > 1:
        func_name, pairs = "greatest" if is_inverted else "least", (
            exprs[i : i + 2] for i in range(0, len(exprs), 2)
        )
        exprs, is_inverted = [
            f"~{func_name}({pair[0]}, {pair[-1]})" for pair in pairs
        ], not is_inverted
    return F.expr(exprs[0].removeprefix("~") if is_inverted else exprs[0])


def _shingle_hashes(
    lines: DataFrame, shingle_chars: int, hash_func: Callable[[Column], Column] = F.hash
) -> DataFrame:
    """Replace ``line`` with its shingle hashes, ``SHINGLES_PER_ROW`` columns per row from byte position ``start``.

    Hashes are aggregated as rows because Spark generates code for that but interprets array lambdas. Aggregation
    costs far more per row than per value. A line's last row is padded with its last shingle, which leaves the set
    unchanged. A line shorter than a shingle is treated as a single shingle.
    """
    # UTF-32 is fixed-width, so a code point can be located without scanning the preceding ones.
    encoded = lines.withColumn("line", F.encode("line", "UTF-32"))
    shingle_bytes = 4 * shingle_chars
    encoded = encoded.withColumn(
        "last", F.greatest(F.octet_length("line") - shingle_bytes + 1, F.lit(1))
    )
    rows = encoded.withColumn(
        "start", F.explode(F.sequence(F.lit(1), "last", F.lit(4 * SHINGLES_PER_ROW)))
    )
    starts = {
        f"hash_{i}": F.least(F.col("start") + 4 * i, "last")
        for i in range(SHINGLES_PER_ROW)
    }
    hashes = {
        name: hash_func(F.substring("line", start, shingle_bytes))
        for name, start in starts.items()
    }
    return rows.withColumns(hashes).drop("line", "last")


def _bucket_members(signatures: DataFrame) -> DataFrame:
    """Return each bucket's non-pivot lines, with the bucket's ``pivot`` (its most frequent line) and ``size``."""
    entries = signatures.select("key", "copies", F.explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(F.count("*").alias("size"))
        .filter(F.col("size") > 1)
    )
    members = materialize_and_coalesce(lookup_join(entries, shared_buckets, ["bucket"]))
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("copies", "key")).key.alias("pivot")
    )
    return (
        lookup_join(members, pivots, ["bucket"])
        .filter(F.col("key") != F.col("pivot"))
        .drop("copies")
    )


def _compare_with_pivots(
    members: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Compute ``is_similar`` per (line, pivot) pair, keeping ``difference`` if their bucket has more than two lines."""
    pairs = members.groupBy("key", "pivot").agg(F.max("size").alias("size"))
    pairs = salted_join(pairs, texts.toDF("pivot", "other"), ["pivot"])
    pairs = repartition_fixed(pairs, "key").join(texts.toDF("key", "own"), "key")
    intersection_size = F.col("common")
    diff_size = F.size("difference")
    return _with_shingle_difference(pairs, similarity).select(
        "key",
        "pivot",
        "n_shingles",
        (
            (intersection_size > 0)
            & similarity.is_reached(2 * intersection_size + diff_size, diff_size)
        ).alias("is_similar"),
        F.when(F.col("size") > 2, F.col("difference")).alias("difference"),
    )


def _with_shingle_difference(pairs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compare the lines ``own`` and ``other`` by the 64-bit hashes of all their shingles.

    Both columns are replaced by ``n_shingles`` (the first set's size), ``common`` (the intersection size) and
    ``difference`` (the symmetric difference). The remaining columns identify the pair. If the input is partitioned
    by one of them, no hashes are shuffled.
    """
    key_cols = pairs.drop("own", "other").columns
    side_cols = ["own", "other"]
    lines = pairs.select(
        *key_cols, F.posexplode(F.array(*side_cols)).alias("side", "line")
    )
    shingles = _shingle_hashes(lines, similarity.shingle_chars, F.xxhash64)
    rows = shingles.select(
        *key_cols,
        "side",
        F.array(*shingles.drop(*key_cols, "side", "start").columns).alias("hashes"),
    )
    hash_lists = (
        F.collect_list(F.when(F.col("side") == side, F.col("hashes")))
        for side in range(len(side_cols))
    )
    hashed_pairs = (
        rows.groupBy(*key_cols)
        .agg(*map(F.flatten, hash_lists))
        .toDF(*key_cols, *side_cols)
    )

    # array_distinct keeps first occurrences in order, so a sentinel separates the first set from what the second adds.
    union = F.col("union")
    sentinel = F.lit(0).cast("bigint")
    set_exprs = {
        "union": F.array_distinct(F.concat("own", F.array(sentinel), "other")),
        "only_own": F.array_except("own", "other"),
    }
    n_shingles = F.array_position(union, sentinel) - 1
    return hashed_pairs.withColumns(set_exprs).select(
        *key_cols,
        n_shingles.alias("n_shingles"),
        (n_shingles - F.size("only_own")).alias("common"),
        F.concat(
            "only_own", F.slice(union, (n_shingles + 2).cast("int"), F.size(union))
        ).alias("difference"),
    )


def _find_cross_component_edges(
    members: DataFrame,
    pivot_comparisons: DataFrame,
    components: UnionFind,
    similarity: LineSimilarity,
) -> DataFrame:
    """Find edges between different components in a bucket. At least one endpoint is outside the pivot's component."""
    labelled = components.find(
        components.find(members.filter(F.col("size") > 2), "key"), "pivot", "crowd"
    )
    labelled = labelled.withColumn("is_stray", F.col("component") != F.col("crowd"))
    unresolved_buckets = labelled.filter("is_stray").select("bucket").distinct()
    lines = lookup_join(labelled, unresolved_buckets, ["bucket"], "left_semi").join(
        pivot_comparisons, ["key", "pivot"]
    )

    n_blocks = F.ceil(F.col("size") / LINES_PER_BLOCK)
    line = F.struct("component", "is_stray", "n_shingles", "difference")
    unmatched_lines = lines.filter("is_stray").select(
        "bucket", F.explode(F.sequence(F.lit(0), n_blocks - 1)), line
    )
    bucket_lines = lines.select("bucket", F.pmod("key", n_blocks), line)
    left, right = F.col("one"), F.col("other")
    total_size = left.n_shingles + right.n_shingles
    pivot_distances = [F.size(side.difference) for side in (left, right)]
    is_eligible = ((left.component < right.component) | ~right.is_stray) & (
        total_size > 0
    )
    # Prune pairs using triangle inequality lower bounds, via the pivot and via the empty set.
    min_diff_size = F.greatest(
        F.abs(pivot_distances[0] - pivot_distances[1]),
        F.abs(left.n_shingles - right.n_shingles),
    )
    is_candidate = is_eligible & similarity.is_reached(total_size, min_diff_size)
    diff_size = sum(pivot_distances) - 2 * F.size(
        F.array_intersect(left.difference, right.difference)
    )
    pairs = unmatched_lines.toDF("bucket", "block", "one").join(
        bucket_lines.toDF("bucket", "block", "other"), ["bucket", "block"]
    )
    edges = pairs.filter(
        F.when(is_candidate, similarity.is_reached(total_size, diff_size))
    )
    return edges.select(left.component, right.component)


def _remove_lines(docs: DataFrame, removals: DataFrame) -> DataFrame:
    temp_cols = [unique_column_name(name, docs) for name in ("_removed", "_lines")]
    removed_indices, all_lines = map(F.col, temp_cols)

    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
        )
        return F.array_join(
            F.transform(retained_indices, lambda line_no: lines[line_no]), "\n"
        )

    output_cols = {
        "text": F.when(removed_indices.isNull(), F.col("text")).otherwise(
            evaluate_once(all_lines, rebuild_text)
        ),
        "n_lines": F.when(F.col("text") != "", F.size(all_lines))
        .otherwise(0)
        .cast("bigint"),
        "n_removed_lines": F.coalesce(F.array_size(removed_indices), F.lit(0)).cast(
            "bigint"
        ),
    }
    return (
        join_findings(docs, removals, temp_cols[0])
        .withColumn(temp_cols[1], _lines())
        .withColumns(output_cols)
        .drop(*temp_cols)
    )

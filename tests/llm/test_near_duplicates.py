import random

from stepfree.llm import chosen_path, near_duplicates
from stepfree.llm.chosen_path import min_matching_tokens, required_tree_count
from stepfree.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from stepfree.llm.queries import near_duplicate_components
from stepfree.llm.union_find import UnionFind
from tests.llm import plain
from tests.llm.corpus import (
    documents,
    replace_random_words,
    edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def test_sample_corpus_components_match_brute_force(spark, sample_dir, sample_rows):
    assert_same_rows(
        near_duplicate_components(spark, sample_dir),
        plain.find_near_duplicates(sample_rows, "0.85"),
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    rng, texts = random.Random(1), []
    for pair_index in range(300):
        words = generate_random_text(rng, 104).split()
        # The shorter text contains either 85 or 84 of the 100 shingles.
        texts += " ".join(words), " ".join(words[: 89 - pair_index % 2])
    groups_df = near_duplicate_groups(
        documents(spark, enumerate(texts)), threshold=0.85
    )
    assert sorted(row.doc_id for row in groups_df.filter("not kept").collect()) == list(
        range(1, 600, 4)
    )


def test_clusters_templates_and_chains_exceeding_node_size_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(chosen_path, "SMALL_NODE", 16)
    monkeypatch.setattr(near_duplicates, "SMALL_NODE", 16)
    rng = random.Random(2)
    original = generate_random_text(rng, 150)
    template = generate_random_text(rng, 100)
    chain = [generate_random_text(rng, 150)]
    cluster = [
        replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(150)
    ]
    for _ in range(60):
        chain.append(replace_random_words(rng, chain[-1], 2))
    texts = [
        *cluster,
        *(replace_random_words(rng, text, 1) for text in cluster[:40]),
        *chain,
    ]
    texts += (f"{template} {generate_random_text(rng, 45)}" for _ in range(70))
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    assert_same_rows(
        near_duplicate_groups(documents(spark, rows), threshold=0.85),
        plain.find_near_duplicates(rows, "0.85"),
    )


def test_edge_case_rows(spark):
    short_rows = [
        (10, "Two WORDS"),
        (11, " two\nwords "),
        (12, "two words É"),
        (13, "two words é"),
        (None, "two words"),
    ]
    groups_df = near_duplicate_groups(
        with_conflicting_columns(
            documents(spark, [*edge_case_rows(), *short_rows]), "kept"
        )
    )
    assert_same_rows(
        groups_df,
        [(doc_id, 0, doc_id, True) for doc_id in (1, 2, 3, None)]
        + [(doc_id, 56, doc_id, True) for doc_id in (6, 6, 7, 7, None)]
        + [(doc_id, 1, doc_id, True) for doc_id in (5, 10, 12, 13, -(2**63))]
        + [(4, 29_996, 4, True), (11, 1, 10, False), (None, 1, 10, False)],
    )


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(
    spark, as_if_large
):
    text = generate_random_text(random.Random(3), 80)
    rows = [
        (1, text),
        (1, text),
        (2, f"{text} more"),
        (3, None),
        (4, None),
        (None, text),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "kept")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        deduplicated_df.select("doc_id", "kept", "count"),
        [(doc_id, "mine", "mine") for doc_id in (1, 3, 4)],
    )


def test_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_higher_recall_or_lower_threshold_requires_more_trees():
    assert (
        required_tree_count(1.0, 0.99)
        < required_tree_count(0.85, 0.99)
        < required_tree_count(0.85, 0.9999)
        < required_tree_count(0.5, 0.9999)
    )
    assert (
        min_matching_tokens(0.5)
        < min_matching_tokens(0.85)
        < min_matching_tokens(1.0)
        == 128
    )


def test_union_find_merges_chain_and_star_graphs_incrementally(spark):
    nodes = random.Random(4).sample(range(-200, 200), 400)
    chain_edges = list(zip(nodes, nodes[1:], strict=False))
    star_edges = [(2000, node) for node in range(1000, 1300)]
    union_find = UnionFind().union(
        spark.createDataFrame(
            [*chain_edges[::2], *star_edges, (5000, 5000), (5000, None)],
            "a long, b long",
        )
    )
    union_find.union(spark.createDataFrame(chain_edges[1::2], "a long, b long"))
    components_df = union_find.find(
        spark.createDataFrame(
            [(node,) for node in [*nodes, 1299, 2000, 5000]], "node long"
        ),
        "node",
    )
    assert_same_rows(
        components_df,
        [*((node, -200) for node in nodes), (1299, 1000), (2000, 1000), (5000, 5000)],
    )

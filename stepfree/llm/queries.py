"""Queries that run each operator on a full corpus table and report one compact row per document.

The corpus directory holds ``documents``, ``labels``, ``benchmark`` and ``conversations`` as ``<table>.parquet``.
Reports replace large outputs with digests, so results are cheap to compare across runs or implementations.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.llm.bpe import encode_texts
from stepfree.llm.chat import Template, fold_events, render_conversations
from stepfree.llm.decontamination import find_contamination
from stepfree.llm.line_dedup import remove_duplicate_lines
from stepfree.llm.near_duplicates import near_duplicate_groups
from stepfree.llm.personal_data import find_personal_data
from stepfree.llm.quality import BASE_RULES, apply_quality_rules
from stepfree.llm.repeated_passages import remove_repeated_passages
from stepfree.llm.token_files import read_token_files, write_token_files
from stepfree.llm.tokenizing import load_tokenizer
from stepfree.llm.toxicity import fit_toxicity, score_toxicity
from stepfree.storage import files
from stepfree.storage.scratch import new_scratch_path

END_OF_DOCUMENT = 2
COUNTED_PII_KINDS = ("email", "ip", "card", "phone")
REPORTED_MEASURES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(files.join(data_dir, f"{table_name}.parquet"))


def is_held_out() -> Column:
    """Return whether a row is in the evaluation split (a third of the ids). Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels in the training split."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model fitted on the training labels."""
    docs_df = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, training_labels(spark, data_dir))
    )
    return scored_df.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        "predicted",
        "n_clauses",
        "evidence",
    )


def chat_digests(events_df: DataFrame, template: Template = Template()) -> DataFrame:
    """Render conversations from an event log, then hash each one's turns and loss mask as parsed from the output.

    Long conversations are rendered and parsed in parts. SHA-256 digests of parts can't be combined, so the last
    step concatenates the hash inputs into one value, which is subject to Spark's 2 GiB limit per value.
    """
    rendered_df = render_conversations(fold_events(events_df), template)
    parsed_df = rendered_df.select(
        "conv_id",
        "part",
        template.parse(F.col("formatted")).alias("turns"),
        F.array_join(
            template.masked_texts(F.col("formatted"), F.col("loss_spans")), ""
        ).alias("masked"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
    )
    serialized_turns = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    hash_inputs = F.struct(
        "part", F.array_join(serialized_turns, "").alias("listed"), "masked"
    )
    parts_df = parsed_df.select(
        "conv_id",
        hash_inputs.alias("inputs"),
        F.size("turns").alias("n_turns"),
        "formatted_chars",
    )
    conversations_df = parts_df.groupBy("conv_id").agg(
        F.sort_array(F.collect_list("inputs")).alias("inputs"),
        F.sum("n_turns").alias("n_turns"),
        F.sum("formatted_chars").alias("formatted_chars"),
    )
    masked_text = F.array_join("inputs.masked", "")
    return conversations_df.select(
        "conv_id",
        "n_turns",
        F.sha2(F.array_join("inputs.listed", ""), 256).alias("turns_sha256"),
        F.length(masked_text).cast("bigint").alias("loss_chars"),
        F.sha2(masked_text, 256).alias("loss_sha256"),
        "formatted_chars",
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write the documents as token files, then read them back to report each document's offset and checksum."""
    token_dir = output_dir or new_scratch_path(spark, "token-files")
    docs_df = read_table(spark, data_dir, "documents")
    write_token_files(
        docs_df, token_dir, load_tokenizer(tokenizer_file), end_id=END_OF_DOCUMENT
    )
    tokens_df = read_token_files(spark, token_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that occur earlier in the corpus, and report what was removed from each document."""
    deduped_df = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_repeated_words",
        "n_removed_words",
        "removed_spans",
        "text",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans, with counts and a digest for the four most common kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_PII_KINDS
        ),
        F.sha2(serialize_spans(filter_spans(*COUNTED_PII_KINDS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's main quality metrics, whether it fails a base rule, and whether it passes all rules."""
    quality_df = apply_quality_rules(
        read_table(spark, data_dir, "documents"), report=REPORTED_MEASURES
    )
    metrics = {name: F.col(name) for name in REPORTED_MEASURES}
    base_failed = reduce(or_, (rule.rejects(metrics) for rule in BASE_RULES))
    return quality_df.select(
        "doc_id", *REPORTED_MEASURES, base_failed.alias("base_failed"), "kept"
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, with a digest of the matching item ids."""
    contamination_df = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicate_components(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the document to keep from each group."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), threshold=threshold
    )


def texts_without_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of an earlier line in the corpus."""
    deduped_df = remove_duplicate_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduped_df.select("doc_id", "n_lines", "n_removed_lines", "text")


def bpe_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_file: str | None = None
) -> DataFrame:
    """Encode and decode each document, then hash its token ids and decoded text."""
    docs_df = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs_df, load_tokenizer(tokenizer_file), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )

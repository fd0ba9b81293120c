"""Corpus pipeline: filter, deduplicate and decontaminate raw documents, then encode them as token ids.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, from which it may read
the ``labels`` or ``benchmark`` table. Every stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stepfree.llm.bpe import encode_texts
from stepfree.llm.decontamination import find_contamination
from stepfree.llm.line_dedup import remove_duplicate_lines
from stepfree.llm.near_duplicates import drop_near_duplicates
from stepfree.llm.queries import read_table, training_labels
from stepfree.llm.tokenizing import load_tokenizer
from stepfree.llm.toxicity import fit_toxicity, score_toxicity
from stepfree.storage import files
from stepfree.storage.scratch import new_scratch_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a toxicity model on the training labels and drop the documents it flags. Null and empty texts are kept."""
    model = fit_toxicity(docs, training_labels(spark, sf_dir))
    return (
        score_toxicity(_with_row_struct(docs), model)
        .filter(F.col("predicted") == 0)
        .select("row.*")
    )


def drop_duplicate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate similar lines, keeping one per group, and update ``n_chars``.

    Documents left blank by deduplication are dropped. Documents that were already null or blank are kept.
    """
    deduped_df = remove_duplicate_lines(_with_row_struct(docs))
    is_unchanged = F.col("n_removed_lines") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        row = row.withField(
            "n_chars", F.when(is_unchanged, F.col("row.n_chars")).otherwise(length)
        )
    return (
        deduped_df.filter(is_unchanged | F.col("text").rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document in each near-duplicate cluster. Texts with no words are never clustered."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    flagged_df = find_contamination(
        _with_row_struct(docs), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.filter(~F.col("contaminated")).select("row.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null and empty texts produce no tokens."""
    return encode_texts(docs, load_tokenizer()).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_duplicate_lines),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("bpe_encoding", encode),
]


def run(spark: SparkSession, sf_dir: str, *, work_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output as Parquet, and return the final output.

    ``work_dir`` must not contain earlier outputs. It defaults to a new path in the shared checkpoint directory.
    """
    work_dir = work_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = files.join(work_dir, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


def _with_row_struct(docs: DataFrame) -> DataFrame:
    """Select the id and text, and nest all input columns in a ``row`` struct so operators can't overwrite them."""
    return docs.select("doc_id", "text", F.struct("*").alias("row"))

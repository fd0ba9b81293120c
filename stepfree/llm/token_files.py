"""Store token ids as Arrow files of fixed-length sequences that a trainer can memory-map and index.

Dataset directory layout::

    shards/*.arrow   Arrow IPC files: a stream of record batches and a footer with their offsets
    manifest/        Parquet, one row per shard: file, n_tokens, n_sequences, first_token, first_sequence

The documents' token ids are concatenated and packed into sequences. Each sequence has the fixed-size lists
``input_ids`` and ``attention_mask``, plus the documents that end in it (``doc_ids``) and their exclusive end
offsets (``doc_ends``). Only the last sequence of a shard is zero-padded, and the padding is masked out.

Each task attempt writes to unique file names, and only files listed in the manifest, which Spark commits, are
part of the dataset. A lost executor therefore leaves at most some orphaned files that are never read.
"""

import math
import uuid
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stepfree.llm.documents import (
    document_key,
    doc_id_from_key,
    iter_slices,
    sanitize_text,
)
from stepfree.llm.tokenizing import LibraryEncoder, id_column, id_type
from stepfree.operators.ordering import running_total
from stepfree.storage import files
from stepfree.storage.scratch import materialize

SEQUENCE_LENGTH = 2048
TOKENS_PER_BATCH = 2**19
TOKENS_PER_SHARD = 2**28

# A batch of documents: (document ids, concatenated token ids, exclusive end offset of each document).
EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: Tokenizer,
    *,
    end_id: int,
    sequence_length: int = SEQUENCE_LENGTH,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Tokenize the documents, append ``end_id`` to each, write them in document order, and return the manifest.

    Every row is written, including duplicates, and a null or empty text produces only ``end_id``. Documents are
    never truncated or split across shards. Ids are stored as uint16 if the vocabulary fits, otherwise as uint32.
    Empty input produces an empty manifest. Raises ``FileExistsError`` if the folder already has a manifest.
    """
    spark = docs.sparkSession
    manifest_path = files.join(folder, "manifest")
    if files.exists(spark, manifest_path):
        raise FileExistsError(f"{folder} already holds token files")
    shards_uri = files.as_uri(spark, files.join(folder, "shards"))
    dtype = (
        np.uint16 if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else np.uint32
    )
    encoder = LibraryEncoder(tokenizer)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, EncodedBatch]]:
        tokens_written = 0
        for batch in batches:
            for row_slice in iter_slices(batch["text"]):
                ids, offsets = encoder(batch["text"][row_slice])
                ids = np.insert(ids.astype(dtype), offsets[1:], end_id)
                ends = offsets[1:] + np.arange(1, len(offsets))
                yield tokens_written // tokens_per_shard, (
                    batch["doc_id"][row_slice],
                    ids,
                    ends,
                )
                tokens_written += len(ids)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_id, group in groupby(encode_batches(batches), itemgetter(0)):
            name = f"{TaskContext.get().partitionId():08d}-{shard_id:010d}-{uuid.uuid4().hex}.arrow"
            n_tokens = _write_shard(
                f"{shards_uri}/{name}",
                _pack_sequences(map(itemgetter(1), group), sequence_length, dtype),
            )
            n_sequences = math.ceil(n_tokens / sequence_length)
            yield pa.record_batch(
                {"file": [name], "n_tokens": [n_tokens], "n_sequences": [n_sequences]}
            )

    keyed_df = docs.select(document_key().alias("doc"), sanitize_text().alias("text"))
    sorted_df = keyed_df.repartitionByRange("doc").sortWithinPartitions("doc")
    shards_df = sorted_df.select(
        doc_id_from_key(F.col("doc")).alias("doc_id"), "text"
    ).mapInArrow(write_partition, "file string, n_tokens bigint, n_sequences bigint")
    _with_offsets(shards_df).write.parquet(manifest_path)
    return spark.read.parquet(manifest_path)


def read_token_files(
    spark: SparkSession, folder: str, *, packed: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``token_ids``.

    With ``packed``, ``token_ids`` is a single binary value of little-endian unsigned 32-bit integers.
    """
    manifest_df = spark.read.parquet(files.join(folder, "manifest")).select(
        "file", "first_token"
    )
    shards_uri = files.as_uri(spark, files.join(folder, "shards"))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for manifest_row in (row for batch in batches for row in batch.to_pylist()):
            start = manifest_row["first_token"]
            with TokenShard(f"{shards_uri}/{manifest_row['file']}") as shard:
                for doc_ids, ids, ends in shard.documents():
                    offsets = np.append(0, ends)
                    columns = [
                        doc_ids,
                        start + offsets[:-1],
                        np.diff(offsets),
                        id_column(ids, offsets, packed),
                    ]
                    yield pa.record_batch(
                        columns, names=["doc_id", "start", "n_tokens", "token_ids"]
                    )
                    start += len(ids)

    partitioned_df = manifest_df.repartitionByRange(max(manifest_df.count(), 1), "file")
    return partitioned_df.mapInArrow(
        read_partition,
        f"doc_id bigint, start bigint, n_tokens bigint, token_ids {id_type(packed)}",
    )


class TokenShard:
    """Reader for one shard at an absolute path or URI. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str) -> None:
        file_system, path = FileSystem.from_uri(uri)
        is_local = isinstance(file_system, LocalFileSystem)
        self.source = (
            pa.memory_map(path) if is_local else file_system.open_input_file(path)
        )
        self.reader = pa.ipc.open_file(self.source)
        self.sequence_length = self.reader.schema.field("input_ids").type.list_size
        self.rows_per_batch = self.reader.get_batch(0).num_rows
        n_full_batches = self.reader.num_record_batches - 1
        self.sequences = (
            n_full_batches * self.rows_per_batch
            + self.reader.get_batch(n_full_batches).num_rows
        )

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_: object) -> None:
        self.source.close()

    def __len__(self) -> int:
        return self.sequences

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return a sequence's input ids and attention mask as views of the file."""
        batch_index, row_index = divmod(
            range(self.sequences)[index], self.rows_per_batch
        )
        batch = self.reader.get_batch(batch_index)
        return (
            batch["input_ids"][row_index].values,
            batch["attention_mask"][row_index].values,
        )

    def documents(self) -> Iterator[EncodedBatch]:
        """Yield complete documents, grouped by the record batch in which they end."""
        pending_ids = []
        for batch in map(self.reader.get_batch, range(self.reader.num_record_batches)):
            ids = (
                batch["input_ids"]
                .flatten()
                .filter(batch["attention_mask"].flatten())
                .to_numpy()
            )
            row_indices = pc.list_parent_indices(batch["doc_ends"]).to_numpy()
            ends = (
                row_indices * self.sequence_length
                + batch["doc_ends"].flatten().to_numpy()
            )
            if len(ends):
                completed_ids = np.concatenate([*pending_ids, ids[: ends[-1]]])
                yield batch["doc_ids"].flatten(), completed_ids, ends + len(
                    completed_ids
                ) - ends[-1]
                pending_ids, ids = [], ids[ends[-1] :]
            pending_ids.append(ids)


def _pack_sequences(
    encoded_batches: Iterable[EncodedBatch], length: int, dtype: type
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of documents into batches with a fixed number of sequences. The last may be smaller."""
    batch_tokens = max(TOKENS_PER_BATCH // length, 1) * length
    doc_ids = pa.array([], pa.int64())
    ids = np.empty(0, dtype)
    ends = np.empty(0, np.int64)
    for new_doc_ids, new_ids, new_ends in encoded_batches:
        doc_ids = pa.concat_arrays([doc_ids, new_doc_ids])
        ends = np.append(ends, new_ends + len(ids))
        ids = np.append(ids, new_ids)
        while len(ids) >= batch_tokens:
            n_completed = np.searchsorted(ends, batch_tokens, side="right")
            yield _build_sequence_batch(
                doc_ids[:n_completed], ids[:batch_tokens], ends[:n_completed], length
            )
            doc_ids = doc_ids[n_completed:]
            ids = ids[batch_tokens:]
            ends = ends[n_completed:] - batch_tokens
    if len(ids):
        yield _build_sequence_batch(doc_ids, ids, ends, length)


def _build_sequence_batch(
    doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray, length: int
) -> pa.RecordBatch:
    padded = np.pad(ids, (0, -len(ids) % length))
    list_offsets = pa.array(
        np.searchsorted(ends, np.arange(0, len(padded) + 1, length), side="right"),
        pa.int32(),
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), length),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(np.arange(len(padded)) < len(ids)), length
            ),
            "doc_ids": pa.ListArray.from_arrays(list_offsets, doc_ids),
            "doc_ends": pa.ListArray.from_arrays(
                list_offsets, pa.array((ends - 1) % length + 1, pa.int32())
            ),
        }
    )


def _write_shard(uri: str, batches: Iterator[pa.RecordBatch]) -> int:
    """Write the batches to a shard and return the token count. Requires at least one batch."""
    file_system, path = FileSystem.from_uri(uri)
    file_system.create_dir(path.rpartition("/")[0])
    first_batch, n_tokens = next(batches), 0
    with file_system.open_output_stream(path) as sink, pa.ipc.new_file(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write_batch(batch)
            n_tokens += batch["attention_mask"].flatten().true_count
    return n_tokens


def _with_offsets(shards_df: DataFrame) -> DataFrame:
    # Sorting samples its input, so materialize first to avoid writing the shards twice.
    shards_df = materialize(shards_df)
    for count_col, offset_col in (
        ("n_tokens", "first_token"),
        ("n_sequences", "first_sequence"),
    ):
        cumulative_df = running_total(
            shards_df, count_col, ["file"], running=offset_col, overall="total"
        )
        shards_df = cumulative_df.withColumn(
            offset_col, F.col(offset_col) - F.col(count_col)
        ).drop("total")
    return shards_df

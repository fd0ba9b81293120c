import random
import zlib
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from tokenizers.models import BPE

from stepfree.llm import documents as document_helpers
from stepfree.llm import token_files, tokenizing
from stepfree.llm.queries import token_file_index
from stepfree.llm.token_files import TokenShard, read_token_files, write_token_files
from stepfree.llm.tokenizing import (
    DIVIDER,
    SIMPLE_LETTERS,
    LibraryEncoder,
    load_tokenizer,
)
from tests.llm.corpus import (
    documents,
    edge_case_rows,
    generate_random_text,
    with_conflicting_columns,
)
from tests.llm.test_bpe import EDGE_CASE_TEXTS, get_token_ids
from tests.support import assert_same_rows


def test_sample_corpus_round_trips_in_order(spark, sample_dir, sample_rows, tokenizer):
    expected, start = [], 0
    for doc_id, text in sorted(sample_rows):
        ids = np.array([*get_token_ids(tokenizer, text), 2], "<u4")
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert_same_rows(token_file_index(spark, sample_dir), expected)


def test_sequences_are_fixed_length_and_reads_are_zero_copy(
    spark, as_if_large, tokenizer, tmp_path, monkeypatch
):
    monkeypatch.setattr(token_files, "TOKENS_PER_BATCH", 64)
    monkeypatch.setattr(document_helpers, "SLICE_BYTES", 500)
    rng = random.Random(1)
    output_dir = tmp_path / "token files"
    rows = [
        (doc_id, generate_random_text(rng, rng.randint(0, 70))) for doc_id in range(60)
    ]
    manifest_df = write_token_files(
        documents(spark, rows),
        str(output_dir),
        tokenizer,
        end_id=2,
        sequence_length=16,
        tokens_per_shard=500,
    )
    manifest_entries = sorted(manifest_df.collect())
    token_stream = []
    n_sequences = 0
    assert len(manifest_entries) > 4
    for entry in manifest_entries:
        assert (entry.first_token, entry.first_sequence) == (
            len(token_stream),
            n_sequences,
        )
        with TokenShard(str(output_dir / "shards" / entry.file)) as shard:
            allocated_bytes = pa.total_allocated_bytes()
            views = [shard[index] for index in range(len(shard))]
            assert pa.total_allocated_bytes() <= allocated_bytes
            assert {(len(ids), len(mask), ids.type) for ids, mask in views} == {
                (16, 16, pa.uint16())
            }
            assert all(mask.true_count == 16 for _, mask in views[:-1])
            token_stream += (
                token for ids, mask in views for token in ids.filter(mask).to_pylist()
            )
            n_sequences += len(shard)
    assert token_stream == [
        token for _, text in rows for token in [*get_token_ids(tokenizer, text), 2]
    ]

    # Simulate a partial shard left by an executor that failed mid-write.
    (output_dir / "shards" / "00000000-0000000000-lost.arrow").write_bytes(b"ARROW1")
    stored_rows = read_token_files(spark, str(output_dir)).orderBy("start").collect()
    assert [(row.doc_id, row.token_ids) for row in stored_rows] == [
        (doc_id, [*get_token_ids(tokenizer, text), 2]) for doc_id, text in rows
    ]
    with pytest.raises(FileExistsError):
        write_token_files(documents(spark, rows), str(output_dir), tokenizer, end_id=2)


def test_writes_all_edge_case_rows_and_supports_large_token_ids(
    spark, tokenizer, tmp_path
):
    rows = [*edge_case_rows(), *enumerate(EDGE_CASE_TEXTS, 100)]
    write_token_files(
        with_conflicting_columns(documents(spark, rows)),
        str(tmp_path),
        tokenizer,
        end_id=70_000,
    )
    stored_df = read_token_files(spark, str(tmp_path))
    assert_same_rows(
        stored_df.select("doc_id", "token_ids"),
        [(doc_id, [*get_token_ids(tokenizer, text), 70_000]) for doc_id, text in rows],
    )
    ordered_doc_ids = [
        row.doc_id for row in stored_df.orderBy("start").select("doc_id").collect()
    ]
    assert ordered_doc_ids == [
        -(2**63),
        1,
        2,
        3,
        4,
        5,
        6,
        6,
        7,
        7,
        100,
        101,
        102,
        None,
        None,
    ]


def encode_texts(encoder, texts):
    ids, offsets = encoder(pa.array(texts))
    return [part.tolist() for part in np.split(ids, offsets[1:-1])]


def test_alphabetic_words_use_model_fast_path(tokenizer):
    encoder = LibraryEncoder(tokenizer)
    text = "Élan über Straße, 42 ΟΔΟΣ Москва"
    encoder.encode = Mock(wraps=encoder.encode)
    assert encode_texts(encoder, [text]) == [get_token_ids(tokenizer, text)]
    assert {
        chunk
        for call in encoder.encode.call_args_list
        for chunk in call.args[0].split()
    } == {",", "42", DIVIDER}


@pytest.mark.parametrize(
    "kind", ["as given", "keeps case", "added word", "few tokens", "keeps white space"]
)
def test_letter_encoding_matches_library_across_tokenizer_configs(kind, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 3000)
    if kind == "keeps white space":
        monkeypatch.setattr(tokenizing, "DEFAULT_FILE", "byte_bpe_50k.json")
    rng = random.Random(2)
    tokenizer = load_tokenizer()
    if kind == "keeps case":
        tokenizer.normalizer = None
    if kind == "added word":
        tokenizer.add_tokens(["ata"])
    if kind == "few tokens":
        tokenizer.model = BPE(
            {"a": 0, "a</w>": 1, "t": 2}, [], end_of_word_suffix="</w>"
        )
    encoder = LibraryEncoder(tokenizer)
    for start in range(0, len(SIMPLE_LETTERS), 20):
        alphabet = [
            *SIMPLE_LETTERS[start : start + 20],
            *"aattsSİΣ1'.語\u0301\u1100\u1161          ",
        ]
        texts = [
            *EDGE_CASE_TEXTS,
            *("".join(rng.choices(alphabet, k=rng.randint(0, 60))) for _ in range(20)),
        ]
        assert encode_texts(encoder, texts) == [
            get_token_ids(tokenizer, text) for text in texts
        ]


def test_empty_input(spark, tokenizer, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer, end_id=2
        ).collect()
        == []
    )
    assert read_token_files(spark, str(tmp_path)).collect() == []

import os
import random
import string
from functools import partial
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import BPE

from stepfree.llm import tokenizing
from stepfree.llm.bpe import compile_encoder, decode_ids, encode_texts
from stepfree.llm.queries import bpe_digests
from stepfree.llm.token_automaton import TokenAutomaton
from stepfree.llm.tokenizing import (
    ChunkEncoder,
    encode_with_library,
    ignores_white_space,
    load_tokenizer,
)
from tests.llm.corpus import (
    assert_input_preserved,
    documents,
    edge_case_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    "It's <|endoftext|>here<|startoftext|><|ENDOFTEXT|> they'LL",
    "ΟΔΟΣ e\u0301 \u0301x a\u00a0b\u2003c\x1cd\x85e 한글 1234 ½ a</w>b \x01 \x01\x01",
    "!" * 301 + " " + "ha" * 200 + " " + "a" * 77,
]


def get_token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def test_sample_corpus_digests_match_library(spark, sample_dir, sample_rows, tokenizer):
    def compute_digests(ids):
        decoded = tokenizer.decode(ids, skip_special_tokens=False)
        return (
            len(ids),
            sha256(np.array(ids, "<u4")).hexdigest(),
            sha256(decoded.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(get_token_ids(tokenizer, text)))
        for doc_id, text in sample_rows
    ]
    assert_same_rows(bpe_digests(spark, sample_dir), expected)


def test_edge_case_encoding_and_decoding_match_library(spark, tokenizer):
    docs_df = with_conflicting_columns(
        documents(spark, [*edge_case_rows(), *enumerate(EDGE_CASE_TEXTS, 100)]),
        "token_ids",
        "decoded",
    )
    result_df = decode_ids(encode_texts(docs_df, tokenizer), tokenizer)
    rows = result_df.collect()
    assert_input_preserved(
        result_df, [row for row in rows if row.text not in EDGE_CASE_TEXTS]
    )
    for row in rows:
        assert row.token_ids == get_token_ids(tokenizer, row.text)
        assert row.decoded == tokenizer.decode(row.token_ids, skip_special_tokens=False)


def test_whitespace_preserving_tokenizer_round_trips(spark, tokenizer):
    lossless_tokenizer = load_tokenizer(
        Path(os.environ[tokenizing.TOKENIZER_DIR_ENV_VAR], "byte_bpe_50k.json")
    )
    assert ignores_white_space(tokenizer) and not ignores_white_space(
        lossless_tokenizer
    )
    for row in decode_ids(
        encode_texts(
            documents(spark, enumerate(["", *EDGE_CASE_TEXTS])), lossless_tokenizer
        ),
        lossless_tokenizer,
    ).collect():
        assert (row.token_ids, row.decoded) == (
            get_token_ids(lossless_tokenizer, row.text),
            row.text,
        )


def test_compiled_encoder_matches_library_on_concatenated_tokens(tokenizer):
    encode = compile_encoder(tokenizer)
    rng = random.Random(1)
    subwords = sorted(token.removesuffix("</w>") for token in tokenizer.get_vocab())
    for _ in range(20_000):
        word = "".join(rng.choices(subwords, k=rng.randint(1, 3)))
        assert encode(word) == get_token_ids(tokenizer, word)


def test_chunking_caching_and_eviction_preserve_token_ids(tokenizer, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_BYTES", 3000)
    rng = random.Random(2)
    encoder = ChunkEncoder(tokenizer, partial(encode_with_library, tokenizer))
    fragments = [
        *string.punctuation,
        *"astSJ1é   \n\u0338\u030c\u00a0\x00",
        "ll",
        "<|endoftext|>",
    ]
    for batch_index in range(60):
        batch_fragments = (
            fragments if batch_index % 2 else [*fragments, tokenizing.DIVIDER]
        )
        texts = [
            "".join(rng.choices(batch_fragments, k=rng.randint(0, 40)))
            for _ in range(50)
        ]
        ids, offsets = encoder(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == [
            get_token_ids(tokenizer, text) for text in texts
        ]


@settings(deadline=None, max_examples=300)
@given(st.randoms(use_true_random=True))
def test_automaton_matches_bpe_for_random_merges(rng):
    tokens, merges = ["a", "b"], []
    for _ in range(rng.randint(0, 25)):
        left, right = (
            tokens[min(rng.randrange(len(tokens)) for _ in range(2))] for _ in range(2)
        )
        if left + right not in tokens:
            tokens.append(left + right)
            merges.append((left, right))
    vocabulary = {token: token_id for token_id, token in enumerate(tokens)}
    automaton = TokenAutomaton(vocabulary, merges)
    reference_bpe = BPE(vocabulary, merges)
    for _ in range(30):
        word = "".join(rng.choices(tokens, k=rng.randint(1, 8)))
        assert automaton.encode(word) == [
            token.id for token in reference_bpe.tokenize(word)
        ]


def test_rejects_out_of_order_merges_and_unsupported_tokenizer():
    with pytest.raises(ValueError, match="from earlier ones"):
        TokenAutomaton({"a": 0, "aa": 1, "aaa": 2}, [("aa", "a"), ("a", "a")])
    with pytest.raises(ValueError, match="byte-level"):
        compile_encoder(Tokenizer(BPE()))


def test_null_and_unknown_ids_are_skipped(spark, tokenizer):
    encoded_df = spark.createDataFrame(
        [(None,), ([],), ([0, None, -1, 10**6, 1],)], "token_ids array<int>"
    )
    assert_same_rows(
        decode_ids(encoded_df, tokenizer).select("decoded"), [("",), ("",), ('! "',)]
    )


def test_empty_input(spark, tokenizer):
    assert (
        decode_ids(encode_texts(documents(spark, []), tokenizer), tokenizer).collect()
        == []
    )

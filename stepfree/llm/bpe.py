"""Byte-pair encoding (BPE) and decoding of a text column using a tokenization automaton.

The merges are compiled once into a table that is shipped to the executors, so there is no shuffle. The tokenizers
library only normalizes and pre-tokenizes, so that its Unicode tables apply. Its own merge step is never run.
"""

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stepfree.llm.documents import sanitize_text, with_arrow_columns
from stepfree.llm.token_automaton import TokenAutomaton
from stepfree.llm.tokenizing import ChunkEncoder, id_column, id_type
from stepfree.llm.words import lengths_to_offsets


def encode_texts(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    packed: bool = False,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` using a byte-level BPE ``tokenizer``, without inserting special tokens.

    With ``packed``, the ids are one binary value of little-endian unsigned 32-bit integers. ``round_trip`` also
    applies :func:`decode_ids` in the same Python worker. Special tokens already in the text map to their ids. Null
    and empty texts produce no ids. Only ``text`` is read, row by row, in time linear in its length.
    """
    encoder = ChunkEncoder(tokenizer, compile_encoder(tokenizer))
    decode = compile_decoder(tokenizer) if round_trip else None

    def encode_batch(texts: pa.Array) -> dict:
        ids, offsets = encoder(texts)
        token_ids = id_column(ids, offsets, packed)
        return {
            "token_ids": token_ids,
            "n_tokens": np.diff(offsets),
            **(decode(token_ids) if decode else {}),
        }

    schema = f"token_ids {id_type(packed)}, n_tokens bigint{', decoded string' if round_trip else ''}"
    return with_arrow_columns(docs, schema, encode_batch, sanitize_text())


def decode_ids(encoded_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode packed or unpacked ``token_ids`` into a ``decoded`` column, keeping special tokens.

    Tokens are joined by the tokenizer's decoder, or with spaces if it has none. Null and unknown ids are
    skipped, and a null or empty list decodes to an empty string.
    """
    return with_arrow_columns(
        encoded_df, "decoded string", compile_decoder(tokenizer), F.col("token_ids")
    )


def compile_decoder(tokenizer: Tokenizer) -> Callable[[pa.Array], dict]:
    """Build a function that converts an Arrow column of token ids into the ``decoded`` column."""
    vocab = pa.array(
        map(tokenizer.id_to_token, range(max(tokenizer.get_vocab().values()) + 1)),
        pa.string(),
    )
    in_vocab = np.append(vocab.is_valid(), False)
    decoder = tokenizer.decoder

    def decode_batch(column: pa.Array) -> dict:
        ids, offsets = _flatten_ids(column)
        is_known = in_vocab[np.minimum(ids, len(vocab))]
        if not is_known.all():
            ids = ids[is_known]
            offsets = lengths_to_offsets(is_known)[offsets]
        tokens = pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), vocab.take(ids)
        )
        return {
            "decoded": (
                list(map(decoder.decode, tokens.to_pylist()))
                if decoder
                else pc.binary_join(tokens, " ")
            )
        }

    return decode_batch


def compile_encoder(tokenizer: Tokenizer) -> Callable[[str], list[int]]:
    """Build a function that encodes text as ids. Raise ValueError if the automaton can't reproduce ``tokenizer``."""
    config = json.loads(tokenizer.to_str())
    model = config["model"]
    unsupported = [
        model.get(name)
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
    ]
    unsupported += [
        token[name]
        for token in config["added_tokens"]
        for name in ("single_word", "lstrip", "rstrip")
    ]
    unsupported += [
        token["normalized"] and config["normalizer"] for token in config["added_tokens"]
    ]
    if (
        model["type"] != "BPE"
        or "ByteLevel" not in json.dumps(config["pre_tokenizer"])
        or any(unsupported)
    ):
        raise ValueError(
            "Only plain byte-level BPE with literal special tokens can be compiled"
        )

    automaton = TokenAutomaton(
        model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
    )
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}
    longest_first = sorted(special_ids, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )

    def encode(text: str) -> list[int]:
        ids = []
        for part in special_pattern.split(text):
            if part in special_ids:
                ids.append(special_ids[part])
            else:
                for word, _ in pre_tokenizer.pre_tokenize_str(
                    normalizer.normalize_str(part) if normalizer else part
                ):
                    ids += automaton.encode(word)
        return ids

    return encode


def _flatten_ids(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of token ids into one unsigned array, and return it with the row offsets."""
    if pa.types.is_list(column.type):
        lengths = column.value_lengths().fill_null(0).to_numpy()
        return column.flatten().fill_null(-1).to_numpy().astype(
            np.uint64
        ), lengths_to_offsets(lengths)
    values = column.fill_null(b"").to_pylist()
    return np.frombuffer(b"".join(values), "<u4"), lengths_to_offsets(
        [len(value) // 4 for value in values]
    )

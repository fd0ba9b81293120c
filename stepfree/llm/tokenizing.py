"""What the two users of a tokenizer file share: loading it, and encoding each distinct word only once."""

import os
import string
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from stepfree.llm.words import WHITE_SPACE, Words, lengths_to_offsets, concat_ranges

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_FILE = "word_bpe_49k.json"

# A task remembers the ids of about a million chunks.
REMEMBERED_BYTES = 20 * 1024 * 1024

# This many new chunks are encoded as one text, with a rare character after each.
CHUNKS_PER_CALL, DIVIDER = 256, "\x01"

LETTER, MARK = -1, 1

# Latin, Greek and Cyrillic letters. Unicode composes none of them with the letter before it.
SIMPLE_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


def load_tokenizer(path: str | None = None) -> Tokenizer:
    """Read a file of the tokenizers library, by default ``word_bpe_49k.json`` in ``$TOKENIZER_DIR``.

    The tokenizer travels with the job, so executors don't need the file.
    """
    if path is None and TOKENIZER_DIR_ENV_VAR not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set {TOKENIZER_DIR_ENV_VAR} to the folder of {DEFAULT_FILE}"
        )
    tokenizer = Tokenizer.from_file(
        str(path or Path(os.environ[TOKENIZER_DIR_ENV_VAR], DEFAULT_FILE))
    )
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def ignores_white_space(tokenizer: Tokenizer) -> bool:
    """Whether white space only separates words for this tokenizer, as opposed to being part of its tokens."""
    chunks = ["The", "cat's", "12", "3", "?!", "(é)", "end."]
    return all(
        _is_safe_split(tokenizer, gap.join(["", *chunks, ""]), chunks, gap)
        for gap in [*WHITE_SPACE.decode(), "  "]
    )


class ChunkEncoder:
    """Encodes texts through ``encode``, which gives the ids of one chunk of text.

    If the tokenizer allows it, a chunk ends at white space and where a punctuation mark follows a letter. Most
    chunks then repeat, and are looked up instead of encoded. Otherwise a chunk is a whole text.
    """

    def __init__(
        self, tokenizer: Tokenizer, encode: Callable[[str], list[int]]
    ) -> None:
        self.encode = encode
        self.by_word = ignores_white_space(tokenizer)
        self.divider_ids = encode(DIVIDER) if self.by_word else []
        self.kinds = np.zeros(256, np.int8)
        self.kinds[list(string.ascii_letters.encode())] = LETTER
        self.kinds[
            [
                ord(m)
                for m in string.punctuation
                if _is_safe_split(tokenizer, f"it{m}s", ["it", f"{m}s"], m)
            ]
        ] = MARK
        # The chunks met so far, and their ids between each bound and the next.
        self.known = pa.array([], pa.large_binary())
        self.ids = np.empty(0, np.uint32)
        self.bounds = lengths_to_offsets([])

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and the bounds of each text among them."""
        while self.known.nbytes > REMEMBERED_BYTES:
            # The common words were met first.
            self.known = self.known[: len(self.known) // 2]
            self.bounds = self.bounds[: len(self.known) + 1]
            self.ids = self.ids[: self.bounds[-1]]
        chunks, chunk_bounds = self._chunks(texts)
        used, new = self._numbered(chunks)
        ids, lengths = zip(
            (self.ids, np.diff(self.bounds)), *self._encoded(new), strict=True
        )
        self.known = pa.concat_arrays([self.known, new])
        self.ids, self.bounds = np.concatenate(ids), lengths_to_offsets(
            np.concatenate(lengths)
        )
        lengths = self.bounds[used + 1] - self.bounds[used]
        return (
            self.ids[concat_ranges(self.bounds[used], lengths)],
            lengths_to_offsets(lengths)[chunk_bounds],
        )

    def _chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if not self.by_word:
            return texts.cast(pa.large_binary()), np.arange(len(texts) + 1)
        words = Words(texts)
        data = words.strings().buffers()[2]
        word_starts = lengths_to_offsets(words.ends - words.starts)
        is_cut = (
            np.diff(np.pad(self.kinds[np.frombuffer(data, np.uint8)], 1))
            == MARK - LETTER
        )
        is_cut[word_starts] = True
        cuts = np.flatnonzero(is_cut)
        chunks = pa.Array.from_buffers(
            pa.large_binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), data]
        )
        return chunks, np.searchsorted(cuts, word_starts[words.bounds])

    def _numbered(self, chunks: pa.Array) -> tuple[np.ndarray, pa.Array]:
        """The place of each chunk among the known ones followed by the new ones, and those new ones."""
        numbered = chunks.dictionary_encode()
        # Probing a small hash table with the known chunks is far cheaper than building a large one of them.
        met = pc.index_in(self.known, numbered.dictionary).fill_null(-1).to_numpy()
        places = np.full(len(numbered.dictionary), -1)
        places[met[met >= 0]] = np.flatnonzero(met >= 0)
        is_new = places < 0
        places[is_new] = len(self.known) + np.arange(is_new.sum())
        return places[numbered.indices.to_numpy()], numbered.dictionary.filter(is_new)

    def _encoded(self, chunks: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Ids, and how many of them each chunk has. A call costs more than a word, so words share one."""
        for start in range(0, len(chunks), CHUNKS_PER_CALL):
            some = chunks[start : start + CHUNKS_PER_CALL].to_numpy(False)
            if len(self.divider_ids) == 1:
                ids = np.array(
                    self.encode(f" {DIVIDER} ".encode().join([*some, b""]).decode()),
                    np.uint32,
                )
                ends = np.flatnonzero(ids == self.divider_ids[0])
                if len(ends) == len(some):
                    yield np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
                    continue
            for chunk in some:
                ids = np.array(self.encode(chunk.decode()), np.uint32)
                yield ids, np.array([len(ids)])


class LibraryEncoder(ChunkEncoder):
    """Encodes texts with the tokenizers library, and hands new words of letters straight to the library's model.

    The library spends more on normalizing and splitting such a word than on merging it. A probe finds the letters
    for which both steps come down to lower-casing. Any other chunk passes through the whole tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        super().__init__(tokenizer, partial(encode_with_library, tokenizer))
        self.tokenizer = tokenizer
        self.word_pattern = None
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        special = (
            token.content for token in tokenizer.get_added_tokens_decoder().values()
        )
        if not (
            self.by_word
            and suffix
            and all(set(text) & set(string.punctuation) for text in [suffix, *special])
        ):
            return
        merger = _build_merge_tokenizer(tokenizer)
        self.last_ids = np.array(
            [
                number
                for token, number in tokenizer.get_vocab().items()
                if token.endswith(suffix)
            ]
        )

        def is_simple(word: str) -> bool:
            return _pre_tokenize(tokenizer, word) == _pre_tokenize(
                merger, pc.utf8_lower(word).as_py()
            )

        letters = "".join(
            letter
            for letter in SIMPLE_LETTERS
            if is_simple(f"{letter} {letter}a{letter}{letter}")
        )
        if letters and is_simple(letters + letters[::-1]):
            self.word_pattern = f"^[{letters}]+$"

    def _encoded(self, chunks: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if self.word_pattern is None or not len(chunks):
            yield from super()._encoded(chunks)
            return
        texts = chunks.cast(pa.large_string())
        is_word = pc.match_substring_regex(texts, self.word_pattern).to_numpy(False)
        parts = [
            self._merged(texts.filter(is_word)),
            *super()._encoded(chunks.filter(~is_word)),
        ]
        ids, lengths = map(np.concatenate, zip(*parts, strict=True))
        if len(lengths) != len(chunks):
            # The model has dropped the end of a word, for which it has no token.
            yield from super()._encoded(chunks)
            return
        places = (
            np.where(is_word, np.cumsum(is_word), is_word.sum() + np.cumsum(~is_word))
            - 1
        )
        yield ids[
            concat_ranges(lengths_to_offsets(lengths)[places], lengths[places])
        ], lengths[places]

    def _merged(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids, and how many of them each word has. The model marks a word's last token, so no divider is needed."""
        merger = _build_merge_tokenizer(self.tokenizer)
        lowered = pc.utf8_lower(words).to_pylist()
        found = []
        for start in range(0, len(lowered), CHUNKS_PER_CALL):
            found += encode_with_library(
                merger, " ".join(lowered[start : start + CHUNKS_PER_CALL])
            )
        ids = np.array(found, np.uint32)
        return ids, np.diff(np.flatnonzero(np.isin(ids, self.last_ids)), prepend=-1)


def encode_with_library(tokenizer: Tokenizer, text: str) -> list[int]:
    """The ids that the tokenizers library gives a text."""
    # A task has one core. The library's own threads would only wait for each other, each with a cache of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids


def id_type(packed: bool) -> str:
    """The type of a column of token ids: an array, or packed as little-endian unsigned 32-bit integers."""
    return "binary" if packed else "array<int>"


def id_column(ids: np.ndarray, bounds: np.ndarray, packed: bool) -> pa.Array:
    """One value of that type for the ids between each bound and the next."""
    if not packed:
        return pa.ListArray.from_arrays(
            pa.array(bounds, pa.int32()), pa.array(ids, pa.int32())
        )
    buffers = [
        None,
        pa.py_buffer(4 * bounds),
        pa.py_buffer(ids.astype("<u4", copy=False)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _is_safe_split(
    tokenizer: Tokenizer, text: str, chunks: list[str], character: str
) -> bool:
    """Whether the chunks of a text have its ids, and no special token holds the character at which it was cut."""
    whole, *apart = (
        tokenizer.encode(part, add_special_tokens=False).ids for part in [text, *chunks]
    )
    special = "".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    return character not in special and whole == [
        token_id for ids in apart for token_id in ids
    ]


def _build_merge_tokenizer(tokenizer: Tokenizer) -> Tokenizer:
    """A tokenizer with the same model, for words that are already normalized and stand between spaces."""
    merger = Tokenizer(tokenizer.model)
    merger.pre_tokenizer = Sequence(
        [WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)]
    )
    return merger


def _pre_tokenize(tokenizer: Tokenizer, text: str) -> list[str]:
    """The words that a tokenizer hands its model for a text without special tokens."""
    text = tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
    return (
        [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        if tokenizer.pre_tokenizer
        else [text]
    )

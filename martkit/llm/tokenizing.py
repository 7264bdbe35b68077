"""Encode batches of texts as token ids with a Hugging Face ``tokenizers`` file.

Most of a corpus is repeated words, so texts are split into chunks at boundaries where the tokenizer
would split anyway, and each worker caches the token ids per chunk. Only cache misses go through the
library; Arrow gathers the ids of the rest.
"""

import json
import os
from abc import ABC, abstractmethod
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from martkit.llm.workers import sizes_to_offsets, to_binary_array

# Token ids are passed between operators as little-endian uint32 values in a binary column.
TOKEN_ID_DTYPE = np.dtype("<u4")
END_OF_DOCUMENT_ID = 2

_CACHE_BYTES = 48 * 1024**2
_CHUNKS_PER_CALL = 256

_SPACES = " \n"
_PUNCTUATION = ".,;:!?#$%&*"
# Matches chunks that can be concatenated without changing their tokenization.
_PLAIN_WORD = r"(?s)^[ \n].*[A-Za-z]$"
# Second-to-last bytes of the UTF-8 encodings of non-ASCII whitespace characters.
_WIDE_SPACE_BYTES = (0xC2, 0x9A, 0x80, 0x81)
# Pre-tokenizers that split before a space and between a letter and punctuation, and the
# normalizers that preserve those boundaries.
_WORD_PRE_TOKENIZERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
)
_SAFE_NORMALISERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("pass the tokenizers' folder or set TOKENIZER_DIR")
    return os.path.join(folder, name)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition, serialized with the job, and the end-of-document token id."""

    definition: str
    end_id: int = END_OF_DOCUMENT_ID

    @classmethod
    def from_file(cls, path: str, end_id: int = END_OF_DOCUMENT_ID) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. The file does not need to exist on executors."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    def id_bits(self) -> int:
        """Return the minimum bit width needed to store every token id."""
        ids = Tokenizer.from_str(self.definition).get_vocab().values()
        return max(1, self.end_id, *ids).bit_length()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` appended to each text, and per-text offsets."""
        ids, offsets = _get_encoder(self.definition).encode(texts)
        return np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
            len(offsets)
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> "JsonEncoder":
    return JsonEncoder(definition)


class ChunkEncoder(ABC):
    """Base tokenizer with a size-bounded cache of encoded chunks.

    If ``cuts_words`` is false, each text is treated as a single chunk.
    """

    def __init__(self, cuts_words: bool):
        self._cuts_words = cuts_words
        self._chunks = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.large_list(pa.uint32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat token ids of all texts and the per-text offsets."""
        text_offsets = sizes_to_offsets(pc.binary_length(texts).to_numpy())
        data = np.frombuffer(
            b"".join(texts.cast(pa.large_binary()).to_pylist()), np.uint8
        )
        is_boundary = (
            word_boundaries(data) if self._cuts_words else np.zeros(len(data) + 1, bool)
        )
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_offsets).dictionary_encode()
        ids = self._ids_of(chunks.dictionary).take(chunks.indices)
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return ids.values.to_numpy().astype(TOKEN_ID_DTYPE, copy=False), token_offsets

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        """Return the token ids of each of the distinct ``chunks``, tokenizing only cache misses."""
        chunk_indices = pc.index_in(self._chunks, value_set=chunks)
        hits = chunk_indices.drop_null().to_numpy()
        is_miss = np.ones(len(chunks), bool)
        is_miss[hits] = False
        is_word = (
            pc.match_substring_regex(chunks, _PLAIN_WORD).to_numpy(False)
            & self._cuts_words
        )
        word_misses = np.flatnonzero(is_miss & is_word)
        other_misses = np.flatnonzero(is_miss & ~is_word)
        misses = np.concatenate([word_misses, other_misses])
        new_ids = [
            *map(
                self._tokenize_together, _iter_decoded_batches(chunks.take(word_misses))
            ),
            *map(self._tokenize_each, _iter_decoded_batches(chunks.take(other_misses))),
        ]
        ids = pa.concat_arrays([self._ids.filter(chunk_indices.is_valid()), *new_ids])
        if self._cuts_words and self._chunks.nbytes + self._ids.nbytes < _CACHE_BYTES:
            self._chunks = pa.concat_arrays([self._chunks, chunks.take(misses)])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.take(np.argsort(np.concatenate([hits, misses])))

    @abstractmethod
    def _tokenize_each(self, texts: list[str]) -> pa.Array:
        """Return a list of token ids for each text."""

    def _tokenize_together(self, words: list[str]) -> pa.Array:
        """Return a list of token ids for each word. The words must be safe to concatenate."""
        return self._tokenize_each(words)


class JsonEncoder(ChunkEncoder):
    """Encoder backed by a JSON definition in the ``tokenizers`` library format."""

    def __init__(self, definition: str, *, special_as_text: bool = False):
        super().__init__(_can_split_on_words(json.loads(definition)))
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = special_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()

    def _tokenize_each(self, texts: list[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _tokenize_together(self, words: list[str]) -> pa.Array:
        """Encode the words as one text, which is cheaper, then map tokens to words by offset."""
        encoding = self._tokenizer.encode("".join(words), add_special_tokens=False)
        token_starts = [start for start, _ in encoding.offsets]
        token_offsets = np.searchsorted(
            token_starts, sizes_to_offsets(list(map(len, words)))
        )
        return pa.LargeListArray.from_arrays(
            token_offsets, pa.array(encoding.ids, pa.uint32())
        )


def _iter_decoded_batches(chunks: pa.Array) -> Iterator[list[str]]:
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        batch = chunks.slice(start, _CHUNKS_PER_CALL).to_numpy(zero_copy_only=False)
        yield [chunk.decode(errors="replace") for chunk in batch]


def _can_split_on_words(definition: dict) -> bool:
    """Return whether splitting a text at word boundaries leaves its token ids unchanged."""

    def get_steps(section: str, sequence_key: str) -> list[dict]:
        step = definition.get(section)
        return step.get(sequence_key, [step]) if step else []

    first_step, *remaining_steps = get_steps("pre_tokenizer", "pretokenizers") or [{}]
    added_tokens = definition.get("added_tokens", [])
    return (
        any(
            pre_tokenizer.items() <= first_step.items()
            for pre_tokenizer in _WORD_PRE_TOKENIZERS
        )
        and all(step["type"] == "ByteLevel" for step in remaining_steps)
        and all(
            step in _SAFE_NORMALISERS for step in get_steps("normalizer", "normalizers")
        )
        and not any(token["rstrip"] or token["single_word"] for token in added_tokens)
        and not any(
            set(token["content"]) & {*_SPACES, *_PUNCTUATION} for token in added_tokens
        )
    )


def _byte_mask(byte_values: bytes | tuple[int, ...]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


def word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of split points: between a word and a space, or a letter and punctuation."""
    positions = 2 + np.flatnonzero(
        _byte_mask((_SPACES + _PUNCTUATION).encode())[data[2:]]
    )
    prev_bytes = data[positions - 1]
    after_letter = (prev_bytes | 0x20) - np.uint8(ord("a")) < 26
    after_space = (prev_bytes <= ord(" ")) | _byte_mask(_WIDE_SPACE_BYTES)[
        data[positions - 2]
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[positions] = after_letter | (
        (data[positions] <= ord(" ")) & ~after_space
    )
    return is_boundary

"""Tokenizers that map each token to its bytes, so that two tokenizers can be compared.

Both implementations encode text with one leading space and treat special tokens as plain text.
"""

import json
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path
from typing import Protocol, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from martkit.llm.tokenizing import ChunkEncoder, JsonEncoder, word_boundaries

_SPACE_MARKER = "▁"
# Detects normalisation using repeated spaces, a tab, a ligature, uppercase and a combining accent.
_NORMALISER_PROBE = "A  b\tﬁ é "


class ByteTokenizer(Protocol):
    """A serialisable tokenizer definition that is shipped to executors."""

    def load(self) -> tuple[ChunkEncoder, pa.Array]:
        """Return this worker's encoder for space-prefixed text and the bytes of each token ID."""


@dataclass(frozen=True)
class ByteLevelTokenizer:
    """A byte-level BPE tokenizer in the JSON format of the ``tokenizers`` library."""

    definition: str

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Read the definition from a local file. Executors do not need access to it."""
        return cls(Path(path).read_text(encoding="utf-8"))

    def load(self) -> tuple[ChunkEncoder, pa.Array]:
        """Return this worker's encoder and the bytes of each token ID."""
        return _load_byte_level_encoder(self.definition)


@dataclass(frozen=True)
class SentencePieceTokenizer:
    """A SentencePiece model that adds the leading space itself."""

    model: bytes

    @classmethod
    def from_file(cls, path: str) -> Self:
        """Read the model from a local file. Executors do not need access to it."""
        return cls(Path(path).read_bytes())

    def load(self) -> tuple[ChunkEncoder, pa.Array]:
        """Return this worker's encoder and the bytes of each token ID."""
        return _load_sentencepiece_encoder(self.model)


@lru_cache(maxsize=2)
def _load_byte_level_encoder(definition: str) -> tuple[ChunkEncoder, pa.Array]:
    config = json.loads(definition)
    # Printable Latin-1 characters map to their own byte. Other bytes are numbered from U+0100.
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    codepoint_to_byte = dict(
        enumerate(sorted({*range(0x100)} - {*printable_bytes}), 0x100)
    )
    bytes_by_id = {
        token_id: token.translate(codepoint_to_byte).encode("latin-1", "ignore")
        for token, token_id in config["model"]["vocab"].items()
    }
    bytes_by_id |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    token_bytes = [
        bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)
    ]
    return JsonEncoder(definition, special_as_text=True), pa.array(
        token_bytes, pa.large_binary()
    )


@lru_cache(maxsize=2)
def _load_sentencepiece_encoder(model: bytes) -> tuple[ChunkEncoder, pa.Array]:
    processor = SentencePieceProcessor(model_proto=model)
    pieces = enumerate(processor.id_to_piece(list(range(processor.get_piece_size()))))
    token_bytes = [
        (
            bytes.fromhex(piece[3:5])
            if processor.is_byte(token_id)
            else piece.replace(_SPACE_MARKER, " ").encode()
        )
        for token_id, piece in pieces
    ]
    return _SentencePieceEncoder(processor, token_bytes), pa.array(
        token_bytes, pa.large_binary()
    )


class _SentencePieceEncoder(ChunkEncoder):
    """Encodes word by word if the model does not normalise text and no piece spans two words."""

    def __init__(self, processor: SentencePieceProcessor, token_bytes: list[bytes]):
        normalised = processor.normalize(_NORMALISER_PROBE).replace(_SPACE_MARKER, " ")
        super().__init__(
            normalised == f" {_NORMALISER_PROBE}"
            and _pieces_respect_word_boundaries(token_bytes)
        )
        self._processor = processor
        self._opening_tokens = len(processor.encode("\n"))

    def _tokenize_each(self, texts: list[str]) -> pa.Array:
        if not self._cuts_words:
            return self._encode([text.removeprefix(" ") for text in texts])
        # Prepend a newline, which never merges, to absorb the leading space that the model adds.
        return pc.list_slice(
            self._encode([f"\n{text}" for text in texts]), self._opening_tokens
        )

    def _encode(self, texts: list[str]) -> pa.Array:
        return pa.array(self._processor.encode(texts, num_threads=1), self._ids.type)


def _pieces_respect_word_boundaries(token_bytes: list[bytes]) -> bool:
    """Return whether no multi-byte piece contains a newline or spans a word boundary."""
    multibyte_pieces = [piece for piece in token_bytes if len(piece) > 1]
    # Null bytes are safe separators because text is never split before or after one.
    joined = b"\0\0" + b"\0\0".join(multibyte_pieces)
    return (
        b"\n" not in joined
        and not word_boundaries(np.frombuffer(joined, np.uint8)).any()
    )

"""A bit-packed file format that stores token ids in only as many bits as the vocabulary needs.

Shard layout (all values little-endian):

    blocks         up to ``block_ids`` ids each, ``bits`` per id, LSB first, padded to whole bytes
    block offsets  int64: the file offset of each block, then the end offset of the last block
    checksums      uint32: the CRC-32 of each block
    bounds         int64: the offset of each document's first token, then the total token count
    document ids   int64
    null flags     one byte per document, set if its id is null
    trailer        magic, bits, ids per block, number of blocks, number of documents
"""

import io
import struct
import zlib
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from martkit.llm.tokenizing import TOKEN_ID_DTYPE
from martkit.llm.workers import sizes_to_offsets

IDS_PER_BLOCK = 65_536

_MAGIC = b"BITPACK1"
_TRAILER = struct.Struct("<8sIIQQ")
_WORD_DTYPE = np.dtype("<u8")
_WORD_BITS = 64


def pack_bits(token_ids: np.ndarray, bits: int) -> bytes:
    """Pack each token id into ``bits`` bits, where ``bits`` is between 1 and 32.

    64 ids fill exactly ``bits`` machine words, so each of the 64 lanes has a fixed shift.
    """
    if not 1 <= bits <= 32 or int(token_ids.max(initial=0)) >> bits:
        raise ValueError(f"the ids cannot be stored in {bits} bits")
    lanes = (
        np.pad(token_ids, (0, -len(token_ids) % _WORD_BITS))
        .reshape(-1, _WORD_BITS)
        .T.astype(_WORD_DTYPE, "C")
    )
    words = np.zeros((bits, lanes.shape[1]), _WORD_DTYPE)
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * bits, _WORD_BITS)
        words[word_index] |= lane << np.uint64(shift)
        if shift + bits > _WORD_BITS:
            words[word_index + 1] |= lane >> np.uint64(_WORD_BITS - shift)
    return np.ascontiguousarray(words.T).tobytes()[: -(-len(token_ids) * bits // 8)]


def unpack_bits(packed: bytes, bits: int, count: int) -> np.ndarray:
    """Unpack the first ``count`` token ids from the output of ``pack_bits``."""
    padded = packed + bytes(-len(packed) % (bits * _WORD_DTYPE.itemsize))
    words = np.ascontiguousarray(np.frombuffer(padded, _WORD_DTYPE).reshape(-1, bits).T)
    lanes = np.empty((_WORD_BITS, words.shape[1]), _WORD_DTYPE)
    for lane_index, lane in enumerate(lanes):
        word_index, shift = divmod(lane_index * bits, _WORD_BITS)
        np.right_shift(words[word_index], np.uint64(shift), out=lane)
        if shift + bits > _WORD_BITS:
            lane |= words[word_index + 1] << np.uint64(_WORD_BITS - shift)
    lanes &= np.uint64((1 << bits) - 1)
    return lanes.T.astype(TOKEN_ID_DTYPE, "C").ravel()[:count]


class ShardWriter:
    """Appends documents to a shard, buffering only the index and a partial block in memory."""

    def __init__(self, stream: BinaryIO, bits: int, block_ids: int = IDS_PER_BLOCK):
        self._stream = stream
        self._bits = bits
        self._block_ids = block_ids
        self._pending = np.empty(0, TOKEN_ID_DTYPE)
        self._block_sizes: list[int] = []
        self._checksums: list[int] = []
        self._doc_ids = [pa.array([], pa.int64())]
        self._lengths = [np.empty(0, np.int64)]
        self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        """Append documents, given their concatenated ``token_ids`` and boundary ``offsets``."""
        # Copy the ids, since a slice would keep the whole batch's text in memory.
        self._doc_ids.append(pa.concat_arrays([doc_ids]))
        self._lengths.append(np.diff(offsets))
        self.n_tokens += len(token_ids)
        pending = np.concatenate([self._pending, token_ids])
        *blocks, remainder = np.split(
            pending, range(self._block_ids, len(pending) + 1, self._block_ids)
        )
        for block in blocks:
            self._write_block(block)
        self._pending = remainder.copy()

    def finish(self) -> None:
        """Flush the last block, then write the index and trailer."""
        if len(self._pending):
            self._write_block(self._pending)
        doc_ids = pa.concat_arrays(self._doc_ids)
        for section in (
            sizes_to_offsets(self._block_sizes).astype("<i8"),
            np.array(self._checksums, "<u4"),
            sizes_to_offsets(np.concatenate(self._lengths)).astype("<i8"),
            doc_ids.fill_null(0).to_numpy().astype("<i8"),
            doc_ids.is_null().to_numpy(zero_copy_only=False),
        ):
            self._stream.write(section.tobytes())
        counts = len(self._checksums), len(doc_ids)
        self._stream.write(_TRAILER.pack(_MAGIC, self._bits, self._block_ids, *counts))

    def _write_block(self, token_ids: np.ndarray) -> None:
        packed = pack_bits(token_ids, self._bits)
        self._stream.write(packed)
        self._block_sizes.append(len(packed))
        self._checksums.append(zlib.crc32(packed))


class ShardReader:
    """Random-access shard reader. ``doc_ids[i]`` spans tokens ``bounds[i]:bounds[i + 1]``."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        index_end = stream.seek(-_TRAILER.size, io.SEEK_END)
        magic, self.bits, self._block_ids, num_blocks, num_docs = _TRAILER.unpack(
            stream.read()
        )
        if magic != _MAGIC:
            raise ValueError("not a complete token shard")
        stream.seek(index_end - (12 * num_blocks + 8) - (17 * num_docs + 8))
        self._block_offsets = self._read_array("<i8", num_blocks + 1)
        self._checksums = self._read_array("<u4", num_blocks)
        self.bounds = self._read_array("<i8", num_docs + 1)
        doc_ids = self._read_array("<i8", num_docs)
        self.doc_ids = pa.array(doc_ids, mask=self._read_array("?", num_docs))

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the blocks that contain them."""
        if not 0 <= start <= stop <= self.bounds[-1]:
            raise IndexError(f"the shard has no ids from {start} to {stop}")
        first_block, offset = divmod(start, self._block_ids)
        blocks = map(self._read_block, range(first_block, -(-stop // self._block_ids)))
        return np.concatenate([np.empty(0, TOKEN_ID_DTYPE), *blocks])[
            offset : offset + stop - start
        ]

    def _read_block(self, block_index: int) -> np.ndarray:
        start, stop = self._block_offsets[block_index : block_index + 2]
        self._stream.seek(start)
        packed = self._stream.read(stop - start)
        if zlib.crc32(packed) != self._checksums[block_index]:
            raise ValueError(f"block {block_index} of the token shard is damaged")
        count = min(self._block_ids, self.bounds[-1] - block_index * self._block_ids)
        return unpack_bits(packed, self.bits, count)

    def _read_array(self, dtype: str, count: int) -> np.ndarray:
        return np.frombuffer(self._stream.read(count * np.dtype(dtype).itemsize), dtype)

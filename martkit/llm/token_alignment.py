"""Align the tokens that two tokenizers, A and B, produce for the same text.

The text is split into groups wherever both tokenizers end a token at the same byte. Within a group,
each token of A is linked to every token of B whose bytes it overlaps. The groups are needed for
cross-vocabulary distillation and for transferring per-token labels. ``token_links`` counts the links.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from martkit.llm.arrays import to_flat_bytes
from martkit.llm.byte_tokenizers import ByteTokenizer
from martkit.llm.corpus import select_id_and_text
from martkit.llm.workers import (
    BATCH_BYTES,
    Columns,
    sizes_to_offsets,
    to_binary_array,
    split_ranges_by_size,
    map_partitions,
    split_batches_by_size,
)

# A link is a one-byte bitmask of which of its two tokens end there. Both bits are set at a group's end.
ENDS_A, ENDS_B = 1, 2

# Texts are aligned in blocks small enough for their hash tables to fit in the CPU cache.
_BLOCK_BYTES = 128 * 1024
_SEPARATORS = (",", "|", ";", "")
_ALIGNMENT_SCHEMA = """doc_id bigint, n_a bigint, n_b bigint, n_groups bigint, n_links bigint,
    a_ids binary, b_ids binary, links binary, groups string"""


def align_tokens(documents: DataFrame, a: ByteTokenizer, b: ByteTokenizer) -> DataFrame:
    """Prefix each text with a space, encode it with both tokenizers, and align the results.

    Returns each row's ``doc_id``, ``a_ids``, ``b_ids``, ``links`` and ``groups``, with the counts
    ``n_a``, ``n_b``, ``n_links`` and ``n_groups``. Groups are formatted as ``a1,a2|b1;a3|b2,b3``.

    A text gets no tokens if it is null or empty, or does not round-trip byte for byte through both
    tokenizers. Rows are independent, so ids may be null or duplicated. No shuffle is needed.
    """
    return map_partitions(
        select_id_and_text(documents),
        partial(_align_batches, a=a, b=b),
        _ALIGNMENT_SCHEMA,
    )


@dataclass(frozen=True)
class _TokenBatch:
    """Token ``ids`` and byte ``sizes`` from one tokenizer, with per-text offsets in ``bounds``."""

    ids: np.ndarray
    bounds: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, tokenizer: ByteTokenizer) -> tuple[Self, np.ndarray]:
        """Encode the texts. Return the tokens and a mask of the texts that round-trip exactly."""
        encoder, vocab = tokenizer.load()
        ids, bounds = encoder.encode(texts)
        data, byte_offsets = to_flat_bytes(vocab.take(ids))
        is_lossless = pc.equal(to_binary_array(data, byte_offsets[bounds]), texts)
        return cls(
            ids, bounds, np.diff(byte_offsets).astype(np.int32)
        ), is_lossless.to_numpy(False)

    def only_where(self, text_mask: np.ndarray) -> Self:
        """Keep the tokens of the texts selected by ``text_mask``, leaving the other texts empty."""
        if text_mask.all():
            return self
        counts = np.diff(self.bounds)
        token_mask = np.repeat(text_mask, counts)
        return _TokenBatch(
            self.ids[token_mask],
            sizes_to_offsets(counts * text_mask),
            self.sizes[token_mask],
        )

    def texts(self, start: int, stop: int) -> Self:
        """Return the tokens of the texts in the range ``[start, stop)``."""
        bounds = self.bounds[start : stop + 1]
        token_slice = slice(bounds[0], bounds[-1])
        return _TokenBatch(
            self.ids[token_slice], bounds - bounds[0], self.sizes[token_slice]
        )


def _align_batches(
    batches: Iterator[pa.RecordBatch], a: ByteTokenizer, b: ByteTokenizer
) -> Iterator[Columns]:
    for batch in split_batches_by_size(batches, "text", BATCH_BYTES):
        sizes = pc.binary_length(batch["text"]).to_numpy()
        texts = pc.binary_replace_slice(
            batch["text"].cast(pa.large_binary()), 0, 0, b" "
        )
        (a_tokens, is_a_lossless), (b_tokens, is_b_lossless) = _TokenBatch.of(
            texts, a
        ), _TokenBatch.of(texts, b)
        has_tokens = is_a_lossless & is_b_lossless & (sizes > 0)
        a_tokens = a_tokens.only_where(has_tokens)
        b_tokens = b_tokens.only_where(has_tokens)
        for start, stop in split_ranges_by_size(sizes, _BLOCK_BYTES):
            aligned = _align_block(
                a_tokens.texts(start, stop), b_tokens.texts(start, stop)
            )
            yield {"doc_id": batch["doc_id"][start:stop], **aligned}


def _align_block(a: _TokenBatch, b: _TokenBatch) -> Columns:
    a_ends = np.cumsum(a.sizes, dtype=np.uint32)
    b_ends = np.cumsum(b.sizes, dtype=np.uint32)
    a_splits, b_splits = _find_common_boundaries(a_ends, b_ends)
    group_bounds = np.searchsorted(a_splits, a.bounds)
    # A group with m tokens of A and n tokens of B has m + n - 1 links.
    link_bounds = a.bounds + b.bounds - group_bounds
    return {
        "n_a": np.diff(a.bounds),
        "n_b": np.diff(b.bounds),
        "n_groups": np.diff(group_bounds),
        "n_links": np.diff(link_bounds),
        "a_ids": to_binary_array(a.ids, a.bounds),
        "b_ids": to_binary_array(b.ids, b.bounds),
        "links": to_binary_array(
            _expand_links(a_ends, b_ends, a_splits, b_splits), link_bounds
        ),
        "groups": _format_groups(a, b, a_splits, b_splits),
    }


def _find_common_boundaries(
    a_ends: np.ndarray, b_ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Intersect the token end offsets using a hash table from A's offsets to their indices.

    B's offsets are probed in ascending order, so the matches are already sorted. Returns the
    indices at which each token sequence splits into groups.
    """
    a_idx = pc.index_in(b_ends, value_set=pa.array(a_ends)).fill_null(-1).to_numpy()
    b_idx = np.flatnonzero(a_idx >= 0)
    return np.append(0, a_idx[b_idx] + 1), np.append(0, b_idx + 1)


def _expand_links(
    a_ends: np.ndarray, b_ends: np.ndarray, a_splits: np.ndarray, b_splits: np.ndarray
) -> np.ndarray:
    """Build each group's links: one per token that ends inside the group, and one at its end."""
    link_splits = a_splits + b_splits - np.arange(len(a_splits))
    links = np.full(link_splits[-1], ENDS_A, np.uint8)
    links[link_splits[1:] - 1] = ENDS_A | ENDS_B
    group_ids = np.repeat(np.arange(len(b_splits) - 1), np.diff(b_splits) - 1)
    inner_b_idx = np.arange(len(group_ids))
    links[inner_b_idx + np.searchsorted(a_ends, b_ends[inner_b_idx + group_ids])] = (
        ENDS_B
    )
    return links


def _format_groups(
    a: _TokenBatch, b: _TokenBatch, a_splits: np.ndarray, b_splits: np.ndarray
) -> pa.Array:
    """Format each group as A's token ids followed by B's, in decimal."""
    is_a = np.repeat(
        np.tile([True, False], len(a_splits) - 1),
        np.column_stack([np.diff(a_splits), np.diff(b_splits)]).ravel(),
    )
    token_ids = np.empty(len(is_a), np.int64)
    token_ids[np.flatnonzero(is_a)], token_ids[np.flatnonzero(~is_a)] = a.ids, b.ids
    decimal_lookup = _build_decimal_lookup(int(token_ids.max(initial=0)).bit_length())
    text_bounds = a.bounds + b.bounds
    separators = np.zeros(len(token_ids), np.uint8)
    separators[a_splits[1:] + b_splits[:-1] - 1] = _SEPARATORS.index("|")
    separators[a_splits[1:] + b_splits[1:] - 1] = _SEPARATORS.index(";")
    separators[text_bounds[text_bounds > 0] - 1] = _SEPARATORS.index("")
    data, byte_offsets = to_flat_bytes(
        decimal_lookup.take(token_ids * len(_SEPARATORS) + separators)
    )
    return to_binary_array(data, byte_offsets[text_bounds]).view(pa.large_string())


@lru_cache(maxsize=4)
def _build_decimal_lookup(bits: int) -> pa.Array:
    """Build a lookup table of every ``bits``-bit integer in decimal, followed by each separator."""
    formatted = [
        f"{number}{separator}"
        for number in range(1 << bits)
        for separator in _SEPARATORS
    ]
    return pa.array(formatted, pa.large_string())

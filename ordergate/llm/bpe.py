"""Byte-level BPE encoding and decoding of a corpus.

Each task splits a batch of texts into chunks, pre-tokenizes the distinct chunks into words, applies
the merges once per distinct word, and reassembles the tokens in document order. Words are encoded
independently, so no shuffle is needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordergate.llm import frames
from ordergate.llm.arrays import to_list_array, sizes_to_offsets, offsets_to_row_indices
from ordergate.llm.merge_replay import Vocabulary, apply_merges
from ordergate.operators.frames import repartition_small_scan

# The pre-tokenization pattern that the public byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Bytes of text per merge pass. Larger batches save time on repeated words but use more memory.
MERGE_BATCH_BYTES = 6 << 20
# Matches chunks that SPLIT_PATTERN consumes in a single match.
_ONE_WORD = r"\A ?\p{L}+\z"
# A superset of the leading bytes of UTF-8 whitespace characters.
_MAY_START_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    pattern: str = SPLIT_PATTERN,
    round_trip: bool = False,
) -> DataFrame:
    """Encode each text in full, returning `doc_id` and token `ids` for every input row.

    Each match of `pattern` is encoded independently, with no special tokens. `round_trip` adds the
    bytes `decoded` from the ids. Null text is treated as empty and yields no tokens. Null and
    duplicate document ids are passed through, and other columns are ignored.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in frames.coalesce_batches(batches, MERGE_BATCH_BYTES):
            ids = _encode_texts(batch["text"].cast(pa.string()), vocabulary, pattern)
            decoded = {"decoded": _decode_tokens(vocabulary, ids)} if round_trip else {}
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids, **decoded})

    frames.limit_arrow_batches(docs.sparkSession)
    schema = "doc_id bigint, ids array<int>" + ", decoded binary" * round_trip
    return repartition_small_scan(frames.texts(docs)).mapInArrow(
        encode_partition, schema
    )


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token `ids`, returning `doc_id` and the `decoded` bytes for every input row.

    A null list is treated as empty. The result is null if any id is null or out of vocabulary.
    """

    def decode_batch(batch: pa.RecordBatch) -> dict:
        return {
            "doc_id": batch["doc_id"],
            "decoded": _decode_tokens(vocabulary, batch["ids"]),
        }

    ids = F.coalesce("ids", F.array()).try_cast("array<int>").alias("ids")
    input_df = encoded.select(F.col("doc_id").cast("bigint"), ids)
    return frames.map_batches(input_df, decode_batch, "doc_id bigint, decoded binary")


def _encode_texts(
    texts: pa.Array, vocabulary: Vocabulary, pattern: str
) -> pa.ListArray:
    # A custom pattern's match boundaries are unknown, so it is applied to whole texts.
    is_default_pattern = pattern == SPLIT_PATTERN
    chunked = (
        _split_into_chunks(texts)
        if is_default_pattern
        else to_list_array(np.arange(len(texts) + 1), texts)
    )
    chunks = chunked.values.dictionary_encode()
    matches, word_offsets = _pretokenize(chunks.dictionary, pattern)
    words = matches.dictionary_encode()
    distinct_words = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    tokens, token_offsets = apply_merges(vocabulary, distinct_words)
    chunk_tokens = _concat_tokens(
        to_list_array(token_offsets, tokens), words.indices, word_offsets
    )
    return _concat_tokens(chunk_tokens, chunks.indices, chunked.offsets.to_numpy())


def _split_into_chunks(texts: pa.StringArray) -> pa.ListArray:
    """Split each text before every space whose next byte cannot start a whitespace character.

    A SPLIT_PATTERN match always starts there, so a chunk tokenizes the same way in any context.
    """
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int32, len(texts) + 1, 4 * texts.offset)
    text_bytes = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    is_chunk_start = np.zeros(len(text_bytes) + 1, bool)
    spaces = np.flatnonzero(text_bytes[:-1] == ord(" "))
    is_chunk_start[spaces] = ~_MAY_START_SPACE[text_bytes[spaces + 1]]
    # Do not split on a trailing space, since the byte after it belongs to the next text.
    is_chunk_start[offsets - 1] = False
    is_chunk_start[offsets] = True
    starts = np.flatnonzero(is_chunk_start).astype(np.int32)
    chunks = pa.StringArray.from_buffers(
        len(starts) - 1, *map(pa.py_buffer, (starts, text_bytes))
    )
    return to_list_array(np.searchsorted(starts, offsets), chunks)


def _pretokenize(chunks: pa.Array, pattern: str) -> tuple[pa.Array, np.ndarray]:
    """Return all matches and per-chunk offsets. Most chunks are one word and skip the search."""
    is_word = pc.match_substring_regex(chunks, _ONE_WORD).to_numpy(zero_copy_only=False)
    needs_search = ~is_word | (pattern != SPLIT_PATTERN)
    chunks_to_search = chunks.filter(needs_search).to_numpy(zero_copy_only=False)
    matches = list(map(regex.compile(pattern).findall, chunks_to_search))
    counts = np.ones(len(chunks), np.int64)
    counts[needs_search] = list(map(len, matches))
    offsets = sizes_to_offsets(counts)
    chunk_idx = offsets_to_row_indices(offsets)
    flat_matches = pa.array(list(chain.from_iterable(matches)), pa.string())
    return (
        pc.replace_with_mask(
            chunks.take(chunk_idx), needs_search[chunk_idx], flat_matches
        ),
        offsets,
    )


def _concat_tokens(
    tokens: pa.ListArray, indices: pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Concatenate the token lists at `indices` within each row delimited by `offsets`."""
    gathered = tokens.take(indices)
    return to_list_array(gathered.offsets.to_numpy()[offsets], gathered.values)


def _decode_tokens(vocabulary: Vocabulary, ids: pa.ListArray) -> pa.Array:
    vocab_size = len(vocabulary.offsets) - 1
    validity_bitmap = pa.array(np.diff(vocabulary.offsets) > 0).buffers()[1]
    buffers = [
        validity_bitmap,
        *map(pa.py_buffer, (vocabulary.offsets.astype(np.int32), vocabulary.spelling)),
    ]
    flat_ids = ids.flatten()
    flat_ids = pc.if_else(
        pc.and_(pc.greater_equal(flat_ids, 0), pc.less(flat_ids, vocab_size)),
        flat_ids,
        None,
    )
    token_bytes = pa.Array.from_buffers(pa.binary(), vocab_size, buffers).take(flat_ids)
    return pc.binary_join(
        to_list_array(sizes_to_offsets(ids.value_lengths().to_numpy()), token_bytes),
        b"",
    )

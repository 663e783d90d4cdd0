"""Process rows in blocks of bounded size, independent of the partition size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from threadlake.llm.arrays import sizes_to_offsets, find_run_starts

BLOCK_BYTES = 2 << 20


@dataclass(frozen=True)
class TextBlock:
    """Byte strings in one contiguous buffer: string `i` is `data[offsets[i] : offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, values: pa.Array) -> TextBlock:
        """Create a view of an Arrow string or binary array, which must not contain nulls."""
        values = values.cast(pa.large_binary())
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset :][: len(values) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (
            self.data[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )

    def to_arrow(self) -> pa.Array:
        """Return the block as an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def distinct(self) -> tuple[np.ndarray, TextBlock]:
        """Return each text's dictionary index and the distinct texts in first-occurrence order."""
        encoded = self.to_arrow().dictionary_encode()
        return encoded.indices.to_numpy(), TextBlock.of(encoded.dictionary)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts encoded as `vocabulary` indices: text `i` is `ids[offsets[i] : offsets[i + 1]]`."""

    ids: np.ndarray
    offsets: np.ndarray
    vocabulary: TextBlock


def tokenize_words(texts: TextBlock) -> TokenizedTexts:
    """Split texts into runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    translation = bytes(
        code if code > 127 or chr(code).isalnum() else 0 for code in range(256)
    ).lower()
    normalized = np.frombuffer(
        b"\0".join([b"", *texts, b""]).translate(translation), np.uint8
    )
    is_word_byte = normalized != 0
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts, ends = boundaries[::2], boundaries[1::2]
    ids, vocabulary = TextBlock(
        normalized[is_word_byte], sizes_to_offsets(ends - starts)
    ).distinct()
    text_starts = texts.offsets + np.arange(len(texts) + 1)
    return TokenizedTexts(ids, np.searchsorted(starts, text_starts), vocabulary)


def iter_text_blocks(
    values: pa.Array, block_bytes: int
) -> Iterator[tuple[int, TextBlock]]:
    """Yield (start index, block) pairs of about `block_bytes` each, without splitting a text."""
    starts = find_run_starts(TextBlock.of(values).offsets[:-1] // block_bytes).tolist()
    for start, end in pairwise([*starts, len(values)]):
        yield start, TextBlock.of(values[start:end])


def iter_key_aligned_batches(
    batches: Iterable[pa.RecordBatch], key: str, block_rows: int
) -> Iterator[pa.RecordBatch]:
    """Yield batches of about `block_rows` rows, keeping rows with the same key together.

    The input partition must be sorted by `key`.
    """
    remainder = []
    for batch in filter(len, batches):
        batch = pa.concat_batches([*remainder, batch])
        group_starts = find_run_starts(batch[key].to_numpy())
        starts = group_starts[find_run_starts(group_starts // block_rows)].tolist()
        for start, end in pairwise(starts):
            yield batch[start:end]
        remainder = [batch[starts[-1] :]]
    yield from remainder


def to_utf8_bytes(text: Column | str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(text, lit("")).cast("binary")


def map_texts(
    func: Callable[[TextBlock], pa.Array | np.ndarray | list],
    result_ddl: str,
    text: Column | str,
) -> Column:
    """Apply `func` block by block as an Arrow UDF, returning one `result_ddl` value per text.

    Any state that `func` captures, such as a model, is broadcast with it and must be bounded in
    size.
    """
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, texts in iter_text_blocks(batch, BLOCK_BYTES):
                yield pa.array(func(texts), arrow_type)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in a pushed-down filter.
    return arrow_udf(map_blocks, result_type).asNondeterministic()(to_utf8_bytes(text))

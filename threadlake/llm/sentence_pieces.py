"""Vectorised SentencePiece encoding and decoding for byte-pair encoding (BPE) models.

The distinct words of a text block are stored in one flat symbol array. Each round merges the
leftmost best-ranked pair of every word at once, then compacts the array by dropping merged symbols
and finished words. Rounds repeat until no mergeable pair remains.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from sentencepiece import SentencePieceProcessor

from threadlake.llm.arrays import (
    sorted_lookup,
    sizes_to_offsets,
    concat_ranges,
    find_run_starts,
)
from threadlake.llm.blocks import TextBlock, map_texts
from threadlake.llm.documents import expand_struct

_SPACE_MARK = "▁"
_ID_BITS = 24
_NO_RANK = 1 << _ID_BITS
_MERGED_AWAY = -1

# A word needs one round per merge, so words with more symbols than this are merged in windows.
_WINDOW = 256

# Sample text used to detect models that normalise, trim or split differently from this module.
_PROBE = "  The ﬁrst  ＴＥＳＴ,\tof 1234 unbelievably naïve words:\n日本語 \U0001f9ea "


@dataclass(frozen=True)
class PieceModel:
    """A BPE vocabulary stored as sorted arrays, with each pair of ids packed into one key."""

    characters: np.ndarray
    character_ids: np.ndarray
    byte_ids: np.ndarray
    neighbours: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    pair_ids: np.ndarray
    surfaces: pa.Array
    opens_word: np.ndarray

    def encode(self, texts: TextBlock) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        space_mark = _SPACE_MARK.encode()
        prefixed = [raw and b" " + raw.replace(space_mark, b" ") for raw in texts]
        prefixed = TextBlock.of(pa.array(prefixed, pa.large_binary()))
        is_space = prefixed.data == ord(" ")
        is_word_start = np.zeros(len(is_space) + 1, bool)
        is_word_start[1:-1] = is_space[1:] & ~is_space[:-1]
        is_word_start[prefixed.offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        word_indices, distinct_words = TextBlock(prefixed.data, word_offsets).distinct()

        ids, offsets = self._encode_words(distinct_words)
        token_counts = np.diff(offsets)[word_indices]
        text_offsets = sizes_to_offsets(token_counts)[
            np.searchsorted(word_offsets, prefixed.offsets)
        ]
        return pa.ListArray.from_arrays(
            pa.array(text_offsets, pa.int32()),
            ids[concat_ranges(offsets[word_indices], token_counts)],
        )

    def decode(self, ids: pa.Array) -> str:
        """Decode a sequence of token ids to text."""
        pieces = TextBlock.of(self.surfaces.take(ids))
        if not len(pieces.data):
            return ""
        first_id = ids[np.searchsorted(pieces.offsets, 0, "right") - 1].as_py()
        control_offsets = pieces.offsets[1:][np.diff(pieces.offsets) == 0]
        text = "".join(
            _decode_utf8(part.tobytes())
            for part in np.split(pieces.data, control_offsets)
        )
        return text[1:] if self.opens_word[first_id] else text

    def _encode_words(self, words: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        symbols, offsets = self._spell(words)
        # Split between characters that are never adjacent in any piece, as no merge can join them.
        is_boundary = np.ones(len(symbols) + 1, bool)
        is_boundary[1:-1] = sorted_lookup(
            self.neighbours, _pack_pair_key(symbols[:-1], symbols[1:])
        ) == len(self.neighbours)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        sizes = np.diff(boundaries)
        is_short = np.repeat(sizes <= _WINDOW, sizes)
        symbols[is_short] = self._merge(
            symbols[is_short], np.cumsum(is_boundary[:-1])[is_short]
        )
        for segment in np.flatnonzero(sizes > _WINDOW):
            span = slice(boundaries[segment], boundaries[segment + 1])
            symbols[span] = self._merge_long(symbols[span], _WINDOW)
        keep_mask = symbols != _MERGED_AWAY
        return symbols[keep_mask].astype(np.int32), sizes_to_offsets(keep_mask)[offsets]

    def _spell(self, words: TextBlock) -> tuple[np.ndarray, np.ndarray]:
        """Split words into one symbol per character, with byte fallback for unknown characters."""
        code_points = np.frombuffer(
            words.data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        char_indices = sorted_lookup(self.characters, code_points)
        in_vocab = char_indices < len(self.characters)
        is_lead_byte = words.data & 0xC0 != 0x80
        symbols = self.byte_ids[words.data]
        symbols[np.flatnonzero(is_lead_byte)[in_vocab]] = self.character_ids[
            char_indices[in_vocab]
        ]
        keep_mask = is_lead_byte | ~in_vocab[np.cumsum(is_lead_byte) - 1]
        return symbols[keep_mask], sizes_to_offsets(keep_mask)[words.offsets]

    def _merge(self, symbols: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Apply BPE merges within each word.

        The result holds each piece's id at its first symbol's position, `_MERGED_AWAY` elsewhere.
        """
        pieces = symbols.copy()
        positions = np.arange(len(symbols))
        pair_indices = np.empty_like(positions)
        is_stale = np.ones(len(positions), bool)
        while len(positions):
            pair_indices[is_stale] = len(self.pairs)
            idx = np.flatnonzero(is_stale[:-1] & (words[:-1] == words[1:]))
            pair_indices[idx] = sorted_lookup(
                self.pairs,
                _pack_pair_key(pieces[positions[idx]], pieces[positions[idx + 1]]),
            )

            word_starts = find_run_starts(words)
            best = np.minimum.reduceat(
                self.pair_ranks[pair_indices] << 32 | np.arange(len(pair_indices)),
                word_starts,
            )
            has_merge = best >> 32 != _NO_RANK
            idx = best[has_merge] & 0xFFFFFFFF
            pieces[positions[idx]], pieces[positions[idx + 1]] = (
                self.pair_ids[pair_indices[idx]],
                _MERGED_AWAY,
            )

            is_stale = np.zeros(len(positions), bool)
            is_stale[idx] = is_stale[idx - 1] = True
            is_active = np.repeat(
                has_merge, np.diff(word_starts, append=len(positions))
            )
            is_active[idx + 1] = False
            positions = positions[is_active]
            words = words[is_active]
            pair_indices = pair_indices[is_active]
            is_stale = is_stale[is_active]
        return pieces

    def _merge_long(self, symbols: np.ndarray, window_size: int) -> np.ndarray:
        """Apply `_merge` to one long word in linear time, using overlapping windows.

        A piece sequence is the word's encoding if every adjacent pair is the encoding of its own
        text. Windows that agree on a piece can therefore be joined at that piece. If two windows
        disagree, the merge is retried with a larger window.
        """
        pieces = np.empty_like(symbols)
        cache = {}
        start = 0
        while True:
            window = symbols[start : start + window_size]
            if (cache_key := window.tobytes()) not in cache:
                cache[cache_key] = self._merge(window, np.zeros_like(window))
            window_pieces = cache[cache_key]
            join_offset = np.flatnonzero(
                window_pieces[: window_size - window_size // 4] != _MERGED_AWAY
            )[-1]
            is_last = start + window_size >= len(symbols)
            if (start and window_pieces[0] != pieces[start]) or not (
                join_offset or is_last
            ):
                return self._merge_long(symbols, 2 * window_size)
            pieces[start : start + window_size] = window_pieces
            if is_last:
                return pieces
            start += join_offset


def load_piece_model(path: str) -> PieceModel:
    """Load a `.model` file, which must hold a BPE model with byte fallback and no normaliser."""
    processor = SentencePieceProcessor(model_file=path)
    pieces = [
        processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
        for piece_id in range(len(processor))
    ]
    special_checks = (
        processor.is_byte,
        processor.is_control,
        processor.is_unknown,
        processor.is_unused,
    )
    vocab = {
        piece: piece_id
        for piece_id, piece in enumerate(pieces)
        if not any(check(piece_id) for check in special_checks)
    }
    characters = sorted(piece for piece in vocab if len(piece) == 1)
    merges = {
        _pack_pair_key(vocab[piece[:split]], vocab[piece[split:]]): piece_id
        for piece, piece_id in vocab.items()
        for split in range(1, len(piece))
        if piece[:split] in vocab and piece[split:] in vocab
    }
    pairs = sorted(merges)
    pair_ids = [merges[pair] for pair in pairs]
    ranks = np.unique(np.negative(processor.get_score(pair_ids)), return_inverse=True)[
        1
    ]
    char_bigrams = {
        pair for piece in vocab for pair in pairwise(piece) if vocab.keys() >= set(pair)
    }
    byte_ids = [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    surfaces = {
        piece_id: processor.decode([piece_id]).encode()
        for piece_id in range(len(pieces))
    }
    surfaces |= {piece_id: piece.encode() for piece, piece_id in vocab.items()}
    surfaces |= {piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)}
    model = PieceModel(
        characters=np.array([ord(character) for character in characters], np.uint32),
        character_ids=np.array([vocab[character] for character in characters]),
        byte_ids=np.array(byte_ids),
        neighbours=np.sort(
            [_pack_pair_key(vocab[left], vocab[right]) for left, right in char_bigrams]
        ),
        pairs=np.array(pairs),
        pair_ranks=np.append(ranks, _NO_RANK),
        pair_ids=np.array(pair_ids),
        surfaces=pa.array(surfaces.values(), pa.large_binary()),
        opens_word=np.array([piece.startswith(" ") for piece in pieces]),
    )
    if model.encode(TextBlock.of(pa.array([_PROBE]))).to_pylist() != processor.encode(
        [_PROBE]
    ):
        raise ValueError(
            f"not a byte-pair model with byte fallback and no normaliser: {path}"
        )
    return model


def encode_pieces(docs: DataFrame, model: PieceModel, text: str = "text") -> DataFrame:
    """Add a `token_ids` column with each text's SentencePiece ids, without BOS or EOS tokens.

    Null and empty texts produce no tokens, and invalid UTF-8 is treated as U+FFFD. Rows are encoded
    independently, and texts and words are never truncated. Empty input returns an empty DataFrame,
    and an existing `token_ids` column is replaced.
    """
    token_ids = map_texts(model.encode, "array<int>", make_valid_utf8(text))
    return docs.withColumn("token_ids", token_ids)


def decode_pieces(
    df: DataFrame, model: PieceModel, ids: str = "token_ids"
) -> DataFrame:
    """Add a `decoded_text` column. Null arrays decode to "" and null ids are skipped."""

    def decode(id_lists: pa.Array) -> pa.Array:
        texts = (
            model.decode(row.values.drop_null()) if row.values else ""
            for row in id_lists
        )
        return pa.array(texts, pa.string())

    return df.withColumn("decoded_text", arrow_udf(decode, "string")(ids))


def encode_and_decode(
    docs: DataFrame, model: PieceModel, text: str = "text"
) -> DataFrame:
    """Combine `encode_pieces` and `decode_pieces` to use one Python worker per task, not two."""

    def round_trip(texts: TextBlock) -> pa.StructArray:
        token_ids = model.encode(texts)
        decoded = pa.array([model.decode(row.values) for row in token_ids], pa.string())
        return pa.StructArray.from_arrays(
            [token_ids, decoded], ["token_ids", "decoded_text"]
        )

    result_schema = "token_ids array<int>, decoded_text string"
    return expand_struct(
        docs, map_texts(round_trip, result_schema, make_valid_utf8(text))
    )


def _decode_utf8(raw: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return raw.decode()
    except UnicodeDecodeError:
        replacements = dict.fromkeys(range(0xDC80, 0xDD00), "\ufffd")
        return raw.decode(errors="surrogateescape").translate(replacements)


def _pack_pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left << _ID_BITS | right

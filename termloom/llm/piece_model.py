"""An exact tokenizer for SentencePiece BPE models that uses backtracking instead of iterative merging.

A piece sequence is the BPE encoding of a text if and only if every adjacent pair is the BPE encoding
of its own concatenation (van Antwerpen and Neubeck, 2024). The encoder therefore takes the longest
piece at each position, found with an Aho-Corasick automaton. If re-merging shows that it cannot
follow the previous piece, the encoder tries shorter ones and backtracks when none remain. A bitset
records failed positions so that none is retried, which keeps the running time linear.
"""

from __future__ import annotations

import math
import os
import re
from array import array
from functools import cached_property
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece

from termloom.llm.words import sizes_to_offsets, to_byte_buffer, from_byte_buffer

DEFAULT_MODEL_NAME = "piece_bpe_32k.model"
SPACE_MARK = "\u2581"
UNKNOWN_SURFACE = " \u2047 "
# Whitespace, compatibility characters and a private-use character exercise normalization and byte fallback.
PROBE_TEXT = "  The \uff21\ufb01  e\u0301\tend\n\U0010fffd 12 "

CACHE_ENTRIES = 250_000
MAX_CACHED_BYTES = 64
# Decoding sentinels that never occur in UTF-8. The first marks a control piece; the second represents either raw byte.
CONTROL_BYTE, STRAY_BYTE = b"\xff", b"\xfe"
ESCAPED_BYTE = re.compile("[\udc80-\udcff]")

IDS_TYPE = pa.list_(pa.int32())


class PieceModel:
    """A tokenizer for BPE models with byte fallback, a leading dummy space and no normalization."""

    def __init__(self, model_proto: bytes):
        self._serialized = model_proto
        processor = sentencepiece.SentencePieceProcessor(model_proto=model_proto)
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        surfaces, is_word_start = [], []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            is_word_start.append(piece.startswith(SPACE_MARK))
            if processor.is_byte(piece_id):
                byte = int(piece[1:-1], 16)
                self._byte_ids[byte] = piece_id
                surfaces.append(bytes([byte]).replace(CONTROL_BYTE, STRAY_BYTE))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                surfaces.append(
                    CONTROL_BYTE
                    if processor.is_control(piece_id)
                    else UNKNOWN_SURFACE.encode()
                )
            else:
                piece = piece.replace(SPACE_MARK, " ")
                self._ids[piece], self._scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
                surfaces.append(piece.encode())
        self._surfaces = pa.array(surfaces, pa.binary())
        self._opens_word = np.array(is_word_start)
        self._is_control = np.array([surface == CONTROL_BYTE for surface in surfaces])
        self._known_segments: dict[bytes, bytes] = {}
        self._known_pairs: dict[tuple[str, str], bool] = {}

    def __reduce__(self) -> tuple:
        return PieceModel, (self._serialized,)

    @classmethod
    def load(cls, path: str | os.PathLike | None = None) -> PieceModel:
        """Load a model file, defaulting to the one in ``$TOKENIZER_DIR``. Executors do not need the file.

        Unsupported models are rejected by comparing the encoding of a probe text against SentencePiece's.
        """
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL_NAME), "rb"
        ) as file:
            model = cls(file.read())
        # User-defined pieces have a score of 0 and are not produced by merges.
        probe = PROBE_TEXT + "".join(
            piece for piece, score in model._scores.items() if score == 0
        )
        expected = sentencepiece.SentencePieceProcessor(
            model_proto=model._serialized
        ).encode(probe)
        is_byte_fallback_bpe = len(model._byte_ids) == 256 and all(
            score.is_integer() for score in model._scores.values()
        )
        if not is_byte_fallback_bpe or model.encode(pa.array([probe])).to_pylist() != [
            expected
        ]:
            raise ValueError(
                f"{file.name} is not a merge-type model with byte fallback and without normalization"
            )
        return model

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text as token IDs, without BOS or EOS tokens.

        Texts are split between any two bytes that are never adjacent within a piece. No merge can
        cross such a boundary, so segments are deduplicated and encoded independently.
        """
        data, offsets = to_byte_buffer(pc.replace_substring(texts, SPACE_MARK, " "))
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + sizes_to_offsets(is_nonempty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        segment_offsets = np.flatnonzero(is_boundary)

        segments = from_byte_buffer(data, segment_offsets).dictionary_encode()
        distinct = segments.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._known_segments.get
        encoded = [
            get_cached(segment) or self._packed_ids(segment) for segment in distinct
        ]
        packed, packed_offsets = to_byte_buffer(
            pa.array(encoded, pa.binary()).take(segments.indices)
        )
        id_offsets = packed_offsets[np.searchsorted(segment_offsets, offsets)] // 4
        return pa.ListArray.from_arrays(
            id_offsets.astype(np.int32), packed.view(np.int32)
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token IDs. Control tokens are dropped and invalid UTF-8 bytes become U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        if len(flat_ids) and not 0 <= flat_ids.min() <= flat_ids.max() < len(
            self._surfaces
        ):
            raise ValueError(f"ids must be from 0 to {len(self._surfaces) - 1}")
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        data, piece_offsets = to_byte_buffer(self._surfaces.take(flat_ids))

        # Strip the leading space added during encoding from the first non-control piece of each list.
        non_control = np.append(
            np.flatnonzero(~self._is_control[flat_ids]), len(flat_ids)
        )
        starts = non_control[np.searchsorted(non_control, offsets[:-1])]
        has_space = starts < offsets[1:]
        has_space[has_space] = self._opens_word[flat_ids[starts[has_space]]]
        contents = from_byte_buffer(
            np.delete(data, piece_offsets[starts[has_space]]),
            piece_offsets[offsets] - sizes_to_offsets(has_space),
        )
        try:
            return contents.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(map(_repair_utf8, contents.to_pylist()), pa.string())

    def _packed_ids(self, segment: bytes) -> bytes:
        ids = []
        for piece in self._backtrack(segment.decode()):
            ids += (
                [self._ids[piece]]
                if piece in self._ids
                else [self._byte_ids[byte] for byte in piece.encode()]
            )
        packed = array("i", ids).tobytes()
        return (
            _cache_put(self._known_segments, segment, packed)
            if len(segment) <= MAX_CACHED_BYTES
            else packed
        )

    def _backtrack(self, text: str) -> list[str]:
        """Split a text into pieces. Out-of-vocabulary characters are returned as single-character pieces."""
        longest = [*text, ""]
        # Matches are ordered by end offset, so a longer match overwrites a shorter one with the same start.
        for last_index, piece in self._automaton.iter(text):
            longest[last_index + 1 - len(piece)] = piece
        failed = bytearray(len(text) // 8 + 1)
        can_follow = self._can_follow
        get_shorter = self._next_shorter.get
        pieces, position, piece = [""], 0, longest[0]
        while position < len(text):
            end = position + len(piece)
            if not piece:
                failed[position >> 3] |= 1 << (position & 7)
                position -= len(pieces[-1])
                piece = get_shorter(pieces.pop(), "")
            elif not failed[end >> 3] >> (end & 7) & 1 and can_follow(
                pieces[-1], piece
            ):
                pieces.append(piece)
                position, piece = end, longest[end]
            else:
                piece = get_shorter(piece, "")
        return pieces[1:]

    def _can_follow(self, *pair: str) -> bool:
        cached = self._known_pairs.get(pair)
        return (
            _cache_put(self._known_pairs, pair, self._merges_into(*pair))
            if cached is None
            else cached
        )

    def _merges_into(self, left: str, right: str) -> bool:
        """Check whether BPE on ``left + right`` yields exactly these pieces, merging by best score, then leftmost."""
        parts = list(left + right)
        get_score = self._scores.get
        scores = [
            get_score(first + second, -math.inf) for first, second in pairwise(parts)
        ]
        while (best_score := max(scores, default=-math.inf)) > -math.inf:
            merge_index = scores.index(best_score)
            parts[merge_index] += parts.pop(merge_index + 1)
            del scores[merge_index]
            for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(scores))):
                scores[i] = get_score(parts[i] + parts[i + 1], -math.inf)
        return parts == ([left, right] if left else [right])

    @cached_property
    def _next_shorter(self) -> dict[str, str]:
        """Map each multi-character piece to its longest proper prefix in the vocabulary, or its first character."""
        return {
            piece: next(
                (
                    piece[:end]
                    for end in range(len(piece) - 1, 1, -1)
                    if piece[:end] in self._ids
                ),
                piece[0],
            )
            for piece in self._ids
            if len(piece) > 1
        }

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._ids:
            if len(piece) > 1:
                automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _separable(self) -> np.ndarray:
        """Lookup table of splittable byte pairs: the second byte starts a character and no piece contains the pair."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        separable[
            tuple(
                zip(*{pair for piece in self._ids for pair in pairwise(piece.encode())})
            )
        ] = False
        return separable.ravel()


def _cache_put[Key, Value](cache: dict[Key, Value], key: Key, value: Value) -> Value:
    """Cache and return a value. A full cache evicts its newest half, since frequent keys tend to appear early."""
    if len(cache) >= CACHE_ENTRIES:
        for _ in range(CACHE_ENTRIES // 2):
            cache.popitem()
    cache[key] = value
    return value


def _repair_utf8(content: bytes) -> str:
    chunks = (
        chunk.decode(errors="surrogateescape") for chunk in content.split(CONTROL_BYTE)
    )
    return ESCAPED_BYTE.sub("\ufffd", "".join(chunks))

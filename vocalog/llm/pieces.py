"""Load a SentencePiece vocabulary and split texts into segments that can be tokenized independently."""

import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece

SPACE_MARKER = "▁"

# The cache is cleared once its keys exceed this many characters in total. Each key counts as at least 16.
_MEMO_CHARACTERS = 2**23


def read_model(name: str, folder: str | None = None) -> bytes:
    """Read a model file from `folder` (default $TOKENIZER_DIR) on the driver. The bytes are shipped with the tasks."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder of {name}, or set TOKENIZER_DIR")
    return Path(folder, name).read_bytes()


class SegmentCache(dict):
    """Size-bounded cache that memoizes a function per segment."""

    def __init__(self, compute: Callable[[str], object]) -> None:
        self.compute, self.characters = compute, 0

    def __missing__(self, segment: str) -> object:
        if self.characters > _MEMO_CHARACTERS:
            self.clear()
            self.characters = 0
        self.characters += max(len(segment), 16)
        result = self[segment] = self.compute(segment)
        return result


class Vocabulary:
    """A model's non-special pieces with their `ids` and `scores`, plus its `byte_ids` if it uses byte fallback."""

    def __init__(self, model: bytes) -> None:
        self.library = processor = sentencepiece.SentencePieceProcessor(
            model_proto=model
        )
        self.pieces = processor.id_to_piece(list(range(len(processor))))
        special_checks = (
            processor.is_control,
            processor.is_unknown,
            processor.is_byte,
            processor.is_unused,
        )
        self.ids = {
            piece: k
            for k, piece in enumerate(self.pieces)
            if not any(check(k) for check in special_checks)
        }
        self.scores = {piece: processor.get_score(k) for piece, k in self.ids.items()}
        byte_ids = [processor.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.byte_ids = byte_ids if processor.is_byte(byte_ids[0]) else None
        alphabet = re.escape("".join(sorted(set("".join(self.ids)))))
        self._unknown_runs = re.compile(f"([^{alphabet}])[^{alphabet}]+")
        # Lookup table of byte pairs that can be adjacent within a piece or a UTF-8 character.
        self._inseparable = np.zeros((256, 256), bool)
        self._inseparable[:, 0x80:0xC0] = True
        piece_bytes = np.frombuffer(
            b"\xff".join(piece.encode() for piece in self.ids), np.uint8
        )
        self._inseparable[piece_bytes[:-1], piece_bytes[1:]] = True

    def unknown_ids(self, chars: str) -> list[int]:
        """Return the byte fallback ids, or else the unknown token id, for out-of-vocabulary characters."""
        return (
            [self.byte_ids[value] for value in chars.encode()]
            if self.byte_ids
            else [self.library.unk_id()]
        )

    def segments(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Normalise texts and split them at every boundary that no piece can cross, roughly once per word.

        Returns the distinct segments, the sequence of all segments as indices into that list, and the start offset of
        each text in that sequence followed by the end offset of the last.
        """
        normalised = map(self.library.normalize, texts)
        if not self.byte_ids:
            # Without byte fallback, a run of unknown characters collapses into one token.
            normalised = (self._unknown_runs.sub(r"\1", text) for text in normalised)
        encoded = [text.encode() for text in normalised]
        text_offsets = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._inseparable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        offsets = np.flatnonzero(is_boundary)
        segments = pa.LargeStringArray.from_buffers(
            len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
        )
        dict_array = segments.dictionary_encode()
        return (
            dict_array.dictionary.to_numpy(False).tolist(),
            dict_array.indices.to_numpy(),
            np.searchsorted(offsets, text_offsets),
        )

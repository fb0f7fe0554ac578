"""Encoding and decoding with a SentencePiece byte-pair encoding (BPE) model."""

import re
from array import array
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, coalesce, col

from vocalog.llm.batches import map_texts
from vocalog.llm.documents import text_of
from vocalog.llm.pieces import SPACE_MARKER, SegmentCache, Vocabulary

_ESCAPED_BYTE_PATTERN = re.compile("[\udc80-\udcff]")
# Protobuf fields that, appended to a model, turn off its normalizer's add_dummy_prefix and remove_extra_whitespaces.
_PRESERVE_WHITESPACE_SPEC = bytes([0x1A, 4, 0x18, 0, 0x20, 0])
_ID_MISMATCH_MESSAGE = "The ids differ from sentencepiece's. Is this a merge model without user-defined pieces?"


def encode(
    docs: DataFrame,
    model: bytes,
    *,
    packed: bool = False,
    with_decoded: bool = False,
    check_every: int = 8,
) -> DataFrame:
    """Tokenize each input row, returning `doc_id`, `n_tokens` and the token `ids`, including BOS and EOS.

    `ids` is an array or, if `packed`, a binary value of little-endian unsigned 32-bit integers. `with_decoded` adds a
    `decoded` column with the ids decoded back to text.

    In each batch, newly merged segments are validated against the sentencepiece library, which covers every returned
    id. To validate segmentation and decoding too, every `check_every`-th text of a batch, starting with the first, is
    checked end to end (1 checks all). Any mismatch fails the job, as does a non-BPE model.

    Null is treated as empty text, which encodes to just BOS and EOS. There is no shuffle: duplicate rows and null ids
    pass through, and empty input gives empty output. Other columns are not read, so their names cannot collide. Long
    texts are not chunked, so memory use is linear in text length.
    """

    def make_batch_encoder():
        codec = BpeCodec(model)

        def encode_batch(texts: list[str]) -> list:
            packed_ids = codec.encode(texts)
            ids = _unpack_ids(packed_ids)
            decoded = codec.decode(ids) if with_decoded else []
            codec.check(
                texts[::check_every],
                ids[::check_every].to_numpy(False),
                decoded[::check_every],
            )
            columns = [
                ids.value_lengths().cast(pa.int64()),
                packed_ids if packed else ids,
            ]
            return [*columns, decoded] if with_decoded else columns

        return encode_batch

    added_schema = (
        f"n_tokens long, ids {'binary' if packed else 'array<int>'}"
        + ", decoded string" * with_decoded
    )
    return map_texts(
        docs.select("doc_id", text_of().alias("text")), make_batch_encoder, added_schema
    )


def decode(encoded: DataFrame, model: bytes) -> DataFrame:
    """Decode the `ids` array of each input row, returning `doc_id` and `text`.

    Null arrays decode to empty text, null elements are skipped, and each invalid UTF-8 byte becomes U+FFFD. An
    out-of-vocabulary id fails the job.
    """

    def decode_batches(batches):
        codec = BpeCodec(model)
        for batch in batches:
            texts = pa.array(codec.decode(batch["ids"]), pa.string())
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids = array_compact(coalesce(col("ids").cast("array<int>"), F.array()))
    rows = encoded.select(col("doc_id").cast("long"), ids.alias("ids"))
    return rows.mapInArrow(decode_batches, "doc_id long, text string")


class BpeCodec:
    """BPE encoder and decoder, created once per task."""

    def __init__(self, model: bytes) -> None:
        self.vocabulary = vocabulary = Vocabulary(model)
        self.library = processor = vocabulary.library
        self._costs = {piece: -score for piece, score in vocabulary.scores.items()}
        self._known = SegmentCache(self._merge)
        self._segment_library = sentencepiece.SentencePieceProcessor(
            model_proto=model + _PRESERVE_WHITESPACE_SPEC
        )
        self._begin, self._end = (
            [k] if k >= 0 else [] for k in (processor.bos_id(), processor.eos_id())
        )
        token_bytes = {
            k: piece.replace(SPACE_MARKER, " ").encode()
            for piece, k in vocabulary.ids.items()
        }
        token_bytes |= {
            k: bytes([value]) for value, k in enumerate(vocabulary.byte_ids or [])
        }
        token_bytes[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self._surfaces = pa.array(
            [token_bytes.get(k, b"") for k in range(len(processor))]
        )
        self._adds_space = processor.normalize("a").startswith(SPACE_MARKER)

    def encode(self, texts: list[str]) -> pa.BinaryArray:
        """Return the packed token ids of each text. Cached segments are not merged or validated again."""
        segments, indices, offsets = self.vocabulary.segments(texts)
        cache_misses = [
            k for k, segment in enumerate(segments) if segment not in self._known
        ]
        merged = list(map(self._known.__getitem__, segments))
        expected = self._segment_library.encode(
            [segments[k] for k in cache_misses], num_threads=1
        )
        if [merged[k] for k in cache_misses] != list(map(_pack_ids, expected)):
            raise ValueError(_ID_MISMATCH_MESSAGE)
        text_ids = pc.binary_join(
            pa.ListArray.from_arrays(
                offsets, pa.array(merged, pa.binary()).take(indices)
            ),
            b"",
        )
        return pc.binary_join_element_wise(
            _pack_ids(self._begin), text_ids, _pack_ids(self._end), b""
        )

    def decode(self, ids: pa.ListArray) -> list[str]:
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._surfaces.take(ids.flatten())), b""
        )
        starts = map(self._opens_with_added_space, ids.to_numpy(False))
        return [
            _decode_utf8(data[start:])
            for data, start in zip(joined.to_pylist(), starts)
        ]

    def check(self, texts: list[str], ids: np.ndarray, decoded: list[str]) -> None:
        expected = self.library.encode(
            texts, add_bos=bool(self._begin), add_eos=bool(self._end), num_threads=1
        )
        if [row.tolist() for row in ids] != expected:
            raise ValueError(_ID_MISMATCH_MESSAGE)
        if decoded and decoded != [self.library.decode(row) for row in expected]:
            raise ValueError("The decoded texts differ from sentencepiece's")

    def _opens_with_added_space(self, ids: np.ndarray) -> bool:
        first_piece = next(
            (
                self.vocabulary.pieces[k]
                for k in ids
                if not self.library.is_control(int(k))
            ),
            "",
        )
        return self._adds_space and first_piece.startswith(SPACE_MARKER)

    def _merge(self, segment: str) -> bytes:
        """Apply BPE: starting from characters, repeatedly merge the highest-scoring adjacent pair, leftmost on ties.

        Candidate pairs are kept in a heap with lazy deletion: stale entries are skipped when popped.
        """
        get_cost, size = self._costs.get, len(segment)
        # `ends[i]` is the end of the symbol starting at i; `starts[i]` is the start of the symbol ending at i.
        ends = list(range(1, size + 1))
        starts = list(range(-1, size))
        heap = [
            (c, k, k + 1, k + 2)
            for k in range(size - 1)
            if (c := get_cost(segment[k : k + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, middle, end = heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle], starts[end] = end, 0, start
            if start and (cost := get_cost(segment[starts[start] : end])) is not None:
                heappush(heap, (cost, starts[start], start, end))
            if (
                end < size
                and (cost := get_cost(segment[start : ends[end]])) is not None
            ):
                heappush(heap, (cost, start, end, ends[end]))
        ids = []
        start = 0
        piece_to_id = self.vocabulary.ids
        while start < size:
            symbol = segment[start : ends[start]]
            start = ends[start]
            if symbol in piece_to_id:
                ids.append(piece_to_id[symbol])
            else:
                ids += self.vocabulary.unknown_ids(symbol)
        return _pack_ids(ids)


def _pack_ids(ids: list[int]) -> bytes:
    return array("I", ids).tobytes()


def _unpack_ids(packed: pa.BinaryArray) -> pa.ListArray:
    rows = packed.to_pylist()
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)]) // 4, np.frombuffer(b"".join(rows), "<i4")
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE_PATTERN.sub("�", data.decode(errors="surrogateescape"))

"""Uncompressed WAV files held in binary columns."""

import io
import struct
import wave
from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    conv,
    expr,
    length,
    lit,
    substring,
    try_divide,
    when,
)

FULL_SCALE = 32768
CANONICAL_HEADER_BYTES = 44
LAYOUT_SCHEMA = "struct<sample_rate: int, channels: int, n_frames: bigint>"
# The readable encodings, by the format code and the bits per sample that a header states.
ENCODINGS = {
    (1, 8): "pcm8",
    (1, 16): "pcm16",
    (1, 24): "pcm24",
    (1, 32): "pcm32",
    (3, 32): "float32",
    (3, 64): "float64",
}

# The format code of an extensible header, which has the real code 24 bytes further on.
_WAVE_FORMAT_EXTENSIBLE = 0xFFFE
_TYPICAL_CHUNK_COUNT = 4


class WavLayout(NamedTuple):
    sample_rate: int
    channels: int
    n_frames: int
    data_offset: int
    frame_bytes: int
    encoding: str


class Sound(NamedTuple):
    """A mono signal between -1 and 1."""

    samples: np.ndarray
    sample_rate: int


# Turns a file of a format other than WAV into a signal, or gives None or raises if it cannot.
Decoder = Callable[[bytes], Sound | None]


def read_layout(content: Sequence[int] | None) -> WavLayout | None:
    """Walk the chunks of a RIFF file, slicing out only their headers. None unless it is complete and in `ENCODINGS`."""
    if content is None or content[:4] != b"RIFF" or content[8:12] != b"WAVE":
        return None
    offset = 12
    rate = 0
    channels = 0
    code = 0
    bits = 0
    while offset + 8 <= len(content):
        name, size = struct.unpack("<4sI", content[offset : offset + 8])
        offset += 8
        if offset + size > len(content):
            return None
        if name == b"fmt " and size >= 16:
            code, channels, rate, _, _, bits = struct.unpack(
                "<HHiIHH", content[offset : offset + 16]
            )
            if code == _WAVE_FORMAT_EXTENSIBLE and size >= 40:
                (code,) = struct.unpack("<H", content[offset + 24 : offset + 26])
            if (code, bits) not in ENCODINGS:
                return None
        elif name == b"data":
            if rate <= 0 or not channels:
                return None
            frame_bytes = channels * bits // 8
            return WavLayout(
                rate,
                channels,
                size // frame_bytes,
                offset,
                frame_bytes,
                ENCODINGS[code, bits],
            )
        offset += size + size % 2
    return None


def decode_samples(data: bytes, layout: WavLayout) -> np.ndarray:
    """Whole frames of a data chunk as a row per channel, with full scale at 1."""
    width = layout.frame_bytes // layout.channels
    if layout.encoding.startswith("float"):
        samples = np.frombuffer(data, f"<f{width}").astype(float)
    elif width == 1:
        samples = np.frombuffer(data, np.uint8) / 128 - 1
    elif width == 3:
        samples = (
            np.pad(np.frombuffer(data, np.uint8).reshape(-1, 3), ((0, 0), (1, 0))).view(
                "<i4"
            )
            / 2**31
        )
    else:
        samples = np.frombuffer(data, f"<i{width}") / 2 ** (8 * width - 1)
    return samples.reshape(-1, layout.channels).T


def decode_channels(content: bytes | None) -> list[Sound]:
    """The signal of each channel; none for anything that is not a readable WAV."""
    layout = read_layout(content)
    if layout is None:
        return []
    data = memoryview(content)[layout.data_offset :][
        : layout.n_frames * layout.frame_bytes
    ]
    return [
        Sound(samples, layout.sample_rate) for samples in decode_samples(data, layout)
    ]


def downmix_to_mono(channels: Sequence[Sound]) -> Sound:
    return Sound(
        sum(one.samples for one in channels) / len(channels), channels[0].sample_rate
    )


def decode(content: bytes | None, decoder: Decoder | None = None) -> Sound | None:
    """The mean of the channels. What is not a readable WAV goes to the `decoder`, and gives None if that fails too."""
    if channels := decode_channels(content):
        return downmix_to_mono(channels)
    try:
        return decoder(content) if decoder and content else None
    except (ValueError, RuntimeError, OSError, EOFError):
        return None


def encode(sound: Sound) -> bytes:
    """A mono 16-bit WAV file; samples beyond full scale are clipped."""
    pcm = np.clip(
        np.rint(sound.samples * FULL_SCALE), -FULL_SCALE, FULL_SCALE - 1
    ).astype("<i2")
    content = io.BytesIO()
    with wave.open(content, "wb") as writer:
        writer.setparams((1, 2, sound.sample_rate, len(pcm), "NONE", ""))
        writer.writeframes(pcm.tobytes())
    return content.getvalue()


def wav_layout(column: str, pcm16_only: bool = False) -> Column:
    """The `LAYOUT` of a binary column; null unless it is a readable WAV. The recording never leaves the JVM.

    With `pcm16_only`, only 16-bit PCM under a header that is not extensible counts as readable.
    """

    def piece(offset: str, size: int) -> str:
        return f"substring({column}, {offset} + 1, {size})"

    def holds(offset: int, expected: bytes) -> str:
        return f"{piece(str(offset), len(expected))} = X'{expected.hex()}'"

    def number(offset: int, size: int, start: str = "walk.at") -> str:
        big_endian = ", ".join(
            piece(f"{start} + {offset + k}", 1) for k in reversed(range(size))
        )
        return f"bigint(conv(hex(concat({big_endian})), 16, 10))"

    def state(at: str, n_bytes: str = "NULL", **known: str) -> str:
        fields = {"at": at, "n_bytes": n_bytes} | {
            name: f"walk.{name}" for name in ("rate", "channels", "bits")
        }
        return f"named_struct({', '.join(f'{name!r}, bigint({value})' for name, value in (fields | known).items())})"

    def layout(rate: str, channels: str, bits: str, n_bytes: str, complete: str) -> str:
        figures = f"cast(struct({rate}, {channels}, {n_bytes} * 8 div ({bits} * {channels})) AS {LAYOUT_SCHEMA})"
        return f"if({complete} AND {channels} > 0 AND try_cast({rate} AS int) > 0, {figures}, NULL)"

    name, size, code, bits = (
        piece("walk.at", 4),
        number(4, 4),
        number(8, 2),
        number(22, 2),
    )
    if not pcm16_only:
        code = f"if({code} = {_WAVE_FORMAT_EXTENSIBLE} AND {size} >= 40, {number(32, 2)}, {code})"
    readable = ", ".join(
        f"'{code} {bits}'" for code, bits in ([(1, 16)] if pcm16_only else ENCODINGS)
    )
    following = f"walk.at + 8 + ({size} + 1) div 2 * 2"
    step = f"""(walk, turn) -> CASE
        WHEN walk.at IS NULL THEN walk
        WHEN walk.at + 8 > length({column}) OR walk.at + 8 + {size} > length({column}) THEN {state("NULL")}
        WHEN {name} = binary('data') THEN {state("NULL", n_bytes=size)}
        WHEN {name} != binary('fmt ') OR {size} < 16 THEN {state(following)}
        WHEN concat({code}, ' ', {bits}) IN ({readable})
            THEN {state(following, rate=number(12, 4), channels=number(10, 2), bits=bits)}
        ELSE {state("NULL")} END"""
    is_wave = f"{holds(0, b'RIFF')} AND {holds(8, b'WAVE')}"
    finish = "done -> " + layout(
        "done.rate",
        "done.channels",
        "done.bits",
        "done.n_bytes",
        "done.n_bytes IS NOT NULL",
    )
    # Only a file that a few steps do not finish is given as many as it has room for chunks.
    more_steps = (
        f"array_repeat(0, if(early.at IS NULL, 0, int(length({column}) div 8)))"
    )
    start = state("12", rate="0", channels="0", bits="0")
    rest = f"aggregate({more_steps}, early, {step}, {finish})"
    walked = f"aggregate(array_repeat(0, {_TYPICAL_CHUNK_COUNT}), {start}, {step}, early -> {rest})"

    # Most files have the plain 16-bit header, whose fields lie at fixed places and need no interpreted walk.
    is_plain = " AND ".join(
        [holds(12, b"fmt \x10\0\0\0\x01\0"), holds(34, b"\x10\0data")]
    )
    n_bytes = number(40, 4, "0")
    whole = f"{CANONICAL_HEADER_BYTES} + {n_bytes} <= length({column})"
    plain = layout(number(24, 4, "0"), number(22, 2, "0"), "16", n_bytes, whole)
    return expr(f"CASE WHEN {is_wave} THEN if({is_plain}, {plain}, {walked}) END")


def duration(layout: Column) -> Column:
    return layout["n_frames"] / layout["sample_rate"]


def header_duration(header: Column) -> Column:
    """The seconds that a plain 44-byte WAV header announces; null for any other bytes."""

    def tag(offset: int, expected: bytes) -> Column:
        return substring(header, offset + 1, 4) == lit(expected)

    def unsigned(offset: int) -> Column:
        big_endian = concat(*(substring(header, offset + i, 1) for i in (4, 3, 2, 1)))
        return conv(F.hex(big_endian), 16, 10).cast("bigint")

    valid = (
        (length(header) == CANONICAL_HEADER_BYTES)
        & tag(0, b"RIFF")
        & tag(8, b"WAVE")
        & tag(36, b"data")
    )
    return when(valid, try_divide(unsigned(40), unsigned(28)))

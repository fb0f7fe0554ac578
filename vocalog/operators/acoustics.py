"""Batch inference with acoustic models.

The operators take clips with a `payload` column and drop those with unreadable audio. Models are user-supplied and
receive padded batches; see `batching`.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    get,
    lit,
    posexplode,
    struct,
    transform,
    when,
    zip_with,
)

from vocalog.functions import signal, wav
from vocalog.functions.contours import NOISE_FRAMES_PER_SECOND
from vocalog.functions.stretches import stretch
from vocalog.functions.wav import Sound
from vocalog.operators.audio import map_audio
from vocalog.operators.batching import (
    Batch,
    BatchResult,
    BatchConfig,
    Model,
    map_batches,
)

MODEL_SAMPLE_RATE = 16000
QUALITY_SECONDS = 15
OUTPUT_TRACKS = ("vocals", "others")
# Source separation models are trained on stereo music. A batch holds up to eight one-minute clips.
SEPARATOR_BATCHING = BatchConfig(
    rate=44100, channels=2, max_samples=8 * 60 * 44100, max_clips=8
)

_OUTPUT_SCHEMAS = {
    "pitch": "pitch array<float>, periodicity array<float>",
    "noise": "snr array<float>, c50 array<float>, speech array<boolean>",
    "quality": "stoi double, sdr double, pesq double",
}


@dataclass(frozen=True)
class AcousticModels:
    """The acoustic models to run. Each receives batches of 16 kHz mono audio and returns one dict per clip.

    `pitch` returns `pitch` and `periodicity` every 10 ms. `noise` returns `snr`, `c50` and a `speech` flag every
    270 samples. Both must exclude padding frames. `quality` receives the first 15 seconds and returns `stoi`, `sdr`
    and `pesq`.
    """

    pitch: Model | None = None
    noise: Model | None = None
    quality: Model | None = None
    batching: BatchConfig = BatchConfig(MODEL_SAMPLE_RATE)

    @property
    def given(self) -> dict[str, Model]:
        return {
            kind: model for kind in _OUTPUT_SCHEMAS if (model := getattr(self, kind))
        }

    @property
    def identity(self) -> dict[str, str]:
        return {kind: model.name for kind, model in self.given.items()}


def _speech_flags_to_segments(scored: DataFrame) -> DataFrame:
    """Replace the per-frame `speech` flags with `segments`, the runs of consecutive speech frames in seconds."""

    def find_boundaries(neighbor_offset: int, shift: int):
        def get_boundary_time(is_speech, i):
            is_edge = ~get("speech", i + neighbor_offset).eqNullSafe(True)
            # Offset by half a frame so that rounding cannot move a boundary into the previous frame.
            return when(
                is_speech & is_edge, (i + shift + 0.5) / NOISE_FRAMES_PER_SECOND
            )

        return array_compact(transform("speech", get_boundary_time))

    return scored.withColumn(
        "segments", zip_with(find_boundaries(-1, 0), find_boundaries(1, 1), stretch)
    ).drop("speech")


def score_clips(clips: DataFrame, models: AcousticModels) -> BatchResult:
    """Add the outputs of all models, converting `speech` to `segments`. Audio is decoded and resampled only once."""
    enabled_models = models.given
    if not enabled_models:
        raise ValueError("Scoring needs at least one model")

    def load_all(device: str):
        predictors = {
            kind: model.load(device) for kind, model in enabled_models.items()
        }

        def score_batch(batch: Batch) -> list[dict]:
            outputs = [
                predict(batch.cut(QUALITY_SECONDS) if kind == "quality" else batch)
                for kind, predict in predictors.items()
            ]
            return [
                {name: output[name] for output in clip_outputs for name in output}
                for clip_outputs in zip(*outputs, strict=True)
            ]

        return score_batch

    schema = ", ".join(_OUTPUT_SCHEMAS[kind] for kind in enabled_models)
    scored, skipped = map_batches(
        clips, Model(repr(models.identity), load_all), schema, models.batching
    )
    return BatchResult(
        _speech_flags_to_segments(scored) if models.noise else scored, skipped
    )


def explode_segments(scored: DataFrame) -> DataFrame:
    """Explode the `segments` of scored clips into one row per segment, in the schema that annotation expects."""
    exploded = scored.select(
        "clip_id", posexplode("segments").alias("seg_no", "segment")
    )
    return exploded.selectExpr(
        "clip_id", "seg_no", "segment.start AS seg_start", "segment.end AS seg_end"
    )


def separate_vocals(
    clips: DataFrame, separator: Model, batch_config: BatchConfig = SEPARATOR_BATCHING
) -> BatchResult:
    """Add the audio columns `vocals` and `others` as mono 16-bit WAV, with their RMS levels in `<track>_rms`.

    The separator returns an array of shape (clip, stem, channel, time). The last stem is the vocals; the rest are
    summed. Stems are downmixed in the task that computed them, so they are never serialized to the JVM.
    """

    def downmix_stems(stems: np.ndarray, n_samples: int) -> dict:
        tracks = {}
        for name, channels in zip(OUTPUT_TRACKS, (stems[-1], stems[:-1].sum(axis=0))):
            content = wav.encode(
                Sound(channels[:, :n_samples].mean(axis=0), batch_config.rate)
            )
            tracks |= {
                name: content,
                f"{name}_rms": signal.levels(wav.decode(content))["rms"],
            }
        return tracks

    def load(device: str):
        separate = separator.load(device)

        def separate_batch(batch: Batch) -> list[dict]:
            stems = np.asarray(separate(batch))
            if (
                stems.ndim != 4
                or len(stems) != len(batch.lengths)
                or stems.shape[-1] < batch.lengths.max()
            ):
                raise ValueError(
                    f"The separator made stems of the shape {stems.shape} from {batch.samples.shape}"
                )
            return list(map(downmix_stems, stems, batch.lengths))

        return separate_batch

    schema = ", ".join(f"{name} binary, {name}_rms double" for name in OUTPUT_TRACKS)
    separated, skipped = map_batches(
        clips, Model(separator.name, load), schema, batch_config
    )
    paths = {
        name: concat(lit(f"{name}/"), col("clip_id").cast("string"), lit(".wav"))
        for name in OUTPUT_TRACKS
    }
    audio_columns = {
        name: struct(col(name).alias("bytes"), paths[name].alias("path"))
        for name in OUTPUT_TRACKS
    }
    return BatchResult(separated.withColumns(audio_columns), skipped)


def level_meter(device: str):
    """Load a parameter-free model that computes each clip's `rms`. Zero padding does not affect the result."""

    def compute_rms(batch: Batch) -> list[dict]:
        energies = np.square(batch.samples, dtype=float).mean(axis=1).sum(axis=1)
        return [{"rms": level} for level in np.sqrt(energies / batch.lengths)]

    return compute_rms


def prepare_waveforms(
    clips: DataFrame,
    sample_rate: int = MODEL_SAMPLE_RATE,
    max_seconds: int = QUALITY_SECONDS,
) -> DataFrame:
    """Add a resampled, truncated mono `waveform`, along with `source_rate`, `n_samples`, `was_cut` and `rms`.

    The waveform is encoded as little-endian float32 bytes, which Parquet writes many times faster than arrays.
    """

    def prepare(sound: Sound) -> dict:
        resampled = signal.resample(sound, sample_rate, max_seconds)
        return {
            "source_rate": sound.sample_rate,
            "n_samples": len(resampled.samples),
            "was_cut": signal.resampled_length(sound, sample_rate)
            > len(resampled.samples),
            "rms": (signal.levels(resampled) or {}).get("rms"),
            "waveform": resampled.samples.astype("<f4").tobytes(),
        }

    schema = (
        "source_rate int, n_samples int, was_cut boolean, rms double, waveform binary"
    )
    return map_audio(clips, lambda sounds: [prepare(sound) for sound in sounds], schema)


def filter_audible_clips(
    clips: DataFrame, min_peak: float = 0.01, batch_size: int = 32
) -> DataFrame:
    """Add `rms` and `peak`, and drop clips that are nearly silent or have no samples."""
    return map_audio(
        clips,
        lambda sounds: [signal.levels(sound) for sound in sounds],
        "rms double, peak double",
        keep=lambda levels: levels["peak"] >= min_peak,
        batch_size=batch_size,
    )

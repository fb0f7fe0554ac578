"""Explicit schemas for tables that can be read as streams, where schema inference is not available."""

UTTERANCES = """
    utt_id bigint, sample_id string, corpus string, split string, shard string, row_no int,
    speaker_id string, gender string, accent string, text string, file_name string,
    utterance_pitch_mean double, utterance_pitch_std double, snr double, c50 double,
    speech_duration double, speaking_rate double, stoi double, si_sdr double, pesq double,
    annotated_at timestamp, received_at timestamp
"""

CLIPS = """
    clip_id bigint, sample_id string, corpus string, split string, shard string, row_no int,
    speaker_id string, transcription string, audio struct<bytes: binary, path: string>, received_at timestamp
"""

CLIP_SCORES = (
    "clip_id bigint, stoi double, sdr double, pesq double, scored_at timestamp"
)

AUDIO_FILES = "path string, modified_at timestamp, content binary"

REQUEST_LOG = """
    request_id bigint, utt_id bigint, attempt int, backend string, status string,
    prompt string, reply string, sent_at timestamp, latency_ms int
"""

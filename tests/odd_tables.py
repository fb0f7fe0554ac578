"""Generate small edge-case tables for tests. All data is synthetic, including the corrupted files and LLM replies."""

import json
import random
from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import records, make_sine_wave, make_wav_bytes

NAN = float("nan")
START_TIME = datetime(2025, 3, 8, 12, tzinfo=UTC)
TEXTS = [
    None,
    "",
    "   ",
    "Ab cd, ab!",
    "ÖL öl ab　x\ty\n",
    "öl 12ab34 a_b",
    "ab² Ⅷ 🎙cd",
    "Жук 'ab' 𝒜b",
    "loop again",
    "ab cd zz " * 700,
]
SHARDS = [
    ("books", "train", "big.parquet", 150),
    ("books", "train.other", "flat.parquet", 12),
    ("books", "dev", "one.parquet", 1),
    ("books", "Train", "no text.parquet", 9),
    ("talk", "pretrain", "a=b%20[1].parquet", 40),
    ("talk", "", "nameless.parquet", 8),
    ("void", "test", "void.parquet", 3),
    ("studiovoices", "train", "007_Zoë Lee.parquet", 9),
    ("studiovoices", "dev", "Zoë Lee_voice_007.parquet", 4),
    ("studiovoices", "train", "Al_B_voice_9.parquet", 4),
    ("studiovoices", "train", "8_[noise].parquet", 6),
    ("studiovoices", "train", "plain.parquet", 2),
]
METRIC_DISTRIBUTIONS = {
    "utterance_pitch_mean": (160, 50),
    "utterance_pitch_std": (40, 15),
    "snr": (50, 12),
    "c50": (52, 8),
    "speech_duration": (5, 1),
    "speaking_rate": (14, 4),
    "stoi": (0.9, 0.05),
    "si_sdr": (18, 10),
    "pesq": (3, 0.6),
}


def _make_utterances(rng):
    rows = []
    for corpus, split, shard, size in SHARDS:
        for row_no in rng.sample(range(size), size):
            index = len(rows)
            annotated_at = START_TIME + timedelta(
                hours=rng.randrange(0, 300, 20), minutes=rng.choice([0, 59])
            )
            row = {
                "utt_id": index * 2**33 - 5,
                "corpus": corpus,
                "split": split,
                "shard": shard,
                "row_no": row_no,
                "sample_id": rng.choice(
                    [
                        None,
                        "",
                        "bad1",
                        "bad2",
                        "BAD1",
                        f"s{index % 60}",
                        f"s{index % 60}",
                    ]
                ),
                "speaker_id": rng.choice(
                    [
                        "1021",
                        "1021",
                        None,
                        "",
                        "01734",
                        "1734\n",
                        "7",
                        "1411",
                        "6076",
                        *"abcde",
                    ]
                ),
                "gender": rng.choice(
                    ["male", "female"] * 4 + [None, "Male", "[pitch]"]
                ),
                "accent": rng.choice(
                    [None, "", "Unindentified", "Norvish", "$1 \\ [gender]"]
                ),
                "text": None if shard == "no text.parquet" else rng.choice(TEXTS),
                "file_name": rng.choice(
                    [
                        None,
                        "",
                        f"x/f{index}.wav",
                        *[f"f{index}.wav"] * 9,
                        "audio_outputs/f1.wav",
                    ]
                ),
                "annotated_at": annotated_at,
                "received_at": annotated_at
                + timedelta(
                    hours=2, microseconds=rng.choice([-(10**10), 0, 0, 1, 10**12])
                ),
            }
            for name, (mean, std) in METRIC_DISTRIBUTIONS.items():
                typical_value = round(rng.gauss(mean, std) * 1024) / 1024
                row[name] = rng.choices(
                    [typical_value, None, NAN, 0.0, mean * 40.0, 18.0],
                    [80, 4, 4, 3, 1, 3],
                )[0]
                row[name] = {"flat.parquet": 57.5, "void.parquet": None}.get(
                    shard, row[name]
                )
            rows.append(
                row | ({"file_name": None} if shard == "nameless.parquet" else {})
            )
    return rng.sample(rows, len(rows))


SAMPLE_WAV = make_wav_bytes(make_sine_wave(220, 0.3))
PAYLOADS = [
    SAMPLE_WAV,
    make_wav_bytes(make_sine_wave(300, 0.2, 44100).repeat(2), 44100, 2),
    make_wav_bytes(make_sine_wave(150, 16, 8000), 8000),
    make_wav_bytes([]),
    make_wav_bytes([900]),
    make_wav_bytes([0] * 800, 22050),
    make_wav_bytes(make_sine_wave(200, 0.1), before_data=b"LIST\3\0\0\0abc\0"),
    make_wav_bytes(make_sine_wave(200, 0.1), before_data=b"note\x08\0\0\0data\0\0\0\0"),
    SAMPLE_WAV[:-2],
    SAMPLE_WAV[:30],
    b"",
    b"junk" * 20,
    make_wav_bytes([1, 2], bits=8),
    make_wav_bytes([1, 2], encoding=3),
    make_wav_bytes([1, 2], rate=0),
    None,
]
PATHS = [
    None,
    "",
    "store/0.wav",
    "store/8.wav",
    "store/15.wav",
    "gone.WAV",
    "a.b/c.d.mp3",
    "..wav",
    ".x.wav",
    "d/",
    "bare",
]


def _make_clips():
    audios = [None] + [
        {"bytes": content, "path": PATHS[i % len(PATHS)]}
        for i, content in enumerate(PAYLOADS)
    ]
    audios += [
        {"bytes": content, "path": path}
        for path in PATHS + ["store/0.wav"] * 3
        for content in (None, b"")
    ]
    speakers = ["1", "001", "2", "3", "4", "5", None, "x", "9" * 25, "0", " 1", "٣"]
    return [
        {
            "clip_id": i,
            "sample_id": None if i % 7 == 0 else f"c{i}",
            "corpus": "raw",
            "split": ["train", "dev"][i % 4 // 3],
            "shard": f"raw {i % 4}.parquet",
            "row_no": i // 4 * 2,
            "speaker_id": speakers[i % len(speakers)],
            "transcription": TEXTS[i % len(TEXTS)],
            "audio": audio,
            "received_at": START_TIME,
        }
        for i, audio in enumerate(audios)
    ]


def _tracks(rng):
    rows = []
    for clip_id in [*range(2, 40), 99]:
        n_pitch_frames, n_noise_frames = rng.choice([0, 1, 2, 30, 30]), rng.choice(
            [0, 1, 40, 40, 40]
        )
        periodicities = rng.choice([[0.01], [0.9], [0.01, 0.065, 0.066, 0.01]])
        delay_us = rng.choice([-1, 0, 1_999_999, 86_400 * 10**6, 86_400 * 10**6 + 1])
        rows.append(
            {
                "clip_id": clip_id,
                "sample_id": rng.choice([None, "other", *[f"c{clip_id}"] * 4]),
                "shard": f"raw {clip_id % 4 or 7}.parquet",
                "row_no": clip_id // 4 * 2 + (clip_id % 9 == 0),
                "pitch": (
                    [rng.uniform(50, 400) for _ in range(n_pitch_frames)]
                    if clip_id % 11
                    else None
                ),
                "periodicity": (
                    rng.choices(periodicities, k=n_pitch_frames)
                    if clip_id % 11 and clip_id % 13
                    else None
                ),
                "snr": (
                    rng.choices([0, 0, 20.5, 61], k=n_noise_frames)
                    if clip_id % 10
                    else None
                ),
                "c50": (
                    rng.choices([0, 0, 40.3, 59], k=n_noise_frames)
                    if clip_id % 10 and clip_id % 17
                    else None
                ),
                "stoi": 0.9,
                "sdr": rng.choice([None, NAN, 11.0, 30.0]),
                "pesq": rng.choice([None, NAN, 3.0]),
                "scored_at": START_TIME + timedelta(microseconds=delay_us),
            }
        )
    return rows + rows[:5] * 3


def _segments(rng):
    spans = [
        (0, 0),
        (0, 0.1),
        (0.05, 0.2),
        (0.2, 0.25),
        (0.06, 0.07),
        (0.4, 0.5),
        (0.6, 1e12),
        (0.3, 0.3),
        (0, 0.1),
    ]
    rows = [
        {"clip_id": clip_id, "seg_no": index * 3000, "seg_start": start, "seg_end": end}
        for clip_id in [*range(1, 38), 98]
        for index, (start, end) in enumerate(rng.sample(spans, rng.randrange(7)))
    ]
    return rows + rows[::4]


def _make_stems(rng):
    rows = [
        {
            "clip_id": clip_id,
            "stem": stem,
            "channel": channel,
            "sample_rate": 8000,
            "n_samples": n_samples,
            "samples": [rng.uniform(-1, 1) for _ in range(6)],
        }
        for clip_id, n_samples in enumerate([4, 0, 6, 3])
        for stem in range(4)
        for channel in range(2)
    ]
    return rows[:-1] + rows[-3:-1] + rows[:2]


def _make_audio_files():
    files = {f"store/{i}.wav": content for i, content in enumerate(PAYLOADS)}
    files |= {
        f"waves/00{i % 2}/r{i}.wav": content for i, content in enumerate(PAYLOADS)
    }
    names = [
        "waves/r0.wav",
        "waves/é 5/deep/r0.wav",
        "waves/5/a.b.wav",
        "waves/5/r1.WAV",
        "waves/5/r2.wav.bak",
    ]
    names.append('f,"q"')
    files |= dict.fromkeys(names, SAMPLE_WAV)
    return [
        {
            "path": path,
            "modified_at": START_TIME + timedelta(hours=i * 7 % 5),
            "content": content,
        }
        for i, (path, content) in enumerate(files.items())
    ]


def _make_listing(rng):
    bad_headers = [
        None,
        SAMPLE_WAV[:43],
        b"x" * 44,
        make_wav_bytes([])[:44],
        make_wav_bytes([1], rate=0)[:44],
        SAMPLE_WAV[:40] + b"\xff" * 4,
    ]
    names = [f"f{i}.wav" for i in range(300) if i % 23] + [
        "x/f3.wav",
        "f4.WAV",
        "notes.txt",
    ]
    rows = [
        {
            "path": f"audio_outputs/{name}",
            "size_bytes": i,
            "modified_at": START_TIME,
            "header": (
                make_wav_bytes([0] * rng.randrange(1, 9000))[:44]
                if i % 19
                else bad_headers[i // 19 % len(bad_headers)]
            ),
        }
        for i, name in enumerate(names)
    ]
    return rows + rows[:20]


SIDE_FILES = {
    "transcripts/a.txt": [
        "r0 first",
        "",
        " 　",
        "r1",
        "r1\ttabbed",
        " r2   THREE Spaces\t",
        "a.b Ö",
        "zz x",
    ],
    "transcripts/b.txt": ["r0 Second", *["r3 again"] * 12, "r8 cut file"],
    "manifests/m.csv": [
        "audio,transcript",
        "store/0.wav,plain",
        "store/0.wav,plain",
        '"f,""q""","a, ""b"""',
        "",
        " ",
        ",",
        '"",""',
        "store/15.wav",
        "gone.wav, back\\slash ",
        "a,b,c",
        'a,"open',
        '"a"b,c',
        "store/10.wav,",
        'store/0.wav,6" of "plain" text',
    ],
    "rosters_piped/a.txt": [
        "1 | M",
        " 01 | M | x | 1 | t",
        "2|F|x|1|t",
        "2|M|x|1|t|extra",
        "3",
        "4 | m",
        "; x | M",
        "0|M",
    ],
    "rosters_piped/b.txt": ["READER", "5|F", "05 |M", "9" * 25 + "|M", "|M"],
    "rosters_tabbed/a.tsv": [
        "A\tB\tC",
        "1\tM\tx\tn",
        "2\tM \tx",
        " 3\tM",
        "4\tM\tx\tn\textra",
        "005\tM",
        "1\t",
    ],
    "lists/x_bad_sample.txt": ["", " ./a.b/bad1.wav.bak　", "bad2", "bad2", "s1/"],
    "lists/bad_sample/fine.txt": ["s2"],
    "lists/BAD_SAMPLE.txt": ["s3"],
}


def _requests(rng, utterances):
    prompt = "Use 'male', 'a+b (c)', '', 'MALE', 'öl', 'male' 🎙 and 'this"
    replies = [
        None,
        "",
        "A Female voice.",
        "Male; A+B (C).",
        "𝒜öl female, then male",
        "deep voice, ÖL",
    ]
    rows = []
    for request_id in range(120):
        backend = rng.choice(["local", "endpoint"])
        reply = rng.choice(replies)
        rows.append(
            {
                "request_id": request_id,
                "utt_id": rng.choice([1, *(row["utt_id"] for row in utterances[:40])]),
                "attempt": rng.randint(1, 5),
                "backend": backend,
                "status": rng.choice(["ok", "ok", "error"]),
                "prompt": prompt,
                "reply": prompt + reply if reply and backend == "local" else reply,
                "sent_at": START_TIME + timedelta(minutes=rng.choice([0, 30, 59, 60])),
                "latency_ms": rng.choice([None, 5, 80]),
            }
        )
    return rows + rows[:15]


CHECKPOINTS = {
    "big.parquet": {
        "9": '["nine"]',
        "10": '["ten"]',
        "010": '["tie"]',
        "11": '["cut',
        "12": None,
        "13": "[1]",
        "final": "[]",
    },
    "flat.parquet": {
        "1": json.dumps(["", 'é "q"\n🎙', *["x" * 9000] * 20]),
        "2": '["a", null]',
        "3": '["a"] x',
        "4": "['a']",
    },
    "one.parquet": {"1": '["old"]', "99999999999": " [ ] "},
    "void.parquet": {"1": '{"a": "b"}', "2": '"a"', "3": '[["a"]]'},
    "unknown.parquet": {"1": '["a"]'},
}
LEXICON = [
    ("ab", 2, "æb"),
    ("ab", 3, "no"),
    ("ab", 2, "æb"),
    ("cd", 1, ""),
    ("öl", 1, "ø$1l"),
    ("loop", 1, "ab"),
    (" ", 1, "_"),
]


def write(folder, like):
    """Write the tables to `folder` as Parquet, reusing the schemas and config files from the tables folder `like`."""
    rng = random.Random(7)
    utterances = _make_utterances(rng)
    rows_by_table = {
        "utterances": utterances,
        "clips": _make_clips(),
        "clip_tracks": _tracks(rng),
        "voice_segments": _segments(rng),
        "stem_tracks": _make_stems(rng),
        "audio_files": _make_audio_files(),
        "wav_listing": _make_listing(rng),
        "text_lines": [
            {"path": path, "line_no": line_no, "line": line}
            for path, lines in SIDE_FILES.items()
            for line_no, line in enumerate(lines, 1)
        ],
        "llm_replies": _requests(rng, utterances),
        "checkpoint_files": [
            {
                "shard": shard,
                "file_name": f"checkpoint-{step}.json",
                "written_at": START_TIME,
                "content": content,
            }
            for shard, files in CHECKPOINTS.items()
            for step, content in files.items()
        ],
        "lexicon": [
            dict(zip(("word", "variant_no", "phonemes"), entry)) for entry in LEXICON
        ],
        "config_files": records(like, "config_files"),
    }
    for name, rows in rows_by_table.items():
        schema = pq.read_schema(f"{like}/{name}.parquet")
        pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")
    return str(folder)

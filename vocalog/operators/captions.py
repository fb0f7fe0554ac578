"""Rule-based descriptions, built as a column expression that includes every keyword verbatim and adds no others."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    when,
    xxhash64,
)

# Candidate phrases for each part of a caption, most likely first.
_SPEAKING_PHRASES = (" is talking", " is speaking", " can be heard")
_DELIVERY_PHRASES = (
    "The speech can be summed up as ",
    "The delivery is best put as ",
    "In short, the manner is ",
)
_AUDIO_PHRASES = (
    "The audio comes across as ",
    "The sound is best put as ",
    "A listener would call the audio ",
)
_SUMMARY_PHRASES = ("All in all it is a ", "That makes it a ")
# Log-odds of each phrase relative to the next, at a temperature of 1.
_PREFERRED_PHRASE_PROBABILITY = 0.4


@dataclass(frozen=True)
class RuleBasedWriter:
    """The default description writer. It is only a projection, so it needs no checkpointing."""

    temperature: float = 0.6

    def caption(
        self, keywords: Mapping[str, Column], seed_column: str | None = None
    ) -> Column:
        """Build a caption from non-null keywords. `seed_column` seeds phrase sampling; if None, the top phrase is used."""

        def sample_phrase(choices: Sequence[str]) -> Column:
            if seed_column is None or not self.temperature:
                return lit(choices[0])
            *thresholds, total = accumulate(
                math.exp(-k * _PREFERRED_PHRASE_PROBABILITY / self.temperature)
                for k in range(len(choices))
            )
            draw = (xxhash64(seed_column, lit(choices[0])) / 2.0**64 + 0.5) * total
            return coalesce(
                *(
                    when(draw < threshold, text)
                    for threshold, text in zip(thresholds, choices)
                ),
                lit(choices[-1])
            )

        def build_sentence(prefixes: Sequence[str], *names: str) -> Column:
            joined_keywords = concat_ws(
                " and ", *(keywords[name] for name in names if name in keywords)
            )
            return concat(
                sample_phrase(prefixes), nullif(joined_keywords, lit("")), lit(".")
            )

        def wrap_keyword(prefix: str, name: str, suffix: str) -> Column:
            return concat(
                lit(prefix), nullif(keywords.get(name, lit("")), lit("")), lit(suffix)
            )

        speaker = coalesce(
            keywords["speaker_name"],
            wrap_keyword("The ", "gender", " speaker"),
            lit("The speaker"),
        )
        return concat_ws(
            " ",
            concat_ws(
                "",
                speaker,
                sample_phrase(_SPEAKING_PHRASES),
                wrap_keyword(" with a distinct ", "accent", " accent"),
                lit("."),
            ),
            build_sentence(
                _DELIVERY_PHRASES, "pitch", "speaking_rate", "speech_monotony"
            ),
            build_sentence(
                _AUDIO_PHRASES,
                "reverberation",
                "noise",
                "sdr_noise",
                "pesq_speech_quality",
            ),
            build_sentence(_SUMMARY_PHRASES, "verdict"),
        )

"""Licence detection: match the text around each licence name against templates using the bigram Dice coefficient."""

import re
from collections import defaultdict
from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    coalesce,
    col,
    concat,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from vocalog.functions.literals import nested_literal
from vocalog.llm.documents import let, text_of
from vocalog.llm.licence_templates import LicenceTemplate, builtin_templates

_WORD_PATTERN = r"[\p{L}\p{N}]+"
# Sentence, line and paragraph boundaries, matched against the separator between two words.
_PASSAGE_END_PATTERNS = (r"[.!?]\s", r"\n", r"\n[^\n]*+\n")
# Matches an operator in an SPDX expression, along with the preceding licence.
_SPDX_OPERATOR_PATTERN = r"(spdx-license-identifier:|\G(?!\A))([ (]*+[\w.+-]++(?: with [\w.+-]++)?\)*+) ++(?:or|and)\b"
_TEMPLATE_SCHEMA = "struct<licence: string, bigrams: array<string>, before: int, after: int, stands_alone: boolean>"
_NAME_INDEX_SCHEMA = f"array<array<struct<words: array<string>, reach: int, templates: array<{_TEMPLATE_SCHEMA}>>>>"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[LicenceTemplate] | None = None,
    percent: int = 80,
) -> DataFrame:
    """Return one row per input row with `doc_id`, the best `licence`, its `dice` score and all `licences`, sorted.

    Notices often differ only in the licence name, so a template is considered only where its name matches exactly. It
    is then compared with the enclosing sentence, line and paragraph and, unless it must stand alone, with a token
    window aligned to its wording. A passage extends at most twice the length of the name's longest template in each
    direction. Among templates whose Dice coefficient reaches `percent` at the same position, the longest name takes
    precedence, so a specific version is preferred to its family. Ties are broken by higher coefficient, then by licence
    name. Matching ignores case, punctuation, comment markers and the licence/license spelling.

    If nothing matches, including for null and empty texts, `licence` and `dice` are null and `licences` is empty. The
    scan is a single projection of `doc_id` and `text`, so duplicate rows and null ids are preserved, other column names
    cannot collide, and empty input gives empty output. Time and memory are linear in text length.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    index = _index_templates_by_first_word(
        builtin_templates() if templates is None else templates
    )
    index_literals = nested_literal(list(index), "array<string>"), nested_literal(
        [[], *index.values()], _NAME_INDEX_SCHEMA
    )
    keywords = sorted(
        {max(name["words"], key=len) for group in index.values() for name in group}
    )

    def match_tokens(
        tokens: Column, separators: Column, first_words: Column, names: Column
    ) -> Column:
        def find_best_match(word: Column, start: Column) -> Column:
            def matches_at_start(name: Column) -> Column:
                return (
                    _slice_tokens(tokens, start, start + size(name["words"]))
                    == name["words"]
                )

            matched_names = F.filter(
                names[array_position(first_words, word).cast("int")], matches_at_start
            )
            return array_min(
                transform(
                    matched_names,
                    lambda name: _match_best_template(
                        tokens, separators, start, name, percent
                    ),
                )
            )

        return array_compact(transform(tokens, find_best_match))["match"]

    def match_text(normalized: Column) -> Column:
        def tokenize_and_match(text: Column) -> Column:
            args = struct(
                regexp_extract_all(text, lit(_WORD_PATTERN), 0),
                split(text, _WORD_PATTERN),
                *index_literals,
            )
            return let(
                args,
                lambda bound: match_tokens(*(bound[f"col{k}"] for k in range(1, 5))),
            )

        has_keyword = reduce(or_, map(normalized.contains, keywords), lit(False))
        spdx_expanded = regexp_replace(
            normalized, _SPDX_OPERATOR_PATTERN, "$1$2 spdx-license-identifier:"
        )
        text = when(normalized.contains("spdx"), spdx_expanded).otherwise(normalized)
        return when(has_keyword, let(text, tokenize_and_match)).otherwise(array())

    matches = let(replace(lower(text_of()), lit("licenc"), lit("licens")), match_text)
    best_match = array_min("matches")
    return docs.select("doc_id", matches.alias("matches")).select(
        "doc_id",
        best_match["licence"].alias("licence"),
        (-best_match["rank"]).alias("dice"),
        sort_array(array_distinct(col("matches.licence"))).alias("licences"),
    )


def _index_templates_by_first_word(
    templates: Sequence[LicenceTemplate],
) -> dict[str, list[dict]]:
    """Group templates by name, then index the names by their first word."""

    def tokenize(text: str) -> tuple[str, ...]:
        return tuple(re.findall(r"[^\W_]+", text.lower().replace("licenc", "licens")))

    by_name = defaultdict(list)
    by_first_word = defaultdict(list)
    for template in templates:
        words, name = tokenize(template.wording), tokenize(template.name)
        n_before = next(
            (k for k in range(len(words)) if words[k : k + len(name)] == name), None
        )
        if len(words) < 2 or not name or n_before is None:
            raise ValueError(
                f"A template needs at least two words, with its name among them, unlike {template}"
            )
        bigrams = sorted(set(map(" ".join, pairwise(words))))
        n_after = len(words) - n_before - len(name)
        by_name[name].append(
            template._asdict()
            | {"bigrams": bigrams, "before": n_before, "after": n_after}
        )
    for name, name_templates in by_name.items():
        max_length = len(name) + max(
            template["before"] + template["after"] for template in name_templates
        )
        by_first_word[name[0]].append(
            {"words": name, "reach": 2 * max_length, "templates": name_templates}
        )
    return by_first_word


def _slice_tokens(tokens: Column, start: Column, end: Column) -> Column:
    """Return the tokens in [`start`, `end`), with nulls for out-of-bounds positions."""
    return transform(sequence(start, end - 1), lambda k: get(tokens, k))


def _bigrams(tokens: Column, start: Column, end: Column) -> Column:
    def get_bigram(k: Column) -> Column:
        return when(k > start, concat(get(tokens, k - 1), lit(" "), get(tokens, k)))

    return array_distinct(
        array_compact(transform(sequence(start, end - 1), get_bigram))
    )


def _match_best_template(
    tokens: Column, separators: Column, start: Column, name: Column, percent: int
) -> Column:
    """Return the negated length and best `match` of the name at `start`, or null if no template matches.

    `match` holds `rank` (the negated Dice coefficient) and `licence`. `separators` holds the text before each token.
    """
    end = start + size(name["words"])

    def get_passage_bigrams(boundary_pattern: str) -> Column:
        def find_boundary(origin: Column, limit: Column) -> Column:
            boundaries = F.filter(
                sequence(origin, limit),
                lambda k: get(separators, k).rlike(boundary_pattern),
            )
            return coalesce(get(boundaries, 0), limit)

        boundaries = array(
            find_boundary(start, start - name["reach"]),
            find_boundary(end, end + name["reach"]),
        )
        return let(boundaries, lambda span: _bigrams(tokens, span[0], span[1]))

    def match_template(passages: Column, template: Column) -> Column:
        def total_size(candidate: Column) -> Column:
            return size(candidate) + size(template["bigrams"])

        def score_candidate(candidate: Column) -> Column:
            def build_match(n_shared: Column) -> Column:
                match = struct(
                    (-2 * n_shared / total_size(candidate)).alias("rank"),
                    template["licence"].alias("licence"),
                )
                return when(
                    200 * n_shared >= percent * total_size(candidate),
                    struct(start - end, match.alias("match")),
                )

            return let(
                size(array_intersect(candidate, template["bigrams"])), build_match
            )

        def has_similar_size(candidate: Column) -> Column:
            # The intersection is no larger than the smaller set, which bounds the Dice coefficient.
            return 200 * least(
                size(candidate), size(template["bigrams"])
            ) >= percent * total_size(candidate)

        window = _bigrams(tokens, start - template["before"], end + template["after"])
        candidates = when(template["stands_alone"], passages).otherwise(
            array_append(passages, window)
        )
        return array_min(
            transform(F.filter(candidates, has_similar_size), score_candidate)
        )

    passage_bigrams = array_distinct(
        array(*map(get_passage_bigrams, _PASSAGE_END_PATTERNS))
    )
    return let(
        passage_bigrams,
        lambda passages: array_min(
            transform(name["templates"], lambda t: match_template(passages, t))
        ),
    )

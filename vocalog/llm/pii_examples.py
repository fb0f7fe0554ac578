"""Generate labelled sentences for an unannotated corpus by injecting synthetic PII and hard negatives into its text."""

import math
import random
import re
import string

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    concat_ws,
    explode,
    greatest,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from vocalog.llm.batches import map_texts
from vocalog.llm.documents import text_of
from vocalog.llm.pii import SPANS_SCHEMA, MAX_TRAINING_EXAMPLES
from vocalog.llm.pii_patterns import luhn_sum
from vocalog.llm.training import hash_sample
from vocalog.session import stage

# Templates per kind, with the entity enclosed in «». {d4} expands to four digits; likewise {h} to hex digits,
# {U} to uppercase alphanumerics, {w} to any alphanumerics and {A} to uppercase letters. Other placeholders draw from
# the lists below or from the words of the source text.
_PII_TEMPLATES = {
    "email": (
        "«{word}.{word}@{word}.{tld}»|«{word}.{d2}@{word}{d1}.{word}.{tld}»|«{word}@{word}.{tld}»|"
        "«{word} [at] {word} [dot] {tld}»|«{word}(at){word}.{tld}»|«{word}.{word} (at) {word} (dot) {tld}»"
    ),
    "ip": "«{byte}.{byte}.{byte}.{byte}»|«{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}:{h4}»|«2001:db8:{h4}::{h4}:{h3}»",
    "card": "«{card}»|«{card_in_groups}»|card «{card}»",
    "phone": (
        "«+1 ({d3}) {d3}-{d4}»|«+{d2} {d2} {d4} {d4}»|«({d3}) {d3}-{d4}»|«{d3}-{d3}-{d4}»|«{d3}.{d3}.{d4}»|"
        "{call} «0{d2} {d4} {d4}»|{call} «0{d1} {d2} {d2} {d2} {d2}»|{call} «{d3}-{d3}-{d4}»"
    ),
    "person": (
        "«{given} {Word}»|«{given} {Word}»|«{given} {given} {Word}»|{title} {Word}»|{title} {given} {Word}»|"
        "«{given} {A1}. {Word}»|«{given} O'{Word}»|«{GIVEN} {WORD}»|"
        "{whose} name is «{Word} {Word}»|{greeting} «{Word} {Word}»|{made} by «{Word} {Word}»"
    ),
    "address": "«{d3} {Word} {street}»|«{d2} {Word} {Word} {street}»|«{d4} {Word} {street}»|at «{d2} {Word} {street}»",
    "national_id": "«{d3}-{d2}-{d4}»|SSN «{d3}-{d2}-{d4}»|SSN: «{d9}»|passport «{U2}{d7}»",
    "account": "«{country}{d20}»|«{country}{d2} {d4} {d4} {d4} {d4} {d2}»|IBAN «{country}{d2} {U4} {d4} {d4} {d2}»",
    "secret": (
        '{key} = "«{h40}»"|{key} = "«{h32}»"|{key}: «{w32}»|{key}=«{w24}»|«AKIA{U16}»|«ghp_{w36}»|Bearer «{w40}»|'
        "{key}=«{word}{word}{word}»"
    ),
}
# Strings that look like PII but are not.
_HARD_NEGATIVE_TEMPLATES = (
    "{d4}|{d2}|{d1}.{d1}|version {d1}.|Version {d1}.{d1}.|v{d1}.{d2}.{d1}|{d4}-{d2}-{d2}|{d2}/{d2}/{d4}|{d2}:{d2}|"
    "${d3}.{d2}|{d1},{d3},{d3}|{d2}%|order {d8}|{not_card}|{not_card}|ISBN 978-{d1}-{d4}-{d4}-{d1}|commit {h40}|"
    "{U2} {U2}-{U2} {d1}.{d1}.|@{word}|{d3} {word}|{Word} {Word}|{Word} {Word} {Word} {Word}|{echo}|{echo}|"
    "the {Word} {Word}, {Word} {d1}|{Word} {Word} {Word}, {word} {d1}.|{WORD}{WORD}{WORD}{WORD}|"
    "{Word} {Word}|{Word} {Word}|{Word}. {Word} {Word}|{Word}. {echo}|{WORD} {WORD}|{word}={word}|{h16}|id {h24}"
)
# Hard negatives from source code and its documentation, whose quotes, brackets and dots resemble secrets and addresses.
_CODE_TEMPLATES = (
    '"{word}"|"{sign}"|"{word}()"|"{Word}{Word}{Word}"|"__{word}__"|{word} = "{word}"|{word}.{word}|({word}.{word}())|'
    "{word}({word}, {d1})|{word}[{d1}:{d2}]|{word}_{word}={word}|{word} {sign} {word}|{word}: {Word}{Word}{Word}|"
    '{key} "{sign}"|{key} {word}|{word}.{word}({word}).{word}|[{word}] ({word})|{word}{word}{word}|0x{h8}'
)
# Space-delimited values for each template placeholder.
_PLACEHOLDER_VALUES = {
    "tld": "com org net edu de fr es io",
    "call": "call phone: tel. Tel: mobile fax",
    "title": "«Mr. «Mrs. «Ms. «Dr. «Prof. «Herr «Frau «Madame «Señor",
    "whose": "My my His Her Their",
    "greeting": "Dear Hello Regards, Sincerely, Name: Author: Signed:",
    "made": "written Written signed reviewed posted",
    "sign": "+ - * / == -> ** % < >= := ...",
    "street": "Street St Avenue Ave Road Rd Lane Drive Boulevard",
    "country": "DE FR ES GB NL IT",
    "key": "token TOKEN api_key API_KEY secret password access_token",
    "given": (
        "Alice Ana Anna Carlos Carmen Charles Claire Daniel David Elena Emily Emma Hans James Jane Jean Jennifer John "
        "José Juan Julia Klaus Laura Linda Lucas Maria Marie Mary Michael Mohammed Olivia Paul Peter Pierre Robert "
        "Sarah Sophie Thomas Wei William Łukasz Анна Иван Γιώργος Μαρία"
    ),
}
_ALPHABETS = {
    "A": string.ascii_uppercase,
    "d": string.digits,
    "h": "0123456789abcdef",
    "U": string.ascii_uppercase + string.digits,
    "w": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(
    docs: DataFrame,
    n_examples: int = MAX_TRAINING_EXAMPLES,
    n_documents: int = 2000,
    snippet_chars: int = 70,
) -> DataFrame:
    """Generate about `n_examples` rows of `text` and `spans` from snippets of `n_documents` sampled documents.

    Each snippet takes `snippet_chars` characters. The output is deterministic for the same documents. Snippet words
    that might be real PII are dropped.
    """
    sample = stage(hash_sample(docs.select(text_of().alias("text")), n_documents))
    variant_index = explode(
        sequence(lit(1), lit(math.ceil(n_examples / max(sample.count(), 1))))
    )
    seeded = sample.select(
        "text", xxhash64("text").alias("seed"), variant_index.alias("turn")
    )
    seed = xxhash64("seed", "turn")
    offset = pmod(seed, greatest(length("text") - snippet_chars, lit(1))).cast("int")
    snippets = seeded.select(
        concat_ws(" ", seed, substring("text", offset + 1, snippet_chars)).alias("text")
    )
    examples = map_texts(
        snippets, lambda: _inject_pii_batch, f"sentence string, spans {SPANS_SCHEMA}"
    )
    return examples.withColumnRenamed("sentence", "text")


def _inject_pii_batch(snippets: list[str]) -> list[list]:
    return [list(column) for column in zip(*map(plant, snippets))]


def plant(snippet: str) -> tuple[str, list[tuple[str, int, int]]]:
    """Inject up to three entities or hard negatives between a snippet's words; return the text and entity spans."""
    rng = random.Random(snippet)
    parts = [
        (None, word)
        for word in snippet.split(" ")
        if not re.search("[0-9@«»]|^AKIA", word)
    ]
    words = re.findall(r"[^\W\d_]{2,12}", snippet) or ["word"]
    for _ in range(rng.choice((1, 2, 3))):
        kind = rng.choice([*_PII_TEMPLATES, *["person"] * 5, "secret", *[None] * 15])
        template = rng.choice(
            _PII_TEMPLATES.get(
                kind,
                rng.choice(
                    [
                        _HARD_NEGATIVE_TEMPLATES,
                        _HARD_NEGATIVE_TEMPLATES,
                        _CODE_TEMPLATES,
                    ]
                ),
            ).split("|")
        )
        rendered = re.sub(
            r"\{(\w+)\}",
            lambda match: _fill_placeholder(match[1], words, rng),
            template,
        )
        parts.insert(
            rng.randint(0, len(parts)),
            (kind, rendered + rng.choice(["", "", "", ".", ",", "!", ".\n"])),
        )
    text, spans = "", []
    for kind, part in parts:
        if kind:
            spans.append(
                (kind, len(text) + part.index("«"), len(text) + part.index("»") - 1)
            )
        text += re.sub("[«»]", "", part) + " " * (not part.endswith("\n"))
    return text, spans


def _fill_placeholder(placeholder: str, words: list[str], rng: random.Random) -> str:
    if placeholder in _PLACEHOLDER_VALUES:
        return rng.choice(_PLACEHOLDER_VALUES[placeholder].split())
    if placeholder.lower() in _PLACEHOLDER_VALUES:
        return _fill_placeholder(placeholder.lower(), words, rng).upper()
    if placeholder[1:].isdigit():
        return "".join(rng.choices(_ALPHABETS[placeholder[0]], k=int(placeholder[1:])))
    word = rng.choice(words)
    digits = "".join(rng.choices(string.digits, k=15))
    check_digit = -luhn_sum(digits + "0") % 10
    return {
        "word": word.lower(),
        "Word": word.capitalize(),
        "WORD": word.upper(),
        "echo": " ".join([word.capitalize()] * rng.randint(2, 6)),
        "byte": str(rng.randrange(256)),
        "card": f"{digits}{check_digit}",
        "card_in_groups": rng.choice(" -").join(
            re.findall("....", f"{digits}{check_digit}")
        ),
        "not_card": f"{digits}{(check_digit + rng.randint(1, 9)) % 10}",
    }[placeholder]

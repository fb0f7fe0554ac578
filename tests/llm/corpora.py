"""Small synthetic corpora for tests."""

import random
import re

from tests.helpers import create_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_key kept key size group count node component copies weight target ids spans score matches".split()
_SYLLABLES = "ba ce di fo gu han jel kim lon mur na pe ri so tu ver".split()


def generate_text(seed, n_words=80):
    """Generate sentences of random words, so that texts from different seeds share no word 5-gram."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(words[k : k + 10]).capitalize() + "." for k in range(0, n_words, 10)
    )


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Create a DataFrame from (id, text) or (id, text, language, source) tuples, adding `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, "en", "web")[:4] for row in rows]
    df = create_df(
        spark, SCHEMA, [(*row, len(row[1]) if row[1] else None) for row in padded_rows]
    )
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS))


EDGE_CASE_ROWS = [
    (0, generate_text(0), "en", "web"),
    (1, None, "en", "web"),
    (2, "", None, None),
    (3, " \t\r\n\x0b\x0c", "en", None),
    (4, "one", None, "web"),
    (5, generate_text(5), "en", "web"),
    (5, generate_text(5), "en", "web"),
    (6, generate_text(6), "de", "Ä"),
    (6, generate_text(60), "de", "Ä"),
    (None, generate_text(7), None, None),
    (None, generate_text(0), "en", "web"),
    (-8, "naïve İstanbul 😀 a b c \x00 ▁x <s> é\r\nend\x1f\x85 ", "tr", ""),
    (9, generate_text(9, 20_000), "en", "web"),
    (10, "x" * 50_000, "en", "web"),
]

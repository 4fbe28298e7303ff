"""Synthetic text generators and edge-case tables for the corpus tests."""

import random
import re

from pyspark.sql.functions import lit

from tabscore.cluster import create_local_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Function words and syllables of three synthetic languages.
LANGUAGES = {
    "en": ("the of and to in is that it", "th ing er ed wh ly sh ou st ea"),
    "de": ("der die und das ist nicht mit ein", "sch ung ei keit ä ber tz ach pf ü"),
    "es": ("el la que los por con una del", "ción ado ll ñ os rr ue ez ó ja"),
}

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "kept probability score length start n_words n_tokens words lines votes topic fingerprint node "
    "row count piece filter passage depth position sequence_id held_out _cell _salt _range"
).split()


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    function_words, syllables = (part.split() for part in LANGUAGES[lang])
    return [
        (
            rng.choice(function_words)
            if rng.random() < 0.35
            else "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        )
        for _ in range(count)
    ]


def generate_text(seed: int, n_sentences: int = 8, lang: str = "en") -> str:
    rng = random.Random(seed)
    sentences = (
        " ".join(words(rng, rng.randint(7, 14), lang)) for _ in range(n_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def junk(seed: int) -> str:
    """Generate text corrupted in one of three ways, selected by ``seed``."""
    tokens = generate_text(seed).split()
    corrupted_variants = (
        [f"{word}###" for word in tokens],
        [f"{word.upper()}!!" for word in tokens],
        [f"{word} |" for word in tokens if len(word) > 4],
    )
    return " ".join(corrupted_variants[seed % 3])


def documents(spark, texts):
    """Create a ``documents`` DataFrame from texts or ``(doc_id, text[, lang[, source]])`` tuples."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    rows_with_defaults = [
        (*row, *("en", "web")[len(row) - 2 :], len(row[1] or "")) for row in rows
    ]
    return create_local_df(spark, rows_with_defaults, DOCUMENT_SCHEMA).coalesce(2)


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


LONG_TEXT = generate_text(99, 2500)

# Nulls in every column, blank and very long texts, a tie, and a duplicate row.
EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, LONG_TEXT),
    (5, generate_text(5), None, "news"),
    (6, generate_text(5), "de", None),
    (7, generate_text(7)),
    (7, generate_text(7)),
    (None, generate_text(8)),
    (-9, "ÀB aB c d \x00 😀 <|endoftext|>"),
]


def make_edge_case_documents(spark):
    return with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using depth-first search."""
    neighbours = {node: set() for node in nodes}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    components = {}
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbours[node]
    return components

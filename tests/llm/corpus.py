"""Small test corpora. All text is synthetic, including the low-quality and edge-case samples."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import table

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = """
    score size hash bucket slot row label statistics training block stream kept n_words n_rows passes threshold target
    copies original component_id fingerprint found host template page rank query_id block_rows a.b
    tree reach leaf digest position proof root start later doc_key cell cells windows""".split()

SYLLABLES = "ka ri mo ten sul ve da no pli tor"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "12 345 !!!",
    "no break and other\x85spaces \x1c stay in words",
    "Ça va? İstanbul ΣΊΣΥΦΟΣ Straße é ́ 汉字 😀 it's <|endoftext|> \x00",
    "\n\nsame\nsame\n \nsame\r\nsame\r\n",
]


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters only, then split on ASCII whitespace."""
    return words((text or "").encode().lower().decode())


def prose(
    seed: int, n_words: int, syllables: str = SYLLABLES, stops: str = "the of and"
) -> str:
    """Generate sentences of random pseudowords mixed with stop words."""
    rng, tokens = random.Random(seed), []
    for index in range(n_words):
        pseudoword = "".join(rng.choices(syllables.split(), k=rng.randint(2, 4)))
        word = rng.choice(stops.split()) if rng.random() < 0.3 else pseudoword
        tokens.append(
            word + (".\n" if index % 40 == 39 else ". " if index % 8 == 7 else " ")
        )
    return "".join(tokens).strip()


def junk(seed: int, n_words: int) -> str:
    """Generate low-quality text with excess symbols, all caps or one repeated word, depending on the seed."""
    clean_words = prose(seed, n_words).split()
    corrupted_variants = [
        [f"{word}###" for word in clean_words],
        [f"{word.upper()}!!" for word in clean_words],
        clean_words[:1] * n_words,
    ]
    return " ".join(corrupted_variants[seed % 3])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns named after the operators' internal columns, to expose name collisions."""
    return df.select(
        "*",
        *[
            lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``doc_id, text`` and optional ``lang, source`` values, adding conflicting columns."""
    return with_conflicting_columns(
        table(spark, DOCUMENTS_SCHEMA, [(*row, None, None)[:4] for row in rows])
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect all rows as dictionaries."""
    return df.toArrow().to_pylist()

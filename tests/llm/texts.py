"""Synthetic text and document rows for tests."""

import random
from collections import Counter
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from liftscope.llm.queries import SCHEMAS

SYLLABLES = "an be co da en fi go ha il jo ka lu mé no or pa ri su ti ün".split()
WORDS = [
    "".join(parts) for size in (1, 2, 3) for parts in product(SYLLABLES, repeat=size)
]
ZIPF_WEIGHTS = [1 / rank for rank in range(5, len(WORDS) + 5)]

EDGE_CASE_TEXTS = [
    "",
    " ",
    "  two  spaces  ",
    "</s><unk><0x41>",
    "\0\t\r\n",
    "ﬁ 😀 𠜎 é é привет",
    "é" * 3000 + "a" * 300_000,
]

# Names the operators use internally for columns, fields and variables.
CONFLICTING_COLUMNS = "row key counts kept reason score spans words content fingerprint serial salt host path label n_words ids m"


def prose(seed: int, n_words: int = 150) -> str:
    words = random.Random(seed).choices(WORDS, ZIPF_WEIGHTS, k=n_words)
    return "\n".join(
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, n_words, 12)
    )


def corrupted_prose(seed: int) -> str:
    """Generate prose that is deliberately corrupted in one of three ways, chosen by the seed."""
    words = prose(seed).split()
    return [
        " ".join(word + "###" for word in words),
        "!! ".join(words).upper(),
        " 4711 ".join(words),
    ][seed % 3]


def edge_case_documents(table) -> DataFrame:
    """Build documents with nulls in every column, empty and very long texts, duplicate rows and IDs, and conflicting extra columns."""
    rows = [
        (1, prose(1), "en", "a", 1),
        (1, prose(1), "en", "a", 1),
        (1, corrupted_prose(0), "en", "a", 1),
        (None, prose(2), None, None, None),
        (None, corrupted_prose(1), None, "a", 5),
        (3, None, "en", None, 0),
        (4, "", "de", "b", 0),
        (5, " \t\n\x0b", "de", "b", 4),
        (6, prose(3, 60_000), "de", "b", 9),
    ]
    return table(rows, SCHEMAS["documents"]).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS.split()}
    )


def collect_row_counts(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))

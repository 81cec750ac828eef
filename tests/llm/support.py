"""Helpers for the corpus tests. All texts are synthetic."""

import random
import re

from pyspark.sql import DataFrame

DOC_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "😀 𝒳é ß\x00İ",
    "word " * 30_000,
    "y" * 100_000,
]


def enumerate_texts(texts: list[str | None]) -> list[tuple[int, str | None]]:
    return list(enumerate(texts))


def collect_by_id(df: DataFrame, column: str, key: str = "doc_id") -> dict:
    return dict(df.select(key, column).collect())


def generate_prose(
    seed: int, n_words: int, syllables: str = "ta ri on el mu sa ke do in ver"
) -> str:
    """Generate sentences of random synthetic words."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, n_words, 9)
    ]
    return " ".join(sentences)


def has_python_udf(plan: str) -> bool:
    return bool(re.search("EvalPython|InPandas|InArrow", plan))

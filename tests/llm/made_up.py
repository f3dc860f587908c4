"""Text data for tests. All of it is synthetic, including the low-quality and corrupted texts."""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

_SYLLABLES = (
    "ba co di fen gor hil ja ken lo mer nu pra qui ros sta tel ur vo wen".split()
)
_FUNCTION_WORDS = "the of and to in is with for".split()


def generate_prose(seed: int, sentences: int = 12) -> str:
    """Generate sentences of random pseudo-words, three sentences per line."""
    rng = Random(seed)

    def generate_word() -> str:
        pseudo_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        return rng.choice(_FUNCTION_WORDS) if rng.random() < 0.3 else pseudo_word

    sentence_texts = [
        " ".join(generate_word() for _ in range(rng.randint(6, 12))).capitalize() + "."
        for _ in range(sentences)
    ]
    return "\n".join(
        " ".join(sentence_texts[start : start + 3]) for start in range(0, sentences, 3)
    )


def junk(seed: int) -> str:
    """Generate low-quality text: all caps, a navigation menu, symbol-heavy text or a repeated word, by ``seed``."""
    words = generate_prose(seed).split(" ")
    return (
        "!! ".join(words).upper(),
        " | ".join(words),
        "$$$ ".join(words),
        " ".join(words[:1] * 90),
    )[seed % 4]


LONG_TEXT = generate_prose(99, sentences=6000)

# Null and duplicate ids, duplicate rows, and texts that are null, empty, blank, very long or full of rare characters.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c"),
    (4, "one"),
    (5, "Größe 日本語 🧾\x00 İ\xa0x y \U0010ffff"),
    (6, LONG_TEXT),
    (7, generate_prose(7)),
    (7, generate_prose(7)),
    (7, generate_prose(8)),
    (None, generate_prose(9)),
    (None, None),
    (-(2**63), generate_prose(10)),
]


def documents(spark: SparkSession, rows: list[tuple], *extra_columns: str) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang])`` tuples, with string ``extra_columns`` to test name conflicts."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    for name in extra_columns:
        table = table.append_column(name, pa.array(["mine"] * len(rows), pa.string()))
    return spark.createDataFrame(table).coalesce(2)

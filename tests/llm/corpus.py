"""Small test tables for the corpus operators. All texts and addresses are synthetic."""

from __future__ import annotations

import random
import re
from pathlib import Path

from tests.helpers import make_df, read_source

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>, label int",
}


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed: object, n_words: int, letters: str = "abcdefghijklmnop") -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n_words)
    )


def documents(spark, *rows: tuple):
    """Build a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)``."""
    padded_rows = ((*row, "en", "web")[:4] for row in rows)
    return make_df(
        spark,
        DOCUMENTS_SCHEMA,
        *((*row, row[1] and len(row[1]) or None) for row in padded_rows),
    )


def edge_case_documents() -> list[tuple]:
    """Return rows with nulls in every column, empty and very long texts, and duplicate rows and IDs."""
    return [
        (1, random_text(1, 80), "en", "a"),
        (1, random_text(1, 80), "en", "a"),
        (1, random_text(2, 70), "en", "a"),
        (None, random_text(3, 60), "en", "b"),
        (None, None, None, None),
        (4, "", "en", "b"),
        (5, " \t\n\v\f\r", "en", None),
        (6, "ÄÖ É x y 😀 \x00", "de", "é"),
        (7, random_text(7, 30_000), None, "a"),
        (8, "one", "en", ""),
        (-9, "12 34 !!", "en", "b"),
    ]


def records(folder: str | Path, table: str) -> list[dict]:
    return read_source(folder, table).to_pylist()

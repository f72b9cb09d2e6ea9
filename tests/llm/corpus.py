"""Small test corpora. All text is synthetic."""

import random
import re
import string
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from larder.sources.tables import literal_table

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

_ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = {
    "en": "th he in er an re on at ing ly".split(),
    "de": "sch ung keit ei ü ö zu ver be ß".split(),
    "ru": "ст но то на ов ни ра во ко щ".split(),
}


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(_ASCII_LOWERCASE_MAP)


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lowercase_ascii(text))


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercase_ascii(text))


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    padded_rows = [
        (*row, None, None)[:4] + (row[1] and len(row[1]) or None,) for row in rows
    ]
    return literal_table(spark, padded_rows, DOCUMENT_SCHEMA).repartition(3)


def make_edge_case_rows(
    long_text_words: int = 30_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows covering null, empty, blank and very long texts, null IDs, duplicates, and one ID with two texts."""
    rng = random.Random(7)
    duplicate_text = generate_text(rng, 40)
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t\n"),
        (9004, "?! 12"),
        (9005, "𠮷野家 ÉCOLE x\x00y 😀"),
        (9006, duplicate_text),
        (9006, duplicate_text),
        (9006, generate_text(rng, 30)),
        (None, generate_text(rng, 20)),
        (None, duplicate_text),
        (None, None),
        (9007, generate_text(rng, long_text_words)),
    ]


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    column_names = (
        "row key size target taken epoch weight score lang_pred held_out digest text_digest kept keep_id node bucket "
        "bytes line lines tag first place count rows word secrets n_pieces n_lines n_hit n_words hit_spans item_ids "
        "contaminated tokens section purpose through"
    )
    return docs_df.withColumns(dict.fromkeys(column_names.split(), lit("extra")))

"""Small test corpora. All texts, including malformed and edge-case ones, are synthetic."""

from collections.abc import Iterable
from itertools import product
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.builders import create_df

DOCUMENT_SCHEMA = {"doc_id": "bigint", "text": "string"}
VOCABULARY = [
    "".join(letters)
    for letters in product("bdklmnprst", "aeiou", "bdklmnprst", "aeiou")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "It's 12,345.6  o'CLOCK...\r\n\n\n  we'll   see , e.g. x.com!",
    "no break   　wide line \x1c\x85 nul\0byte",
    "ÉTÉ été ́ İstanbul ΟΔΟΣ ẞ J̌ 中文字符。 😀👩‍💻 “quoted”",
    "a  <|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endof",
    "#*$%&|<> 123 ... ?!",
    "x" * 3000 + " " + "thethe" * 400,
]

# Column names that collide with the operators' own columns or require quoting.
_CONFLICTING_COLUMN_NAMES = """row source position target to found repeats label set best n score size block span
    weight measures _erased a.b removed_spans_found""".split()


def words(rng: Random, num_words: int) -> list[str]:
    """Generate random words, skewed toward a few high-frequency ones."""
    return [
        rng.choice(VOCABULARY[: rng.choice((12, None, None))]) for _ in range(num_words)
    ]


def generate_sentences(rng: Random, num_sentences: int) -> str:
    """Generate random sentences of 3 to 19 words each."""
    sentences = (
        " ".join(words(rng, rng.randrange(3, 20))) for _ in range(num_sentences)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows with edge-case and very long texts, a duplicate row, a reused ID and null IDs."""
    rng = Random(0)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_sentences(rng, 25_000)]),
        *[(-5, generate_sentences(rng, 4))] * 2,
    ]
    return rows + [
        (doc_id, generate_sentences(rng, 4)) for doc_id in (2**62, 2**62, None, None)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: dict = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a documents DataFrame with extra columns that expose column name collisions."""
    conflicting_columns = {
        name: create_map(lit("kept"), lit(name)) for name in _CONFLICTING_COLUMN_NAMES
    }
    return create_df(spark, rows, schema).withColumns(conflicting_columns)

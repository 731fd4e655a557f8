"""Small test corpora. All texts, addresses and numbers are synthetic."""

import re
from random import Random
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillsift.operators.frames import create_small_dataframe

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = ("ka", "lo", "mi", "nu", "pe", "ra", "si", "to", "vu", "ze")


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(seed: int, num_words: int) -> str:
    """Generate eight-word sentences from a Zipf-distributed vocabulary."""
    rng = Random(seed)
    ranks = [int(5000 ** rng.random()) for _ in range(num_words)]
    words = ["".join(_SYLLABLES[int(digit)] for digit in str(rank)) for rank in ranks]
    return " ".join(
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, num_words, 8)
    )


# Exceeds the size of a single text batch.
LONG_TEXT = generate_text(0, 220_000)

EDGE_CASE_DOCS = [
    Doc(1, None),
    Doc(2, ""),
    Doc(3, " \t\r\n\v\f "),
    Doc(4, "One"),
    Doc(5, "  two\tWORDS\n"),
    Doc(6, "\xc9t\xe9 \xe9t\xe9\xa0x İ 中文。 \U0001f600 \x00 \x1c\x85 é"),
    Doc(7, "12 34 ### $%&"),
    Doc(8, generate_text(8, 90), None, None),
    Doc(9, generate_text(9, 60)),
    Doc(9, generate_text(9, 60)),
    Doc(9, generate_text(10, 70), source="books"),
    Doc(10, generate_text(9, 60), source="books"),
    Doc(None, generate_text(11, 50)),
    Doc(None, generate_text(12, 50), source=None),
    Doc(None, None, None, None),
    Doc(-(2**63), "x" * 70_000),
    Doc(2**63 - 1, LONG_TEXT, source="books"),
]


def make_docs_df(spark: SparkSession, docs) -> DataFrame:
    return create_small_dataframe(spark, docs, SCHEMA)


def make_texts_df(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame from `texts`, with sequential ids starting at 0."""
    return make_docs_df(spark, [Doc(*pair) for pair in enumerate(texts)])


def read_docs(data_dir: str) -> list[Doc]:
    return [
        Doc(**row) for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    ]


def with_conflicting_columns(df: DataFrame, *output_columns: str) -> DataFrame:
    """Add columns that collide with output and internal column names, or that need escaping."""
    internal_columns = (
        "key _KEY row _row _record _shard _spans _pattern _stops _use _redacted n"
    )
    names = [
        *output_columns,
        *internal_columns.split(),
        "pattern",
        "draw",
        "word",
        "hash",
        "original",
        "a.b `c`",
    ]
    return df.select("*", *(lit("clash").alias(name) for name in names))


def collect_by_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())

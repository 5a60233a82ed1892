"""Small synthetic text corpora and helpers for the tests."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_df

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "x",
    "\x00",
    "no\u00a0break\u2003em\u0085next\u2028line",
    "\ufeffÉÉ ß İ 😀 e\u0301 漢字 😀😀",
    "ends with a break\n",
]
# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = "row key range block node number first end count hub features source_key row_key doc"


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    return make_df(spark, StructType.fromDDL(schema), *rows).repartition(3)


def make_documents(spark: SparkSession, texts) -> DataFrame:
    """Build a documents DataFrame with zero-based IDs and extra columns with conflicting names."""
    return with_conflicting_columns(
        table(spark, "doc_id long, text string", list(enumerate(texts)))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("mine") for name in [*CONFLICTING_COLUMNS.split(), "a.b c"]}
    )


def assert_preserves_conflicting_columns(rows: list) -> None:
    assert rows and all(
        row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS.split()
    )


def split_words(text: str | None) -> list[str]:
    return WORD_PATTERN.findall(text or "")


def random_prose(rng: random.Random, num_words: int) -> str:
    syllables = "ka lo mi ne su ta ri vo é ün the of an er".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ". ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    tokens = text.split(" ")
    for _ in range(num_edits):
        tokens[rng.randrange(len(tokens))] = f"new{rng.randrange(10**6)}"
    return " ".join(tokens)


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_sorted(df: DataFrame, column: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: row[column])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop", get_physical_plan(df)
    )

"""Helpers for building small test corpora. All words and texts are synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import make_df

SYLLABLES = {
    "aa": "ka lo mi tu ra ne shi wa po ku".split(),
    "bb": "str ung sch ei ber zu lich keit ach ö".split(),
    "cc": "é oux eau tre que ment ier ç ai on".split(),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """
    id version kept score label key length prefix digest bucket pivot word bits salt count size
    ids start offset task keep_id component_id first payload cell block vector rank floor a.b
""".split()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate ``num_words`` random words in a synthetic language."""
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, rows, extra_ddl=""):
    """Build a DataFrame from (doc_id, text, ...) rows and add all the conflicting columns."""
    return with_conflicting_columns(
        make_df(spark, rows, f"doc_id bigint, text string{extra_ddl}")
    )


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def write_table(data_dir, table, df):
    pq.write_table(df.toArrow(), f"{data_dir}/{table}.parquet")


def read_rows(data_dir, table):
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()

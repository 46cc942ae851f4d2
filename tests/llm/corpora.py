"""Small synthetic corpora for the tests."""

import random
import re

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

# Column names the operators use internally, which may also appear in their input.
CONFLICTING_COLUMNS = "score digest size kept root salt row tree ids parcel label earlier spans epoch".split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, num_words, vocab_size=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


LONG_TEXT = prose("long", 60_000)
EDGE_CASE_ROWS = [
    (1, None, "a"),
    (2, "", "a"),
    (3, " \t\n", None),
    (4, "Ünï çödé 漢字 🙂\x00 a\xa0b", None),
    (5, LONG_TEXT, "b"),
    (6, LONG_TEXT, "b"),
    (7, "said twice", "b"),
    (7, "said twice", "b"),
    (8, "one id", "c"),
    (8, "two texts", "c"),
    (None, "no id at all", "c"),
    (-(2**63), "SAID twice", ""),
]


def table(spark, rows):
    """Create a DataFrame from (doc_id, text[, source]) rows, with CONFLICTING_COLUMNS added."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    arrow_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], schema
    )
    return spark.createDataFrame(arrow_table).withColumns(
        {name: F.lit("x") for name in CONFLICTING_COLUMNS}
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def run_reference_sql(sql, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        return sorted(conn.sql(sql).fetchall())


def uses_python_workers(df):
    return re.search(
        "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
    )

"""Helpers to build small synthetic text corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = "ba ke li mo nu ra se ti vo zu an er in ol ur gé ßa ño".split()
# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "text_hash bucket block start stop score label words docs lines leaf ranges".split()
)


def random_text(rng: random.Random, n_words: int, syllables=SYLLABLES) -> str:
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_documents_df(spark: SparkSession, rows, num_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, adding columns with conflicting names."""
    ids = [row[0] for row in rows]
    texts = [row[1] for row in rows]
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    extra_columns = {name: lit("extra") for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(table)
        .repartition(num_partitions)
        .withColumns(extra_columns)
    )


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(table[name].to_pylist() for name in columns), strict=True))

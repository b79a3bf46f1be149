"""Loaders for the corpus tables and the default tokenizer."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from doorstep.llm.bpe import Tokenizer
from doorstep.sources.tables import table_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    """Read ``doc_id`` and ``label_col`` (``quality`` or ``toxic``), aliased as ``label``."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.select("doc_id", col(label_col).alias("label"))


def load_default_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the multilingual tokenizer from ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}.")
    return Tokenizer.from_rank_file(os.path.join(tokenizer_dir, RANK_FILE))

"""Preprocessing pipeline that converts raw documents into training tokens.

    python corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes the session, the output of the previous stage, and the directory containing the
labels and the benchmark. Every stage except the last preserves its input columns.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size, struct

from doorstep.llm import decontamination, toxicity
from doorstep.llm.frames import Workspace, repartition_if_small
from doorstep.llm.jaccard_join import JaccardJoin
from doorstep.llm.line_templates import TemplateTree
from doorstep.llm.tables import read_corpus_table, read_labels, load_default_tokenizer
from doorstep.operators.lookup import lookup_join
from doorstep.session import get_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out toxic documents with a classifier trained on the labelled data in ``sf_dir``."""
    training_docs = read_corpus_table(spark, sf_dir, "documents")
    model = toxicity.ToxicityModel.fit(
        training_docs, read_labels(spark, sf_dir, "toxic")
    )
    return repartition_if_small(docs).filter(
        model.score(col("text")) < toxicity.THRESHOLD
    )


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated lines from all but their first document, and drop documents this empties.

    Keeping the first occurrence prevents frequently copied text from being removed entirely. Long
    lines shared by only a few documents are deferred to the next stage: removing them here would
    stop a copy from matching its original as a near duplicate, and its short lines would remain.
    """
    return _remove_boilerplate_lines(
        docs, TemplateTree(long_docs=TemplateTree.min_docs)
    )


def _remove_boilerplate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    with_original = docs.select("doc_id", "text", struct("*").alias("original"))
    cleaned = tree.drop_lines(with_original, keep_first=True)
    updated = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
        )
    filtered = cleaned.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    return filtered.select(updated.alias("updated")).select("updated.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster, and all rows with a null id.

    Long lines still shared by the remaining documents are then removed from all but the first.
    """
    duplicates = JaccardJoin().classes(docs).filter(col("doc_id") != col("class_id"))
    deduplicated = lookup_join(
        docs, duplicates.select("doc_id"), ["doc_id"], "left_anti"
    )
    return _remove_boilerplate_lines(deduplicated, TemplateTree())


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item or a long line from one."""
    benchmark = decontamination.with_long_lines(
        read_corpus_table(spark, sf_dir, "benchmark")
    )
    contaminated_ids = (
        decontamination.find_leaks(docs, benchmark).select("doc_id").distinct()
    )
    return lookup_join(docs, contaminated_ids, ["doc_id"], "left_anti")


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids``, ``n_tokens`` and the SHA-256 hash of the decoded tokens."""
    tokenizer = load_default_tokenizer()
    ids = col("token_ids")
    return tokenizer.encode(docs).withColumns(
        {
            "n_tokens": size(ids).cast("long"),
            "decoded_sha256": sha2(tokenizer.decode(ids), 256),
        }
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising the output of each stage."""
    workspace = Workspace(spark, "pipeline")
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        previous_docs = docs
        docs = workspace.store(stage(spark, docs, sf_dir))
        workspace.release(previous_docs)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "data_dir", help="holds documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the tokens")
    args = parser.parse_args()
    run(get_session("corpus"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()

"""The corpus operators as named queries, each a function of ``(spark, data_dir)``.

The classifiers hold out one fold of the documents, so their predictions can be evaluated on labels
that were not used for training.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    crc32,
    isnotnull,
    octet_length,
    sha2,
    size,
    sort_array,
)

from doorstep.llm import decontamination, suffix_dedup, top_k, toxicity, warc
from doorstep.llm.frames import repartition_if_small
from doorstep.llm.jaccard_join import JaccardJoin
from doorstep.llm.language import LanguageModel
from doorstep.llm.line_templates import TemplateTree
from doorstep.llm.quality import QualityModel
from doorstep.llm.tables import read_corpus_table, read_labels, load_default_tokenizer
from doorstep.scratch import create_scratch_dir, stage_to_parquet


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on 2/3 of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(1, of=3)
    model = QualityModel.fit(
        docs, read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _predict_holdout(docs, held_out, model.score(col("text")), threshold=0.5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard similarity 0.8 on word 5-grams."""
    return JaccardJoin().classes(_read_documents(spark, data_dir))


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a WARC archive, read them back and return each payload's metadata."""
    archive_dir = create_scratch_dir(spark, "archive")
    warc.write_archive(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc.read_records(
        warc.read_index(spark, archive_dir), archive_dir
    ).select(
        *["page_id", "record_id", "record_type", "refers_to"],
        octet_length("payload").cast("long").alias("payload_bytes"),
        sha2("payload", 256).alias("payload_digest"),
    )
    return warc.resolve_revisits(
        stage_to_parquet(records), "payload_bytes", "payload_digest"
    ).select(
        *["page_id", "payload_bytes", "payload_digest", "record_type"],
        col("response_page_id").alias("refers_to"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of 50+ bytes and return removal counts and a digest of the rest."""
    return suffix_dedup.remove_duplicate_substrings(
        _read_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - octet_length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def byte_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded text."""
    tokenizer = load_default_tokenizer()
    token_ids = col("token_ids")
    return tokenizer.encode(_read_documents(spark, data_dir)).select(
        "doc_id",
        size(token_ids).cast("long").alias("n_tokens"),
        sha2(tokenizer.serialize(token_ids), 256).alias("ids_sha256"),
        sha2(tokenizer.decode(token_ids), 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, training on 3/4 of the documents."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    prediction = LanguageModel.fit(docs.filter(~held_out)).predict(col("text"))
    return (
        repartition_if_small(docs)
        .select("doc_id", held_out.alias("held_out"), prediction.alias("found"))
        .select(
            "doc_id", "held_out", col("found.lang").alias("lang_pred"), "found.score"
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on 3/4 of the labels."""
    docs = _read_documents(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = toxicity.ToxicityModel.fit(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _predict_holdout(
        docs, held_out, model.score(col("text")), toxicity.THRESHOLD
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 neighbours by inner product for each vector whose id is divisible by 50."""
    vectors = top_k.quantise_embeddings(
        read_corpus_table(spark, data_dir, "embeddings")
    )
    return top_k.search(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def boilerplate_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines with a recurring template and return each document's text and drop count."""
    return TemplateTree().drop_lines(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item ids and the minimum distance.

    Matching a long line of an item counts as matching the item, so the distance may refer to a
    single line.
    """
    docs = _read_documents(spark, data_dir)
    items = read_corpus_table(spark, data_dir, "benchmark")
    item_ids = sort_array(collect_list("item_id")).alias("item_ids")
    leaks = decontamination.find_leaks(docs, decontamination.with_long_lines(items))
    leaks_by_doc = leaks.groupBy("doc_id").agg(
        item_ids, F.min("distance").alias("distance")
    )
    return (
        docs.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            isnotnull("distance").alias("contaminated"),
            "distance",
            "item_ids",
        )
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)


def _predict_holdout(
    docs: DataFrame, held_out: Column, score: Column, threshold: float
) -> DataFrame:
    scored = repartition_if_small(docs).select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))

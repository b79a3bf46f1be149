"""End-to-end pipeline tests on a corpus with a known expected outcome for every document."""

import hashlib
import random

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.corpus import make_documents_df, random_text

SCHEMAS = {
    "documents": {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "n_chars": pa.int64(),
        "n_lines": pa.string(),
    },
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_corpus(data_dir, **tables):
    for name, columns in SCHEMAS.items():
        rows = [dict(zip(columns, row, strict=True)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_each_stage_produces_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    footer = "\nSubscribe to our newsletter"
    bodies = {n: random_text(rng, 100) for n in range(60)}
    texts = {n: body + footer * (10 <= n < 20) for n, body in bodies.items()}
    # "dolt" is a placeholder for toxic language in these synthetic documents.
    texts |= {n: f"{random_text(rng, 40)} you dolt" for n in range(100, 120)}
    texts |= {200: bodies[11], 201: f"{bodies[1]} end"} | dict.fromkeys(
        range(210, 220), bodies[2]
    )
    texts |= {
        300: f"{random_text(rng, 50)} {benchmark_text.upper()}",
        400: None,
        None: "no id",
    }
    data_dir = write_corpus(
        tmp_path,
        documents=[(n, text, text and len(text), "extra") for n, text in texts.items()],
        labels=[(n, int(n >= 100)) for n in (*range(50), *range(100, 115))]
        + [(400, None)],
        benchmark=[(1, benchmark_text), (2, None)],
    )
    docs_df = input_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    expected_ids = set(texts)
    dropped_ids_by_stage = [range(100, 120), range(210, 220), [200, 201], [300], []]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, dropped_ids_by_stage, strict=True
    ):
        assert docs_df.dtypes == input_df.dtypes
        assert docs_df.filter(
            "NOT n_chars <=> length(text) OR n_lines != 'extra'"
        ).isEmpty()
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        expected_ids -= set(dropped_ids)
        assert {
            row.doc_id for row in docs_df.select("doc_id").collect()
        } == expected_ids

    digests = dict(docs_df.select("doc_id", "decoded_sha256").collect())
    for doc_id, text in {10: texts[10], 11: bodies[11], 400: ""}.items():
        assert digests[doc_id] == hashlib.sha256(text.encode()).hexdigest()


def deduplicate_texts(spark, texts):
    docs_df = make_documents_df(spark, list(enumerate(texts)))
    docs_df = corpus_pipeline.drop_boilerplate(spark, docs_df, "").localCheckpoint()
    docs_df = corpus_pipeline.drop_near_duplicates(spark, docs_df, "")
    return dict(docs_df.select("doc_id", "text").collect())


def test_deduplicates_large_near_duplicate_cluster_without_leaving_fragments(spark):
    rng = random.Random(2)
    lines = [random_text(rng, n_words) for n_words in (30, 45, 60, 80, 40, 70)]

    def make_near_duplicate():
        words_by_line = [line.split() for line in lines]
        for words in rng.sample(words_by_line, 3):
            # Keep the first three words: they determine the leaf within which a line is compared.
            words[rng.randrange(3, len(words))] = random_text(rng, 1)
        return "\n".join(map(" ".join, words_by_line))

    texts = [
        random_text(rng, 90),
        "\n".join(lines),
        *(make_near_duplicate() for _ in range(60)),
    ]
    assert deduplicate_texts(spark, texts) == dict(enumerate(texts[:2]))


def test_keeps_shared_passage_once_and_drops_duplicate_document(spark):
    rng = random.Random(3)
    passage = random_text(rng, 60)
    first_body = random_text(rng, 40)
    second_body = random_text(rng, 40)
    duplicate_text = f"{random_text(rng, 70)}\n{random_text(rng, 20)}"
    texts = [
        f"{first_body}\n{passage}",
        f"{passage}\n{second_body}",
        duplicate_text,
        duplicate_text,
    ]
    assert deduplicate_texts(spark, texts) == {
        0: texts[0],
        1: second_body,
        2: duplicate_text,
    }


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).collect() == []

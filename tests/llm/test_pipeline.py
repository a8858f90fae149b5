"""End-to-end tests for the pipeline from raw documents to token ids."""

from collections import Counter
from hashlib import sha256

from pyspark.sql import functions as F

import corpus_pipeline
from shelfready.llm.tables import read_table
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_text,
    stored,
    write_corpus,
)
from tests.support import bag

SHARED_LINE = "a line that three documents share"


def test_each_stage_transforms_previous_stage_output(spark, sample_dir, tmp_path):
    # Synthetic documents: one toxic, three that share a line, and two near-duplicates.
    synthetic_texts = {
        5000: "you worthless stupid idiot",
        5001: SHARED_LINE,
        5002: f"{generate_text(2, 60)}\n{SHARED_LINE}",
        5003: f"{generate_text(3, 60)}\n{SHARED_LINE}",
        5004: generate_text(4, 100),
        5005: generate_text(4, 105),
    }
    documents = [tuple(doc.values()) for doc in stored(sample_dir, "documents")]
    documents += [
        (doc_id, text, "en", "planted", len(text))
        for doc_id, text in synthetic_texts.items()
    ]
    documents += [
        (None if doc_id is None else doc_id + 6000, text)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    labels = [tuple(row.values()) for row in stored(sample_dir, "labels")]
    data_dir = write_corpus(tmp_path / "corpus", documents=documents, labels=labels)

    docs = read_table(spark, data_dir, "documents")
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = docs.withColumns(
            dict.fromkeys(
                [*CONFLICTING_COLUMNS, "copy", "n_dropped", "a.b"], F.lit("x")
            )
        )
        stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        outputs[name] = docs = spark.read.parquet(f"{tmp_path}/{name}")

    def collect_synthetic_texts(stage_name):
        return dict(
            outputs[stage_name]
            .where("source = 'planted'")
            .select("doc_id", "text")
            .collect()
        )

    assert collect_synthetic_texts("toxicity").keys() == {5001, 5002, 5003, 5004, 5005}
    assert collect_synthetic_texts("line_dedup").keys() == {5002, 5003, 5004, 5005}
    assert outputs["line_dedup"].where("NOT n_chars <=> length(text)").isEmpty()
    expected = {
        5002: generate_text(2, 60),
        5003: synthetic_texts[5003],
        5004: synthetic_texts[5004],
    }
    assert collect_synthetic_texts("near_dedup") == expected
    assert bag(outputs["mixing"]).keys() <= bag(outputs["near_dedup"]).keys()
    assert outputs["mixing"].where("source = 'planted'").count() > 3
    mixed_rows = outputs["mixing"].select("doc_id", "text").collect()
    digests = Counter(
        (doc_id, sha256(text.encode()).hexdigest()) for doc_id, text in mixed_rows
    )
    assert bag(docs, "doc_id", "decoded_sha256") == digests
    assert bag(corpus_pipeline.run(spark, data_dir)) == bag(docs)


def test_empty_corpus_produces_no_rows(spark, empty_dir):
    assert corpus_pipeline.run(spark, empty_dir).count() == 0

"""Test that each corpus pipeline stage takes effect. The toxic word and secret are synthetic."""

import random

import corpus_pipeline
from lanewright.llm.frames import checkpoint_to_storage
from tests.compare import collect_sorted_rows
from tests.llm.texts import apply_random_edits, random_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, n_chars long"


def write_corpus(table, folder, documents, labels) -> str:
    table(documents, DOCUMENT_SCHEMA).write.parquet(f"{folder}/documents.parquet")
    table(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return str(folder)


def test_removes_toxic_documents_duplicates_and_secrets_and_keeps_clean_documents(
    spark, table, tmp_path
):
    rng = random.Random(1)
    texts = {
        doc_id: random_text(rng, 150) + " grobnik, grobnik!" * (doc_id % 5 == 0)
        for doc_id in range(100)
    }
    texts |= {
        101: texts[1],
        102: apply_random_edits(rng, texts[2], 1),
        103: None,
        104: "",
    }
    texts[106] = "the password = hunter22 is made up"
    documents = [
        (doc_id, text, None, len(text or "")) for doc_id, text in texts.items()
    ]
    documents += [documents[3], (None, "no id", "en", 5)]
    folder = write_corpus(
        table,
        tmp_path,
        documents,
        [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(60)],
    )

    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(checkpoint_to_storage(stage(spark, results[-1], folder)))
    input_df, non_toxic_df, deduped_df, redacted_df, packed_df = results
    assert (
        input_df.dtypes
        == non_toxic_df.dtypes
        == deduped_df.dtypes
        == redacted_df.dtypes
    )
    assert collect_sorted_rows(non_toxic_df) == collect_sorted_rows(
        input_df.where("doc_id IS NULL OR doc_id % 5 > 0")
    )
    assert collect_sorted_rows(deduped_df) == collect_sorted_rows(
        non_toxic_df.where("doc_id NOT IN (101, 102)").distinct()
    )
    assert collect_sorted_rows(
        redacted_df.exceptAll(deduped_df), "text", "n_chars"
    ) == [("the [SECRET] is made up", 23)]
    assert collect_sorted_rows(packed_df, "doc_id") == collect_sorted_rows(
        deduped_df, "doc_id"
    )


def test_empty_corpus(spark, table, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(table, tmp_path, [], [])).isEmpty()

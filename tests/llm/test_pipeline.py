"""End-to-end tests for the five pipeline stages, and empty-input tests for every query."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from invoice_chaser.llm import queries
from invoice_chaser.scratch import materialized
from tests.comparing import to_multiset
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    replace_random_words,
    prose,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        spark.createDataFrame([], schema).write.parquet(
            str(data_dir / f"{name}.parquet")
        )
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tokenizer):
    original = prose(1, 200)
    passage = prose(2, 60)
    long_text = prose(3, 50_000)
    # The password is a fake test value.
    cleaned_texts = {
        1: original,
        3: f"{prose(4, 90)}1",
        4: f"2{prose(5, 90)}",
        5: "a password=[REDACTED]",
    }
    cleaned_texts |= {6: long_text, None: "a"}
    raw_texts = {
        3: f"{cleaned_texts[3]}{passage}",
        4: f"{passage}{cleaned_texts[4]}",
        5: "a password=made-up",
    }
    rows = [
        *(cleaned_texts | raw_texts).items(),
        (2, replace_random_words(original, 1, 2)),
        (6, long_text),
        (7, None),
        (8, ""),
        (9, "123"),
    ]
    rows = [
        (doc_id, text, "en" if doc_id else None, None, len(text) if text else None)
        for doc_id, text in rows
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(rows, SCHEMAS["documents"])
    )
    counts = []
    input_dtypes = docs_df.dtypes
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs_df = materialized(stage(spark, docs_df, "unused"))
        assert docs_df.dtypes == input_dtypes
        counts.append(docs_df.count())
    assert counts == [8, 6, 6, 6]
    assert to_multiset(docs_df, "doc_id", "text", "n_chars") == to_multiset(
        (doc_id, text, len(text)) for doc_id, text in cleaned_texts.items()
    )
    assert set(to_multiset(docs_df, *CONFLICTING_COLUMNS)) == {
        tuple(f"own {name}" for name in CONFLICTING_COLUMNS)
    }

    token_counts_df = (
        corpus_pipeline.pack_sequences(spark, docs_df, "unused")
        .groupBy("doc_id")
        .agg(F.sum("length"))
    )
    assert dict(token_counts_df.collect()) == {
        doc_id: len(tokenizer.encode(text)) + 1
        for doc_id, text in cleaned_texts.items()
    }


def test_redacts_secrets_at_repeated_passage_boundaries(spark):
    # The credentials are fake test values.
    first, second, third = (prose(seed, 60) for seed in range(3))
    expected_by_input = {
        f"{first} password=MadeUpValue111": "[REDACTED]",
        f"{first} password=OtherMadeUp222 é": "[REDACTED] é",
        f"é https://me:mädeup1@example.com {second}": "é https://me:[REDACTED]",
        f"https://me:madeup2@example.com {second}": "https://me:[REDACTED]",
        f"token=abc1madeup {third}": "token=[REDACTED]",
        f"token=xyz2madeup {third}, secret=far-from-the-cut": "token=[REDACTED], secret=[REDACTED]",
        f"pass{second}word=JoinedByTheCut": "password=[REDACTED]",
        "token=no-cut-here \x1a": "token=[REDACTED] \x1a",
    }
    deduplicated_df = materialized(
        corpus_pipeline.cut_repeated_passages(
            spark, documents(spark, enumerate(expected_by_input)), "unused"
        )
    )
    assert ("token=no-cut-here \x1a",) in to_multiset(deduplicated_df, "text")
    redacted_df = corpus_pipeline.redact_secrets(spark, deduplicated_df, "unused")
    assert to_multiset(redacted_df) == to_multiset(
        documents(spark, enumerate(expected_by_input.values()))
    )


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.near_duplicate_documents,
        queries.near_duplicate_embeddings,
        queries.document_languages,
        queries.token_round_trip,
        queries.document_licences,
        queries.document_quality,
        queries.nearest_embeddings,
        queries.packed_pieces,
        queries.repeated_passages,
        queries.document_secrets,
        queries.byte_token_round_trip,
        queries.hard_negatives,
        queries.benchmark_matches,
    ],
)
def test_empty_tables_return_empty_results(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []

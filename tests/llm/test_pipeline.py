"""End-to-end tests of the corpus pipeline on handcrafted, edge-case and empty inputs."""

from random import Random

import corpus_pipeline
from hoplake.llm import stages
from hoplake.scratch import materialize
from tests.llm.corpora import (
    create_documents_df,
    make_document,
    generate_text,
    split_words,
)


def test_applies_every_stage_and_packs_clean_documents_in_full(spark, tmp_path):
    rng = Random(13)
    clean_text = generate_text(rng, 3_000)
    other_text = generate_text(rng, 200)
    passage = generate_text(rng, 55)
    rows = [
        make_document(1, clean_text),
        make_document(2, f"{other_text} {passage}"),
        make_document(3, "12 34 56"),
        make_document(4, "αβγ δεζ", lang=None),
        make_document(0, other_text.replace(" ", "") + passage),
        make_document(6, clean_text.upper() + " more"),
        make_document(7, f"{generate_text(rng, 300)}\n{passage}"),
        make_document(8, passage),
    ]
    create_documents_df(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path)).select(
        "doc_id", "piece", "n_tokens"
    )
    assert sorted(packed_df.collect()) == [
        (1, 0, 2_048),
        (1, 1, 953),
        (2, 0, 256),
        (7, 0, 301),
    ]


def test_stages_preserve_schema_and_values_except_deduplicated_text(spark, docs, rows):
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    expected_dtypes = docs.dtypes
    inputs_by_id = {row.doc_id: row.asDict() for row in docs.collect()}
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, "unused"), name)
        assert docs.dtypes == expected_dtypes
        output_rows = [row.asDict() for row in docs.collect()]
        assert (
            0 < len({row["doc_id"] for row in output_rows}) < len(inputs_by_id)
            or not rows
        )
        for row in output_rows:
            expected = inputs_by_id[row["doc_id"]]
            if name == "substring_dedup" and row["text"] != expected["text"]:
                expected = expected | {"text": row["text"], "n_chars": len(row["text"])}
            assert row == expected
        inputs_by_id = {row["doc_id"]: row for row in output_rows}
    assert len(inputs_by_id) == len(output_rows)
    total_tokens = sum(
        row.n_tokens for row in pack_stage(spark, docs, "unused").collect()
    )
    assert total_tokens == sum(len(split_words(row["text"])) + 1 for row in output_rows)


def test_language_filter_keeps_texts_with_letters_when_unlabeled(spark):
    rows = [
        make_document(n, text, lang=None) for n, text in enumerate(["word", "12", None])
    ]
    filtered_df = stages.keep_known_languages(create_documents_df(spark, rows))
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_dedup_stages_handle_null_text_and_duplicate_rows(spark):
    rows = [
        make_document(1, None),
        make_document(2, "twice"),
        make_document(2, "twice"),
        make_document(3, ""),
    ]
    docs = create_documents_df(spark, [*rows, make_document(None, "no id")])
    near_deduped_df = stages.drop_near_duplicates(docs).select("doc_id", "text")
    assert sorted(near_deduped_df.collect()) == [(1, None), (2, "twice")]
    passage_deduped_df = stages.drop_repeated_passages(docs).select(
        "doc_id", "text", "n_chars"
    )
    assert sorted(passage_deduped_df.collect()) == [
        (1, None, None),
        *[(2, "twice", 5)] * 2,
        (3, "", 0),
    ]

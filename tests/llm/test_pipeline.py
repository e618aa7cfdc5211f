"""End-to-end and per-stage tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    add_conflicting_columns,
)
from wattlake.llm import bpe, queries
from wattlake.operators.frames import literal_frame

METADATA_FIELDS = ("lang string", "source string", "n_chars long")
STAGE_NAMES, STAGES = zip(*corpus_pipeline.STAGES)


def test_removes_duplicate_and_low_quality_text_and_keeps_clean_documents(
    spark, rng, tmp_path
):
    clean_texts = [generate_text(rng, 200) for _ in range(3)]
    passage = generate_text(rng, 60)
    unique_text = generate_text(rng, 100)
    texts = [
        *clean_texts,
        f"{generate_text(rng, 100)} {passage}",
        f"{passage} {unique_text}",
        passage,
    ]
    texts += [
        clean_texts[0],
        f"{clean_texts[1]} and more",
        "buy now " * 100,
        *EDGE_CASE_TEXTS,
    ]
    rows = [(i, text, "en", "web", len(text or "")) for i, text in enumerate(texts)]
    create_documents_df(spark, rows, *METADATA_FIELDS).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    empty_labels_df = literal_frame(spark, [], "doc_id long, quality int, toxic int")
    empty_labels_df.write.parquet(str(tmp_path / "labels.parquet"))

    encoded_df = corpus_pipeline.run(spark, str(tmp_path))

    decoded = bpe.decode_tokens(
        encoded_df, queries.load_multilingual_tokenizer()
    ).collect()
    actual = sorted((row.doc_id, row.decoded.decode(), row.n_chars) for row in decoded)
    assert actual == [
        (i, text, len(text)) for i, text in enumerate([*texts[:4], unique_text])
    ]


@pytest.mark.parametrize(
    ("stage", "count"), [*zip(STAGES, [4, 9, 10, 7, 10])], ids=STAGE_NAMES
)
def test_stage_handles_edge_case_rows(spark, rng, small_dir, stage, count):
    duplicate_row = (-1, generate_text(rng, 60))
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        duplicate_row,
        duplicate_row,
        (None, generate_text(rng, 60)),
        (-2, generate_text(rng, 10**5)),
    ]
    docs = create_documents_df(
        spark, [(*row, None, None, None) for row in rows], *METADATA_FIELDS
    )
    result_df = stage(
        spark,
        add_conflicting_columns(docs, "kept", "copies", "n_removed", "token_ids"),
        small_dir,
    )
    assert len(result_df.collect()) == count
    assert stage is STAGES[-1] or result_df.dtypes == docs.dtypes


@pytest.mark.parametrize("stage", STAGES, ids=STAGE_NAMES)
def test_stage_handles_empty_input(spark, small_dir, stage):
    assert (
        stage(
            spark, create_documents_df(spark, [], *METADATA_FIELDS), small_dir
        ).collect()
        == []
    )

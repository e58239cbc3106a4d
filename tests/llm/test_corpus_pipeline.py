import corpus_pipeline
from cardloom.sources.scratch import materialize
from tests.llm.support import collect_by_id, make_text, with_conflicting_columns
from tests.support import columns, collect_values


def corpus(spark):
    # The email address is synthetic test data.
    texts = [make_text(seed, 200) for seed in range(4)]
    texts += [None, "12345", texts[0].upper(), texts[1] + " more"]
    texts += ["ca da kim@example.org", texts[2]]
    docs = columns(
        spark,
        doc_id=[*range(9), 2],
        text=texts,
        lang=["aa"] * 8 + [None, "aa"],
        source=[None] + ["web"] * 9,
        n_chars=[text and len(text) for text in texts],
    )
    return with_conflicting_columns(docs, "score", "kept", "spans", "ids", "length")


def test_each_stage_processes_previous_stage_output(spark):
    docs = input_df = corpus(spark)
    expected_ids_by_stage = [
        [0, 1, 2, 2, 3, 6, 7, 8],
        [1, 2, 3, 6, 7, 8],
        [1, 2, 3, 6, 8],
        [1, 2, 3, 6, 8],
    ]
    for (name, stage), expected_ids in zip(
        corpus_pipeline.STAGES, expected_ids_by_stage
    ):
        docs = materialize(stage(spark, docs, "unused"), name)
        assert docs.dtypes == input_df.dtypes
        assert sorted(collect_values(docs, "doc_id")) == expected_ids
    assert (collect_by_id(docs, "text")[8], collect_by_id(docs, "n_chars")[8]) == (
        "ca da [EMAIL]",
        13,
    )
    assert collect_by_id(docs, "text")[3] == make_text(3, 200)
    segments_df = corpus_pipeline.pack_sequences(spark, docs, "unused")
    assert sorted(collect_values(segments_df, "doc_id")) == expected_ids_by_stage[-1]


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    corpus(spark).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

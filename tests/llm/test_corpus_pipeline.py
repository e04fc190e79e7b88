from pathlib import Path

import pyarrow as pa

import corpus_pipeline
from linemill.llm import queries
from linemill.llm.pieces import tokenizer_file
from linemill.llm.prefix_bpe import Vocabulary
from tests.llm import corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    mutate_words,
    documents,
    generate_words,
    text_of,
)


def test_applies_every_stage_and_resumes_on_rerun(spark, tmp_path, monkeypatch):
    clean_docs = [generate_words(seed, 150) for seed in range(30)]
    benchmark_words = generate_words("item", 20)
    note = text_of(generate_words("note", 150))
    texts = [
        *map(text_of, clean_docs),
        # The email address is fictitious.
        f"{note} kim@mail.example",
        text_of(generate_words("junk", 150)).upper(),
        text_of(clean_docs[3]),
        text_of(mutate_words(clean_docs[4], [70])),
        text_of(generate_words("leak", 150), benchmark_words[2:14]),
        *EDGE_CASE_TEXTS,
    ]
    document_rows = corpus.make_document_rows(texts)
    benchmark_rows = [(1, text_of(benchmark_words))]
    warehouse_dir = corpus.write_corpus(
        tmp_path, documents=document_rows, benchmark=benchmark_rows
    )
    output_dir = tmp_path / "out"
    encoded = sorted(
        corpus_pipeline.run(spark, warehouse_dir, str(output_dir)).collect()
    )

    vocabulary = Vocabulary(Path(tokenizer_file(queries.RANKS)).read_bytes())
    decoded = vocabulary.decode_all(pa.array([row.ids for row in encoded])).cast(
        pa.string()
    )
    assert [row.doc_id for row in encoded] == list(range(31))
    assert decoded.to_pylist() == [*texts[:30], f"{note} [EMAIL]"]

    uncallable_stages = [(name, None) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", uncallable_stages)
    assert corpus_pipeline.run(spark, warehouse_dir, str(output_dir)).count() == 31


def test_stages_handle_edge_cases_and_preserve_schema(spark, tmp_path):
    warehouse_dir = corpus.write_corpus(tmp_path, benchmark=[(1, "one")])
    docs_df = documents(
        spark, [*EDGE_CASE_TEXTS, "one", "one"], [*range(len(EDGE_CASE_TEXTS)), 3, None]
    )
    results = [
        stage_fn(spark, docs_df, warehouse_dir)
        for _, stage_fn in corpus_pipeline.STAGES
    ]
    assert [len(result.collect()) for result in results] == [0, 7, 6, 9, 9]
    assert all(result.dtypes == docs_df.dtypes for result in results[:-1])


def test_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, corpus.write_corpus(tmp_path)).count() == 0

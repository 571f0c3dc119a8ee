import random

import pytest

import corpus_pipeline
from minutetally.llm.tables import TABLE_SCHEMAS
from minutetally.sources.tables import table_path
from minutetally.storage import write_table
from tests.llm.corpus import (
    replace_random_words,
    make_edge_case_documents,
    random_text,
    table,
    collect_tuples,
)


def write_corpus(spark, corpus_dir, **tables):
    for name in ("documents", "labels", "benchmark"):
        df = spark.createDataFrame(tables.get(name, []), TABLE_SCHEMAS[name])
        df.write.parquet(table_path(str(corpus_dir), name))
    return str(corpus_dir)


def test_each_stage_removes_expected_content(spark, tmp_path):
    rng = random.Random(1)
    benchmark_text = random_text(rng, 30)
    passage = random_text(rng, 60)
    texts = {
        n: random_text(rng, 200).replace(" ", " " if n % 4 else "### ")
        for n in range(120)
    }
    labels = [(n, int(n % 4 > 0), 0) for n in range(100)]
    texts |= {
        201: texts[1],
        202: replace_random_words(rng, texts[2], 2),
        203: f"{random_text(rng, 140)} {passage}",
        204: f"{passage} {random_text(rng, 140)}",
        205: f"{random_text(rng, 170)} {benchmark_text}",
    }
    pairs = [*texts.items(), *make_edge_case_documents(rng, random_text(rng, 200))]
    rows = [
        (doc_id, text, None, None, text and len(text) or None) for doc_id, text in pairs
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, labels=labels, benchmark=[(1, benchmark_text), (2, None)]
    )

    docs = input_df = table(spark, rows, TABLE_SCHEMAS["documents"])
    remaining_ids, dropped_by_stage = set(texts), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_table(stage(spark, docs, corpus_dir), str(tmp_path / name))
        assert docs.dtypes == input_df.dtypes
        output_texts = dict(collect_tuples(docs, "doc_id", "text"))
        dropped_by_stage.append(remaining_ids - set(output_texts))
        remaining_ids &= set(output_texts)
    assert dropped_by_stage == [set(range(0, 120, 4)), {201, 202}, set(), {205}]
    assert {n for n in remaining_ids if output_texts[n] != texts[n]} == {204}
    assert output_texts[204] == texts[204].removeprefix(passage)
    assert docs.filter("n_chars != length(text)").isEmpty()

    packed_df = corpus_pipeline.pack(spark, docs, corpus_dir)
    assert collect_tuples(packed_df.filter("piece = 0"), "doc_id") == collect_tuples(
        docs, "doc_id"
    )


@pytest.mark.parametrize("ids", [[], [1, 2, None]])
def test_run_handles_empty_table_or_null_text(spark, tmp_path, ids):
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[(n, None, None, None, None) for n in ids]
    )
    assert collect_tuples(
        corpus_pipeline.run(spark, corpus_dir), "doc_id", "length"
    ) == [(n, 1) for n in ids]


def test_rerun_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    corpus_dir = write_corpus(
        spark, tmp_path, documents=[(n, "", None, None, 0) for n in range(5)]
    )
    argv = [corpus_dir, str(tmp_path / "output")]
    executed_stages = []

    def make_filter_stage(name, condition):
        def run_stage(_spark, docs, _corpus_dir):
            executed_stages.append(name)
            return docs.filter(condition)

        return name, run_stage

    first_stage = make_filter_stage("first", "doc_id > 0")
    failing_stage = make_filter_stage(
        "second", "if(doc_id = 4, raise_error('made up for the test'), true)"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", [first_stage, failing_stage])
    with pytest.raises(Exception, match="made up for the test"):
        corpus_pipeline.main(argv)

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [first_stage, make_filter_stage("second", "doc_id < 4")],
    )
    capsys.readouterr()
    corpus_pipeline.main(argv)
    assert executed_stages == ["first", "second", "second"]
    assert capsys.readouterr().out == "first 4\nsecond 3\n"

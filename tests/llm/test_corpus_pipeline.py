import random
import string

import pytest

import corpus_pipeline
from riskloom.sources.tables import table_path
from tests.helpers import assert_same_rows, column, table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_ITEM = generate_text(25, 777)


@pytest.fixture
def run(spark, tmp_path):
    def run_pipeline(docs):
        docs.write.parquet(table_path(tmp_path, "documents"))
        table(
            spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)]
        ).write.parquet(table_path(tmp_path, "benchmark"))
        return corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "work"))

    return run_pipeline


def test_pipeline_applies_each_stage_and_preserves_clean_documents(
    spark, tmp_path, run
):
    clean_rows = [
        (n, generate_text(60, n, lang), lang)
        for n, lang in enumerate(["aa", "bb"] * 20)
    ]
    # The password is a dummy value.
    text_with_secret = f"{generate_text(50, 102)} passwd=Zq81xk0pLm"
    dirty_rows = [
        (100, clean_rows[0][1].upper()),
        (101, f"{generate_text(90, 101)} {BENCHMARK_ITEM}"),
        (102, text_with_secret),
    ]
    docs = with_conflicting_columns(
        documents(spark, clean_rows + dirty_rows + make_edge_case_rows())
    )
    chunks = run(docs).collect()

    expected_ids = [row[0] for row in clean_rows + dirty_rows + make_edge_case_rows()]
    for (stage_name, _), dropped_ids in zip(
        corpus_pipeline.STAGES, [(9001, 9002, 9003, None), (100, 9007), (101,), ()]
    ):
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        stage_df = spark.read.parquet(str(tmp_path / "work" / stage_name))
        rows = stage_df.collect()
        assert stage_df.dtypes == docs.dtypes
        assert_same_rows([row[:1] for row in rows], zip(expected_ids))
        assert_conflicting_columns_preserved(rows)
    (redacted_row,) = (row for row in rows if row.doc_id == 102)
    assert redacted_row.text.endswith(
        " passwd=<SECRET>"
    ) and redacted_row.n_chars == len(redacted_row.text)
    assert_same_rows(
        [chunk[:1] for chunk in chunks if chunk.start == 0], zip(expected_ids)
    )


@pytest.mark.parametrize("learned", [("aa",), ("aa", "bb")])
def test_language_stage_drops_unseen_languages_and_gibberish(spark, learned):
    train_rows = [
        (n, generate_text(60, n, lang), lang) for n, lang in enumerate(learned * 20)
    ]
    mixed_text = " ".join(generate_text(100, 50, lang) for lang in learned)
    valid_texts = [
        generate_text(1, 51),
        generate_text(30, 52),
        generate_text(20_000, 53),
        mixed_text,
        f"{generate_text(200, 54)} {generate_text(20, 55, 'cc')}",
    ]
    # The gibberish is synthetic test data.
    gibberish = "".join(
        random.Random(1).choices(string.ascii_lowercase + "    ", k=400)
    )
    invalid_texts = [
        gibberish,
        *(generate_text(60, 56, lang) for lang in ("bb", "cc") if lang not in learned),
    ]
    docs = documents(
        spark,
        train_rows
        + [
            (n, text, None)
            for n, text in enumerate(valid_texts + invalid_texts, len(train_rows))
        ],
    )
    filtered_df = corpus_pipeline.keep_known_languages(spark, docs, "never read")
    assert column(filtered_df, "doc_id", "doc_id") == list(
        range(len(train_rows) + len(valid_texts))
    )


def test_empty_corpus_produces_no_chunks(spark, run):
    assert run(documents(spark, [])).collect() == []


def test_cli_resumes_from_previous_stage_output(spark, tmp_path, capsys):
    documents(spark, [(1, generate_text(20, 1)), (2, None)]).write.parquet(
        str(tmp_path / "secret_scan")
    )
    corpus_pipeline.main(
        [str(tmp_path / "never read"), str(tmp_path), "--start-at", "packing"]
    )
    assert capsys.readouterr().out.splitlines() == ["secret_scan 2", "packing 2"]


def test_resume_requires_valid_stage_and_complete_input_table(spark, tmp_path):
    # Simulate the partial output of an interrupted write.
    (tmp_path / "secret_scan").mkdir()
    (tmp_path / "secret_scan" / "part-00000.parquet").write_text("cut off")
    with pytest.raises(FileNotFoundError, match="must start earlier"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path), start_at="packing")
    with pytest.raises(ValueError, match="language_id"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path), start_at="unpacking")

import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm.kernels.byte_network import WINDOW, ByteNetwork
from riskloom.llm.language import LanguageModel
from riskloom.llm.queries import (
    language_predictions,
    read_corpus_table,
    toxicity_scores,
)
from riskloom.llm.samples import sample_per_label
from riskloom.llm.toxicity import ToxicityModel
from tests.helpers import column, get_physical_plan, table
from tests.llm.corpus import (
    SYLLABLES,
    assert_conflicting_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
# Synthetic insults, and misspellings of them that do not appear in the training data.
INSULTS = ("grumblewick", "snarfblat", "zoggworthy")
MISSPELLINGS = ("GRUMBLEWIK", "snarfbl4t", "zogggworthy")


def generate_toxic_text(seed: int, insults: tuple[str, ...]) -> str:
    return f"{generate_text(40, seed)} {' '.join(random.Random(seed).choices(insults, k=2))} {generate_text(40, -seed)}"


@pytest.fixture(scope="module")
def toxicity(spark):
    rows = [
        (n, generate_toxic_text(n, INSULTS) if n % 5 == 0 else generate_text(80, n))
        for n in range(400)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (None, 1),
        (1, None),
        (0, 0),
        (9001, 0),
        (77_777, 1),
    ]
    docs = with_conflicting_columns(documents(spark, rows + make_edge_case_rows()))
    return ToxicityModel.fit(
        docs, with_conflicting_columns(table(spark, LABELS_SCHEMA, labels))
    )


@pytest.fixture(scope="module")
def languages(spark):
    rows = [
        (n, generate_text(40, n, lang), lang)
        for n, lang in enumerate([*SYLLABLES] * 30)
    ]
    return LanguageModel.fit(
        with_conflicting_columns(documents(spark, rows + make_edge_case_rows())),
        steps_per_language=30,
    )


def test_toxicity_flags_unseen_misspellings_but_not_clean_text(spark, toxicity):
    texts = [generate_toxic_text(n, MISSPELLINGS) for n in range(1000, 1100)] + [
        generate_text(80, n) for n in range(1100, 1200)
    ]
    predictions = column(
        toxicity.score(documents(spark, enumerate(texts))), "predicted", "doc_id"
    )
    assert sum(predictions[:100]) >= 90 and sum(predictions[100:]) <= 2


def test_toxicity_does_not_truncate_long_text(spark, toxicity):
    texts = [generate_text(20_000, 1), generate_text(20_000, 1) + " snarfblat" * 500]
    assert column(
        toxicity.score(documents(spark, enumerate(texts))), "predicted", "doc_id"
    ) == [0, 1]


def test_toxicity_handles_edge_case_rows(spark, toxicity):
    scored_df = toxicity.score(
        with_conflicting_columns(documents(spark, make_edge_case_rows()))
    )
    assert "Exchange" not in get_physical_plan(scored_df)
    rows = scored_df.collect()
    assert len(rows) == len(make_edge_case_rows()) and all(
        0 <= row.score < 0.5 and row.predicted == 0 for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert_conflicting_columns_preserved(rows, replaced=["Score"])
    assert toxicity.score(documents(spark, [])).collect() == []


@pytest.mark.parametrize("labels", [[], [(1, 1)]])
def test_toxicity_score_is_zero_when_training_data_lacks_a_class(spark, labels):
    docs = documents(spark, [(1, "snarfblat")])
    assert (
        ToxicityModel.fit(docs, table(spark, LABELS_SCHEMA, labels))
        .score(docs)
        .first()
        .score
        == 0
    )


def test_toxicity_holdout_auc_and_accuracy_on_sample_corpus(spark, small_dir):
    labelled_df = toxicity_scores(spark, small_dir).join(
        read_corpus_table(spark, small_dir, "labels"), "doc_id"
    )
    rows = labelled_df.filter("held_out").collect()
    toxic_scores, clean_scores = (
        [row.score for row in rows if row.toxic == label] for label in (1, 0)
    )
    assert np.greater.outer(toxic_scores, clean_scores).mean() > 0.9
    assert np.mean([row.predicted == row.toxic for row in rows]) > 0.9


def test_toxicity_holdout_recall_and_false_positive_rate_on_larger_corpus(
    spark, small_dir
):
    data_dir = str(Path(small_dir).with_name("sf0.1"))
    labelled_df = toxicity_scores(spark, data_dir).join(
        read_corpus_table(spark, data_dir, "labels"), "doc_id"
    )
    positive_rate_by_label = dict(
        labelled_df.filter("held_out").groupBy("toxic").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.9 and positive_rate_by_label[0] < 0.01


def test_network_gradients_match_finite_differences():
    rng = np.random.default_rng(3)
    base_network = ByteNetwork.untrained(3, 4, rng)
    embeddings, *filters, filter_bias, output, output_bias = (
        param.astype(float) for param in base_network.parameters
    )
    network = ByteNetwork(embeddings, filters, filter_bias, output, output_bias)
    windows = rng.integers(256, size=(WINDOW, 5), dtype=np.uint8)
    classes = np.array([0, 1, 2, 0, 1])

    def compute_loss() -> float:
        return -np.log(network.classify_windows(windows)[np.arange(5), classes]).mean()

    for param, gradient in zip(
        network.parameters, network.gradients(windows, classes), strict=True
    ):
        perturbation = rng.normal(0, 1e-8, param.shape)
        loss_before = compute_loss()
        param += perturbation
        assert compute_loss() - loss_before == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_language_id_predicts_majority_language_of_full_text(spark, languages):
    texts = [
        generate_text(5, 1, "aa"),
        generate_text(5, 2, "bb"),
        generate_text(5, 3, "cc"),
        f"{generate_text(900, 4, 'aa')} {generate_text(3_000, 5, 'bb')}",
    ]
    predictions_df = languages.identify(documents(spark, enumerate(texts)))
    assert column(predictions_df, "lang_pred", "doc_id") == ["aa", "bb", "cc", "bb"]
    assert 0.7 < column(predictions_df, "score", "doc_id")[-1] < 0.9


def test_language_id_handles_edge_case_rows(spark, languages):
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    rows = languages.identify(docs).collect()
    assert len(rows) == len(make_edge_case_rows())
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred, round(row.score)) == (
            ("aa", 1) if has_letter else ("und", 0)
        )
    assert_conflicting_columns_preserved(rows, replaced=["Score"])
    assert languages.identify(documents(spark, [])).collect() == []


def test_language_filter_drops_excluded_low_confidence_and_non_alphabetic_text(
    spark, languages
):
    mixed_text = " ".join(generate_text(200, 1, lang) for lang in SYLLABLES)
    docs = documents(
        spark,
        enumerate(
            [
                generate_text(20, 1, "aa"),
                generate_text(20, 2, "bb"),
                mixed_text,
                "123",
                None,
            ]
        ),
    )
    filtered_df = languages.keep_identified(docs, least_score=0.6, wanted=("aa", "cc"))
    assert column(filtered_df, "doc_id", "doc_id") == [0]
    assert get_physical_plan(filtered_df).count("ArrowEvalPython") == 1


def test_reloaded_language_filter_drops_unseen_languages(spark, tmp_path, languages):
    # The text in the unseen language is synthetic.
    docs = documents(
        spark, enumerate([generate_text(20, 1, "aa"), "ξυλο θεμα ψαρι " * 20])
    )
    languages.save(spark, str(tmp_path / "model"))
    assert column(
        LanguageModel.load(spark, str(tmp_path / "model")).keep_identified(docs),
        "doc_id",
        "doc_id",
    ) == [0]


def test_language_is_undetermined_without_training_labels(spark):
    docs = documents(spark, [(1, "kalo", None), (2, "12", "aa")])
    model = LanguageModel.fit(docs)
    assert column(model.identify(docs), "lang_pred", "doc_id") == ["und", "und"]
    assert column(model.keep_identified(docs), "doc_id", "doc_id") == [1]


def test_language_id_holdout_accuracy_on_sample_corpus(spark, small_dir):
    predictions_df = language_predictions(spark, small_dir).join(
        read_corpus_table(spark, small_dir, "documents"), "doc_id"
    )
    assert (
        predictions_df.filter("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.97
    )


def test_sample_per_label_is_capped_and_independent_of_partitioning(spark):
    label = F.when(F.col("id") < 7, "rare").when(F.col("id") > 9, "usual")
    df = spark.range(5_000).withColumn("label", label)
    first, second = (
        sorted(sample_per_label(df.repartition(n), "id", 50, 1).collect())
        for n in (1, 7)
    )
    assert first == second
    assert [row.label for row in first] == ["rare"] * 7 + ["usual"] * 50


def test_save_load_round_trip_preserves_scores(spark, tmp_path, languages, toxicity):
    texts = [
        generate_toxic_text(1, MISSPELLINGS),
        generate_text(9, 2, "bb"),
        f"{generate_text(9, 3, 'cc')} {generate_text(7, 4)}",
        "",
        None,
    ]
    docs = documents(spark, enumerate(texts))
    path = str(tmp_path / "model")
    for model in (languages, LanguageModel((), None)):
        model.save(spark, path)
        assert (
            LanguageModel.load(spark, path).identify(docs).collect()
            == model.identify(docs).collect()
        )
    for model in (toxicity, ToxicityModel.fit(docs, table(spark, LABELS_SCHEMA, []))):
        model.save(spark, path)
        assert (
            ToxicityModel.load(spark, path).score(docs).collect()
            == model.score(docs).collect()
        )


def test_load_raises_on_missing_model_or_wrong_model_type(spark, tmp_path, languages):
    with pytest.raises(FileNotFoundError):
        LanguageModel.load(spark, str(tmp_path))
    languages.save(spark, str(tmp_path))
    with pytest.raises(ValueError, match="no toxicity model"):
        ToxicityModel.load(spark, str(tmp_path))

import random

import pandas as pd
import pytest

from lateboard.llm import queries
from lateboard.llm.language_id import LanguageClassifier
from tests.llm.builders import make_documents, evaluate_on_texts, make_text


def test_job_is_accurate_on_held_out_documents(spark, medium_dir):
    docs = pd.read_parquet(f"{medium_dir}/documents.parquet")
    predictions = queries.language_id(spark, medium_dir).toPandas().merge(docs)
    held_out = predictions[predictions.held_out]
    assert len(predictions) == len(docs) and 0.2 < len(held_out) / len(docs) < 0.3
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert predictions.score.between(0, 1).all()


def test_single_word_scores_are_calibrated_and_low_confidence_predictions_rejected(
    spark, medium_dir
):
    docs = queries.read_documents(spark, medium_dir)
    classifier = LanguageClassifier.fit(docs.where("doc_id % 2 = 0"))
    rng = random.Random(1)
    balanced_sample = (
        docs.where("doc_id % 2 = 1")
        .toPandas()
        .groupby("lang")
        .sample(500, replace=True, random_state=1)
    )
    words = [rng.choice(text.split()) for text in balanced_sample.text]
    predictions = pd.DataFrame(
        evaluate_on_texts(spark, words, classifier.predict("text")),
        columns=["lang", "score", "accepted"],
    )
    is_correct = predictions.lang == balanced_sample.lang.to_numpy()
    assert predictions.score.mean() == pytest.approx(is_correct.mean(), abs=0.05)
    assert (
        is_correct[predictions.accepted].mean()
        > 0.93
        > 0.7
        > is_correct[~predictions.accepted].mean()
    )


def test_prediction_uses_full_text_and_is_undetermined_without_letters(spark):
    latin_to_greek = str.maketrans(
        "abcdefghijklmnopqrstuvwxyz", "αβγδεζηθικλμνξοπρστυφχψωάέ"
    )
    texts = [
        make_text(100, seed).lower().translate(latin_to_greek if seed % 2 else {})
        for seed in range(20)
    ]
    docs = make_documents(
        spark, [*texts, "unlabelled", None], ["en", "el"] * 10 + [None, "xx"]
    )
    classifier = LanguageClassifier.fit(docs)
    assert classifier.languages == ("el", "en")

    mostly_greek = f"{make_text(3000, 1)} {make_text(200_000, 2).lower().translate(latin_to_greek)}"
    predictions = evaluate_on_texts(
        spark,
        [None, "", "12 + 3 ½", mostly_greek, "THE END", "漢字"],
        classifier.predict("text"),
    )
    assert predictions[:3] == [("und", 0.0, False)] * 3
    assert [prediction.lang_pred for prediction in predictions[3:5]] == ["el", "en"]
    assert (
        predictions[5].lang_pred in classifier.languages and not predictions[5].accepted
    )


@pytest.mark.parametrize("lang, expected", [(None, ("und", 0.0)), ("en", ("en", 1.0))])
def test_fit_handles_zero_or_one_language(spark, lang, expected):
    classifier = LanguageClassifier.fit(
        make_documents(spark, ["some words"], [lang]), steps=5
    )
    assert (
        evaluate_on_texts(spark, ["other words"], classifier.predict("text"))[0][:2]
        == expected
    )

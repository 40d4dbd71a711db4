import random

import pytest

from filingmart.llm.language import fit_language_model
from filingmart.llm.queries import document_languages
from tests.llm.support import (
    collect_by_doc_id,
    make_documents_df,
    generate_text,
    load_sample_documents,
)


def generate_text_in_alphabet(alphabet, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(60)
    )


def predict_languages(spark, model, texts):
    predictions = collect_by_doc_id(
        make_documents_df(spark, texts).withColumn("verdict", model.identify("text")),
        "verdict",
    )
    return [predictions[doc_id] for doc_id in range(len(texts))]


def test_identifies_language_of_held_out_sample_documents(spark, sample_dir):
    predictions = (
        document_languages(spark, sample_dir)
        .toPandas()
        .merge(load_sample_documents(spark, sample_dir))
    )
    held_out = predictions[predictions.held_out]
    assert 0.25 < len(held_out) / len(predictions) < 0.4
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out.rejected.mean() < 0.03
    assert predictions.score.between(0, 1).all()


def test_supports_two_scripts_per_language_and_rejects_unknown_language(spark):
    alphabets = [("two", "абвгде"), ("two", "αβγδεζ"), ("one", "aeiklm")]
    examples = [
        (lang, generate_text_in_alphabet(alphabet, seed))
        for lang, alphabet in alphabets
        for seed in range(30)
    ]
    examples += [
        (None, generate_text_in_alphabet("かきくけこ", 0)),
        ("lost", None),
        ("lost", "123"),
        *examples[:5],
    ]
    docs = make_documents_df(
        spark, [text for _, text in examples], lang=[lang for lang, _ in examples]
    )
    model = fit_language_model(docs, sample_per_language=25)
    assert set(model.languages) == {"one", "two"}

    texts = [generate_text_in_alphabet(alphabet, 99) for _, alphabet in alphabets] + [
        generate_text_in_alphabet("aeiklm", 99).upper() * 5000
    ]
    *known, unknown, null, empty, digits = predict_languages(
        spark,
        model,
        [*texts, generate_text_in_alphabet("かきくけこ", 1), None, "", "12 !"],
    )
    assert [(row.language, row.rejected) for row in known] == [("two", False)] * 2 + [
        ("one", False)
    ] * 2
    assert unknown.rejected
    assert unknown.language in model.languages
    assert tuple(null) == tuple(empty) == tuple(digits) == ("und", 0, True)


def test_ties_resolve_to_first_language_and_untrained_model_returns_undetermined(spark):
    text_with_symbols = generate_text(1).replace(".", "#")
    (prediction,) = predict_languages(
        spark,
        fit_language_model(
            make_documents_df(spark, [generate_text(1)] * 2, lang=["b", "a"])
        ),
        [text_with_symbols],
    )
    assert (prediction.language, prediction.score) == ("a", pytest.approx(1, abs=1e-5))
    assert (
        predict_languages(
            spark,
            fit_language_model(make_documents_df(spark, [], lang=[])),
            [generate_text(1)],
        )[0].language
        == "und"
    )

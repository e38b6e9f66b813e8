"""The insults here are made-up words."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col
from pytest import approx

from tests.llm.corpus import documents, random_words
from tests.support import make_df, collect_sorted_rows
from tonemill.llm import ToxicityTagger, queries, toxicity
from tonemill.llm.crf import Posterior
from tonemill.llm.words import TokenizedTexts

PLAIN = random_words(400, 0)
INSULTS = ["zorkface", "zorkhead", "zorkbrain", "quux"]


def text(seed, n_insults):
    rng = random.Random(seed)
    words = rng.choices(PLAIN, k=40) + rng.choices(INSULTS, k=n_insults)
    return " ".join(rng.sample(words, len(words)))


def predict_scores_and_spans(spark, tagger, texts):
    predictions = dict(
        collect_sorted_rows(
            documents(spark, enumerate(texts)).select(
                "doc_id", tagger.judge(col("text"))
            )
        )
    )
    return [
        (score, [texts[i][start:end] for start, end, _ in spans])
        for i, (score, spans) in predictions.items()
    ]


def test_forward_backward_matches_sum_over_all_paths():
    rng = np.random.default_rng(0)
    sequences = [rng.normal(0, 3, n) for n in (1, 7, 2, 10, 1)]
    transitions = rng.normal(0, 2, (2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    for emissions in sequences:
        paths = np.array(list(product((0, 1), repeat=len(emissions))))
        weights = np.exp(
            paths @ emissions + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
    is_first = np.concatenate(
        [np.arange(len(emissions)) == 0 for emissions in sequences]
    )
    posterior = Posterior.infer(np.concatenate(sequences), transitions, is_first)
    assert posterior.marginals() == approx(
        marginals
    ) and posterior.expected_transitions() == approx(transition_counts)


def test_long_sequences_with_extreme_emissions_do_not_overflow():
    emissions = np.tile([900.0, 900.0, -900.0], 100_000)
    posterior = Posterior.infer(
        emissions, np.array([[3.0, -3.0], [-3.0, 3.0]]), np.arange(len(emissions)) == 0
    )
    assert np.allclose(posterior.marginals(), emissions > 0)


def test_spans_are_learned_from_document_labels(spark):
    duplicated_text = "bystander " + text(0, 2)
    toxic = (
        [(i, text(i, 3)) for i in range(60)]
        + [(i, duplicated_text) for i in range(100, 130)]
        + [(None, text(1, 2))]
    )
    clean = [(i, text(i, 0)) for i in range(200, 400)] + [
        (500, None),
        (501, ""),
        (501, ""),
    ]
    tagger = ToxicityTagger.fit_documents(
        documents(spark, toxic), documents(spark, clean)
    )
    long_text = text(9, 0) * 3_000
    texts = [
        "é😀 Zorkface, zorkhead! Go, zorknose",
        "quux quux",
        f"{long_text} quux and quux",
        long_text,
        "bystander",
        "",
        None,
    ]
    scores, spans = zip(*predict_scores_and_spans(spark, tagger, texts))
    assert spans == (
        ["Zorkface, zorkhead", "zorknose"],
        ["quux quux"],
        ["quux", "quux"],
        [],
        [],
        [],
        [],
    )
    assert min(scores[:3]) > 0.7 and max(scores[3:]) < 0.1


def test_fits_on_very_long_labelled_texts(spark):
    def make_long_text(start_seed, n_insults):
        return " ".join(
            text(seed, n_insults) for seed in range(start_seed, start_seed + 850)
        )

    toxic, clean = (
        [(i, make_long_text(1_000 * i, n_insults)) for i in range(3)]
        for n_insults in (2, 0)
    )
    assert len(toxic[0][1]) > toxicity.SAMPLE_BYTES / 16
    tagger = ToxicityTagger.fit_documents(
        documents(spark, toxic), documents(spark, clean)
    )
    (toxic_score, toxic_spans), (clean_score, clean_spans) = predict_scores_and_spans(
        spark, tagger, [make_long_text(9_000, 2), make_long_text(9_000, 0)]
    )
    assert toxic_score > 0.7 and clean_score < 0.3 and toxic_spans and not clean_spans


def test_tagger_trained_on_single_class_always_predicts_that_class(spark):
    docs_df = documents(spark, [(i, text(i, 1)) for i in range(20)])
    empty_df = documents(spark, [])
    for toxic_df, clean_df in ((docs_df, empty_df), (empty_df, docs_df)):
        text_prediction, null_prediction = predict_scores_and_spans(
            spark, ToxicityTagger.fit_documents(toxic_df, clean_df), ["quux", None]
        )
        assert text_prediction == null_prediction and (
            text_prediction[0] > 0.9
            if toxic_df is docs_df
            else text_prediction[0] < 0.1
        )


def ambiguous_corpus():
    """Return toxic and clean rows, where 1/10 of all texts and 1/6 of single-insult texts are toxic."""
    toxic = [(i, text(i, 1 if i % 10 == 0 else 4)) for i in range(300)]
    return toxic, [(i, text(i, int(i % 18 == 0))) for i in range(300, 3_000)]


def test_scores_are_calibrated_to_full_class_distribution_despite_sampling(spark):
    toxic, clean = ambiguous_corpus()
    tagger = ToxicityTagger.fit_documents(
        documents(spark, toxic), documents(spark, clean), sample_rows=200
    )
    single_insult_score, *scores = (
        score
        for score, _ in predict_scores_and_spans(
            spark, tagger, [text(0, 1), *dict(toxic + clean).values()]
        )
    )
    assert single_insult_score < 0.3 and np.mean(scores) == approx(0.1, abs=0.01)


def test_query_calibrates_to_all_labelled_documents(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(toxicity, "SAMPLE_ROWS", 200)
    toxic, clean = ambiguous_corpus()
    orphan_labels = [(i, 1) for i in range(10_000, 15_000)]
    labels = [(i, 1) for i, _ in toxic] * 9 + [(i, 0) for i, _ in clean] + orphan_labels
    make_df(spark, "doc_id long, text string", toxic + clean).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    flagged_ids = [
        row.doc_id
        for row in queries.toxicity_scores(spark, str(tmp_path)).collect()
        if row.predicted
    ]
    assert len(flagged_ids) >= 270 and max(flagged_ids) < 300


def test_spans_are_learned_from_annotated_words(spark):
    rows = [
        (i, f"é {PLAIN[i]} quux {PLAIN[-i]}", [{"start": 10, "end": 14}])
        for i in range(40)
    ]
    rows += [(i, text(i, 0), [] if i % 2 else None) for i in range(40, 80)]
    annotated_df = make_df(
        spark,
        "doc_id long, text string, spans array<struct<start: int, end: int>>",
        rows,
    )
    (toxic_score, toxic_spans), (clean_score, clean_spans) = predict_scores_and_spans(
        spark, ToxicityTagger.fit_spans(annotated_df), ["you QUUX.", "you"]
    )
    assert (toxic_spans, clean_spans) == (
        ["QUUX"],
        [],
    ) and toxic_score > 0.7 > 0.3 > clean_score


def train_tagger(annotated_texts):
    """Train a tagger on texts in which toxic words are marked in uppercase."""
    labels = np.array(
        [word.isupper() for line in annotated_texts for word in line.split()]
    )
    is_toxic = np.array([line != line.lower() for line in annotated_texts])
    return ToxicityTagger.fit_words(
        TokenizedTexts.split(pa.array(annotated_texts)), labels, is_toxic
    )


def ambiguous_phrases():
    phrases = [
        "you QUUX",
        "fresh quux",
        "QUUX off",
        "quux soup",
        "ZORKFACE",
        "ZORKHEAD",
        "zorkberry",
    ]
    return [
        f"{text(i, 0)} {phrases[i % len(phrases)]} {text(-i, 0)}" for i in range(1, 281)
    ]


def test_disambiguates_by_context_and_ignores_clean_word_with_toxic_prefix():
    texts = ["you quux", "fresh quux", "quux off", "quux soup", "zorkberry", "zorkface"]
    predictions = (
        train_tagger(ambiguous_phrases()).judge_texts(pa.array(texts)).to_pylist()
    )
    spans = [
        [doc_text[span["start"] : span["end"]] for span in prediction["spans"]]
        for doc_text, prediction in zip(texts, predictions)
    ]
    assert spans == [["quux"], [], ["quux"], [], [], ["zorkface"]]


def test_marginals_and_scores_match_brute_force():
    tagger = train_tagger(ambiguous_phrases())
    weight_by_feature = dict(zip(tagger.features.to_pylist(), tagger.weights))

    def brute_force_marginals(words):
        emissions = []
        for prev_word, word, next_word in zip(["", *words], words, [*words[1:], ""]):
            features = [f"{word} "[:length] for length in (4, 5, 6, 8, None)] + [
                f"<{prev_word}",
                f">{next_word}",
            ]
            emissions.append(
                tagger.bias
                + sum(weight_by_feature.get(feature, 0) for feature in features)
            )
        paths = np.array(list(product((0, 1), repeat=len(words))), int)
        path_weights = np.exp(
            paths @ emissions
            + tagger.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        return path_weights @ paths / path_weights.sum()

    # Previous-word and next-word features must not cross document boundaries.
    texts = [
        "thank you",
        "quux",
        "off you quux zorknose fresh quux soup",
        "",
        "zorkberry",
    ]
    expected = [brute_force_marginals(doc_text.split()) for doc_text in texts]
    assert tagger.marginals(TokenizedTexts.split(pa.array(texts))) == approx(
        np.concatenate(expected)
    )
    log_odds = np.array(
        [
            tagger.calibration @ [1, np.log1p(marginals[marginals >= 0.05].sum())]
            for marginals in expected
        ]
    )
    assert tagger.judge_texts(pa.array(texts)).field("score").to_numpy() == approx(
        1 / (1 + np.exp(-log_odds))
    )


def test_empty_tables(spark):
    tagger = ToxicityTagger.fit_documents(documents(spark, []), documents(spark, []))
    assert (
        predict_scores_and_spans(spark, tagger, ["quux", None])
        == [(0.5, []), (0.5, [])]
        and predict_scores_and_spans(spark, tagger, []) == []
    )

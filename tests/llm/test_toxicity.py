import numpy as np
import pyarrow as pa
import pytest

from soundloom.llm.pu_learning import SparseExamples, non_negative_risk
from soundloom.llm.toxicity import fit_toxicity
from tests.llm.corpora import documents, edge_case_rows, prose, collect_result_rows

# Made-up insults used as synthetic test data.
INSULTS = ["grumblewit", "snarfle", "blorgs", "blorging"]


def make_document_text(doc_id):
    return prose(doc_id, 80, vocabulary=400) + (
        f" {INSULTS[doc_id // 5 % 4]}!" if doc_id % 5 == 0 else ""
    )


def test_risk_is_unbiased_and_clipped_at_zero():
    def make_examples(count, n_with_feature):
        return SparseExamples(
            count,
            np.arange(n_with_feature),
            np.zeros(n_with_feature, int),
            np.ones(n_with_feature),
        )

    weights = np.array([3.0, -2.0])
    positives = make_examples(10, 10)
    unlabelled = make_examples(100, 20)
    toxic_score, clean_score = 1 / (1 + np.exp([-1.0, 2.0]))
    risk, gradient = non_negative_risk(positives, unlabelled, 0.2, weights)
    assert risk == pytest.approx(0.2 * (1 - toxic_score) + 0.8 * clean_score)
    perturbed_risks = [
        non_negative_risk(positives, unlabelled, 0.2, weights + step)[0]
        for step in np.eye(2) * 1e-6
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_risks) - risk) / 1e-6, rel=1e-3
    )
    assert non_negative_risk(positives, unlabelled, 0.9, weights)[0] == pytest.approx(
        0.9 * (1 - toxic_score)
    )


@pytest.mark.parametrize("prior", [0.15, 0.25], ids=["prior too low", "prior too high"])
def test_detects_unlabelled_toxic_documents(spark, prior):
    rows = [(i, make_document_text(i)) for i in range(900)]
    positives_df = documents(spark, [*rows[:200:5], (None, None)])
    model = fit_toxicity(positives_df, documents(spark, rows + edge_case_rows()), prior)

    unseen_rows = [(-1, f"{prose('long', 100_000)} SNARFLE"), (-2, "they blorged")]
    actual = collect_result_rows(
        model.score(documents(spark, rows + edge_case_rows() + unseen_rows, "score")),
        "doc_id",
        "score",
    )
    assert len(actual) == len(rows + edge_case_rows() + unseen_rows) and all(
        0 <= score <= 1 for _, score in actual
    )
    assert {i for i, score in actual if score >= 0.5} == {-1, -2, *range(0, 900, 5)}


def test_risk_includes_all_rows_of_large_corpus(session, monkeypatch):
    texts = [
        f"{INSULTS[i % 4]} " * (1 + i % 7) if i % 101 == 0 else "fine"
        for i in range(120_000)
    ]
    corpus_df = session.createDataFrame(pa.table({"text": texts})).coalesce(2)
    actual = []

    def capture_initial_loss(positives, unlabelled, prior, start, penalty):
        actual.extend(np.append(*unlabelled.loss_as_negatives(start)))
        return start

    monkeypatch.setattr("soundloom.llm.toxicity.fit_weights", capture_initial_loss)
    model = fit_toxicity(
        documents(session, list(enumerate(INSULTS * 5))), corpus_df, 0.01
    )
    all_examples = model.vocabulary.examples(pa.array(texts, pa.binary()))
    assert len(model.vocabulary.features) >= len(INSULTS)
    assert actual == pytest.approx(
        np.append(*all_examples.loss_as_negatives(model.weights)), rel=1e-9
    )


def test_rare_insult_increases_score_despite_many_more_frequent_words(spark):
    # The rare insult is also synthetic.
    rare_insult = "zib"
    filler = " ".join(f"{i:x}" for i in range(2**18 + 1))
    suffixes = [f"{filler} {f'{rare_insult} ' * 50}"] * 2 + [filler] + [""] * 37
    toxic_rows = [
        (i, f"{' '.join(INSULTS)} {suffix}") for i, suffix in enumerate(suffixes)
    ]
    clean_rows = [(i, prose(i, 20)) for i in range(40, 300)]
    model = fit_toxicity(
        documents(spark, toxic_rows),
        documents(spark, toxic_rows + clean_rows),
        40 / 300,
    )
    insult_score, clean_score = model.vocabulary.examples(
        pa.array([rare_insult, "fine"], pa.binary())
    ).probabilities(model.weights)
    assert insult_score > 2 * clean_score


def test_handles_empty_training_data_and_null_text(spark):
    docs_df = documents(spark, [(1, "snarfle"), (2, None)])
    empty_df = documents(spark, [])
    assert collect_result_rows(
        fit_toxicity(empty_df, docs_df, 0.1).score(docs_df), "score"
    ) == [(0.0,), (0.0,)]
    assert fit_toxicity(docs_df, empty_df, 0.1).score(empty_df).collect() == []
    assert (
        fit_toxicity(docs_df.limit(1), docs_df, 1.0)
        .score(docs_df)
        .where("text IS NULL")
        .first()
        .score
        < 0.5
    )

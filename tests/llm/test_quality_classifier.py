import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tallyhouse.llm import quality_classifier, queries
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, write_corpus
from tests.support import rows_of, sample_archive


@pytest.fixture(scope="module")
def model(spark, rated_corpus):
    return queries.fit_quality_model(spark, rated_corpus)


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_classifies_held_out_documents_without_label_leakage(
    spark, rated_corpus, rated, tmp_path
):
    scores = rows_of(queries.quality_scores(spark, rated_corpus))
    assert [held_out for _, held_out, _, _ in scores] == list(
        map(is_held_out, range(len(rated)))
    )
    assert (
        np.mean(
            [
                predicted == rated[doc_id][1]
                for doc_id, held_out, _, predicted in scores
                if held_out
            ]
        )
        >= 0.98
    )
    flipped_rows = [
        (text, quality ^ is_held_out(doc_id))
        for doc_id, (text, quality) in enumerate(rated)
    ]
    assert (
        rows_of(queries.quality_scores(spark, write_corpus(tmp_path, flipped_rows)))
        == scores
    )


def test_per_class_accuracy_on_sample_corpus(spark):
    corpus_dir = sample_archive("sf0.01")
    predictions_df = queries.quality_scores(spark, corpus_dir).join(
        queries.read_table(spark, corpus_dir, "labels"), "doc_id"
    )
    accuracy_col = avg((col("predicted") == col("quality")).cast("int"))
    assert all(
        accuracy >= 0.9
        for _, accuracy in predictions_df.filter("held_out")
        .groupBy("quality")
        .agg(accuracy_col)
        .collect()
    )


def test_blockwise_knn_voting_matches_pairwise_reference(spark, model, rated):
    texts = [
        f"{left[:400]} {right[:400]}" for (left, _), (right, _) in zip(rated, rated[1:])
    ]
    expected_scores = []
    for weights in np.concatenate(
        list(quality_classifier.iter_term_weight_blocks(pa.array(texts)))
    ):
        vector = weights @ model.projection
        votes = sorted(
            zip(
                (
                    vector @ train_vector / np.linalg.norm(vector)
                    for train_vector in model.vectors
                ),
                model.labels,
            )
        )
        nearest = votes[-model.neighbours :]
        expected_scores.append(
            sum(cosine * label for cosine, label in nearest)
            / sum(cosine for cosine, _ in nearest)
        )
    scores = [
        score
        for _, score in rows_of(
            quality_classifier.score_quality(
                make_docs_df(spark, enumerate(texts)), model
            )
        )
    ]
    assert any(0 < score < 1 for score in scores)
    assert scores == pytest.approx(expected_scores, abs=1e-8)


def test_scores_edge_cases_and_uses_class_prior_for_empty_texts(spark, model):
    scores = dict(
        quality_classifier.score_quality(
            make_docs_df(spark, enumerate(EDGE_CASE_TEXTS)), model
        ).collect()
    )
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[0] == scores[1] == pytest.approx(model.labels.mean())


def test_voting_includes_all_tied_neighbours(spark):
    docs_df = make_docs_df(spark, enumerate(["the same text"] * 8))
    tied_model = quality_classifier.fit_classifier(
        docs_df, docs_df.selectExpr("doc_id", "int(doc_id < 2) AS label"), neighbours=3
    )
    assert {
        row.score
        for row in quality_classifier.score_quality(docs_df, tied_model).collect()
    } == {0.25}


def test_scores_default_to_one_half_without_labels(spark, mixed_corpus):
    assert {
        row[2:] for row in queries.quality_scores(spark, mixed_corpus).collect()
    } == {(0.5, 1)}

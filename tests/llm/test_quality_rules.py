import numpy as np
import pandas as pd
from pyspark.sql.functions import col, upper

from tallyhouse.llm import queries
from tallyhouse.llm.decision_list import DecisionList
from tallyhouse.llm.examples import collect_labelled_sample
from tallyhouse.llm.quality_rules import apply_rules, learn_rules
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df, generate_rated_texts
from tests.support import rows_of


def test_statistics_match_brute_force_and_only_fixed_rules_apply_without_labels(
    spark, mixed_corpus, texts
):
    expected_rows = [
        (doc_id, *stats, not stats[-1], None)
        for doc_id, stats in enumerate(map(brute_force.base_statistics, texts))
    ]
    assert rows_of(queries.quality_rule_verdicts(spark, mixed_corpus)) == expected_rows


def test_fixed_rules_at_threshold_boundaries(spark):
    def make_number_text(count: int) -> str:
        return " ".join(map(str, range(count)))

    texts = [
        make_number_text(9),
        make_number_text(10),
        f"a b c d e {make_number_text(40)} a b c d e",
        f"a b c d e {make_number_text(39)} a b c d e",
    ]
    result_df = apply_rules(
        make_docs_df(spark, enumerate(texts)).coalesce(1), DecisionList()
    )
    assert rows_of(result_df.select("doc_id", "kept")) == [
        (0, False),
        (1, True),
        (2, True),
        (3, False),
    ]


def test_learned_rules_generalise_to_unseen_documents(spark, rated_corpus):
    labels_df = queries.read_table(spark, rated_corpus, "labels").withColumnRenamed(
        "quality", "label"
    )
    decision_list = learn_rules(queries.read_table(spark, rated_corpus), labels_df)
    held_out_examples = generate_rated_texts(seed=9, count=400)
    result_rows = apply_rules(
        make_docs_df(spark, enumerate(text for text, _ in held_out_examples)),
        decision_list,
    ).collect()
    assert 0 < len(decision_list.rules) <= 5
    assert (
        np.mean(
            [
                (row.rejected_by is None) == held_out_examples[row.doc_id][1]
                for row in result_rows
            ]
        )
        >= 0.98
    )


def test_sequential_covering_recovers_rules_from_noisy_labels_and_spark_applies_them_in_order(
    spark,
):
    rng = np.random.default_rng(1)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (
        ((features.a > 0.6) & (features.b <= 0.5)) | (features.c > 0.85)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(len(true_labels)) < 0.03)
    decision_list = DecisionList.learn(
        features[:4000], noisy_labels[:4000], min_support=10, min_precision=0.8
    )
    assert len(decision_list.rules) <= 4 and all(
        len(rule.conditions) <= 3 for rule in decision_list.rules
    )

    held_out_df = spark.createDataFrame(features[4000:].assign(n=range(2000)))
    first_match_col = decision_list.first_match({name: col(name) for name in "abcd"})
    matches = [
        rule_text for _, rule_text in rows_of(held_out_df.select("n", first_match_col))
    ]
    assert (
        np.mean([rule_text is not None for rule_text in matches] == true_labels[4000:])
        > 0.98
    )
    first_rule = decision_list.rules[0]
    assert [rule_text == str(first_rule) for rule_text in matches] == first_rule.covers(
        features[4000:]
    ).tolist()


def test_labelled_sample_is_bounded_and_handles_invalid_or_conflicting_labels(spark):
    docs_df = make_docs_df(
        spark, [(1, "a"), (2, "b"), (3, "c"), (4, "d"), (None, "e"), *[(5, "f")] * 9]
    )
    edge_case_labels = [(1, 1), (1, 0), (2, None), (3, 7), (4, 1), (None, 1), (8, 1)]
    labels_df = spark.createDataFrame(edge_case_labels, "doc_id long, label int")
    assert rows_of(collect_labelled_sample(docs_df, labels_df, upper, 2)) == [
        ("A", 0),
        ("D", 1),
    ]
    assert (
        len(
            collect_labelled_sample(
                docs_df, spark.createDataFrame([(5, 1)], labels_df.schema), upper, 2
            )
        )
        == 2
    )

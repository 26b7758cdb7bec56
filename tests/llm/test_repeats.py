import random
import string
from collections import defaultdict

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.repeats import remove_repeats, find_repeat_groups
from tallyhouse.llm.suffix_array import find_maximal_repeats
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df
from tests.support import configured, rows_of


def collect_removal_results(docs_df, **kwargs):
    rows = remove_repeats(docs_df, **kwargs).orderBy("doc_id", "n_bytes").collect()
    return [(list(map(tuple, row.spans)), row.kept) for row in rows]


def test_removal_matches_brute_force(spark, mixed_corpus, texts):
    byte_lengths = [len((text or "").encode()) for text in texts]
    expected_rows = [
        (
            doc_id,
            byte_lengths[doc_id],
            byte_lengths[doc_id] - len(remaining),
            len(spans),
            brute_force.sha256(remaining),
        )
        for doc_id, (spans, remaining) in enumerate(
            brute_force.without_repeats(texts, 200)
        )
    ]
    assert (
        rows_of(queries.repeated_passage_removal(spark, mixed_corpus)) == expected_rows
    )


@pytest.mark.parametrize(
    ("window", "max_bucket"), [(8, 1000), (16, 1000), (16, 6), (41, 1000), (41, 2)]
)
def test_removal_matches_brute_force_on_two_letter_alphabet(spark, window, max_bucket):
    rng = random.Random(window)
    texts = [
        "".join(rng.choices("ab", [3, 1], k=rng.randint(0, 300))) for _ in range(60)
    ]
    texts += [
        rng.choice(texts)[:length] + rng.choice(texts)[-length:]
        for length in range(20, 80)
    ]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_removal_results(
            make_docs_df(spark, enumerate(texts)),
            min_bytes=window,
            max_bucket=max_bucket,
        )
    assert actual == brute_force.without_repeats(texts, window)


def test_removal_handles_min_length_overlaps_and_document_boundaries(spark):
    passage = "".join(random.Random(1).choices(string.ascii_letters, k=600))
    texts = [
        f"1{passage[:200]}2",
        f"3{passage[:200]}4{passage[200:399]}5",
        f"6{passage[200:399]}7",
        passage[400:500],
        passage[500:600],
        passage[400:600],
        "x" * 200,
        "y" * 201,
    ]
    spans = [
        spans
        for spans, _ in collect_removal_results(make_docs_df(spark, enumerate(texts)))
    ]
    assert spans == [[(1, 201)], [(1, 201)], [], [], [], [], [], [(0, 201)]]


def test_rows_with_null_or_duplicate_ids_are_separate_documents(spark):
    rows = [
        (None, "abcdefghij"),
        (None, "-abcdefghi-"),
        (1, "twice over"),
        (1, "twice over"),
        (1, "a different text"),
    ]
    assert collect_removal_results(
        make_docs_df(spark, rows), min_bytes=8
    ) == brute_force.without_repeats([text for _, text in rows], 8)


def test_find_maximal_repeats_returns_left_diverse_intervals_with_all_occurrences():
    segments = [b"xAB-seed-12p", b"yAB-seed-12q", b"zzB-seed-13", b"zzB-seed-99"]
    repeats = find_maximal_repeats(segments, anchors=[4] * 4, copies=[1] * 4, window=7)
    assert {
        suffixes[0].content[:length]: sorted(suffix[1:] for suffix in suffixes)
        for length, suffixes in repeats
    } == {
        b"AB-seed-12": [(0, 1), (1, 1)],
        b"B-seed-1": [(0, 2), (1, 2), (2, 2)],
        b"B-seed-": [(0, 2), (1, 2), (2, 2), (3, 2)],
        b"zzB-seed-": [(2, 0), (3, 0)],
    }


@pytest.mark.parametrize("max_bucket", [1000, 2])
def test_repeat_groups_match_brute_force_maximal_repeats(spark, max_bucket):
    rng = random.Random(5)
    passage_a, passage_b = (
        "".join(rng.choices(string.ascii_letters, k=length)) for length in (150, 90)
    )
    texts = [
        f"1{passage_a}2",
        f"{passage_a}3{passage_b}",
        f"456{passage_a}",
        f"7{passage_b}8{passage_b}9",
        "nothing shared in here at all",
    ]
    occurrences = defaultdict(set)
    for row in find_repeat_groups(
        make_docs_df(spark, enumerate(texts)), 20, max_bucket
    ).collect():
        occurrences[row.group_id, row.length, row.n_occurrences].add(
            (row.doc_id, row.start)
        )
    assert all(
        count == len(positions) for (_, _, count), positions in occurrences.items()
    )
    assert {
        (key[1], frozenset(positions)) for key, positions in occurrences.items()
    } == brute_force.maximal_repeats(texts, 20)

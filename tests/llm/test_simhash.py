import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.simhash import (
    SimHashSettings,
    connect_fingerprints,
    drop_near_duplicates,
    fingerprint,
)
from tests.llm import brute_force
from tests.llm.corpus import make_docs_df
from tests.support import configured, rows_of


def to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def test_fingerprints_and_groups_match_brute_force(spark, mixed_corpus, texts):
    fingerprints = list(map(brute_force.simhash, texts))
    groups = brute_force.connected_components(fingerprints)
    assert any(
        fingerprints[n] != fingerprints[group_id] for n, group_id in enumerate(groups)
    )
    expected = [
        (n, f"{fingerprints[n]:016x}", group_id, groups.count(group_id))
        for n, group_id in enumerate(groups)
    ]
    assert rows_of(queries.near_duplicate_groups(spark, mixed_corpus)) == expected


@pytest.mark.parametrize("width", [1, 5])
def test_fingerprint_supports_custom_shingle_width(spark, texts, width):
    actual_df = make_docs_df(spark, enumerate(texts)).select(
        "doc_id", fingerprint("text", width)
    )
    assert rows_of(actual_df) == [
        (n, to_signed_int64(brute_force.simhash(text, width)))
        for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(block_size=16),
        SimHashSettings(block_size=16, max_blocks=2),
        SimHashSettings(max_distance=4, key_bytes=1),
    ],
    ids=str,
)
def test_components_match_brute_force_for_chains_and_dense_clusters(spark, settings):
    rng = random.Random(3)

    def flip_bits(bits: int, count: int, positions: range = range(64)) -> int:
        return bits ^ sum(1 << bit for bit in rng.sample(positions, count))

    chain = [0]
    centre = rng.getrandbits(64)
    isolated = [rng.getrandbits(64) for _ in range(300)]
    for _ in range(40):
        chain.append(flip_bits(chain[-1], 3))
    cluster = [
        flip_bits(centre, rng.randint(1, 7), range(0, 64, 4)) for _ in range(300)
    ]
    fingerprints = list(
        {
            *chain,
            *cluster,
            *isolated,
            *(flip_bits(bits, rng.randint(3, 5)) for bits in isolated),
        }
    )

    fingerprints_df = spark.createDataFrame(
        [(to_signed_int64(bits),) for bits in fingerprints], "fingerprint long"
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        components = dict(
            connect_fingerprints(fingerprints_df, settings)
            .select("fingerprint", "component")
            .collect()
        )
    labels = [components[to_signed_int64(bits)] for bits in fingerprints]
    assert list(map(labels.index, labels)) == brute_force.connected_components(
        fingerprints, settings.max_distance
    )


def test_pairs_sharing_only_an_oversized_posting_list_are_connected(spark):
    rng = random.Random(4)
    # All fingerprints share the first three bytes and each pair differs in the next three, so it shares only one posting list.
    originals = [rng.getrandbits(39) << 24 for _ in range(200)]
    near_duplicates = [
        bits ^ sum(1 << (8 * byte + rng.randrange(8)) for byte in (3, 4, 5))
        for bits in originals
    ]
    fingerprints_df = spark.createDataFrame(
        [(bits,) for bits in originals + near_duplicates], "fingerprint long"
    )
    components_df = connect_fingerprints(
        fingerprints_df, SimHashSettings(block_size=1, max_blocks=1)
    )
    components = dict(components_df.select("fingerprint", "component").collect())
    labels = [components[bits] for bits in originals + near_duplicates]
    assert list(map(labels.index, labels)) == 2 * list(range(len(originals)))


def test_deduplication_keeps_one_row_per_group_with_null_or_duplicate_ids(spark, texts):
    groups = brute_force.connected_components(list(map(brute_force.simhash, texts)))
    bad_id_rows = [
        (20, "another text under an id that is taken"),
        (None, "a text that has no id"),
    ]
    rows = [*enumerate(texts), (4, texts[4]), (None, texts[5]), *bad_id_rows]
    expected = [(group_id, texts[group_id]) for group_id in set(groups)] + bad_id_rows
    assert rows_of(drop_near_duplicates(make_docs_df(spark, rows))) == rows_of(
        make_docs_df(spark, expected)
    )


def test_settings_reject_key_bytes_too_large_for_max_distance():
    with pytest.raises(ValueError):
        SimHashSettings(max_distance=3, key_bytes=6)

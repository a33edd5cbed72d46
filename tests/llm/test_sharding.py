"""Test weighted shard assignment, minimal reassignment when weights change, and contiguous slot numbering."""

import math
import zlib
from collections import Counter

import pytest
import xxhash

from coverline.llm import jobs, sharding
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    uses_python_udf,
    table,
    add_conflicting_columns,
)
from tests.support.tables import collect_rows

SHARD_WEIGHTS = {0: 1.0, 1: 2.0, 5: 5.0}


def get_reassignment_rates(spark, new_weights):
    sharded_df = sharding.with_shard(
        sharding.with_shard(spark.range(40_000), "id", SHARD_WEIGHTS),
        "id",
        new_weights,
        "after",
    )
    return {
        (old, new): count / 40_000
        for old, new, count in sharded_df.groupBy("shard", "after").count().collect()
    }


def assert_contiguous_slots(rows):
    shard_sizes = Counter(row["shard"] for row in rows)
    assert {(row["shard"], row["slot"]) for row in rows} == {
        (shard, slot) for shard in shard_sizes for slot in range(shard_sizes[shard])
    }


def test_shards_and_slots_match_python_reference(spark):
    def rendezvous_score(key, shard):
        hash_value = xxhash.xxh64_intdigest(
            shard.to_bytes(4, "little"), xxhash.xxh64_intdigest(str(key).encode(), 42)
        )
        return math.log(((hash_value >> 12) + 0.5) / 2**52) / SHARD_WEIGHTS[shard]

    expected, shard_sizes = [], Counter()
    for key in sorted(
        range(500),
        key=lambda key: xxhash.xxh64_intdigest(key.to_bytes(8, "little"), 42) ^ 2**63,
    ):
        shard = max(SHARD_WEIGHTS, key=lambda shard: rendezvous_score(key, shard))
        expected.append((key, shard, shard_sizes[shard]))
        shard_sizes[shard] += 1
    sharded_df = sharding.with_slot(
        sharding.with_shard(spark.range(500), "id", SHARD_WEIGHTS),
        ["id"],
        len(SHARD_WEIGHTS),
    )
    assert sorted(sharded_df.collect()) == sorted(expected)


def test_shard_sizes_are_proportional_to_weights(spark):
    assert get_reassignment_rates(spark, SHARD_WEIGHTS) == pytest.approx(
        {(0, 0): 1 / 8, (1, 1): 2 / 8, (5, 5): 5 / 8}, abs=0.01
    )


@pytest.mark.parametrize(
    "after, changed, share",
    [
        (SHARD_WEIGHTS | {7: 2.0}, 7, 0.2),
        ({0: 1.0, 5: 5.0}, 1, 0.25),
        (SHARD_WEIGHTS | {0: 3.0}, 0, 0.175),
    ],
)
def test_rows_move_only_to_or_from_the_changed_shard(spark, after, changed, share):
    reassignment_rates = {
        pair: rate
        for pair, rate in get_reassignment_rates(spark, after).items()
        if pair[0] != pair[1]
    }
    assert all(changed in pair for pair in reassignment_rates) and sum(
        reassignment_rates.values()
    ) == pytest.approx(share, abs=0.01)


@pytest.mark.parametrize("weights", [{}, {0: 0.0}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        sharding.with_shard(spark.range(1), "id", weights)


def test_slots_with_skewed_key_are_contiguous_and_independent_of_partitioning(spark):
    skewed_df = add_conflicting_columns(
        spark.range(3000).selectExpr(
            "id AS doc_id", "IF(id % 3 = 0, NULL, id) AS key", "0 AS slot"
        )
    )
    sharded_df = sharding.with_shard(skewed_df, "key", sharding.equal_weights(4))
    first, second = (
        collect_by_doc_id(
            sharding.with_slot(
                sharded_df.repartition(num_partitions), ["doc_id"], num_partitions
            )
        )
        for num_partitions in (1, 4)
    )
    assert (
        first == second
        and len({row["shard"] for row in first.values() if row["key"] is None}) == 1
    )
    assert_contiguous_slots(list(first.values()))


def test_manifest_matches_written_shards_for_edge_case_rows(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 20),
        (None, "no id"),
        (None, "no id"),
        (1, "same id"),
    ]
    table(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    manifest_df = jobs.shard_manifest(spark, str(tmp_path))
    manifest_rows = collect_rows(manifest_df)
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(
        (row["doc_id"], row["size"], row["text_crc32"]) for row in manifest_rows
    ) == Counter((doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded)
    assert {
        row["grown_shard"]
        for row in manifest_rows
        if row["grown_shard"] != row["shard"]
    } == {8}
    assert_contiguous_slots(manifest_rows)
    assert not uses_python_udf(manifest_df)

    sharding.write_shards(
        table(spark, rows), "doc_id", sharding.equal_weights(8), f"{tmp_path}/shards"
    )
    written_rows = collect_rows(spark.read.parquet(f"{tmp_path}/shards"))
    written_counts, manifest_counts = (
        Counter((row["doc_id"], row["shard"]) for row in records)
        for records in (written_rows, manifest_rows)
    )
    assert written_counts == manifest_counts

import numpy as np
import pyarrow as pa

from tallyhouse.llm.arrays import hash_shingles, mix_hashes, build_records
from tallyhouse.llm.collisions import build_entry_dtype, process_key_collisions


def test_small_groups_share_a_bucket_and_hot_key_is_split_across_buckets(spark):
    entry_dtype = build_entry_dtype(id="i8")

    def build_entries(batches):
        for batch in batches:
            keys = mix_hashes(batch["key"].to_numpy().astype(np.uint64))
            yield build_records(entry_dtype, key=keys, id=batch["id"].to_numpy())

    def process_bucket(bucket):
        columns = {name: bucket[name].copy() for name in ("id", "crowded")}
        return pa.table(columns | {"bucket": np.full(len(bucket), bucket["id"].min())})

    # IDs below 3,000 have three rows per key, those up to 7,000 four, and the rest one hot key.
    key_expr = "CASE WHEN id < 3000 THEN id % 1000 WHEN id < 7000 THEN 1000 + id % 1000 ELSE 9999 END"
    df = spark.range(0, 12_000, 1, 5).selectExpr("id", f"{key_expr} AS key")
    schema = "id long, crowded boolean, bucket long"
    rows = process_key_collisions(
        df,
        build_entries,
        entry_dtype,
        process_bucket,
        schema,
        expected_entries=0,
        crowd=3,
    ).collect()
    assert sorted((row.id, row.crowded) for row in rows) == [
        (n, n >= 3_000) for n in range(12_000)
    ]
    assert (
        len({(row.id % 1_000, row.bucket) for row in rows if not row.crowded}) == 1_000
    )
    assert np.unique([row.bucket for row in rows], return_counts=True)[1].max() < 800


def test_key_is_flagged_hot_only_if_split_or_over_capacity(spark):
    entry_dtype = build_entry_dtype(id="i8")

    def build_entries(batches):
        for batch in batches:
            keys = mix_hashes(batch["key"].to_numpy().astype(np.uint64))
            yield build_records(entry_dtype, key=keys, id=batch["id"].to_numpy())

    def process_bucket(bucket):
        return pa.table({"id": bucket["id"][bucket["crowded"]]})

    # Each partition has key 1 twice and key 2 three times. Only the first has key 3, six times.
    key_expr = "CASE WHEN id % 20 < 2 THEN 1 WHEN id % 20 < 5 THEN 2 WHEN id < 11 THEN 3 ELSE id END"
    df = spark.range(0, 100, 1, 5).selectExpr("id", f"{key_expr} AS key")
    flagged_df = process_key_collisions(
        df,
        build_entries,
        entry_dtype,
        process_bucket,
        "id long",
        expected_entries=0,
        crowd=3,
        room=10,
    )
    expected = [n for n in range(100) if 2 <= n % 20 < 5 or 5 <= n < 11]
    assert sorted(row.id for row in flagged_df.collect()) == expected


def test_shingle_hashes_depend_on_every_byte_and_word_order():
    texts = [
        "a b",
        "b a",
        "ab",
        "a b\x00",
        "x" * 8,
        "x" * 9,
        "x" * 40 + "y",
        "x" * 41,
        "A\t B\n",
    ]
    hashes, offsets = hash_shingles(pa.array(texts), 5)
    assert offsets.tolist() == list(range(len(texts) + 1))
    assert hashes[0] == hashes[-1]
    assert len(set(hashes)) == len(texts) - 1

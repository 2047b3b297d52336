import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_rows_equal
from tillworks.distributed import packets


def test_small_chunks_are_coalesced_into_one_packet_per_shard():
    chunks = [[np.arange(100) - 50 * i, np.full(100, i << 40)] for i in range(200)]
    packed = pa.Table.from_batches(packets._emit_packets(chunks, keys=1, shards=16))
    assert len(packed) == 16
    assert sorted(packets._unpack(packed).T.tolist()) == sorted(
        np.concatenate(chunks, axis=1).T.tolist()
    )


def test_all_zero_rows_and_empty_chunks_round_trip():
    (packed,) = packets._emit_packets(
        [np.zeros((2, 0), np.int64), np.zeros((2, 3), np.int64)], keys=1, shards=4
    )
    assert packets._unpack(packed).tolist() == [[0, 0, 0], [0, 0, 0]]


@pytest.mark.parametrize("fan_out", [4, 64], ids=["two hops", "one hop"])
def test_rows_with_same_key_are_routed_to_same_shard(spark, monkeypatch, fan_out):
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    key_counts = packets.map_shards(
        spark.range(3000, numPartitions=3),
        lambda batches: ([batch["id"].to_numpy() % 100 - 50] for batch in batches),
        lambda columns: pa.table(
            list(np.unique(columns[0], return_counts=True)), ["key", "n"]
        ),
        "key long, n long",
        shards=11,
    )
    assert_rows_equal(key_counts, [(key, 30) for key in range(-50, 50)])


def test_sorting_rows_by_id_reduces_packet_size():
    columns = np.random.default_rng(1).integers(0, [[500], [50_000]], (2, 100_000))
    unsorted_batch, sorted_batch = (
        next(packets._emit_packets([columns], keys=1, shards=8, ids=ids))
        for ids in (None, (0, 1))
    )
    assert sorted(packets._unpack(sorted_batch, (0, 1)).T.tolist()) == sorted(
        columns.T.tolist()
    )
    assert sorted_batch.nbytes < unsorted_batch.nbytes / 2


@pytest.mark.parametrize("fan_out", [4, 64], ids=["two hops", "one hop"])
def test_sorted_ids_round_trip_across_full_int64_range(spark, monkeypatch, fan_out):
    monkeypatch.setattr(packets, "FAN_OUT", fan_out)
    ids = [-(2**63), -(2**32), -1, 0, 1, 2**32, 2**63 - 1]
    input_rows = [
        (first, index, second) for first in ids for index, second in enumerate(ids)
    ]
    actual = packets.map_shards(
        spark.range(2, numPartitions=2),
        lambda batches: (np.array(input_rows).T for _ in batches),
        lambda columns: pa.table(list(columns), ["first", "number", "second"]),
        "first long, number long, second long",
        shards=11,
        ids=(0, 2),
    )
    assert_rows_equal(actual, 2 * input_rows)

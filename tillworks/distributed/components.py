"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import min_by

from tillworks.sources.scratch import materialize

EDGES_PER_CHUNK = 500_000

# Pickle this module by value so tasks can run on executors that do not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_local_components(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the lowest node index in each node's component, computed within one task. Nodes are numbered from 0."""
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _contract_chunk(edges: pa.Table) -> pa.RecordBatch:
    """Map each node to the lowest-priority node reachable within this chunk of edges."""
    endpoints = np.concatenate([edges["src"].to_numpy(), edges["dst"].to_numpy()])
    priorities = np.concatenate(
        [edges["src_priority"].to_numpy(), edges["dst_priority"].to_numpy()]
    )
    sorted_priorities, first_indices, node_indices = np.unique(
        priorities, return_index=True, return_inverse=True
    )
    root = find_local_components(*np.split(node_indices, 2), len(sorted_priorities))
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {"node": nodes, "root": nodes[root], "priority": sorted_priorities[root]}
    )


def _find_representatives(
    edges: DataFrame, seed: int, edges_per_chunk: int
) -> DataFrame:
    """Map each node to the lowest-priority node reachable within any chunk.

    This is expected to eliminate at least a quarter of the nodes. Chunks are not partitioned by node, so high-degree
    nodes do not cause task skew.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, num_rows = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, edges_per_chunk):
                buffer.append(batch.slice(start, edges_per_chunk))
                num_rows += buffer[-1].num_rows
                if num_rows >= edges_per_chunk:
                    yield _contract_chunk(pa.Table.from_batches(buffer))
                    buffer, num_rows = [], 0
        if buffer:
            yield _contract_chunk(pa.Table.from_batches(buffer))

    # For a fixed seed xxhash64 permutes the 64-bit integers, so no two nodes share a priority.
    return (
        edges.selectExpr(
            "src",
            "dst",
            *(
                f"xxhash64({seed}, {endpoint}) AS {endpoint}_priority"
                for endpoint in ("src", "dst")
            ),
        )
        .mapInArrow(contract_partition, "node bigint, root bigint, priority bigint")
        .groupBy("node")
        .agg(min_by("root", "priority").alias("component"))
    )


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return ``(node, component)`` for every node in an undirected graph of bigint edges ``(src, dst)``.

    ``component`` is the ID of an arbitrary member. The number of iterations is logarithmic in the size of the largest
    component, regardless of its diameter, and the edge set shrinks with each one. ``edges`` is read several times.
    """
    mappings = []
    while True:
        num_chunks = max(math.ceil(edges.count() / edges_per_chunk), 1)
        mapping = materialize(
            _find_representatives(
                edges.repartition(num_chunks), len(mappings), edges_per_chunk
            )
        )
        mappings.append(mapping)
        if num_chunks == 1:
            break
        edges = materialize(
            edges.join(mapping.toDF("src", "a"), "src")
            .join(mapping.toDF("dst", "b"), "dst")
            .filter("a <> b")
            .selectExpr("least(a, b) AS src", "greatest(a, b) AS dst")
            .distinct()
        )

    components = mappings.pop()
    for mapping in reversed(mappings):
        merged = mapping.join(
            components.toDF("component", "merged"), "component", "left"
        )
        components = merged.selectExpr(
            "node", "coalesce(merged, component) AS component"
        )
    return components

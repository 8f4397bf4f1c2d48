"""In-memory connected components over the edges of a single task, used by ``components``."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def encode_nodes(
    src: pa.ChunkedArray, dst: pa.ChunkedArray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode edge endpoints, returning the distinct nodes and ``(2, n)`` indices."""
    encoded = pa.concat_arrays([*src.chunks, *dst.chunks]).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().reshape(2, -1)


def label_components(endpoints: np.ndarray, n_nodes: int) -> np.ndarray:
    """Label each node with the smallest node index in its connected component."""
    root = np.arange(n_nodes)
    while (root[endpoints[0]] != root[endpoints[1]]).any():
        np.minimum.at(root, root[endpoints].max(axis=0), root[endpoints].min(axis=0))
        while (root[root] != root).any():
            root = root[root]
    return root


def local_leaders(edges: pa.Table) -> pa.Table:
    """Map each ``node`` to its ``leader``, the node with the lowest ``ticket`` in its component."""
    nodes, endpoints = encode_nodes(edges["a"], edges["b"])
    priorities = np.empty(len(nodes), "int64")
    priorities[endpoints] = edges["a_ticket"].to_numpy(), edges["b_ticket"].to_numpy()
    order = np.argsort(priorities)
    rank = np.argsort(order)
    leader = order[label_components(rank[endpoints], len(nodes))[rank]]
    return pa.table(
        {"node": nodes, "leader": nodes.take(leader), "ticket": priorities[leader]}
    )

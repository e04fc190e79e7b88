"""A graph partitioned into blocks of nodes, for iterative message passing along edges.

Edges are shuffled once to build routing tables that are cached with their blocks. In each
iteration, a block then sends a single compressed *message* to each peer. Messages contain no node
IDs, since both blocks know which of their nodes map to each message *slot*, and a node's value is
included only once regardless of how many edges use it.
"""

import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from linemill.operators.tasks import ship_library

MESSAGE_SCHEMA = "block int, peer int, data array<binary>"
ROUTE_SCHEMA = f"{MESSAGE_SCHEMA}, outward boolean"
# Sentinel `peer` value for a block's local state.
SELF_PEER = -1
ARRAY_HEADER = struct.Struct("<cq")

Arrays = Sequence[np.ndarray]


class Block:
    """A single block within a task. A node's *local index* is its position in sorted `nodes`."""

    def __init__(self, routes: pa.Table):
        self.number = routes["block"][0].as_py()
        route_keys = zip(routes["peer"].to_pylist(), routes["outward"].to_pylist())
        self._routes = dict(zip(route_keys, routes["data"]))
        (self.nodes,) = _unpack_arrays(self._routes[SELF_PEER, False])

    def send(self, build_payload: Callable[..., Arrays], own: Arrays = ()) -> pa.Table:
        """Build messages: `build_payload(local_indices, slots)` per peer, `own` for this block."""
        messages = [_pack_arrays(self.number, SELF_PEER, own)]
        for (peer, is_outgoing), route in self._routes.items():
            if is_outgoing:
                messages.append(
                    _pack_arrays(
                        peer, self.number, build_payload(*_unpack_arrays(route))
                    )
                )
        return pa.concat_tables(messages)

    def received(
        self, messages: pa.Table
    ) -> Iterator[tuple[np.ndarray, np.ndarray, Arrays]]:
        """Yield the destination local indices, their slots and the payload of each peer message."""
        for peer, data in zip(messages["peer"].to_pylist(), messages["data"]):
            if peer not in (SELF_PEER, None):
                yield *_unpack_arrays(self._routes[peer, False]), _unpack_arrays(data)

    def own(self, messages: pa.Table) -> Arrays:
        """Return the local state that this block sent to itself."""
        return _unpack_arrays(
            messages["data"][messages["peer"].to_pylist().index(SELF_PEER)]
        )


class Blocks:
    """Integer `nodes` partitioned into `count` blocks, with routing tables for distinct `links`.

    Messages flow from `src` to `dst`. If `merging` is set, a block's values for the same
    destination may share a slot, so that a hub receives one value per block. Use this as a context
    manager to unpersist the cached DataFrames on exit.
    """

    def __init__(
        self, nodes: DataFrame, links: DataFrame, count: int, merging: bool = False
    ):
        ship_library(links.sparkSession)
        self.count = count
        self._cached: list[DataFrame] = []
        block_keys = {"sender": self.block_of("src"), "receiver": self.block_of("dst")}
        edges = links.select(col("src").cast("long"), col("dst").cast("long"))
        edge_groups = (
            edges.repartition(count, *block_keys.values())
            .withColumns(block_keys)
            .groupBy(*block_keys)
        )
        routes = edge_groups.applyInArrow(
            lambda group: _routes(group, merging), ROUTE_SCHEMA
        )
        members = self._placed(
            nodes.select(self.block_of("node"), col("node").cast("long"))
        )
        self._routes = self.keep(
            self.paired(members, routes, _to_local_indices, ROUTE_SCHEMA)
        )

    def block_of(self, node_column: str) -> Column:
        """Return the hash-assigned `block` ID for each node in `node_column`."""
        node_hash = xxhash64(col(node_column).cast("long"))
        return pmod(node_hash, lit(self.count)).cast("int").alias("block")

    def keep(self, df: DataFrame) -> DataFrame:
        """Partition `df` by `block` and cache it to avoid further shuffles."""
        self._cached.append(self._placed(df).sortWithinPartitions("block").persist())
        # Later plans only use a cached table's partitioning and ordering once it is materialized.
        self._cached[-1].count()
        return self._cached[-1]

    def paired(
        self, partitioned_df: DataFrame, df: DataFrame, func, schema: str
    ) -> DataFrame:
        """Cogroup both DataFrames by `block` and apply `func` to each pair of groups."""
        groups = partitioned_df.groupBy("block").cogroup(
            self._placed(df).groupBy("block")
        )
        return groups.applyInArrow(func, schema)

    def apply(
        self, df: DataFrame, func: Callable[[Block, pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply `func` to each block and the rows of `df` with the matching `block` ID."""
        return self.paired(
            self._routes, df, lambda own, rows: func(Block(own), rows), schema
        )

    def each(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply `func` to each block."""
        return self._routes.groupBy("block").applyInArrow(
            lambda own: func(Block(own)), schema
        )

    def _placed(self, df: DataFrame) -> DataFrame:
        return df.repartitionById(self.count, "block")

    def __enter__(self) -> "Blocks":
        return self

    def __exit__(self, *exc_info: object) -> None:
        for df in reversed(self._cached):
            df.unpersist()


def _routes(edges: pa.Table, merging: bool) -> pa.Table:
    """Build the sender's and receiver's node-to-slot mappings from the edges between two blocks."""
    src = edges["src"].to_numpy()
    dst = edges["dst"].to_numpy()
    _, src_codes, fan_out = np.unique(src, return_inverse=True, return_counts=True)
    _, dst_codes, fan_in = np.unique(dst, return_inverse=True, return_counts=True)
    is_merged = merging & (fan_in[dst_codes] > fan_out[src_codes])
    slot_keys = np.where(is_merged, len(fan_out) + dst_codes, src_codes)
    order = np.argsort(slot_keys)
    is_first = np.diff(slot_keys[order], prepend=-1) > 0
    slots = np.cumsum(is_first) - 1
    src_mask = is_first | is_merged[order]
    dst_mask = is_first | ~is_merged[order]
    sender = edges["sender"][0].as_py()
    receiver = edges["receiver"][0].as_py()
    route_rows = [
        _pack_arrays(
            sender, receiver, [src[order[src_mask]], slots[src_mask]], outward=True
        ),
        _pack_arrays(
            receiver, sender, [dst[order[dst_mask]], slots[dst_mask]], outward=False
        ),
    ]
    return pa.concat_tables(route_rows)


def _to_local_indices(members: pa.Table, routes: pa.Table) -> pa.Table:
    """Return a block's sorted nodes and its routes with node IDs replaced by local indices."""
    block_id = (members if len(members) else routes)["block"][0].as_py()
    route_arrays = [_unpack_arrays(data) for data in routes["data"]]
    node_ids = pa.chunked_array(
        [*members["node"].chunks, *(endpoints for endpoints, _ in route_arrays)]
    )
    nodes = node_ids.unique().sort().to_numpy()
    local_routes = [
        _pack_arrays(
            block_id,
            peer.as_py(),
            [nodes.searchsorted(endpoints), slots],
            outward=is_outgoing.as_py(),
        )
        for peer, is_outgoing, (endpoints, slots) in zip(
            routes["peer"], routes["outward"], route_arrays
        )
    ]
    return pa.concat_tables(
        [_pack_arrays(block_id, SELF_PEER, [nodes], outward=False), *local_routes]
    )


def _pack_arrays(block_id: int, peer: int, arrays: Arrays, **flags: bool) -> pa.Table:
    """Compress arrays into one row, grouping bytes by significance for better compression."""
    data = [
        ARRAY_HEADER.pack(values.dtype.char.encode(), values.nbytes)
        + pa.compress(
            values.reshape(-1, 1).view(np.uint8).T.tobytes(), "zstd", asbytes=True
        )
        for values in arrays
    ]
    return pa.table(
        {
            "block": pa.array([block_id], pa.int32()),
            "peer": pa.array([peer], pa.int32()),
            "data": pa.array([data], pa.list_(pa.binary())),
            **{name: [flag] for name, flag in flags.items()},
        }
    )


def _unpack_arrays(data: pa.ListScalar) -> Arrays:
    arrays = []
    for packed in data.as_py():
        type_code, size = ARRAY_HEADER.unpack_from(packed)
        dtype = np.dtype(type_code.decode())
        byte_planes = np.frombuffer(
            pa.decompress(packed[ARRAY_HEADER.size :], size, "zstd"), np.uint8
        )
        arrays.append(byte_planes.reshape(dtype.itemsize, -1).T.ravel().view(dtype))
    return arrays

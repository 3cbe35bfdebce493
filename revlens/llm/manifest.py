"""A Merkle manifest of a dataset: one root that every record can be checked against.

Records form chains, and each chain a binary hash tree; the roots of the
chains, in order, form a last tree. The trees are worked through by
time-forward processing: a digest is a message to its parent, messages wait in
a queue ordered by the receiver's label, and one sweep in that order hashes
everything. A second sweep, in reverse, hands each node the part of its proof
that lies above it. Between tasks Spark's sorted shuffle is that queue; within
a block of ``2**BLOCK_LEVELS`` leaves it is a heap. So no task holds more than
a block, and a tree of any size takes one shuffle for every ``BLOCK_LEVELS``
levels, each far smaller than the one below.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.session import materialize

BLOCK_LEVELS = 12
PROOF = "array<struct<left: string, right: string>>"


def record_digest(*columns: Column) -> Column:
    """Hex SHA-256 of a record. Each value is written with its length in
    bytes, and null as a dash, so no two different records read alike."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def proven_root(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and the siblings on its way up."""
    beside = lambda side: F.coalesce(side, F.lit(""))
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(beside(step["left"]), node, beside(step["right"])), 256))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all siblings of a proof, from the leaf up."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.concat_ws("", s["left"], s["right"])), ""), 256)


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Neighbouring rows with equal ``keys``, one table a run."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        new = np.zeros(batch.num_rows, dtype=bool)
        for key in keys:
            column = batch.column(key)
            new[1:] |= pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False)
        first = tuple(batch.column(key)[0].as_py() for key in keys)
        if held and first != last:
            yield pa.Table.from_batches(held)
            held = []
        starts = [0, *np.flatnonzero(new).tolist(), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            if start and held:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
        last = tuple(batch.column(key)[-1].as_py() for key in keys)
    if held:
        yield pa.Table.from_batches(held)


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def sweep_up(leaves: list[str], levels: int) -> list[tuple[tuple[int, int], str]]:
    """Every (label, digest) of a block in label order, its root last.

    A label is (level, place). The last node of a level may have no partner.
    """
    queue = [((0, k), leaf) for k, leaf in enumerate(leaves)]
    done = []
    while queue:
        (level, place), node = heappop(queue)
        done.append(((level, place), node))
        if level < levels:
            partner = ""
            if queue and queue[0][0] == (level, place + 1):
                done.append(heappop(queue))
                partner = done[-1][1]
            heappush(queue, ((level + 1, place // 2), digest(node + partner)))
    return done


def sweep_down(nodes: list[tuple[tuple[int, int], str]]) -> dict[tuple[int, int], tuple | None]:
    """The steps from every node to the block's root, as (left, right, further steps)."""
    digests = dict(nodes)
    steps: dict[tuple[int, int], tuple | None] = {nodes[-1][0]: None}
    for (level, place), _ in reversed(nodes):
        left, right = (level - 1, 2 * place), (level - 1, 2 * place + 1)
        if left in digests:
            above = steps[level, place]
            steps[left] = (None, digests.get(right), above)
            steps[right] = (digests[left], None, above)
    return steps


def _levels(length: int, most: int) -> int:
    """Levels that a block of a tree with ``length`` nodes rises."""
    return min(most, (length - 1).bit_length())


def _climb(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """The root of every block, as a node of the next layer."""
    for block in runs(batches, ["chain", "block"]):
        length = block["length"][0].as_py()
        top = sweep_up(block["node"].to_pylist(), _levels(length, most))[-1][1]
        yield pa.RecordBatch.from_pylist([{
            "chain": block["chain"][0].as_py(), "position": block["block"][0].as_py(),
            "length": -(-length >> most), "node": top}],
            pa.schema([("chain", pa.string()), ("position", pa.int64()), ("length", pa.int64()), ("node", pa.string())]))


def _descend(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Every node of a layer with its whole proof. The block's own message, its
    proof from above, comes first."""
    kind = pa.struct([("left", pa.string()), ("right", pa.string())])
    for block in runs(batches, ["chain", "block"]):
        above = [(step["left"], step["right"]) for step in block["proof"][0].as_py()]
        nodes = block.slice(1)
        steps = sweep_down(sweep_up(nodes["node"].to_pylist(), _levels(nodes["length"][0].as_py(), most)))
        lefts, rights, ends = [], [], [0]
        for k in range(nodes.num_rows):
            step = steps[0, k]
            while step:
                left, right, step = step
                lefts.append(left)
                rights.append(right)
            lefts += [left for left, _ in above]
            rights += [right for _, right in above]
            ends.append(len(lefts))
        pairs = pa.StructArray.from_arrays([pa.array(lefts, pa.string()), pa.array(rights, pa.string())], fields=list(kind))
        proofs = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pairs)
        nodes = nodes.combine_chunks()
        yield from pa.table([nodes["chain"], nodes["position"], nodes["row"], proofs],
                            ["chain", "position", "row", "proof"]).to_batches()


def _numbered(nodes: DataFrame, order: Sequence[str]) -> DataFrame:
    """``nodes`` with ``position`` in their chain, from 0, and the chain's ``length``.

    Rows are sorted across the cluster and counted within each task; only the
    counts of each task and chain are added up.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, chain, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            codes = batch.column("chain").dictionary_encode()
            for start, end in _stretches(codes.indices.to_numpy()):
                found = codes.dictionary[codes.indices[start].as_py()].as_py()
                seen = seen if found == chain else 0
                chain = found
                part = batch.slice(start, end - start)
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(np.full(end - start, task, np.int32)), pa.array(np.arange(seen, seen + end - start))],
                    [*part.schema.names, "task", "nth"])
                seen += end - start

    tagged = nodes.withColumn("tag", F.monotonically_increasing_id())
    keys = ["chain", *order, "node", "tag"]
    placed = tagged.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("tag", *order)
    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in placed.schema)
    numbered = materialize(placed.mapInArrow(count, f"{types}, task int, nth bigint"))
    chain = Window.partitionBy("chain")
    before = F.sum("rows").over(chain.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    tasks = numbered.groupBy("chain", "task").agg(F.count(F.lit(1)).alias("rows")).select(
        "chain", "task", F.coalesce(before, F.lit(0)).alias("before"), F.sum("rows").over(chain).alias("length"))
    return numbered.join(tasks, ["chain", "task"]).select(
        *placed.columns, (F.col("before") + F.col("nth")).alias("position"), "length")


def _stretches(codes: np.ndarray) -> Iterator[tuple[int, int]]:
    """(start, end) of every run of equal numbers."""
    edges = [0, *(np.flatnonzero(codes[1:] != codes[:-1]) + 1).tolist(), len(codes)]
    return zip(edges, edges[1:]) if len(codes) else iter(())


def _by_block(nodes: DataFrame) -> DataFrame:
    """Nodes as the sweeps take them: a block in one task, in label order."""
    return nodes.repartition("chain", "block").sortWithinPartitions("chain", "block", "position")


def _layers(nodes: DataFrame, most: int) -> list[DataFrame]:
    """``nodes`` and the layers above them, up to one node a chain."""
    layers = [nodes]
    longest = nodes.agg(F.max("length")).first()[0] or 0
    while longest > 1:
        blocks = layers[-1].select("chain", "length", "node", "position", F.shiftright("position", most).alias("block"))
        layers.append(materialize(_by_block(blocks).mapInArrow(
            lambda batches: _climb(batches, most), "chain string, position bigint, length bigint, node string")))
        longest = -(-longest >> most)
    return layers


def _proofs(layers: list[DataFrame], above: DataFrame, most: int) -> DataFrame:
    """The lowest layer's ``row`` with ``proof``, given those of the roots (chain, position, proof)."""
    for depth, layer in enumerate(reversed(layers[:-1]), 2):
        row = F.col("row") if depth == len(layers) else F.lit(None).cast("string")
        nodes = layer.select("chain", F.shiftright("position", most).alias("block"), "position", "length", "node",
                             row.alias("row"), F.lit(None).cast(PROOF).alias("proof"))
        kind = nodes.schema["row"].dataType
        messages = above.select("chain", F.col("position").alias("block"), F.lit(-1).cast("bigint").alias("position"),
                                F.lit(None).cast("bigint").alias("length"), F.lit(None).cast("string").alias("node"),
                                F.lit(None).cast(kind).alias("row"), "proof")
        above = _by_block(nodes.unionByName(messages)).mapInArrow(
            lambda batches: _descend(batches, most), f"chain string, position bigint, row {kind.simpleString()}, proof {PROOF}")
    if len(layers) == 1:
        above = layers[0].join(above.select("chain", "proof"), "chain").select("chain", "position", "row", "proof")
    return above


def build_manifest(records: DataFrame, chain: str, order: str, leaf: str = "leaf",
                   block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``records`` with ``subroot``, ``root`` and ``proof``.

    ``leaf`` holds each record's digest. Records of equal ``chain`` form one
    tree, ascending by ``order``; chains ascend too, null first. Nodes pair up
    level by level, and a last one without a partner is hashed alone. A
    chain with one record has its leaf as subroot.

    Records with equal ``order`` (null is lowest) stand by digest, so repeated
    rows each get a place. An empty table stays empty. Other columns are kept;
    ``subroot``, ``root`` and ``proof`` are replaced.
    """
    records = records.drop("subroot", "root", "proof")
    known = F.coalesce(F.concat(F.lit("="), F.col(chain).cast("string")), F.lit(""))
    leaves = _numbered(materialize(records.select(
        known.alias("chain"), F.col(order).alias("place"), F.col(leaf).alias("node"), F.struct(*records.columns).alias("row"))), ["place"])
    chains = _layers(leaves, block_levels)
    named = chains[-1].select("chain", F.col("node").alias("subroot"))
    chains[0] = leaves.join(named, "chain").withColumn("row", F.struct("row.*", "subroot"))
    subroots = named.select(F.lit("").alias("chain"), F.col("chain").alias("place"), F.col("subroot").alias("node"),
                            F.col("chain").alias("row"))
    tops = _layers(materialize(_numbered(subroots, ["place"])), block_levels)
    root = tops[-1].select("node").first()
    start = tops[-1].select("chain", "position", F.array().cast(PROOF).alias("proof"))
    above = materialize(_proofs(tops, start, block_levels).select(
        F.col("row").alias("chain"), F.lit(0).cast("bigint").alias("position"), "proof"))
    return _proofs(chains, above, block_levels).select("row.*", F.lit(root and root[0]).cast("string").alias("root"), "proof")

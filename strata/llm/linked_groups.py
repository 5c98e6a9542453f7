"""Connected components for graphs made up of many small or star-shaped components.

Each batch of edges is contracted independently to one root per component. An edge carries over to
the next pass only when a node gets different roots in different batches, so such graphs converge in
two or three passes. Roots are chosen pseudorandomly, which shrinks even a long chain by a constant
factor per pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.frames import materialize
from strata.operators.joins import lookup


def merge_linked_groups(edges: DataFrame) -> DataFrame:
    """Map each ``group`` in ``edges`` (two binary columns) to its component root, ``merged``."""
    mappings: list[DataFrame] = []
    while not mappings or not edges.isEmpty():
        contract = partial(_union_find_by_batch, seed=len(mappings))
        roots = materialize(edges.mapInArrow(contract, "group binary, root binary"))
        mappings.append(roots.groupBy("group").agg(F.min("root").alias("merged")))
        conflicting_roots = lookup(roots, mappings[-1], "group").filter(
            "root <> merged"
        )
        edges = materialize(conflicting_roots.select("root", "merged").distinct())

    # Compose the mappings in reverse, starting with the last and smallest, to keep most joins small.
    components = mappings.pop()
    for mapping in reversed(mappings):
        joined_df = lookup(mapping, components.toDF("merged", "final"), "merged")
        components = joined_df.select(
            "group", F.coalesce("final", "merged").alias("merged")
        )
    return materialize(components)


def _union_find_by_batch(
    batches: Iterator[pa.RecordBatch], seed: int
) -> Iterator[pa.RecordBatch]:
    parents: dict[bytes, bytes] = {}

    def find_root(node: bytes) -> bytes:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for batch in batches:
        parents.clear()
        for edge in zip(*(column.tolist() for column in batch.columns)):
            root, child = sorted(
                map(find_root, edge), key=partial(xxhash.xxh64_intdigest, seed=seed)
            )
            parents[child] = root
        nodes = list(parents)
        columns = [
            pa.array(values, pa.binary()) for values in (nodes, map(find_root, nodes))
        ]
        yield pa.record_batch(columns, ["group", "root"])

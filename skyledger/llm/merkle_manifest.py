"""A Merkle tree over the rows of a dataset, with a proof for every row.

The rows of each part are the leaves of a tree, and the roots of the parts are the
leaves of one more. Digests are worked out forward in time: nodes are labelled so that
children come before their parents, and a queue ordered by label hands each digest to
the parent that needs it. A second sweep in reverse order hands every node the part of
its proof that lies above it.

A tree is cut into blocks of a few thousand nodes. Within a block the queue lives in
memory; between blocks Spark's sorted shuffle takes its place. Each round joins four
levels, so even a huge part needs few of them, and a large part is spread over many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.group import GroupedData

from skyledger.llm.columns import kept_columns, quoted
from skyledger.operators.keys import number_in_order
from skyledger.operators.skew import join_unique
from skyledger.sources.tables import materialize

#: Children of a node.
RUN = 8
#: Levels of a block.
BLOCK_LEVELS = 4

PROOF = "array<struct<left: string, right: string>>"


def row_digest(columns: Sequence[str], replaced: dict[str, Column] | None = None) -> Column:
    """SHA-256 of a row: each value as its length in bytes, a colon and its text; NULL is ``-``."""
    values = [(replaced or {}).get(c, F.col(quoted(c))).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with a proof: equal to the tree's root if the row is unchanged."""
    return F.aggregate(proof, leaf, lambda digest, step: F.sha2(F.concat(step["left"], digest, step["right"]), 256))


def proof_digests(proof: Column) -> Column:
    """All digests of a proof in one text, level by level from the leaf to the root."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")


def _digest(children: list[str]) -> str:
    return hashlib.sha256("".join(children).encode()).hexdigest()


def _forward(leaves: list[str], levels: int) -> tuple[str, dict[tuple[int, int], list[str]]]:
    """The top digest over ``levels`` levels, and the children of every inner node in the order of their labels."""
    queue = [((1, i // RUN), i % RUN, digest) for i, digest in enumerate(leaves)] if levels else []
    children, digest = {}, leaves[0]
    while queue:
        label = queue[0][0]
        children[label] = received = []
        while queue and queue[0][0] == label:
            received.append(heappop(queue)[2])
        digest = _digest(received)
        if label[0] < levels:
            heappush(queue, ((label[0] + 1, label[1] // RUN), label[1] % RUN, digest))
    return digest, children


def _backward(children: dict[tuple[int, int], list[str]], levels: int, above: list[tuple[str, str]]) -> dict[tuple[int, int], list[tuple[str, str]]]:
    """The proof of every leaf, by label, from the proof of the top."""
    proofs = {(levels, 0): above}
    for (level, place), received in reversed(children.items()):
        own = proofs.pop((level, place))
        for k in range(len(received)):
            proofs[level - 1, RUN * place + k] = [("".join(received[:k]), "".join(received[k + 1:])), *own]
    return proofs


def _block_root(block: pa.Table, block_levels: int) -> pa.Table:
    block = block.sort_by("_i")
    left = block["_levels"][0].as_py()
    levels = min(block_levels, left)
    top, _ = _forward(block["_digest"].to_pylist(), levels)
    return pa.table({"_tree": block["_tree"][:1], "_i": pa.array([block["_i"][0].as_py() // RUN ** block_levels]), "_levels": pa.array([left - levels], pa.int32()),
                     "_digest": [top]})


def _block_proofs(block: pa.Table, above: pa.Table, block_levels: int) -> pa.Table:
    block = block.sort_by("_i")
    levels = min(block_levels, block["_levels"][0].as_py())
    _, children = _forward(block["_digest"].to_pylist(), levels)
    known = [(step["left"], step["right"]) for step in above["_proof"][0].as_py()]
    proofs = _backward(children, levels, known)
    steps = [step for i in range(len(block)) for step in proofs[0, i]]
    size = levels + len(known)
    pairs = pa.StructArray.from_arrays([pa.array([s[i] for s in steps], pa.string()) for i in (0, 1)], ["left", "right"])
    lists = pa.ListArray.from_arrays(pa.array(range(0, size * len(block) + 1, size) if size else [0] * (len(block) + 1), pa.int32()), pairs)
    return block.append_column("_proof", lists).append_column("_subroot", pa.array(above["_subroot"].to_pylist() * len(block), pa.string()))


def _blocks(nodes: DataFrame, block_levels: int) -> GroupedData:
    return nodes.groupBy("_tree", F.expr(f"_i div {RUN ** block_levels}").alias("_block"))


def _rise(leaves: DataFrame, block_levels: int) -> list[DataFrame]:
    """The leaves, then the roots of their blocks and of blocks of these, up to one node for each tree."""
    found = [leaves]
    for _ in range(0, max(1, leaves.agg(F.max("_levels")).first()[0] or 0), block_levels):
        nodes = found[-1].select("_tree", "_i", "_levels", "_digest")
        found.append(materialize(_blocks(nodes, block_levels).applyInArrow(lambda block: _block_root(block, block_levels), nodes.schema), "digests"))
    return found


def _descend(nodes: list[DataFrame], top: DataFrame, block_levels: int) -> DataFrame:
    """Add ``_proof`` and ``_subroot`` to the leaves, from those of the trees' top nodes."""
    added = T.StructType.fromDDL(f"_proof {PROOF}, _subroot string").fields
    proofs = top
    for below in reversed(nodes[:-1]):
        above = proofs.select("_tree", F.col("_i").alias("_block"), "_proof", "_subroot")
        proofs = _blocks(below, block_levels).cogroup(above.groupBy("_tree", "_block")).applyInArrow(
            lambda block, top: _block_proofs(block, top, block_levels), T.StructType([*below.schema.fields, *added]))
    return proofs


def _levels(size: Column) -> Column:
    """How often nodes are joined in runs until one is left."""
    return sum((size > RUN ** k).cast("int") for k in range(20))


def add_proofs(rows: DataFrame, part: str, key: str, digest: str, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """Build the tree over ``digest`` and add ``subroot``, ``root`` and ``proof`` to every row.

    Rows are grouped by ``part`` (NULL is a part of its own and comes first) and ordered
    by ``key``, then ``digest``. Eight neighbours each, or what is left at the end, are
    joined until one node is left: the part's subroot. Subroots are joined likewise to the
    root. A proof lists for every level the digests left and right of the row's own
    branch; :func:`fold` follows it. Repeated rows are leaves of their own, and an empty
    table gives no row. Other columns pass through; give digests, not long texts.
    """
    added = ["subroot", "root", "proof"]
    columns = kept_columns(rows, added)
    names = [f"c{i}" for i in range(len(columns))]  # names with dots or other letter case pass safely
    tree = F.coalesce(F.concat(F.lit("+"), F.col(quoted(part)).cast("string")), F.lit(""))
    held = rows.select(*[F.col(c).alias(n) for c, n in zip(columns, names)], tree.alias("_tree"), F.col(quoted(key)).alias("_key"), F.col(quoted(digest)).alias("_digest"))
    numbered = number_in_order(held, ["_tree", "_key", "_digest"], 0, "_n")
    trees = numbered.groupBy("_tree").agg(F.min("_n").alias("_first"), F.count(F.lit(1)).alias("_size"))
    leaves = join_unique(numbered, trees, "_tree", ["_n"]).select(*names, "_tree", (F.col("_n") - F.col("_first")).alias("_i"), _levels(F.col("_size")).alias("_levels"), "_digest")
    of_parts = _rise(materialize(leaves, "leaves"), block_levels)
    subroots = of_parts[-1].select(F.col("_tree").alias("_name"), "_digest")
    top = number_in_order(subroots, ["_name"], -1, "_i").withColumn("_tree", F.lit("")).withColumn("_levels", _levels(F.lit(subroots.count())))
    of_root = _rise(materialize(top, "subroots"), block_levels)
    root = of_root[-1].withColumn("_proof", F.array().cast(PROOF)).withColumn("_subroot", F.lit(None).cast("string"))
    of_subroots = _descend(of_root, root, block_levels).select(F.col("_name").alias("_tree"), F.lit(0).cast("long").alias("_i"), "_proof", F.col("_digest").alias("_subroot"))
    found = root.first()
    result = _descend(of_parts, materialize(of_subroots, "proofs"), block_levels)
    return result.select(*[F.col(n).alias(c[1:-1].replace("``", "`")) for c, n in zip(columns, names)], F.col("_subroot").alias("subroot"),
                         F.lit(found and found["_digest"]).cast("string").alias("root"), F.col("_proof").alias("proof"))

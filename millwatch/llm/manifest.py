"""A manifest that proves which rows a data set holds, as trees of hashes.

The rows of each language, in order of ``doc_id``, are the leaves of a tree in
which every node stands for up to eight nodes below it.  The roots of these
trees are the leaves of one more tree, whose root stands for the data set.

Trees are built in aligned blocks of 4,096 nodes, four levels high, one task
working on whole blocks; the tops of the blocks are the leaves of the next round.
A changed leaf does not change the tree.  It begins a new version, which copies
the nodes between that leaf and the root and shares all others with the tree.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millwatch.llm.numbering import store_numbered

FANOUT, BLOCK_LEVELS = 8, 4
BLOCK = FANOUT**BLOCK_LEVELS
#: Name of the tree over the roots of all languages.
TOP = "top"


def leaf(doc_id: str, source: str, lang: str, n_chars: str, text: Column | str) -> Column:
    """The hash of a row: each value with its length in bytes before it, or ``-`` if it is null."""
    parts = []
    for column in (doc_id, source, lang, n_chars, text):
        value = (F.col(column) if isinstance(column, str) else column).cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def node(below: list[str]) -> str:
    """The hash of the nodes that it stands for."""
    return sha256("".join(below).encode()).hexdigest()


def levels(leaves: list[str], height: int) -> list[list[str]]:
    """The nodes of a block by level, from its leaves to its top."""
    found = [leaves]
    for _ in range(height):
        found.append([node(found[-1][i : i + FANOUT]) for i in range(0, len(found[-1]), FANOUT)])
    return found


def siblings(tree: list[list[str]], place: int) -> list[str]:
    """For each level below the top, the nodes before and after the path from a leaf, each joined to one text."""
    path = []
    for nodes in tree[:-1]:
        first = place - place % FANOUT
        path += ["".join(nodes[first:place]), "".join(nodes[place + 1 : first + FANOUT])]
        place //= FANOUT
    return path


def copied(path: list[str], changed: str) -> list[str]:
    """The nodes that a version with a changed leaf has of its own, from the leaf to the root."""
    own = [changed]
    for before, after in zip(path[::2], path[1::2]):
        own.append(node([before, own[-1], after]))
    return own


def height(total: int) -> int:
    """How many levels a tree has above ``total`` leaves."""
    found = 0
    while total > 1:
        total, found = -(-total // FANOUT), found + 1
    return found


def _block() -> Column:
    return F.floor(F.col("number") / BLOCK).cast("bigint").alias("block")


def _tops(nodes: DataFrame) -> DataFrame:
    """The top of each block of ``tree, number, total, digest``, as nodes of the next round."""

    def top(block: pa.Table) -> pa.Table:
        rows = block.sort_by("number")
        total, at = rows["total"][0].as_py(), rows["number"][0].as_py() // BLOCK
        found = levels(rows["digest"].to_pylist(), min(height(total), BLOCK_LEVELS))[-1]
        return pa.table({"tree": rows["tree"][:1], "number": pa.array([at], pa.int64()), "total": pa.array([-(-total // BLOCK)], pa.int64()), "digest": found})

    return nodes.select("tree", "number", "total", "digest", _block()).groupBy("tree", "block").applyInArrow(top, "tree string, number bigint, total bigint, digest string")


def _rounds(nodes: DataFrame, folder: str) -> list[DataFrame]:
    """``nodes`` and the nodes of every further round, until each tree has one."""
    found = [nodes]
    while (found[-1].agg(F.max("total")).first()[0] or 0) > 1:
        _tops(found[-1]).write.parquet(f"{folder}/{len(found)}")
        found.append(nodes.sparkSession.read.parquet(f"{folder}/{len(found)}"))
    return found


def _down(nodes: DataFrame, above: DataFrame, kept: list[str], columns: str, made: Callable[[pa.Table, list[list[str]]], dict]) -> DataFrame:
    """``kept`` and ``columns`` of each node, the latter made from the nodes of a block and their siblings up to the root.

    ``above`` holds the ``path`` of each block's top: its siblings up to the root.
    """

    def mapped(block: pa.Table, tops: pa.Table) -> pa.Table:
        rows = block.sort_by("number")
        upper = tops["path"][0].as_py()
        tree = levels(rows["digest"].to_pylist(), min(height(rows["total"][0].as_py()), BLOCK_LEVELS))
        paths = [siblings(tree, place) + upper for place in range(rows.num_rows)]
        return pa.table({c: rows[c] for c in kept} | made(rows, paths))

    schema = ", ".join([f"`{c}` {nodes.schema[c].dataType.simpleString()}" for c in kept] + [columns])
    lower = nodes.withColumn("block", _block()).groupBy("tree", "block")
    return lower.cogroup(above.select(F.col("tree").alias("tree"), F.col("number").alias("block"), "path").groupBy("tree", "block")).applyInArrow(mapped, schema)


def _paths(rounds: list[DataFrame], path: DataFrame, kept: list[str]) -> DataFrame:
    """``kept`` and ``path`` of the nodes of the first of ``rounds``, given the ``path`` of each block's top in the last."""
    for nodes in reversed(rounds):
        path = _down(nodes, path, kept, "path array<string>", lambda rows, paths: {"path": pa.array(paths, pa.list_(pa.string()))})
    return path


def versions(rows: DataFrame, folder: str) -> DataFrame:
    """Checks rows against the tree of what they were: ``doc_id, leaf, subroot, root, siblings, copied``.

    ``rows`` hold ``doc_id, lang, leaf`` and ``found``, the leaf of the row as it
    is now.  ``siblings`` are the nodes that prove a row, from its leaf to the
    root, by level those before and those after it.  ``copied`` are the nodes of
    the version that begins with ``found``; the last one is its root, which
    equals ``root`` only if the row is unchanged.  A null ``lang`` is a language
    of its own and comes first; rows with one ``doc_id`` follow in the order of
    their hashes.  Intermediate tables go to ``folder``.
    """
    spark = rows.sparkSession
    tree = F.coalesce(F.concat(F.lit("="), "lang"), F.lit("")).alias("tree")
    rows.select("doc_id", tree, F.col("leaf").alias("digest"), "found").write.parquet(f"{folder}/leaves")
    order = ["tree", "doc_id", "digest", "found"]
    leaves = store_numbered(spark.read.parquet(f"{folder}/leaves").repartitionByRange(*order).sortWithinPartitions(*order), "tree", f"{folder}/numbered")
    rounds = _rounds(leaves, f"{folder}/languages")
    tops = rounds[-1].select(F.lit(TOP).alias("tree"), F.col("tree").alias("below"), "digest")
    tops = store_numbered(tops.repartitionByRange("below").sortWithinPartitions("below"), "tree", f"{folder}/tops")
    top_rounds = _rounds(tops, f"{folder}/top")
    root = (top_rounds[-1].select("digest").first() or [None])[0]
    path = top_rounds[-1].select("tree", "number", F.array().cast("array<string>").alias("path"))
    path = _paths(top_rounds[1:-1], path, ["tree", "number"])
    path = _paths(top_rounds[:1], path, ["below"])
    path = _paths(rounds[1:-1], path.select(F.col("below").alias("tree"), F.lit(0).cast("bigint").alias("number"), "path"), ["tree", "number"])

    def made(rows: pa.Table, paths: list[list[str]]) -> dict:
        own = [copied(path, found) for path, found in zip(paths, rows["found"].to_pylist())]
        return {"siblings": pa.array(paths, pa.list_(pa.string())), "copied": pa.array(own, pa.list_(pa.string()))}

    checked = _down(leaves, path, ["tree", "doc_id", "digest"], "siblings array<string>, copied array<string>", made)
    subroots = rounds[-1].select("tree", F.col("digest").alias("subroot"))
    return checked.join(subroots, "tree").select("doc_id", F.col("digest").alias("leaf"), "subroot", F.lit(root).cast("string").alias("root"), "siblings", "copied")

"""The Merkle manifest against a tree built in one piece, and versions with changed rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from stationflow.llm import merkle

HEX = "leaf string"


def _digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _levels(nodes):
    found = [nodes]
    while len(nodes) > 1:
        nodes = [_digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
        found.append(nodes)
    return found


def _beside(tree, at):
    found = []
    for level in tree[:-1]:
        found += level[at ^ 1:(at ^ 1) + 1]
        at >>= 1
    return found


def _expected(rows):
    """(leaf, subroot, root, proof) of every row."""
    groups = {}
    for name, row_id, leaf in rows:
        groups.setdefault(name, []).append((row_id is not None, row_id or 0, leaf))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [_levels([leaf for *_, leaf in sorted(groups[g])]) for g in names]
    top = _levels([t[-1][0] for t in trees])
    return sorted((leaf, t[-1][0], top[-1][0], "".join(_beside(t, k) + _beside(top, g)))
                  for g, t in enumerate(trees) for k, leaf in enumerate(t[0]))


@pytest.mark.parametrize("height", [2, 12])
def test_proofs_match_a_tree_in_one_piece(spark, height):
    chance = random.Random(4)
    rows = [(chance.choice([None, "", "a", "é", "one", "one", "one"]), k if k % 9 else None, _digest(str(k))) for k in range(70)]
    rows += [("alone", 1, _digest("x"))] + [("copies", 5, _digest("y"))] * 3
    # An extra column with a name that the operator uses for its own rows.
    table = spark.createDataFrame(rows, "group_name string, row_id long, leaf string").withColumn("name", F.lit(1))
    found = merkle.build_manifest(table, height).withColumns({
        "proof": merkle.proof(F.col("steps")), "same": F.element_at(merkle.copied_nodes(F.col("leaf"), F.col("steps")), -1),
        "other": F.element_at(merkle.copied_nodes(F.lit(_digest("changed")), F.col("steps")), -1)}).collect()
    assert sorted((r["leaf"], r["subroot"], r["root"], r["proof"]) for r in found) == _expected(rows)
    assert all(r["same"] == r["root"] != r["other"] for r in found)


def test_a_version_is_the_tree_with_one_changed_leaf(spark):
    rows = [("a", k, _digest(str(k))) for k in range(11)] + [("b", 1, _digest("b"))]
    (found,) = merkle.build_manifest(spark.createDataFrame(rows, "group_name string, row_id long, leaf string"), 2).where("row_id = 6").select(
        merkle.copied_nodes(F.lit(_digest("new")), F.col("steps")).alias("made")).collect()
    changed = [(g, k, _digest("new") if (g, k) == ("a", 6) else leaf) for g, k, leaf in rows]
    assert found["made"][-1] == _expected(changed)[0][2]
    assert len(found["made"]) == 6  # the leaf, four levels of its own tree and the root


def test_no_rows_make_no_tree(spark):
    assert merkle.build_manifest(spark.createDataFrame([], "group_name string, row_id long, leaf string")).count() == 0


def test_row_digest_tells_nulls_from_texts(spark):
    row = spark.createDataFrame([(1, None, "é", "")], "a long, b string, c string, d string").select(
        merkle.row_digest(*map(F.col, "abcd")).alias("x")).first()
    assert row["x"] == _digest("1:1", "-", "2:é", "0:")

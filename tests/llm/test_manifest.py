import hashlib

import pytest
from pyspark.sql import functions as F

from tillsight.llm.manifest import build_proofs, row_hash


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves, width):
    """The root over (key, hash) leaves, and each key's siblings up to it."""
    proofs = {key: "" for key, _ in leaves}
    level = [([key], h) for key, h in leaves]
    while len(level) > 1:
        runs = [level[i:i + width] for i in range(0, len(level), width)]
        for run in runs:
            for node in run:
                for key in node[0]:
                    proofs[key] += "".join(h for other, h in run if other is not node[0])
        level = [([k for keys, _ in run for k in keys], sha("".join(h for _, h in run))) for run in runs]
    return level[0][1], proofs


def plain_proofs(rows, width):
    """{id: (subroot, siblings)} and the root for rows (id, group, leaf)."""
    groups = sorted({g for _, g, _ in rows}, key=lambda g: (g is not None, (g or "").encode()))
    built = {g: tree([(i, leaf) for i, of, leaf in sorted(rows) if of == g], width) for g in groups}
    root, above = tree([(g, built[g][0]) for g in groups], width)
    return {i: (built[g][0], built[g][1][i] + above[g]) for i, g, _ in rows}, root


@pytest.mark.parametrize("sizes, width", [
    ([1], 4), ([5], 4), ([1, 1, 1, 1, 1], 4), ([4, 5, 16, 17, 1, 90], 4), ([3, 40, 2], 16), ([300, 1], 16)])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes, width):
    groups = [None, "b", "é", "B", "zz", "a"]
    rows = [(i * 10 + g, groups[g], sha(f"{g} {i}")) for g, n in enumerate(sizes) for i in range(n)]
    changed = {i for i, _, _ in rows if i % 3 == 0}
    table = spark.createDataFrame([(*r, sha("other") if r[0] in changed else None, "extra", 1, "x") for r in rows],
                                  "id long, group string, leaf string, received string, parent string, position int, order string")
    got, root = build_proofs(table.repartition(5), "group", "id", width)
    expected, expected_root = plain_proofs(rows, width)
    assert root == expected_root
    assert {r["id"]: (r["subroot"], r["siblings"]) for r in got.collect()} == expected
    assert {r["id"] for r in got.collect() if r["folded_root"] != root} == changed


def test_repeated_rows_and_null_ids_are_leaves_of_their_own(spark):
    rows = [(None, "a", "0"), (None, "a", "1"), (1, "a", "2"), (1, "a", "2")]
    got, root = build_proofs(spark.createDataFrame(rows, "id long, source string, leaf string"), "source", "id")
    assert root == sha("0122")
    assert sorted(r["siblings"] for r in got.collect()) == ["012", "012", "022", "122"]
    assert all(r["folded_root"] == root for r in got.collect())


def test_an_empty_table_has_no_root(spark):
    got, root = build_proofs(spark.createDataFrame([], "id long, source string, leaf string"), "source", "id")
    assert root is None and got.count() == 0
    assert got.columns == ["id", "source", "leaf", "subroot", "siblings", "folded_root"]


def test_row_hashes_tell_null_from_empty(spark):
    rows = spark.createDataFrame([(7, "Straße"), (None, ""), (None, None)], "a long, b string")
    got = [r[0] for r in rows.select(row_hash([F.col("a"), F.col("b")])).collect()]
    assert got == [sha("1:77:Straße"), sha("-0:"), sha("--")]

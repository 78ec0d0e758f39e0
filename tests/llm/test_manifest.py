"""The Merkle manifest against one built by hand in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from pricewell.llm.merkle import check_rows, record_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def climbed(nodes, proofs, folds):
    """Hash runs of eight up to one node; ``nodes`` are (digest, rows below)."""
    while len(nodes) > 1:
        above = []
        for i in range(0, len(nodes), 8):
            run = nodes[i:i + 8]
            for node in run:
                beside = [d if (d, rows) != node else None for d, rows in run]
                for row in node[1]:
                    proofs[row] += [d for d in beside if d]
                    folds[row] = digest(*[d or folds[row] for d in beside])
            above.append((digest(*[d for d, _ in run]), [row for _, rows in run for row in rows]))
        nodes = above
    return nodes[0]


def by_hand(rows):
    """Expected results for (row_id, group, text, text of the copy)."""
    rows = sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0], digest(field(r[0]), field(r[2]))))
    leaves = [digest(field(r[0]), field(r[2])) for r in rows]
    folds, proofs = [digest(field(r[0]), field(r[3])) for r in rows], [[] for _ in rows]
    groups = {}
    for i, r in enumerate(rows):
        groups.setdefault(r[1], []).append((leaves[i], [i]))
    roots = [climbed(nodes, proofs, folds) for nodes in groups.values()]
    of_row = {i: d for d, below in roots for i in below}
    root = climbed(roots, proofs, folds)[0]
    return sorted((r[0], leaves[i], of_row[i], root, digest(*proofs[i]), folds[i], folds[i] == root)
                  for i, r in enumerate(rows))


def checked(spark, rows):
    # Extra columns with names that the operator uses itself.
    df = spark.createDataFrame([(*r, 7, "x") for r in rows],
                               "row_id long, group string, text string, copy string, at int, digest string").repartition(5)
    leaves = df.select("*", record_digest("row_id", "text").alias("leaf"), record_digest("row_id", "copy").alias("claimed"))
    return sorted(tuple(r) for r in check_rows(leaves).collect())


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8}, {"a": 9, None: 1}, {"a": 70, "b": 1, "é": 17, None: 3},
                                   {f"g{i}": 2 for i in range(11)}])
def test_equals_a_tree_built_by_hand(spark, sizes):
    rows, n = [], 0
    for group, size in sizes.items():
        for _ in range(size):
            text = [None, "", "é" * 5, f"text {n}"][n % 4]
            rows.append((n, group, text, "changed" if n % 5 == 2 else text))
            n += 1
    result = checked(spark, rows)
    assert result == by_hand(rows)
    assert [r[0] for r in result if not r[-1]] == [i for i in range(n) if i % 5 == 2]


def test_repeated_rows_are_leaves_of_their_own(spark):
    rows = [(1, "a", "x", "x")] * 3 + [(1, "a", "y", "z"), (2, "a", "w", "w")]
    assert [r[-1] for r in checked(spark, rows)].count(True) == 4


def test_empty_table_gives_an_empty_result(spark):
    assert checked(spark, []) == []


def test_records_do_not_read_alike(spark):
    rows = [("ab", "c"), ("a", "bc"), (None, "c"), ("-", "c"), ("1:a", None), ("é", "")]
    df = spark.createDataFrame(rows, "a string, b string").select("a", "b", record_digest("a", F.col("b")).alias("d"))
    assert {(r.a, r.b): r.d for r in df.collect()} == {r: digest(*map(field, r)) for r in rows}

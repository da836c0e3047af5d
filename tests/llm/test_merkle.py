import hashlib

import pytest

from rowkeep.llm import merkle


def sha(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(leaves, fan_out):
    """The root of a list of leaves and each leaf's siblings, left and right, from the bottom up."""
    paths = [[] for _ in leaves]
    nodes = [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i : i + fan_out] for i in range(0, len(nodes), fan_out)]
        for run in runs:
            for i, (_, below) in enumerate(run):
                for leaf in below:
                    paths[leaf].append(("".join(n for n, _ in run[:i]), "".join(n for n, _ in run[i + 1 :])))
        nodes = [(sha(*[n for n, _ in run]), [leaf for _, below in run for leaf in below]) for run in runs]
    return nodes[0][0], paths


def brute(rows, fan_out):
    """rows of (group, key, leaf) to sorted (group, key, leaf, subroot, root, path)."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2])):
        groups.setdefault(row[0], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf for _, _, leaf in groups[g]], fan_out) for g in names]
    root, above = tree([subroot for subroot, _ in trees], fan_out)
    found = [(*row, subroot, root, path + high) for g, (subroot, paths), high in zip(names, trees, above) for row, path in zip(groups[g], paths)]
    return sorted(found, key=repr)


# Groups of many sizes, one of them without a name; keys without a value and repeated rows.
ROWS = [(g, k, sha(f"{g} {k}")) for g, n in ((None, 1), ("", 2), ("a", 5), ("B", 33), ("é", 70)) for k in range(n)]
ROWS += [("a", None, sha("x")), ("a", None, sha("y")), ("B", 3, sha("B 3")), ("B", 3, sha("other"))]


@pytest.mark.parametrize("fan_out, block_rows", [(2, 4), (2, 1024), (3, 9), (5, 4)])
def test_trees_of_any_size(spark, fan_out, block_rows):
    rows = spark.createDataFrame(ROWS, "g string, k long, leaf string").repartition(5)
    got = merkle.with_proofs(rows, "g", "k", fan_out=fan_out, block_rows=block_rows)
    assert sorted(((*r[:5], [tuple(s) for s in r["path"]]) for r in got.collect()), key=repr) == brute(ROWS, fan_out)
    assert got.where(merkle.fold(got["leaf"], got["path"]) != got["root"]).isEmpty()


def test_a_changed_row_does_not_lead_to_the_root(spark):
    rows = spark.range(40).selectExpr("id % 3 g", "id", "id text").withColumn("leaf", merkle.record_digest(merkle.F.col("text")))
    got = merkle.with_proofs(rows, "g", "id").withColumn("found", merkle.record_digest(merkle.F.when(merkle.F.col("id") == 7, 8).otherwise(merkle.F.col("text"))))
    assert [r["id"] for r in got.where(merkle.fold(got["found"], got["path"]) != got["root"]).collect()] == [7]


def test_records_and_their_proofs(spark):
    row = spark.createDataFrame([(12, None, "é:-")], "a long, b string, c string").select(merkle.record_digest(*map(merkle.F.col, "abc")))
    assert row.first()[0] == sha("2:12", "-", "4:é:-")
    paths = spark.createDataFrame([([("a", ""), ("", "b"), ("", "")],), ([],)], "path array<struct<left:string,right:string>>")
    assert [r[0] for r in paths.select(merkle.proof_digest(paths["path"])).collect()] == [sha("ab"), sha("")]


def test_no_rows_and_clashing_columns(spark):
    rows = spark.createDataFrame([("a", 1, "x", "own")], "g string, k long, leaf string, _at string")
    assert merkle.with_proofs(rows.where("false"), "g", "k").count() == 0
    only = merkle.with_proofs(rows, "g", "k").first()
    assert (only["_at"], only["subroot"], only["root"], only["path"]) == ("own", "x", "x", [])
    with pytest.raises(ValueError):
        merkle.with_proofs(rows.withColumn("root", rows["k"]), "g", "k")

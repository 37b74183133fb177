"""The dataset manifest against a plain recursive version, odd rows included."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from bazaarlake.llm import merkle

DOCS = "doc_id long, source string, lang string, n_chars long, text string, leaf string, rank int, tree string"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tops_and_proofs(level: list[str]) -> tuple[str, list[list[str]]]:
    """The top digest of a tree, and each leaf's siblings from the bottom up."""
    if len(level) == 1:
        return level[0], [[]]
    top, above = tops_and_proofs([digest(*level[i : i + 2]) for i in range(0, len(level), 2)])
    return top, [[*level[i ^ 1 : (i ^ 1) + 1], *above[i // 2]] for i in range(len(level))]


def expected(rows: list[tuple]) -> list[tuple]:
    groups = defaultdict(list)
    for row in rows:
        groups[row[2]].append((row[0] is not None, row[0] or 0, leaf_of(row), row[0]))
    names = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {n: tops_and_proofs([x[2] for x in sorted(groups[n], key=lambda x: x[:3])]) for n in names}
    root, above = tops_and_proofs([trees[n][0] for n in names])
    return sorted((str(x[3]), x[2], trees[n][0], root, digest(*proof, *above[i])) for i, n in enumerate(names) for x, proof in zip(sorted(groups[n], key=lambda x: x[:3]), trees[n][1]))


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 64, "de": 65}, {"en": 150, None: 3, "é": 1, "": 2, "zz": 130}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(i * 10 + len(lang or ""), None if i % 5 == 0 else "s", lang, None if i % 7 == 0 else i, ["", None, "é" * i, "long " * 20000][i % 4 if i < 4 else 2]) for lang, n in sizes.items() for i in range(n)]
    rows += [rows[0]] * 3 + [(None, None, rows[0][2], None, None)]  # repeated rows and one without values
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], DOCS).repartition(5)
    found = merkle.audit_copy(spark, docs, {"n_chars": F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof_sha256) for r in found) == expected(rows)
    tampered = {r[0] for r in rows if r[0] is not None and r[0] % 3 == 0 and r[3] is not None}
    assert {r.doc_id for r in found if not r.verified} == tampered
    assert all(r.verified == (r.folded_root == r.root) for r in found)


def test_proofs_of_single_leaves(spark):
    leaves = spark.createDataFrame([(i, "a" if i < 100 else "b", digest(str(i))) for i in range(180)], "id long, part string, leaf string")
    manifest = merkle.build_manifest(merkle.Shelf(spark, "test"), leaves, "part", "id")
    one = merkle.prove(manifest, manifest.leaves.where("row.id = 70")).select("digest", merkle.folded(F.lit(digest("70")), F.col("path"))).collect()
    assert [tuple(r) for r in one] == [(digest("70"), manifest.root)]


def test_manifest_of_an_empty_table(spark):
    assert merkle.audit_copy(spark, spark.createDataFrame([], DOCS), {}).collect() == []

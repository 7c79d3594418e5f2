"""The dataset's manifest against a tree built row by row; all rows are made up here."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rentlens.llm import dataset_manifest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root and each leaf's siblings, from the lowest level up."""
    above, proofs, level = [[i] for i in range(len(leaves))], [[] for _ in leaves], leaves
    while len(level) > 1:
        runs = [range(i, min(i + 8, len(level))) for i in range(0, len(level), 8)]
        for run in runs:
            for node in run:
                for i in above[node]:
                    proofs[i] += [level[j] for j in run if j != node]
        above = [[i for node in run for i in above[node]] for run in runs]
        level = [digest(*(level[j] for j in run)) for run in runs]
    return level[0], proofs


def plain_leaf(row: tuple) -> str:
    by_name = dict(zip(("doc_id", "text", "lang", "source", "n_chars"), row))
    values = [by_name[c] for c in ("doc_id", "source", "lang", "n_chars", "text")]
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


@pytest.mark.parametrize("sizes", [{"en": 1}, {None: 8, "de": 9, "en": 1}, {"x": 700, "é": 65, "z": 2, "": 512}])
def test_roots_and_proofs(spark, sizes):
    rows = [(i, None if i % 5 == 0 else f"Text é {i}\n" * (i % 3), lang, None if i % 7 else "own", i)
            for lang, n in sizes.items() for i in range(100, 100 + n)]
    rows += [(None, "No id", next(iter(sizes)), None, 1)] * 2 + [rows[0]]  # odd: null ids, a repeated row
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs = docs.select("*", F.lit(1).alias("root"), F.lit(2).alias("place")).repartition(5)
    changed = F.when(F.col("doc_id") % 4 == 0, dataset_manifest.leaf({"text": F.lower("text")}))
    found = dataset_manifest.prove(docs, received=changed).collect()

    expected, tops = [], []
    for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode())):
        own = sorted((r for r in rows if r[2] == lang), key=lambda r: (r[0] is not None, r[0] or 0, plain_leaf(r)))
        leaves = [plain_leaf(r) for r in own]
        top, proofs = plain_tree(leaves)
        tops.append(top)
        expected.append((own, leaves, proofs))
    root, rest = plain_tree(tops)
    plain = sorted((str(r[0]), one, top, root, "".join(proof + beyond), not (r[0] and r[0] % 4 == 0 and r[1]))
                   for top, beyond, (own, leaves, proofs) in zip(tops, rest, expected)
                   for r, one, proof in zip(own, leaves, proofs))
    got = sorted((str(r.doc_id), r.leaf, r.subroot, r.root, "".join(p.left + p.right for p in r.path), r.verified) for r in found)
    assert got == plain
    assert all((r.folded_root == r.root) == r.verified for r in found)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars int")
    assert dataset_manifest.prove(docs).collect() == []

"""The manifest and its proofs against trees built in plain Python."""

from __future__ import annotations

import zlib
from hashlib import sha256

import numpy as np
import pytest

from contrail.llm import jobs, merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def climb(nodes, at):
    """The root over ``nodes`` and the siblings of the one at ``at``."""
    siblings = []
    while len(nodes) > 1:
        start = at // 8 * 8
        siblings += [n for i, n in enumerate(nodes[start:start + 8], start) if i != at]
        nodes, at = [h(*nodes[i:i + 8]) for i in range(0, len(nodes), 8)], at // 8
    return nodes[0], siblings


def expected(rows):
    """Rows (doc_id, source, lang, n_chars, text) to their leaf, subroot, root and proof digest."""
    langs = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    groups = [sorted((r for r in rows if r[2] == lang), key=lambda r: r[0]) for lang in langs]
    leaves = [[leaf(r) for r in group] for group in groups]
    subroots = [climb(nodes, 0)[0] for nodes in leaves]
    out = {}
    for g, group in enumerate(groups):
        root, onward = climb(subroots, g)
        for i, row in enumerate(group):
            subroot, siblings = climb(leaves[g], i)
            out[row[0]] = leaf(row), subroot, root, h(*siblings, *onward)
    return out


def documents(count):
    langs = ["en"] * 30 + ["é", "z", None, "", "a"]
    texts = [None, "", "Mixed Case", "lower", "ÄÖ ÉTÉ"]
    return [(i, f"s{i % 3}" if i % 7 else None, langs[i * 7919 % len(langs)], i if i % 5 else None, texts[i % 5]) for i in range(count)]


@pytest.mark.parametrize("count, arity_levels", [(1, 4), (9, 4), (700, 4), (700, 1)])
def test_job_equals_trees_in_plain_python(spark, scratch, monkeypatch, count, arity_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", arity_levels)
    monkeypatch.setattr(merkle, "BLOCK", 8 ** arity_levels)
    rows, folder = documents(count), f"{scratch}/merkle-{count}-{arity_levels}"
    schema = "doc_id long, source string, lang string, n_chars long, text string"
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(f"{folder}/documents.parquet")
    got, want = jobs.manifest_proofs(spark, folder).collect(), expected(rows)
    assert len(got) == count
    by_id = {r[0]: r for r in rows}
    for r in got:
        assert (r.leaf, r.subroot, r.root, r.proof_sha256) == want[r.doc_id]
        text = by_id[r.doc_id][4]
        changed = zlib.crc32(str(r.doc_id).encode()) % 3 == 0 and text is not None and any("A" <= c <= "Z" for c in text)
        assert r.verified == (not changed) == (r.folded_root == r.root)


def test_empty_tables_repeated_rows_and_null_ids(spark):
    schema = "doc_id long, lang string, text string, tree string, leaf string"
    empty = merkle.build_manifest(spark.createDataFrame([], schema), ["doc_id", "text"])
    assert empty.root is None and merkle.prove(empty).count() == 0
    rows = [(None, None, "x", "t", "l"), (None, None, "x", "t", "l"), (1, None, None, None, None), (1, "en", "a", "", ""), (1, "en", "b", "", "")]
    manifest = merkle.build_manifest(spark.createDataFrame(rows, schema), ["doc_id", "text", "tree"])
    proofs = merkle.prove(manifest, siblings=True).collect()
    assert len(proofs) == 5 and all(p.verified for p in proofs)
    assert {h(*p.siblings) == p.proof_sha256 for p in proofs} == {True}


def test_some_leaves_need_the_fewest_nodes(spark):
    rows = [(i, "en", str(i)) for i in range(300)]
    manifest = merkle.build_manifest(spark.createDataFrame(rows, "doc_id long, lang string, text string"), ["text"])
    some = merkle.prove(manifest, manifest.leaves.where("id in (3, 5, 299)")).collect()
    assert sorted(p.id for p in some) == [3, 5, 299] and all(p.verified for p in some)
    # 3 and 5 share a run: 6 others there; the last run has 4 leaves; then 38 nodes, 5 nodes, the root.
    assert len(merkle.missing(np.array([3, 5, 299]), 300)) == 6 + 3 + 7 + 5 + 3

"""Merkle manifests against a plain version. All texts here are made up."""

import hashlib

from pyspark.sql import functions as F

from svcpulse.llm import manifest as M
from svcpulse.llm import queries as Q


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def build(nodes):
    """Root of some digests, and each one's siblings from the bottom up, with its place there."""
    paths, below = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for node in run:
                for leaf in below[node]:
                    paths[leaf].append(([nodes[i] for i in run if i < node],
                                        [nodes[i] for i in run if i > node]))
        below = [[leaf for i in run for leaf in below[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    """Digests of each row, as (doc_id, leaf, subroot, root, proof, folded root)."""
    trees = {}
    for row in rows:
        leaf = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))
        trees.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf, row))
    names = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    built = {t: build([leaf for _, _, leaf, _ in sorted(trees[t], key=lambda r: r[:3])]) for t in trees}
    root, above = build([built[t][0] for t in names])
    out = []
    for name, upper in zip(names, above):
        subroot, paths = built[name]
        for (_, _, leaf, row), path in zip(sorted(trees[name], key=lambda r: r[:3]), paths):
            path = path + upper
            import zlib
            below = leaf
            if row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[4]:
                small = row[4].translate({c: c + 32 for c in range(65, 91)})
                below = digest(*("-" if v is None else f"{len(str(v).encode())}:{v}"
                                 for v in (*row[:4], small)))
            for before, after in path:
                below = digest(*before, below, *after)
            proof = digest(*(d for before, after in path for d in before + after))
            out.append((row[0], leaf, subroot, root, proof, below))
    return out


def test_manifest_equals_a_plain_version(spark, tmp_root):
    rows = [(i * 7 % 1000, f"s{i % 3}", "en", i, f"Text {i} É") for i in range(600)]
    rows += [(2000 + i, None, None, None, None if i % 2 else "") for i in range(9)]
    rows += [(3000, "s", "de", 4, "One")] + [(4000 + i, "s", f"l{i}", 1, "a") for i in range(70)]
    rows += [(5, "s0", "en", 1, "same id"), (5, "s0", "en", 1, "same id"), (None, "s", "en", 1, "No id")]
    spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string"
                          ).repartition(5).write.parquet(f"{tmp_root}/documents.parquet")
    found = Q.dataset_manifest(spark, tmp_root).collect()
    assert sorted(map(repr, (tuple(r)[:6] for r in found))) == sorted(map(repr, expected(rows)))
    assert all(r.verified == (r.folded_root == r.root) for r in found)
    assert 0 < sum(r.verified for r in found) < len(found)


def test_small_and_empty_tables(spark):
    rows = spark.createDataFrame([(1, "x", "kept")], "id long, kind string, path string").withColumn(
        "digest", M.leaf_digest(F.col("id"), F.lit(None)))
    one = M.with_proofs(rows, "kind", "id").first()
    assert one.root == one.subroot == one.digest and one.path == []
    assert one.digest.hex() == digest("1:1-")
    assert M.with_proofs(rows.limit(0), "kind", "id").count() == 0

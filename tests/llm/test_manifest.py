"""The dataset manifest against a tree built in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from revlens.llm.manifest import build_manifest, proof_digest, proven_root, record_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
    return nodes[0]


@pytest.mark.parametrize("block_levels", [12, 2])
def test_every_record_proves_the_root(spark, block_levels):
    # Made-up records: one large chain, a chain without a name, a lone record, repeats, null ids.
    rows = [(k * 7 % 101, "a", f"text {k}") for k in range(77)] + [(k, None, "x" * k) for k in range(5)]
    rows += [(3, "b", None), (None, "a", "no id"), (5, "a", "twice"), (5, "a", "twice"), (9, "c", ""), (9, "c", "ß")]
    table = spark.createDataFrame(rows, "id INT, kind STRING, proof STRING").withColumn("leaf", record_digest(F.col("id"), F.col("proof")))
    found = build_manifest(table.repartition(5), "kind", "id", block_levels=block_levels)
    found = found.withColumn("up", proven_root(F.col("leaf"), F.col("proof"))).withColumn(
        "wrong", proven_root(F.sha2("leaf", 256), F.col("proof"))).withColumn("all", proof_digest(F.col("proof"))).collect()
    assert len(found) == len(rows)

    entry = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    chains = {}
    for k, kind, text in rows:
        chains.setdefault(kind, []).append((-1 if k is None else k, digest(entry(k), entry(text))))
    subroots = {kind: plain_root([leaf for _, leaf in sorted(leaves)]) for kind, leaves in chains.items()}
    root = plain_root([subroots[kind] for kind in (None, "a", "b", "c")])
    assert all(r["root"] == r["up"] == root != r["wrong"] and r["subroot"] == subroots[r["kind"]] for r in found)
    lone = next(r for r in found if r["kind"] == "b")
    assert lone["subroot"] == lone["leaf"]
    siblings = [digest(subroots["c"], ""), digest(subroots[None], subroots["a"])]
    assert [s["left"] or s["right"] for s in lone["proof"]] == [subroots["c"], siblings[1]]
    assert lone["all"] == digest(subroots["c"], siblings[1])


def test_small_tables(spark):
    table = spark.createDataFrame([(1, "a")], "id INT, kind STRING").withColumn("leaf", record_digest(F.col("id")))
    row = build_manifest(table, "kind", "id").first()
    assert row["leaf"] == row["subroot"] == row["root"] == digest("1:1") and row["proof"] == []
    assert build_manifest(table.limit(0), "kind", "id").count() == 0

"""The operators applied to whole tables of a data folder."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.credentials import find_secrets
from revlens.llm.decontamination import find_benchmark_items
from revlens.llm.excerpts import remove_repeated_passages
from revlens.llm.fingerprints import fingerprint_versions
from revlens.llm.jaccard import near_duplicate_components
from revlens.llm.language import identify_language
from revlens.llm.manifest import build_manifest, proof_digest, proven_root, record_digest
from revlens.llm.packing import pack_pieces, token_pieces
from revlens.llm.repeats import remove_repeated_strings
from revlens.llm.sharding import even_cluster, shard_documents, with_new_region
from revlens.llm.tokens import decode_texts, encode_texts
from revlens.llm.webpages import extract_main_text
from revlens.llm.whitening import whiten

SHARDS = 8


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's group of near copies."""
    return near_duplicate_components(_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of each web page and its length."""
    return extract_main_text(_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without its repeated 400-byte strings."""
    return remove_repeated_strings(_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), "kept_sha256")


def token_digests(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Each document encoded and decoded again, as counts and digests."""
    tokenizer = tokenizer or default_tokenizer()
    encoded = encode_texts(_table(spark, data_dir, "documents").select("doc_id", "text"), tokenizer)
    return decode_texts(encoded, tokenizer, pieces=True).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, learned from four fifths of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    documents = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    return identify_language(documents, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds secrets."""

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return find_secrets(_table(spark, data_dir, "documents")).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(joined(F.filter("secrets", lambda s: s["kind"] != "format")), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark items that each document holds."""
    return find_benchmark_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of earlier ones."""
    return remove_repeated_passages(_table(spark, data_dir, "documents")).drop("kept")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place on eight shards, and on nine."""
    cluster = even_cluster(SHARDS)
    return shard_documents(_table(spark, data_dir, "documents"), cluster, with_new_region(cluster))


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's fingerprint, compared with an edited text and the next document."""
    return fingerprint_versions(_table(spark, data_dir, "documents"))


def manifest_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """A manifest of all documents, and whether it tells changed documents.

    The documents whose checksum 7 divides are presented with a wrong length.
    Each one's root is worked out from what is presented and the proof.
    """
    documents = _table(spark, data_dir, "documents")

    def leaf(n_chars: Column) -> Column:
        return record_digest(F.col("doc_id"), F.col("source"), F.col("lang"), n_chars, F.col("text"))

    changed = (F.crc32(F.col("doc_id").cast("string")) % 7 == 0) & F.col("n_chars").isNotNull()
    leaves = documents.withColumn("leaf", leaf(F.col("n_chars"))).select(
        "doc_id", "lang", "leaf", F.when(changed, leaf(F.col("n_chars") + 1)).alias("presented"))
    manifest = build_manifest(leaves, "lang", "doc_id")
    found = manifest.withColumn("folded_root", proven_root(F.coalesce("presented", "leaf"), F.col("proof")))
    return found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")).alias("proof_sha256"),
                        "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding on its 32 main components, a row for each component.

    Entries are taken in 64ths, as whole numbers.
    """
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda c: ~F.isnan(c) & (F.abs(c) < float("inf")))
    whole = F.transform("embedding", lambda c: F.floor(c * 64) + 1000000)
    white = whiten(vectors.where(finite).withColumn("embedding", whole))
    at = F.posexplode(F.arrays_zip("whitened", "explained")).alias("place", "value")
    return white.select("vec_id", "n", "deviation", "identity_error", at).select(
        "vec_id", (F.col("place") + 1).alias("component"), "n", "deviation", "value.whitened", "value.explained", "identity_error")


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Where each document's tokens go in training sequences of 2,048 tokens."""
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    pieces = token_pieces(documents, tokenizer or default_tokenizer())
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))

"""The corpus jobs as queries over a folder of tables: ``name(spark, folder) -> DataFrame``.

Each applies one operator to a whole table and derives counts and digests from
its output, so that two runs can be compared without moving texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.llm import (
    benchmark, bpe, centroids, credentials, language, manifest, near_copies, page_text, personal_data as pii, repeats,
    shards, vectors,
)
from cinelytics.llm.tables import stored, table

HELD_OUT = "pmod(crc32(cast(cast(doc_id as string) as binary)), 4) = 2"


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, held_out, lang_pred, score); learned from documents that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang", F.expr(HELD_OUT).alias("held_out"))
    field = language.learn_languages(docs.where("not coalesce(held_out, false)"))
    return (language.label_languages(docs.select("doc_id", "held_out", "text"), field)
            .select("doc_id", "held_out", "lang_pred", "score"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document's tokens."""
    vocabulary = bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    tokens = bpe.encode(table(spark, folder, "documents"), vocabulary, ["doc_id"])
    counted = tokens.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"),
                            F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"))
    return bpe.decode(counted, vocabulary).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items_sha256, contaminated): what each document holds of the test items."""
    found = benchmark.find_items(table(spark, folder, "documents").select("doc_id", "text"),
                                 table(spark, folder, "benchmark"))
    # Run lengths: every end less every start.
    hit = F.aggregate(F.transform("hits", lambda at, i: F.when(i % 2 == 1, at).otherwise(-at)), F.lit(0), lambda a, b: a + b)
    return found.select(
        "doc_id", "n_words", hit.cast("long").alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_words, n_removed, kept_sha256): what is left of each document without repeated passages."""
    return repeats.remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept): documents grouped by overlap of their word pairs."""
    return near_copies.near_copies(table(spark, folder, "documents"), size=2)


def span_columns(base: tuple[str, ...]) -> list:
    """Digest of the spans of the given kinds, and the text of all spans."""
    def joined(spans):
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))

    return [*(F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in base),
            F.sha2(joined(F.filter("spans", lambda s: s["kind"].isin(*base))), 256).alias("base_sha256"),
            joined(F.col("spans")).alias("spans")]


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans): personal data in every document."""
    found = pii.find_personal_data(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", *span_columns(("email", "ip", "card", "phone")))


def leaked_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, base_sha256, spans): credentials in every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = credentials.find_credentials(docs, credentials.learn_formats(docs))
    return found.select("doc_id", *span_columns(("assign", "access", "hex")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, url, text, n_chars): the main text of every web page."""
    pages = table(spark, folder, "pages").select("page_id", "url", "html")
    return page_text.extract_text(pages).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def similar_vector_groups(spark: SparkSession, folder: str) -> DataFrame:
    """(vec_id, n_links, component_id, kept): embeddings grouped by a cosine of at least 0.95."""
    return vectors.similar_vectors(table(spark, folder, "embeddings"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, size, text_crc32, law, shard, slot, grown_shard): every document's place in 40 shards of equal bytes.

    The shards are written with their whole documents, a folder each, and described from there.
    """
    written = stored(shards.cut_shards(table(spark, folder, "documents"), 40), "shard", compression="zstd")
    return written.select(
        "doc_id", "size", F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def vector_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256): embeddings in 16 clusters."""
    found = centroids.cluster_vectors(table(spark, folder, "embeddings"))
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia",
                        F.sha2(F.concat_ws(",", F.col("centroid").cast("array<string>")), 256).alias("centroid_sha256"))


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, leaf, subroot, root, proof_sha256, folded_root, verified): the table's hash tree, put to the test.

    For a third of the documents, chosen by a checksum of their ids, the capital
    letters of a copy are lower-cased. The hash of that copy must not lead to the root.
    """
    columns = ["doc_id", "source", "lang", "n_chars", "text"]
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    altered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    docs = table(spark, folder, "documents").withColumn(
        "found_leaf", F.when(altered, manifest.leaf_digest(*columns[:-1], lower)))
    tree = manifest.build_manifest(docs, columns, keep=["doc_id", "found_leaf"])
    folded = tree.withColumn("folded_root", manifest.fold(F.coalesce("found_leaf", "leaf"), "proof"))
    return folded.select("doc_id", "leaf", "subroot", "root", manifest.proof_digest("proof").alias("proof_sha256"),
                         "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))

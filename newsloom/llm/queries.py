"""Predefined queries over a directory of `documents`, `labels` and `embeddings` Parquet tables.

Each query runs one operator with its production settings and returns a digest of the full result.
The last three take DataFrames because their inputs are not available in that directory.
Vocabulary files are loaded from the directory set by `TOKENIZER_DIR`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import (
    byte_pairs,
    language_id,
    packing,
    repeats,
    token_files,
    toxicity,
    vector_search,
)
from newsloom.llm.corpus import select_unique_documents
from newsloom.llm.embedding_dedup import find_near_duplicate_vectors
from newsloom.llm.fill_in_middle import FillInMiddle
from newsloom.llm.fingerprints import compare_texts
from newsloom.llm.jaccard_join import JaccardJoin
from newsloom.llm.manifest import Manifest
from newsloom.llm.quotations import format_conversations, link_quotations, order_replies
from newsloom.llm.tokenizing import DocumentTokenizer
from newsloom.plans.staging import work_folder

SEQUENCE_TOKENS = 2048


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the third held out from classifier training (false for null ids)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def get_packing_tokenizer() -> DocumentTokenizer:
    """Load the tokenizer used for training sequences."""
    return DocumentTokenizer.from_file("word_bpe_49k.json", end_id=0)


def train_toxicity_model(docs: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity classifier on `docs` using the labels in `data_dir`, excluding held-out labels."""
    return toxicity.fit_toxicity(
        docs, table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the training sequences and a checksum of its token ids."""
    chunks = packing.chunk_documents(
        table(spark, data_dir, "documents"), get_packing_tokenizer(), SEQUENCE_TOKENS
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def huffman_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return each document's location and checksum."""
    path = work_folder(spark, "token-files")
    tokenizer = DocumentTokenizer.from_file("byte_bpe_50k.json", end_id=2)
    token_files.write_token_files(table(spark, data_dir, "documents"), tokenizer, path)
    return (
        token_files.read_token_files(spark, path)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its cluster at a Jaccard threshold of 0.75."""
    return JaccardJoin(
        table(spark, data_dir, "documents"), n_words=5, threshold=0.75
    ).components()


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100 bytes or more and return per-document removal counts and a hash of the remaining bytes."""
    docs = table(spark, data_dir, "documents")
    with_spans = select_unique_documents(docs).join(
        repeats.repeated_spans(docs, window=100), "doc_id", "left"
    )
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return with_spans.select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        F.zeroifnull(n_removed).alias("n_removed"),
        F.zeroifnull(F.array_size("spans")).cast("long").alias("n_spans"),
        F.sha2(repeats.remove_spans_as_bytes("text", "spans"), 256).alias(
            "kept_sha256"
        ),
    )


def compression_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity using compression dictionaries trained without the held-out labels."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    predicted = (F.col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int")
    scored = toxicity.score_documents(docs, train_toxicity_model(docs, data_dir))
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def ppm_language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using context trees trained without the held-out documents."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    predictions = language_id.identify_languages(
        docs.drop("lang"), language_id.fit_languages(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "bits"
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster within its label, at a cosine threshold of 0.98."""
    return find_near_duplicate_vectors(
        table(spark, data_dir, "embeddings"), threshold=0.98
    )


def prefix_bpe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte-level BPE token count and hashes of its token ids and decoded bytes."""
    ranks = byte_pairs.load_ranks("byte_bpe_multi_50k.tiktoken")
    return byte_pairs.encode_documents(
        table(spark, data_dir, "documents"), ranks, with_decoded=True
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_top_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 inner-product matches for every twentieth id, with all vectors quantised in steps of 1/64."""
    vector = vector_search.quantise("embedding", 64).alias("vector")
    vectors = table(spark, data_dir, "embeddings").select("vec_id", vector)
    return vector_search.top_k_matches(
        vectors.filter(F.col("vec_id") % 20 == 0), vectors, k=20
    )


def fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fill-in-the-middle split and ordering, with hashes of the example and restored text."""
    return FillInMiddle(seed=42, percent=50, spm_percent=80).digests(
        table(spark, data_dir, "documents")
    )


def verify_copy(docs: DataFrame, copied_docs: DataFrame) -> DataFrame:
    """Build a binary Merkle manifest of `docs` by language and verify each copied document against its root."""
    proof_digest = F.sha2(F.array_join(F.flatten("proof.siblings"), ""), 256).alias(
        "proof_sha256"
    )
    verified = Manifest.of(docs, group_col="lang", fan_out=2).verify(copied_docs)
    return verified.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


def rebuild_conversations(messages: DataFrame) -> DataFrame:
    """Rebuild conversations in reply order using only their quotations, and strip the quoted text."""
    return format_conversations(order_replies(link_quotations(messages)))


def compare_versions(versions: DataFrame) -> DataFrame:
    """Fingerprint each `text` and compute its similarity and common prefix with `edited` and `next_text`."""
    text_result, edited_result, next_result = (
        F.col("found")[index] for index in range(3)
    )
    return versions.withColumn(
        "found", compare_texts("text", "edited", "next_text")
    ).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        text_result["fingerprint"].alias("fingerprint"),
        edited_result["fingerprint"].alias("edited_fingerprint"),
        edited_result["likeness"].alias("near_edited"),
        next_result["likeness"].alias("near_next"),
        edited_result["common_prefix"].alias("common_prefix_edited"),
        next_result["common_prefix"].alias("common_prefix_next"),
    )

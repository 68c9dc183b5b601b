"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
All stages except the last preserve the input schema, and all accept an empty DataFrame.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.llm import jaccard_join, language_id, packing, queries, repeats, toxicity
from newsloom.llm.corpus import stage
from newsloom.session import build_session


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the `labels` table. Null text is treated as empty."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, has no letters or matches no trained language. A null `lang` is allowed."""
    return language_id.drop_unidentified(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate group. Null ids are dropped and repeated ids are deduplicated."""
    return jaccard_join.drop_near_duplicates(docs, n_words=5, threshold=0.75)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen substrings of at least 100 bytes, and drop documents with no remaining content.

    Null and empty texts are left unchanged. Null ids are dropped and repeated ids are deduplicated.
    """
    return repeats.remove_repeats(docs, window=100)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum and its position in a packed sequence.

    Null text is treated as empty and yields only the end token. Null ids are dropped and repeated ids are deduplicated.
    """
    chunks = packing.chunk_documents(
        docs, queries.get_packing_tokenizer(), queries.SEQUENCE_TOKENS
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")), queries.SEQUENCE_TOKENS
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("language_id", drop_unidentified),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", remove_repeats),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, writing each result as Parquet to the shared directory."""
    docs = queries.table(spark, sf_dir, "documents")
    for name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    tables, output = sys.argv[1:]
    packing.assemble_sequences(run(build_session(), tables)).write.parquet(output)

"""Queries that run each operator on a data directory's full ``documents`` or ``embeddings`` table.

They return counts, digests and ids, which are easy to compare between runs. Call the operators
directly to get text, spans or files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, get, isnull, lit, sha2

from tianguis.llm import packing
from tianguis.llm.embedding_dedup import find_near_duplicate_vectors
from tianguis.llm.frames import with_exclusive_prefix_sum
from tianguis.llm.jaccard_join import find_similar_documents
from tianguis.llm.language_id import identify_languages, train_language_model
from tianguis.llm.licence_scan import scan_licences
from tianguis.llm.line_dedup import dedup_lines
from tianguis.llm.mixing import MixPlan, mix_sources
from tianguis.llm.secret_examples import generate_synthetic_findings
from tianguis.llm.token_files import read_token_files, write_token_files
from tianguis.llm.tokenizing import Vocabulary, crc32_of_ids
from tianguis.llm.top_k import top_k
from tianguis.llm.vectors import quantise_embeddings
from tianguis.sources.scratch import resolve_output_root


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in three or more documents, and hash each remaining text."""
    deduplicated = dedup_lines(read_documents(spark, data_dir).select("doc_id", "text"))
    digest = sha2("kept_text", 256).alias("kept_sha256")
    return deduplicated.select("doc.doc_id", "n_lines", "n_dropped", digest)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model with a quarter of the documents held out, then predict every one's language."""
    docs = read_documents(spark, data_dir)
    is_held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = train_language_model(docs.filter(~is_held_out))
    predictions = identify_languages(docs.select("doc_id", "text"), model)
    predictions = predictions.select("doc.doc_id", "lang_pred", "score")
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vectors within each label that have a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(read_embeddings(spark, data_dir), threshold=0.98)


def licence_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their most restrictive category and matching sentences."""
    scan_results = scan_licences(read_documents(spark, data_dir))
    return scan_results.withColumns(
        {name: array_join(name, ",") for name in ("licences", "sentences")}
    )


def token_files(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read back each document's offset and checksum."""
    path = f"{resolve_output_root(spark, out_dir)}/tokens"
    write_token_files(read_documents(spark, data_dir), path, Vocabulary(), end_id=2)
    tokenised_docs = read_token_files(spark, path)
    return tokenised_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def top_k_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product of each vector whose id is a multiple of 50."""
    vectors = quantise_embeddings(read_embeddings(spark, data_dir), scale=256)
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    clusters = find_similar_documents(
        read_documents(spark, data_dir), width=4, threshold=0.85
    )
    return clusters.select("doc_id", "n_shingles", "component_id")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mix samples from each document."""
    return build_default_mix(read_documents(spark, data_dir)).documents


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk's placement."""
    vocabulary = Vocabulary()
    chunks = packing.tokenise_into_chunks(
        read_documents(spark, data_dir), vocabulary, end_id=0
    )
    return packing.pack_chunks(
        chunks.withColumn("ids_crc32", crc32_of_ids("ids", vocabulary)).drop("ids")
    )


def build_default_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus, capped at 2 epochs. Weights cycle 3, 1, 2 by source name."""
    source_names = docs.select(
        col("source").cast("string"), isnull("source").alias("unnamed")
    )
    ranked = with_exclusive_prefix_sum(
        source_names.distinct(), "rank", lit(1), [], ["unnamed", "source"]
    )
    weight = get(lit([3, 1, 2]), (col("rank") % 3).cast("int"))
    return mix_sources(
        docs, ranked.withColumn("weight", weight), budget=1.5, max_epochs=2
    )


QUERIES = (*(token_files, top_k_search, jaccard_join, source_mix, best_fit_packing),)

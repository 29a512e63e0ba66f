"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the data directory. All stages
but the last preserve their input columns. Intermediate results are written as Parquet to the
cluster's shared directory, so losing an executor does not recompute earlier stages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tianguis.llm.frames import WORD_PATTERN
from tianguis.llm.jaccard_join import remove_near_duplicates
from tianguis.llm.language_id import identify_languages, train_language_model
from tianguis.llm.line_dedup import dedup_lines
from tianguis.llm.packing import pack_chunks, tokenise_into_chunks
from tianguis.llm.queries import read_documents, build_default_mix
from tianguis.llm.tokenizing import Vocabulary
from tianguis.sources.scratch import materialise, replace_materialised

MIN_LANGUAGE_SCORE = 0.5


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that score at least ``MIN_LANGUAGE_SCORE`` for a labelled language.

    Null texts, texts without letters and texts in unknown scripts are dropped. A null ``lang`` does
    not exclude a document, but if no document is labelled, no language can be identified.
    """
    scored_df = identify_languages(docs, train_language_model(docs))
    return scored_df.filter(col("score") >= MIN_LANGUAGE_SCORE).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by three or more documents, and drop documents left blank.

    ``n_chars`` is recomputed from the new text. Documents with no lines removed pass through
    unchanged, even if their text is null.
    """
    is_changed = col("n_dropped") > 0
    kept_text = col("kept_text")
    doc = col("doc").withField("text", kept_text)
    if "n_chars" in docs.columns:
        doc = doc.withField(
            "n_chars", length(kept_text).cast(docs.schema["n_chars"].dataType)
        )
    deduped_df = dedup_lines(docs).filter(~is_changed | kept_text.rlike(WORD_PATTERN))
    return deduped_df.select(
        when(is_changed, doc).otherwise(col("doc")).alias("doc")
    ).select("doc.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of near-duplicates.

    Documents are linked when their five-word shingles have a Jaccard similarity of at least 0.8.
    Duplicate rows are reduced to one. Documents with a null id or no words are kept.
    """
    return remove_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents according to the default source mix, each at most twice.

    A null source is treated as a separate source. Documents with no words are never sampled.
    """
    return build_default_mix(docs).whole_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ids and its position in a sequence of at most 2048 tokens.

    Every copy of a repeated document is packed. A null text yields only the end token id.
    """
    return pack_chunks(tokenise_into_chunks(docs, Vocabulary(), end_id=0))


PIPELINE_STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", drop_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("source_mix", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed chunks."""
    (_, first_stage), *remaining_stages = PIPELINE_STAGES
    docs = materialise(first_stage(spark, read_documents(spark, sf_dir), sf_dir))
    for _, stage in remaining_stages:
        docs = replace_materialised(docs, stage(spark, docs, sf_dir))
    return docs

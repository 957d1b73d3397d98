"""Pipeline that prepares a training corpus, from raw documents to token ids.

Each stage reads the full output of the previous one. All but the last preserve the document
columns. Run it with ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwatch.llm import bpe
from coilwatch.llm.frames import (
    read_corpus,
    stash_columns,
    resolve_tokenizer_path,
    restore_columns,
)
from coilwatch.llm.jaccard import drop_near_duplicates
from coilwatch.llm.jobs import RANK_FILE, standard_mix
from coilwatch.llm.language import (
    identify_languages,
    learn_score_thresholds,
    learn_profiles,
)
from coilwatch.llm.parity import Similarity
from coilwatch.llm.secret_scan import redact_secrets
from coilwatch.session import build_session, resolve_output_dir

# Keep the cache small: the earlier stages leave little free executor memory.
ENCODING_CACHE_BYTES = 4 << 20


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages labelled in ``docs``.

    Score thresholds are learned from the labelled rows. Very short texts may pass regardless of
    language. If no rows are labelled, only documents without letters are dropped.
    """
    profiles = learn_profiles(docs)
    if not profiles.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    thresholds = learn_score_thresholds(docs, profiles)
    threshold_map = F.create_map(
        *(F.lit(part) for entry in thresholds.items() for part in entry)
    )
    predictions = identify_languages(stash_columns(docs, "text"), profiles)
    return restore_columns(
        predictions.where(F.col("score") >= threshold_map[F.col("lang_pred")]), docs
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard >= 0.8 on 5-word shingles)."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars`` for the rows that changed."""
    redacted = redact_secrets(stash_columns(docs, "text", "n_chars"))
    n_chars = F.when(F.size("secrets") > 0, F.char_length("text")).otherwise(
        F.col("n_chars")
    )
    return restore_columns(
        redacted.withColumn("n_chars", n_chars), docs, "text", "n_chars"
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to give each source its target share of words."""
    return standard_mix(docs).documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into ``token_ids``; null or empty text yields an empty array."""
    token_ids = bpe.encode(
        "text",
        bpe.Vocabulary.read(resolve_tokenizer_path(RANK_FILE)),
        ENCODING_CACHE_BYTES,
    )
    encoded = docs.select("doc_id", "lang", "source", token_ids.alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_group),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_to_weights),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output as Parquet."""
    output_root = resolve_output_dir(spark, output_dir)
    path = f"{sf_dir}/documents.parquet"
    for name, stage in STAGES:
        docs = read_corpus(spark, path)
        path = f"{output_root}/{name}"
        stage(spark, docs, sf_dir).write.parquet(path)
    return spark.read.parquet(path)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("data_dir", help="the folder that holds documents.parquet")
    parser.add_argument("output_dir", help="a new folder for the result of every stage")
    options = parser.parse_args()
    run(build_session("corpus-pipeline"), options.data_dir, options.output_dir)

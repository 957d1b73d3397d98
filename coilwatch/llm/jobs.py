"""Jobs that run the corpus operators on a data directory and return one compact row per document.

Texts, spans and token ids are reduced to digests so that two runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coilwatch.llm import bpe
from coilwatch.llm.frames import read_documents, read_labels, resolve_tokenizer_path
from coilwatch.llm.jaccard import find_similar_groups
from coilwatch.llm.language import identify_languages, learn_profiles
from coilwatch.llm.mixing import Mix, mix_sources, cyclic_weights
from coilwatch.llm.parity import Similarity
from coilwatch.llm.quality_model import score_quality, train_quality_model
from coilwatch.llm.quality_rules import apply_rules, learn_rules
from coilwatch.llm.secret_scan import BASE_RULES, scan_secrets
from coilwatch.llm.substrings import remove_repeats
from coilwatch.llm.token_files import (
    read_token_files,
    estimate_shard_count,
    write_token_files,
)
from coilwatch.session import resolve_output_dir

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every text with the multilingual BPE vocabulary, then decode the token ids."""
    vocabulary = bpe.Vocabulary.read(resolve_tokenizer_path(RANK_FILE, tokenizer_dir))
    token_ids = bpe.encode("text", vocabulary).alias("ids")
    encoded = read_documents(spark, data_dir).select("doc_id", token_ids)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2(bpe.decode("ids", vocabulary), 256).alias("decoded_sha256"),
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_words: int = 20
) -> DataFrame:
    """Remove previously seen passages of ``min_words`` words and summarize the remaining text."""
    cleaned = remove_repeats(
        read_documents(spark, data_dir).select("doc_id", "text"), min_words
    )
    normalized_text = F.trim(
        F.regexp_replace("kept_text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    digest = F.sha2(normalized_text, 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan the ``standard_mix`` and report the number of words sampled from each document."""
    sampled_counts = standard_mix(read_documents(spark, data_dir)).taken()
    return sampled_counts.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect credentials in every text by pattern matching, and additional ones by randomness."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(formatted, ",")

    return scan_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_RULES
        ),
        F.sha2(format_spans(filter_by_kind(*BASE_RULES)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn language profiles from documents that are not ``held_out``, then classify all documents."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, learn_profiles(docs.where(~held_out())))
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn a decision list from the labels, then apply it and the base rules to every text."""
    docs = read_documents(spark, data_dir)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = apply_rules(docs, learn_rules(docs, read_labels(spark, data_dir)))
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "broken_rule")


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, threshold: float = 0.85
) -> DataFrame:
    """Group near-duplicate documents by the Jaccard similarity of their word shingles."""
    return find_similar_groups(
        read_documents(spark, data_dir), Similarity(shingle_words, threshold)
    )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer_dir: str | None = None,
    end_id: int = 2,
) -> DataFrame:
    """Write all texts as token files under ``tokens``, then read every document back."""
    tokens_dir = f"{resolve_output_dir(spark, output_dir)}/tokens"
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILE, tokenizer_dir)
    shard_count = estimate_shard_count(spark, f"{data_dir}/documents.parquet")
    write_token_files(
        read_documents(spark, data_dir),
        tokens_dir,
        tokenizer_path,
        end_id,
        shards=shard_count,
    )
    token_docs = read_token_files(spark, tokens_dir)
    return token_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality model on the labels that are not ``held_out``, and score every text."""
    docs = read_documents(spark, data_dir)
    length_bucket = F.floor(F.log2(F.char_length("text")))
    labels = read_labels(spark, data_dir).where(~held_out())
    scored = score_quality(
        docs, train_quality_model(docs, labels, metadata=[length_bucket])
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def held_out() -> Column:
    """Return whether a document is in the holdout set, the third excluded from all training."""
    return (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3).eqNullSafe(1)


def standard_mix(docs: DataFrame) -> Mix:
    """Plan a mix of 1.5x the corpus word count, with cyclic weights 5, 2, 1 and at most two epochs."""
    return mix_sources(docs, cyclic_weights(5, 2, 1), budget=1.5, max_repeats=2)

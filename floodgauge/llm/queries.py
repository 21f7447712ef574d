"""Queries that run each corpus operator on a data directory and return compact, comparable results."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_extract_all,
    sha2,
    size,
    transform,
)

from floodgauge.llm.decontamination import find_contamination
from floodgauge.llm.jaccard_join import near_duplicate_groups
from floodgauge.llm.language_id import fit_language_model, identify_languages
from floodgauge.llm.personal_data import replace_personal_data, get_surrogate_key
from floodgauge.llm.quality import LINE_RULES, assess_quality
from floodgauge.llm.secret_scan import RANDOM, SECRET_PATTERNS, find_secrets
from floodgauge.llm.sentence_pieces import encode_pieces
from floodgauge.llm.sharding import assign_shards
from floodgauge.llm.substring_dedup import remove_repeats
from floodgauge.llm.warc_reading import build_capture_index, read_archives
from floodgauge.llm.warc_writing import write_archives
from floodgauge.llm.words import WORD_PATTERN
from floodgauge.sources.workspace import create_scratch_folder

SHARDS = 8
LANGUAGE_FOLDS = 5


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _joined_digest(parts: Column, separator: str) -> Column:
    return sha2(concat_ws(separator, parts), 256)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as WARC files, read them back, and list each page's record and payload."""
    archive_dir = str(create_scratch_folder(spark) / "archives")
    write_archives(read_table(spark, data_dir, "pages"), archive_dir)
    return build_capture_index(read_archives(spark, archive_dir))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag and the benchmark items it overlaps."""
    contamination_df = find_contamination(
        read_table(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    n_items = size(array_distinct("overlaps.item_id")).cast("long")
    return contamination_df.select(
        "doc_id", "contaminated", n_items.alias("n_items"), "overlaps"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    cleaning_cols = [*(f"n_{rule}_lines" for rule in LINE_RULES), "lost_percent"]
    assessed_df = assess_quality(read_table(spark, data_dir))
    return assessed_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", *cleaning_cols
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans, counts by kind and a digest of the pattern-matched spans."""

    def format_spans(*kinds: str) -> Column:
        selected = F.filter("secrets", lambda span: span["kind"].isin(*kinds))
        return transform(
            selected,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    return find_secrets(read_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(format_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in SECRET_PATTERNS
        ),
        _joined_digest(format_spans(*SECRET_PATTERNS), ",").alias("base_sha256"),
        concat_ws(",", format_spans(*SECRET_PATTERNS, RANDOM)).alias("spans"),
        size(format_spans(RANDOM)).cast("long").alias(f"n_{RANDOM}"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in duplicate passages and a digest of the remaining words."""
    remaining_digest = _joined_digest(
        regexp_extract_all("text", lit(WORD_PATTERN), 0), " "
    )
    deduplicated_df = remove_repeats(read_table(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", remaining_digest.alias("kept_sha256")
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot after shuffling into eight shards balanced by row count."""
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata_df = read_table(spark, data_dir).select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(metadata_df, SHARDS, order=metadata_df.columns).select(
        *metadata_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group."""
    return near_duplicate_groups(read_table(spark, data_dir))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece token ids and of the text decoded from them."""
    return encode_pieces(read_table(spark, data_dir), decode=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        _joined_digest(col("ids").cast("array<string>"), " ").alias("ids_sha256"),
        sha2("text", 256).alias("decoded_sha256"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding one of five folds out of training."""
    docs = read_table(spark, data_dir)
    fold = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS
    held_out = coalesce(fold == 0, lit(True))
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~held_out))
    )
    n_spans = size("spans").cast("long").alias("n_spans")
    return predictions_df.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_spans
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, and the replacement count."""
    replaced_df = replace_personal_data(
        read_table(spark, data_dir), get_surrogate_key(spark), "n_replaced"
    )
    return replaced_df.select("doc_id", "text", "n_replaced")

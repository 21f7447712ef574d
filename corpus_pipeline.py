"""From raw documents to token ids: clean, deduplicate, decontaminate, pseudonymise, encode.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns and recompute `n_chars` if they modify `text`. Long texts are never truncated, null ids and
extra columns pass through, and empty input produces empty output.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from floodgauge.llm.decontamination import drop_contaminated
from floodgauge.llm.frames import materialise
from floodgauge.llm.jaccard_join import drop_near_duplicates
from floodgauge.llm.personal_data import replace_personal_data, get_surrogate_key
from floodgauge.llm.quality import filter_by_quality
from floodgauge.llm.queries import read_table
from floodgauge.llm.sentence_pieces import encode_pieces
from floodgauge.session import create_session


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", length("text").cast("long"))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty documents."""
    return _with_char_count(filter_by_quality(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and keep the lowest id in each near-duplicate cluster.

    Null and blank texts are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that overlap with the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values. No rows are dropped, and null texts stay null."""
    return _with_char_count(replace_personal_data(docs, get_surrogate_key(spark)))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `ids` and `n_tokens` per row. Null or empty text yields only the EOS id."""
    return encode_pieces(docs).withColumn("n_tokens", size("ids").cast("long"))


STAGES = [
    ("quality_rules", clean),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("pii_surrogates", pseudonymise),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materialising each result to shared storage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(create_session("corpus pipeline"), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()

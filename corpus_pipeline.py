"""Build a tokenised training dataset from raw documents in five stages.

Each stage reads the full output of the previous stage and writes Parquet, so losing an executor
recomputes at most part of one stage. Every stage except the last preserves the ``documents``
columns unchanged, including any extra columns. Empty input produces empty output.

    spark-submit --conf spark.checkpoint.dir=hdfs:///checkpoints corpus_pipeline.py SOURCE OUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from tallyfold.llm import byte_bpe, exact_dedup, language, mixing, near_dedup
from tallyfold.llm.corpus import load, tokenizer_file
from tallyfold.llm.queries import ENCODING_RANKS, TRAINING_MIX
from tallyfold.session import build_session, scratch_folder


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or have no language reaching 0.5 probability."""
    return language.filter_by_language(docs, language.fit(docs))


def deduplicate_exact(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def deduplicate_near(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each cluster."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Interleave the sources by weight. A document appears at most twice, with the same id."""
    return mixing.mix_documents(docs, TRAINING_MIX)


def encode_texts(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace each text with its token ids, plus checksums of the ids and the decoded text."""
    tokenizer = byte_bpe.ByteBpe.from_file(tokenizer_file(ENCODING_RANKS))
    return byte_bpe.round_trip(docs, tokenizer).drop("text")


STAGES = [
    ("language_id", filter_known_languages),
    ("exact_dedup", deduplicate_exact),
    ("near_dedup", deduplicate_near),
    ("source_mix", mix_sources),
    ("byte_bpe", encode_texts),
]


def run(spark: SparkSession, source_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``source_dir`` and return the final output.

    Each stage writes to ``<out_dir>/<stage name>``, which must not already exist. ``out_dir``
    defaults to a new folder under the session's shared folder.
    """
    out_dir = out_dir or scratch_folder(spark, "corpus-pipeline")
    docs = load(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(f"{out_dir}/{name}")
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("source", help="the folder that holds documents.parquet")
    parser.add_argument("out", help="a new folder for the result of each stage")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.source, arguments.out)

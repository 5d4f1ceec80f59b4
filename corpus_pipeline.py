"""From raw documents to packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the input table directory. All stages except the last
preserve their input columns, regardless of column names. Empty input produces empty output.
Intermediate results are materialized as Parquet in ``spark.checkpoint.dir``.

Run as a script to write the padded sequences: ``spark-submit corpus_pipeline.py --source TABLES --target OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length

from varve.execution import repartition_small_scan
from varve.llm.batches import materialize_to_parquet
from varve.llm.decontamination import decontaminate
from varve.llm.jaccard import drop_near_duplicates
from varve.llm.language import LanguageModel
from varve.llm.packing import assemble_sequences
from varve.llm.pii import redact_pii
from varve.llm.queries import load, build_packing_manifest
from varve.session import build_session
from varve.sources.locations import get_shared_folder


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on ``lang`` and drop texts that are null, contain no letters or are ambiguous.

    If no document has a ``lang`` label, no language can be identified.
    """
    return LanguageModel.fit(docs).keep_identified(repartition_small_scan(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near-duplicates and repeated rows, keeping the lowest ID in each group."""
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and strip overlong benchmark matches from the rest. Null texts are kept."""
    return _refresh_n_chars(decontaminate(docs, load(spark, sf_dir, "benchmark")))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholder tags. All rows are kept, and texts without PII are unchanged."""
    return _refresh_n_chars(
        docs.withColumn("text", coalesce(redact_pii("text"), "text"))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into one row per chunk, with its ``ids`` and position. Null text counts as empty."""
    return build_packing_manifest(docs, with_ids=True)


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", remove_benchmark_passages),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed chunks. Intermediate results are deleted."""
    docs = load(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with get_shared_folder(spark).scratch_folder() as scratch_dir:
        for _, stage in filter_stages:
            docs = materialize_to_parquet(stage(spark, docs, sf_dir), scratch_dir)
        return materialize_to_parquet(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument(
        "--source",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "--target", required=True, help="a new folder for the sequences"
    )
    parser.add_argument("--pad-id", type=int, default=0)
    args = parser.parse_args()
    assemble_sequences(run(build_session(), args.source), args.pad_id).write.parquet(
        args.target
    )


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars",
        coalesce(length("text").cast(docs.schema["n_chars"].dataType), "n_chars"),
    )


if __name__ == "__main__":
    main()

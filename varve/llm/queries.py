"""Predefined queries, each applying one operator to a full table in the input data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from varve.execution import repartition_small_scan
from varve.llm import packing, pii
from varve.llm.batches import materialize_to_parquet
from varve.llm.decontamination import find_contamination
from varve.llm.jaccard import near_duplicates
from varve.llm.language import LanguageModel
from varve.llm.lm_scoring import CorpusModel
from varve.llm.quality import QualityModel
from varve.llm.top_k import quantize, top_k_search
from varve.llm.toxicity import ToxicityModel
from varve.llm.training import fold
from varve.llm.warc import WarcArchive
from varve.operators.joins import lookup_join
from varve.sources.locations import allocate_workspace

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table: ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages``."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels from four of five folds."""
    docs = load(spark, data_dir, "documents")
    held_out = fold(5) == 0
    model = ToxicityModel.fit(
        docs, _load_labels(spark, data_dir, "toxic").where(~held_out)
    )
    scored = repartition_small_scan(docs).select(
        "doc_id", held_out.alias("held_out"), model.assess("text").alias("toxicity")
    )
    predicted = (col("toxicity.score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id",
        "held_out",
        "toxicity.score",
        predicted,
        "toxicity.uses",
        "toxicity.mentions",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on the labels from three of four folds."""
    docs = load(spark, data_dir, "documents")
    held_out = fold(4) == 2
    model = QualityModel.fit(
        docs, _load_labels(spark, data_dir, "quality").where(~held_out)
    )
    scored = repartition_small_scan(docs).select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.7).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on three of four folds."""
    docs = load(spark, data_dir, "documents")
    held_out = fold(4) == 2
    language = LanguageModel.fit(docs.where(~held_out)).identify("text")
    predictions = repartition_small_scan(docs).select(
        "doc_id", held_out.alias("held_out"), language.alias("language")
    )
    return predictions.select("doc_id", "held_out", "language.*")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on six of seven folds, with a unigram baseline."""
    docs = load(spark, data_dir, "documents")
    held_out = fold(7) == 2
    model = CorpusModel.fit(docs.where(~held_out))
    train_tokens = lit(model.tokens).cast("bigint").alias("train_tokens")
    scored = model.score(repartition_small_scan(docs))
    count_cols = ["n_tokens", "n_known", train_tokens]
    return scored.select(
        "doc_id", held_out.alias("held_out"), *count_cols, "base_score", "score"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and link count (Jaccard threshold 0.8, five-word shingles)."""
    return near_duplicates(load(spark, data_dir, "documents"), count_links=True)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's sequence and offset."""
    return build_packing_manifest(load(spark, data_dir, "documents"))


def build_packing_manifest(
    docs: DataFrame, tokenizer_dir: str | None = None, with_ids: bool = False
) -> DataFrame:
    """Return the packed pieces with checksums of their token ids. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = packing.tokenize_and_split(
        repartition_small_scan(docs), tokenizer_file, END_OF_DOCUMENT
    ).withColumn("ids_crc32", crc32("ids"))
    piece_cols = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    token_cols = ["ids"] if with_ids else []
    num_groups = packing.estimate_group_count(docs)
    hot_id_hashes = packing.find_hot_id_hashes(docs)
    packed = packing.pack_pieces(
        pieces.select(*piece_cols, *token_cols), num_groups, frequent=hot_id_hashes
    )
    return packed.select(*piece_cols, "sequence_id", "offset", *token_cols)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each embedding whose id is divisible by 50, return the top five other vectors by quantized inner product."""
    vectors = load(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 256).alias("vector")
    )
    return top_k_search(vectors.where(col("vec_id") % 50 == 0), vectors, k=5)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all pages through a WARC archive. Revisit records report the original response's payload size."""
    archive = WarcArchive(allocate_workspace(spark))
    archive.write(repartition_small_scan(load(spark, data_dir, "pages")))
    raw_records = archive.read(archive.index())
    records = materialize_to_parquet(
        raw_records.withColumn("own_bytes", length("payload").cast("bigint")).drop(
            "payload"
        )
    )
    revisited_keys = (
        records.select(col("refers_to").alias("page_id"), "payload_digest")
        .dropna()
        .distinct()
    )
    responses = records.join(
        revisited_keys, ["page_id", "payload_digest"], "left_semi"
    ).select(
        col("page_id").alias("refers_to"),
        "payload_digest",
        col("own_bytes").alias("response_bytes"),
    )
    return lookup_join(
        records,
        materialize_to_parquet(responses.distinct()),
        ["refers_to", "payload_digest"],
        "left",
    ).select(
        "page_id",
        coalesce("own_bytes", "response_bytes").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word 13-gram overlap with the benchmark and a digest of the matched items."""
    report = find_contamination(
        repartition_small_scan(load(spark, data_dir, "documents")),
        load(spark, data_dir, "benchmark"),
    )
    return report.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of its email, IP, card and phone spans."""
    docs = repartition_small_scan(load(spark, data_dir, "documents"))
    return docs.select("doc_id", pii.detect_pii("text").alias("found")).select(
        "doc_id",
        *(
            size(_filter_spans_by_kind("found", kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        sha2(_format_spans(_filter_spans_by_kind("found", *pii.BASE_KINDS)), 256).alias(
            "base_sha256"
        ),
        _format_spans("found").alias("spans"),
    )


def _load_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return load(spark, data_dir, "labels").select(
        "doc_id", col(label_col).alias("label")
    )


def _filter_spans_by_kind(spans: str, *kinds: str) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def _format_spans(spans: Column | str) -> Column:
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")

"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Filters run first to reduce the input to the expensive deduplication join, and so that a duplicate
group is never represented by a document that would be filtered out. The classifiers always train
on the directory's labelled ``documents`` table, regardless of the stage's input.

The first four stages return a subset of their input rows with all columns unchanged. Null text is
treated as empty, rows with a null id are never dropped as duplicates, rows sharing an id are kept
or dropped together during deduplication, and empty input produces empty output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.llm.decontamination import drop_contaminated, find_contamination
from dnsrollup.llm.jaccard.join import JaccardJoin
from dnsrollup.llm.jobs import END_OF_DOCUMENT_ID, QUALITY, TOXICITY, load_encoder, read
from dnsrollup.llm.packing import tokenize_and_split, pack_best_fit
from dnsrollup.llm.quality import QualityModel, with_statistics
from dnsrollup.llm.toxicity.classifier import fit_toxicity_model
from dnsrollup.plans.scratch import ScratchSpace


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose quality score meets the threshold."""
    features_df = with_statistics(read(spark, sf_dir, "documents")).select(
        "doc_id", "statistics"
    )
    model = QualityModel.fit(
        features_df.join(QUALITY.training_labels(spark, sf_dir), "doc_id")
    )
    is_high_quality = F.col("quality") >= QUALITY.threshold
    return _filter_by_text(
        docs, lambda df: model.score(with_statistics(df)).filter(is_high_quality)
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose toxicity score is below the threshold."""
    labels = TOXICITY.training_labels(spark, sf_dir)
    model = fit_toxicity_model(read(spark, sf_dir, "documents"), labels)
    is_non_toxic = F.col("toxicity") < TOXICITY.threshold
    return _filter_by_text(docs, lambda df: model.score(df).filter(is_non_toxic))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the smallest id in each group."""
    return JaccardJoin().keep_one_per_group(docs)


def drop_benchmark_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with less than 5% of their content overlapping the benchmark."""
    benchmark_df = read(spark, sf_dir, "benchmark")
    return _filter_by_text(
        docs, lambda df: drop_contaminated(find_contamination(df, benchmark_df))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ``ids``, checksum and packed sequence position."""
    chunks_df = tokenize_and_split(docs, load_encoder(), END_OF_DOCUMENT_ID)
    packed_df = pack_best_fit(chunks_df.withColumn("ids_crc32", F.crc32("ids")))
    return packed_df.selectExpr("* EXCEPT (ids)", "ids")


STAGES = [
    ("quality", drop_poor),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on ``documents``.

    Each stage's output is materialized as Parquet in the shared directory, read by the next stage,
    and deleted once that stage's output has been written.
    """
    df = read(spark, sf_dir, "documents")
    scratch = ScratchSpace(spark)
    for name, stage in STAGES:
        previous_scratch = scratch
        scratch = ScratchSpace(spark)
        df = scratch.materialize(stage(spark, df, sf_dir), name)
        previous_scratch.free()
    return df


def _filter_by_text(
    docs: DataFrame, filter_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``filter_fn``, nesting the input columns in a struct so it cannot overwrite them."""
    return filter_fn(docs.select("text", F.struct("*").alias("document"))).select(
        "document.*"
    )

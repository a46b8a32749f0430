"""Jobs that run each operator on a whole table, given a SparkSession and a data directory.

``documents`` has ``doc_id`` and ``text``; ``labels`` has ``doc_id``, ``quality`` and ``toxic``;
``benchmark`` has ``item_id`` and ``text``; ``pages`` has ``page_id`` and ``url``; and
``embeddings`` has ``vec_id`` and ``embedding``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dnsrollup.llm.decontamination import find_contamination
from dnsrollup.llm.jaccard.join import JaccardJoin
from dnsrollup.llm.licenses.scan import fit_license_model, scan_licenses
from dnsrollup.llm.packing import tokenize_and_split, pack_best_fit
from dnsrollup.llm.quality import QualityModel, with_statistics
from dnsrollup.llm.sharding import assign_shards
from dnsrollup.llm.token_counts import length_histogram
from dnsrollup.llm.tokenizer import WordEncoder
from dnsrollup.llm.top_k import quantize, top_k_inner_products
from dnsrollup.llm.toxicity.classifier import fit_toxicity_model
from dnsrollup.llm.url_filter import ALLOW, BLOCK, Rule, classify_urls
from dnsrollup.plans.scratch import materialize
from dnsrollup.sources.tables import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1

URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


@dataclass(frozen=True)
class LabelConfig:
    """A classifier's target column in ``labels``, holdout split and decision threshold."""

    column: str
    folds: int
    held_out_fold: int
    threshold: float

    def held_out(self) -> Column:
        return (
            F.crc32(F.col("doc_id").cast("string")) % self.folds == self.held_out_fold
        )

    def training_labels(self, spark: SparkSession, data_dir: str) -> DataFrame:
        labels = read(spark, data_dir, "labels").filter(~self.held_out())
        return labels.select("doc_id", F.col(self.column).alias("label"))

    def report(self, scored: DataFrame, score_col: str) -> DataFrame:
        return scored.select(
            "doc_id",
            self.held_out().alias("held_out"),
            F.col(score_col).alias("score"),
            (F.col(score_col) >= self.threshold).cast("int").alias("predicted"),
        )


QUALITY = LabelConfig("quality", folds=3, held_out_fold=1, threshold=0.5)
TOXICITY = LabelConfig("toxic", folds=4, held_out_fold=2, threshold=0.3)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def load_encoder(tokenizer_dir: str | None = None) -> WordEncoder:
    """Load the encoder from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` env var."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise ValueError(f"name the folder of {VOCABULARY_FILE}, or set TOKENIZER_DIR")
    return WordEncoder(os.path.join(vocab_dir, VOCABULARY_FILE))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 75% Jaccard similarity on five-word shingles."""
    return JaccardJoin().components(read(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap the benchmark, and which items match."""
    docs = read(spark, data_dir, "documents")
    benchmark = read(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def token_length_histogram(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count documents by token length, with what a context limit of that length would retain."""
    return length_histogram(
        read(spark, data_dir, "documents"), load_encoder(tokenizer_dir)
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary and confirmed licences and its unconfirmed finding count."""
    docs = read(spark, data_dir, "documents")
    return scan_licenses(docs, fit_license_model(docs)).selectExpr(
        "doc_id",
        "license",
        "array_max(filter(findings, found -> found.confirmed).probability) AS probability",
        "array_join(licenses, ',') AS licenses",
        "size(filter(findings, found -> NOT found.confirmed)) AS n_unconfirmed",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, training without held-out labels."""
    doc_stats = with_statistics(read(spark, data_dir, "documents")).select(
        "doc_id", "statistics"
    )
    doc_stats = materialize(doc_stats, "statistics")
    model = QualityModel.fit(
        doc_stats.join(QUALITY.training_labels(spark, data_dir), "doc_id")
    )
    return QUALITY.report(model.score(doc_stats), "quality")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training without held-out labels."""
    docs = read(spark, data_dir, "documents")
    model = fit_toxicity_model(docs, TOXICITY.training_labels(spark, data_dir))
    return TOXICITY.report(model.score(docs), "toxicity")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, with the matching rule or term count."""
    verdicts = classify_urls(
        read(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return verdicts.drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, along with the shard's depth and size."""
    sharded = assign_shards(read(spark, data_dir, "documents").select("doc_id", "text"))
    return sharded.selectExpr(
        "doc_id",
        "bigint(coalesce(octet_length(text), 0)) AS n_bytes",
        "* EXCEPT (doc_id, text)",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    docs = read(spark, data_dir, "documents")
    pieces = tokenize_and_split(docs, load_encoder(tokenizer_dir), END_OF_DOCUMENT_ID)
    return pack_best_fit(pieces.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"))


def nearest_vectors(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Return each query's top ``k`` neighbours by inner product, excluding the query itself.

    The queries are the vectors whose id is divisible by ``query_every``.
    """
    vectors = materialize(
        quantize(read(spark, data_dir, "embeddings"), scale=256), "vectors"
    )
    return top_k_inner_products(
        vectors.filter(F.col("vec_id") % query_every == 0), vectors, k
    )

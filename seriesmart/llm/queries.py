"""Predefined reports for the corpus operators, with one row per input row and digests in place of texts.

Each takes a session and a directory with the Parquet tables `documents`, `benchmark`, `labels` and `embeddings`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesmart.llm import (
    curriculum,
    decontamination,
    embeddings,
    jaccard,
    language,
    secrets,
    sharding,
    substrings,
    toxicity,
)

N_SHARDS = 16
# Source weights start equal and then diverge, averaging 5, 2 and 1 over the whole run.
SCHEDULES = ((1, 9), (1, 3), (1, 1))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards balanced by byte size, co-locating identical texts."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id",
        sharding.text_bytes().alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("key"),
    )
    return sharding.assign_shards(
        docs, N_SHARDS, F.col("size"), F.col("key")
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", _in_fold(2, 4).alias("held_out")
    )
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).drop("text", "lang")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words of each document overlap with benchmark items, and which items they match."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.decontaminate(
        docs.select("doc_id", "text"), benchmark
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(items, ','), 256) AS items_sha256",
        "contaminated",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of embeddings linked by a cosine similarity of at least 0.95."""
    vectors = read_table(spark, data_dir, "embeddings").select("vec_id", "embedding")
    return embeddings.near_duplicate_vectors(vectors).drop("embedding")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as full matches. The counts and digest cover only kinds without a checksum."""
    findings = secrets.scan_secrets(
        read_table(spark, data_dir, "documents").select("doc_id", "text"),
        whole_matches=True,
    )
    kinds = [rule.kind for rule in secrets.PATTERN_RULES]

    def filter_by_kind(*selected_kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out the labels of a fifth of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", _in_fold(0, 5).alias("held_out")
    )
    model = toxicity.fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_in_fold(0, 5))
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", "held_out", "score", "predicted"
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of documents linked by Jaccard similarity >= 0.9 on three-word shingles."""
    return jaccard.near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, threshold=0.9
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the curriculum draws from each document, and its first position in the training order."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = curriculum.plan_curriculum(
        docs, curriculum.assign_schedules_round_robin(docs, SCHEDULES)
    ).drop("text")
    first_epoch = curriculum.training_order(plan, keep_unused=True).filter(
        "nvl(epoch, 0) = 0"
    )
    n_sampled_words = (F.col("size") * F.size("positions")).alias("taken")
    return first_epoch.select(
        "doc_id", "size", "source_size", "target", n_sampled_words, "position"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report word counts and a digest of each document's remaining text after removing duplicate 35-word passages."""
    deduplicated = substrings.remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalized_text = F.trim(
        F.regexp_replace(
            F.coalesce("clean_text", F.lit("")), r"[ \x09-\x0D]{2,}|[\x09-\x0D]", " "
        )
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)

"""Corpus preparation pipeline: language identification, deduplication, decontamination, mixing and sharding.

Each stage takes a SparkSession, the previous stage's output, and the corpus directory, which also contains the
`benchmark` table. Stage outputs are checkpointed to Parquet, so losing an executor recomputes at most part of one
stage. Every stage except the last preserves its input columns, regardless of how any extra columns are named, and
every stage returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from seriesmart.llm import curriculum, decontamination, jaccard, language, sharding
from seriesmart.llm.queries import N_SHARDS, SCHEDULES, read_table
from seriesmart.llm.tables import saved
from seriesmart.sources.files import scratch_scope


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, contains no letters, or ties between two languages.

    The model is trained on the input's `lang` column, so no language is identified if that column is all null.
    """
    identified = language.identify_languages(
        _to_passthrough_columns(docs), language.fit_language_model(docs)
    )
    return _restore_columns(identified.filter("NOT ambiguous"), docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id row of each connected component of documents that share 80% of their five-word shingles."""
    return jaccard.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop whole documents that quote a benchmark item, since the surrounding text may contain the answer."""
    checked = decontamination.decontaminate(
        _to_passthrough_columns(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _restore_columns(checked.filter("NOT contaminated"), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero to three times according to the curriculum."""
    plan = curriculum.plan_curriculum(
        _to_passthrough_columns(docs),
        curriculum.assign_schedules_round_robin(docs, SCHEDULES),
    )
    return _restore_columns(curriculum.training_order(plan), docs)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `shard` and `slot` columns. Reading the shards sequentially preserves the order of the input files."""
    return sharding.assign_shards(docs, N_SHARDS, group=sharding.stored_order())


STAGES = [
    ("language_id", keep_identified_languages),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, deleting each stage's temporary tables once its output is written."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope(keep_last=True):
            docs = saved(stage(spark, docs, sf_dir))
    return docs


def _to_passthrough_columns(docs: DataFrame) -> DataFrame:
    return docs.toDF(*_passthrough_column_names(docs))


def _restore_columns(df: DataFrame, docs: DataFrame) -> DataFrame:
    return df.select(*_passthrough_column_names(docs)).toDF(*docs.columns)


def _passthrough_column_names(docs: DataFrame) -> list[str]:
    """Return column names with passthrough columns aliased so that operator outputs cannot overwrite them."""
    return [
        name if name in ("doc_id", "text", "source") else f"carried_{i}"
        for i, name in enumerate(docs.columns)
    ]

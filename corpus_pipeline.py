"""Training corpus pipeline: filter, remove boilerplate, deduplicate, decontaminate and mix.

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All stages
except the last preserve the input columns. Edge-case rows are handled by the underlying operators.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from spinrank.llm import mixing
from spinrank.llm.common.frames import stored, unwrap_documents, wrap_documents
from spinrank.llm.decontamination import decontaminate
from spinrank.llm.jaccard.join import drop_near_duplicates
from spinrank.llm.line_dedup import dedup_lines
from spinrank.llm.quality import Ledger
from spinrank.llm.tables import read_benchmark, read_documents
from spinrank.runtime import scratch_scope


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the current quality policy, such as null and empty ones."""
    return Ledger.build(docs).filter(docs)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines found in ten or more documents. Keeps all rows and recomputes ``n_chars``."""
    cleaned_df = dedup_lines(wrap_documents(docs))
    n_chars = (
        {"n_chars": length("text").cast("long")} if "n_chars" in docs.columns else {}
    )
    return unwrap_documents(cleaned_df, text=col("text"), **n_chars)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return decontaminate(docs, read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to the cyclic weights 1, 2, 3; ``copy`` indexes the repeated rows."""
    return mixing.mix(docs, mixing.plan_cyclic_mix(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_common_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_documents(spark, sf_dir)
    with scratch_scope() as pipeline_scope:
        for _, stage in STAGES:
            with scratch_scope() as stage_scope:
                result_df = stage_scope.keep(stored(stage(spark, docs, sf_dir)))
            pipeline_scope.release(docs)
            docs = result_df
        return pipeline_scope.keep(docs)

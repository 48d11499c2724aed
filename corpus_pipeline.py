"""Build a training stream from raw documents: filter, deduplicate, decontaminate, redact and mix.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
All stages except the last preserve their input columns, including any extra ones. Every stage
returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.files import temporary_tables
from triplake.llm.decontamination import drop_contaminated
from triplake.llm.mixing import mix_sources
from triplake.llm.near_duplicates import drop_near_duplicates
from triplake.llm.personal_data import redact_personal_data
from triplake.llm.quality_rules import filter_by_quality
from triplake.llm.queries import read_table
from triplake.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, too repetitive or mostly boilerplate."""
    return filter_by_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% ``benchmark`` overlap. Documents with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with type placeholders and recompute ``n_chars``. Null text stays null."""
    return redact_personal_data(docs).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack texts into blocks and interleave sources, weighted by the square root of their size."""
    return mix_sources(docs)


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, staging intermediate results as Parquet in shared storage."""
    *initial_stages, (_, penultimate_stage), (_, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with temporary_tables(spark) as write_temp_table:
        for _, stage in initial_stages:
            docs = write_temp_table(stage(spark, docs, sf_dir))
        # The result is evaluated lazily, so the final stage's input must outlive this call.
        docs = materialize(penultimate_stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)

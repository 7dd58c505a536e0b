"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the input table directory.
Every stage except the last preserves the input columns, whatever their names.

Texts are never truncated. Null text is treated as empty and remains null in the output. The
toxicity and secrets stages process each row independently; the others drop rows with a null ID and
deduplicate by ID. Empty input produces empty output, and stages that need labels or benchmark items
filter nothing when there are none.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.corpus import read_table
from feeledger.llm.decontamination import drop_contaminated
from feeledger.llm.near_duplicates import drop_near_duplicates
from feeledger.llm.packing import pack_documents
from feeledger.llm.queries import train_secret_detector, train_toxicity_chain
from feeledger.llm.secret_scan import redact_secrets
from feeledger.llm.subwords import SubwordTokenizer
from feeledger.llm.toxicity import drop_toxic
from feeledger.sources.scratch import make_scratch_folder, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the toxicity chain on the labelled documents and drop the documents it flags."""
    return drop_toxic(docs, train_toxicity_chain(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and adjust ``n_chars`` by the change in text length."""
    text_length = F.zeroifnull(F.length("text"))
    length_offset_df = docs.withColumn("n_chars", F.col("n_chars") - text_length)
    redacted_df = redact_secrets(length_offset_df, train_secret_detector(docs))
    return redacted_df.withColumn("n_chars", F.col("n_chars") + text_length)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences and return the segments with their token IDs."""
    return pack_documents(docs, SubwordTokenizer()).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("secrets", remove_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{make_scratch_folder(spark)}/{name}"
        with scratch_scope(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs

"""Queries that run each operator with default settings on a full table in ``tables_dir``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.corpus import total_span_length, read_table
from feeledger.llm.decontamination import find_benchmark_passages
from feeledger.llm.html_text import with_main_text
from feeledger.llm.lm_scoring import score_documents
from feeledger.llm.near_duplicates import find_duplicate_clusters
from feeledger.llm.packing import pack_documents
from feeledger.llm.pii import pseudonymize_pii
from feeledger.llm.repeated_passages import remove_repeated_passages
from feeledger.llm.secret_examples import (
    generate_synthetic_findings,
    label_findings_by_rules,
)
from feeledger.llm.secret_scan import KINDS, RULES, Detector, fit_detector, with_secrets
from feeledger.llm.subwords import SubwordTokenizer
from feeledger.llm.toxicity import ClassifierChain, fit_chain, with_probabilities
from feeledger.llm.unigram import unigram_scores

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.feeledger.surrogateSecret"
TRIAL_SURROGATE_KEY = "public key for trial runs"


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, flagging the representative as ``keep``."""
    clusters = find_duplicate_clusters(read_table(spark, tables_dir, "documents"))
    return clusters.withColumn("keep", F.col("doc_id") == F.col("class_id"))


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention and unigram models.

    Both models are trained on all documents except the one-seventh ``held_out`` split.
    """
    docs = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scores = unigram_scores(docs, ~held_out).join(
        score_documents(docs, ~held_out, SubwordTokenizer()), "doc_id"
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score", "score", "n_subwords"),
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and checksum."""
    pieces = pack_documents(
        read_table(spark, tables_dir, "documents"), SubwordTokenizer()
    )
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def repeated_passage_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 200-byte substrings and hash the remaining text."""
    return remove_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        total_span_length("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of rule matches.

    A span covers the full match, so for an assignment it starts at the keyword. Spans are sorted by
    start, then by kind.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        return F.struct(
            start.alias("start"),
            F.array_position(F.lit(list(KINDS)), kind).alias("rank"),
            F.concat_ws(":", kind, start, secret["end"]).alias("spelled"),
        )

    def format_spans(secrets: Column | str) -> Column:
        span_strings = F.sort_array(F.transform(secrets, to_sortable_span))["spelled"]
        return F.array_join(span_strings, ",")

    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return with_secrets(docs, train_secret_detector(docs)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULES
        ),
        F.sha2(format_spans(filter_by_kind(*RULES)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def personal_data_surrogates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's pseudonymized text and its number of PII replacements.

    Set ``SURROGATE_KEY_SETTING`` in production: the trial key is public, so anyone can check a
    guessed value against its surrogate.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymize_pii(
        docs, spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)
    )


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the words in each document that are covered by 10-grams from benchmark items."""
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    return find_benchmark_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        total_span_length("spans").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the main text of each web page, one block per line."""
    pages = with_main_text(read_table(spark, tables_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's toxicity probability and predicted ``toxic`` label."""
    scored = with_probabilities(
        read_table(spark, tables_dir, "documents"),
        train_toxicity_chain(spark, tables_dir),
    )
    return scored.select(
        "doc_id", (F.col("p_toxic") >= 0.5).alias("toxic"), "p_toxic", "p_junk"
    )


def train_toxicity_chain(spark: SparkSession, tables_dir: str) -> ClassifierChain:
    """Train a classifier chain on the available labels, predicting ``junk`` and then ``toxic``."""
    labels = read_table(spark, tables_dir, "labels").withColumn(
        "junk", 1 - F.col("quality")
    )
    return fit_chain(
        read_table(spark, tables_dir, "documents"), labels, ("junk", "toxic")
    )


def train_secret_detector(docs: DataFrame) -> Detector:
    """Train a secret detector on rule-labeled findings in ``docs`` and on synthetic credentials."""
    return fit_detector(
        label_findings_by_rules(docs), generate_synthetic_findings(docs.sparkSession)
    )

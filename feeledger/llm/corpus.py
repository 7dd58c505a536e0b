"""Corpus table schemas and DataFrame transformations shared by several operators."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.llm.arrays import slice_texts
from feeledger.operators.scans import Cuts
from feeledger.session import changed_settings, get_parallelism
from feeledger.sources.scratch import materialize

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, quality int, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
}

# Limit the number of shard boundaries and the size of the ID sample used to choose them.
MAX_SHARDS = 65_536
MARKS_PER_SHARD = 32


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a corpus table from ``<name>.parquet`` using its predefined schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, codec: str = "zstd") -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files."""
    settings = {
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
        "spark.sql.parquet.compression.codec": codec,
    }
    with changed_settings(df.sparkSession, settings):
        return materialize(df)


def readable(column: str = "text") -> Column:
    """Sanitize text for Python, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(column), F.lit("")).alias(column)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Deduplicate documents by ``doc_id``, keeping the row whose text sorts last.

    Rows with a null ID are dropped. Only the IDs are shuffled unless duplicates are found.
    """
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    selected_row = F.max_by(F.struct("*"), F.struct("text")).alias("chosen")
    return valid_docs.groupBy("doc_id").agg(selected_row).select("chosen.*")


def with_computed_columns(
    df: DataFrame, compute: Callable[..., pa.Array], schema: str, *text_cols: Column
) -> DataFrame:
    """Compute a struct from text columns and add its fields, replacing same-named columns."""

    def compute_in_slices(*columns: pa.Array) -> pa.Array:
        slices = slice_texts(columns[0])
        return pa.concat_arrays(
            [compute(*(column[part] for column in columns)) for part in slices]
        )

    # Mark the UDF nondeterministic so that filter pushdown does not evaluate it twice.
    compute_udf = F.arrow_udf(compute_in_slices, schema).asNondeterministic()
    temp_col = f"results_{uuid4().hex}"
    computed = df.withColumn(temp_col, compute_udf(*text_cols))
    new_cols = {
        field: F.col(temp_col)[field]
        for field in computed.schema[temp_col].dataType.names
    }
    return computed.withColumns(new_cols).drop(temp_col)


def repartition_and_sort(df: DataFrame, key: str, *sort_cols: str) -> DataFrame:
    """Repartition by key and sort each partition. The explicit count prevents AQE coalescing."""
    return df.repartition(get_parallelism(df.sparkSession), key).sortWithinPartitions(
        key, *sort_cols
    )


def with_merged_spans(df: DataFrame, spans_col: str) -> DataFrame:
    """Sort an array of (``start``, ``end``) spans and merge overlapping or adjacent ones."""
    starts_sql = "filter(_starts, (start, i) -> i = 0 OR start > get(_ends, i - 1))"
    ends_sql = "filter(_ends, (end, i) -> coalesce(end < get(_starts, i + 1), true))"
    return (
        df.withColumn("_starts", F.sort_array(F.col(spans_col)["start"]))
        .withColumn("_ends", F.sort_array(F.col(spans_col)["end"]))
        .withColumn(
            spans_col,
            F.expr(
                f"zip_with({starts_sql}, {ends_sql}, (s, e) -> (s AS start, e AS end))"
            ),
        )
        .drop("_starts", "_ends")
    )


def total_span_length(spans_col: str) -> Column:
    """Sum the lengths of an array of non-overlapping (``start``, ``end``) spans."""
    return F.expr(
        f"aggregate({spans_col}, 0L, (total, span) -> total + span.end - span.start)"
    )


@dataclass(frozen=True)
class Shards:
    """Contiguous ``doc_id`` ranges, each identified by its lowest ID."""

    starts: list[int]

    @classmethod
    def of(cls, docs: DataFrame, shard_size: int) -> "Shards":
        """Split documents with unique IDs into ranges of about ``shard_size`` documents.

        The shard size grows if more than ``MAX_SHARDS`` shards would be needed. Boundaries are
        sampled by hashing IDs, so they do not depend on the physical data layout.
        """
        doc_count, min_id = docs.agg(F.count("*"), F.min("doc_id")).first()
        shard_size = max(shard_size, -(-doc_count // MAX_SHARDS))
        if doc_count <= shard_size:
            return cls([min_id or 0])
        interval = -(-shard_size // MARKS_PER_SHARD)
        sample = docs.select("doc_id").filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(interval)) == 0
        )
        return cls(
            sorted({min_id, *sample.toArrow()["doc_id"].to_pylist()})[
                :: shard_size // interval
            ]
        )

    def count(
        self, df: DataFrame, output_col: str, predicate: Callable[[Column], Column]
    ) -> DataFrame:
        """Add a column counting the leading shard starts that satisfy ``predicate``."""
        heights = reversed(range(len(self.starts).bit_length()))
        tree = (self.starts[2**height - 1 :: 2 ** (height + 1)] for height in heights)
        levels = [
            F.from_json(F.lit(json.dumps(level)), "array<long>") for level in tree
        ]
        return Cuts(levels, set()).count(df, output_col, predicate)

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add a ``shard`` column with each document's zero-based shard index."""
        counted = self.count(docs, "shard", lambda start: start <= F.col("doc_id"))
        return counted.withColumn("shard", F.col("shard") - 1)

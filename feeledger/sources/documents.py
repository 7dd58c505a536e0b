"""Reader for the form's upload folders, which hold one timestamped file per saved document."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions.links import LINK_FOLDER, original_name, stored_time
from feeledger.sources.files import read_folder


def read_upload_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read each file's link, upload timestamp, original name and binary content.

    Manually added files keep their full name and have a null ``uploaded_at``.
    """
    name = F.col("name")
    return read_folder(spark, folder).select(
        F.concat(F.lit(LINK_FOLDER), name).alias("file_link"),
        stored_time(name).alias("uploaded_at"),
        original_name(name).alias("file_name"),
        "content",
    )

"""Input tables, always read with an explicit schema."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from feeledger import schemas
from feeledger.operators.catalogs import Catalogs
from feeledger.sources.ledger import Ledger


@dataclass(frozen=True)
class Tables:
    """Reader for a folder with one Parquet file or dataset per table, named ``<table>.parquet``.

    If ``ledger_dir`` is set, ``ledger`` reads the stored ledger that jobs post to instead of the
    folder's ``ledger.parquet``.
    """

    spark: SparkSession
    folder: str
    ledger_dir: str | None = None

    def _read(self, name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    @property
    def customer_catalog(self) -> DataFrame:
        """The customer lookup table."""
        return self._read("customer_catalog", schemas.CUSTOMER_CATALOG)

    @property
    def fee_catalog(self) -> DataFrame:
        """The lookup table of fees by department."""
        return self._read("fee_catalog", schemas.FEE_CATALOG)

    @property
    def catalogs(self) -> Catalogs:
        """The customer and fee lookup tables."""
        return Catalogs(self.customer_catalog, self.fee_catalog)

    @property
    def submissions(self) -> DataFrame:
        """Submission attempts, one row per delivery."""
        return self._read("submissions", schemas.SUBMISSIONS)

    @property
    def fee_lines(self) -> DataFrame:
        """Fee lines added to submissions, one row per delivery."""
        return self._read("fee_lines", schemas.FEE_LINES)

    @property
    def uploads(self) -> DataFrame:
        """Supporting documents, one row per saved copy."""
        return self._read("uploads", schemas.UPLOADS)

    @property
    def basket_orders(self) -> DataFrame:
        """Submission attempts, each with three nested department baskets."""
        return self._read("basket_orders", schemas.BASKET_ORDERS)

    @property
    def form_events(self) -> DataFrame:
        """Clerk actions on the form, one row per event delivery."""
        return self._read("form_events", schemas.FORM_EVENTS)

    @property
    def ledger(self) -> DataFrame:
        """The current ledger: one row per fee line, with denormalized order header columns."""
        if self.ledger_dir:
            return Ledger(self.spark, self.ledger_dir).scan()
        return self._read("ledger", schemas.LEDGER)

    @property
    def dictated_ledger(self) -> DataFrame:
        """The ledger of a warehouse whose clerks dictate notes on most orders."""
        return self._read("dictated_ledger", schemas.LEDGER)

    @property
    def workbook_files(self) -> DataFrame:
        """The binary contents of the workbooks collected from sites."""
        return self._read("workbook_files", schemas.WORKBOOK_FILES)

"""Machine learning jobs that train on the ``ledger`` table or the stored ledger at ``ledger_dir``.

Prediction jobs train on earlier orders and return predictions for a holdout set of the latest
orders, so the output shows how well the models would perform on new orders.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feeledger.functions.fees import is_valid_carrier
from feeledger.models import (
    carrier,
    forecast,
    notes,
    segments,
    suggestions,
    themes,
    unusual_orders,
)
from feeledger.models.inputs import hold_out_latest
from feeledger.sources.scratch import materialize
from feeledger.sources.stores import stage_next_run, resolve_output_folder, publish
from feeledger.sources.tables import Tables


def customer_fee_mix_segments(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Cluster customers into six segments by the mix of services they use.

    Publishes each segment's mean fee mix to ``out_dir/segment_mixes``.
    """
    tables = Tables(spark, tables_dir, ledger_dir)
    segmentation = segments.segment_customers(tables.ledger, tables.catalogs)
    publish(
        segmentation.mean_mixes,
        f"{resolve_output_folder(spark, out_dir)}/segment_mixes",
    )
    return segmentation.customers


def carrier_type_prediction(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    ledger_dir: str | None = None,
) -> DataFrame:
    """Classify orders as parcel or freight from their fees, to catch unchanged form defaults.

    Saves the model under ``out_dir/carrier_model`` for scoring new orders.
    """
    features = carrier.build_order_features(
        Tables(spark, tables_dir, ledger_dir).ledger
    )
    labeled_df = materialize(features.filter(is_valid_carrier(F.col("carrier_type"))))
    train_df, test_df = hold_out_latest(labeled_df)
    if train_df.isEmpty():
        return carrier.predict_carrier(None, test_df)
    model = carrier.fit_carrier_model(train_df)
    with stage_next_run(
        spark, f"{resolve_output_folder(spark, out_dir)}/carrier_model"
    ) as model_dir:
        model.save(model_dir)
    return carrier.predict_carrier(model, test_df)


def fee_suggestions(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Suggest the three fees a clerk is most likely to add, given the customer and the basket."""
    tables = Tables(spark, tables_dir, ledger_dir)
    return suggestions.fee_suggestions(tables.ledger, tables.fee_catalog)


def fees_from_notes(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Predict the fee described in each order's notes and flag orders missing that fee."""
    tables = Tables(spark, tables_dir, ledger_dir)
    return notes.fees_from_notes(tables.ledger, tables.fee_catalog)


def notes_themes(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Find recurring themes in typed and dictated notes, and identify those no fee covers."""
    return themes.notes_themes(Tables(spark, tables_dir, ledger_dir).ledger)


def dictated_notes_themes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find themes and unbilled work in the notes of the ``dictated_ledger`` table."""
    return themes.notes_themes(Tables(spark, tables_dir).dictated_ledger)


def department_workload_forecast(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Forecast four weeks of daily line counts per department, backtested on the last four."""
    return forecast.department_workload_forecast(
        Tables(spark, tables_dir, ledger_dir).ledger
    )


def unusual_order_scores(
    spark: SparkSession, tables_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """Rank all orders by how anomalous their fees, quantities and timing are for the customer."""
    return unusual_orders.unusual_order_scores(
        Tables(spark, tables_dir, ledger_dir).ledger
    )

"""The daily pipeline, followed by batch scoring with the models it logged."""

from pyspark.sql import DataFrame, SparkSession

from shipgauge.ml.experiments import merge_model_experiments
from shipgauge.ml.scoring import RUN_LOG, score_from_run_log
from shipgauge.plans.daily import daily_refresh
from shipgauge.sources.warehouse import Warehouse


def score_with_logged_models(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Run the daily pipeline, then score open pull requests with the latest logged models.

    If the output directory has no run log yet, initial models are first trained on the raw history,
    so scoring still works when the pipeline stops before training.
    """
    warehouse = Warehouse(spark, out_dir)
    if not warehouse.table(RUN_LOG).exists():
        merge_model_experiments(spark, data_dir, warehouse.root)
    daily_refresh(spark, data_dir, warehouse.root)
    return score_from_run_log(spark, data_dir, warehouse.root).drop("experiment_id")

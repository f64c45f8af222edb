"""Analyse a dataset imported from CSV when its source snapshots are unavailable."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, timestamp_micros

from delaylens.jobs import associations, clustering, exploration
from delaylens.jobs.integration import import_dataset
from delaylens.operators.reshape import cross_join_summaries
from delaylens.plans import holdout
from delaylens.schemas import DELAY
from delaylens.session import run_concurrently
from delaylens.storage.results import ResultStore

HOLDOUT_JOB = "holdout"


def analyze_imported_dataset(
    spark: SparkSession, csv_path: str, out_dir: str | None = None
) -> DataFrame:
    """Import the CSV, then publish its descriptive tables, statistical tests, train/test split and clusters.

    Returns the overview joined with key metrics from the other stages. Rows with an unparseable
    delay are counted in the overview but excluded from all delay statistics.
    """
    store = ResultStore(spark, out_dir)
    dataset = import_dataset(csv_path, store)
    stages = {
        "overview": lambda: exploration.publish_exploration_tables(store),
        "tests": lambda: associations.assess_associations(store),
        "split": lambda: _publish_split(dataset, store),
        "assignments": lambda: clustering.cluster_stored_dataset(store),
    }
    results = run_concurrently(spark, stages)
    effect_sizes = store.read(associations.JOB, "kruskal_group_tests").selectExpr(
        "max(epsilon_squared) FILTER (WHERE group_variable = 'transport_mode') AS mode_epsilon_squared",
        "max(epsilon_squared) FILTER (WHERE group_variable = 'city') AS city_epsilon_squared",
    )
    return cross_join_summaries(
        results["overview"],
        dataset.agg(count(DELAY).alias("rows_with_delay")),
        effect_sizes,
        results["split"],
        results["assignments"].agg(count("*").alias("clustered_rows")),
    )


def _publish_split(dataset: DataFrame, store: ResultStore) -> DataFrame:
    split_data = holdout.SplitData(dataset)
    with store.publish(HOLDOUT_JOB) as release:
        release.write("split_summary", holdout.split_summary(split_data))
    return split_data.labelled.agg(
        timestamp_micros(lit(split_data.holdout.start)).alias("holdout_cutoff"),
        lit(split_data.holdout.method).alias("split_method"),
        *(
            count_if(col("split") == split).alias(f"{split}_rows")
            for split in ("train", "test")
        ),
    )

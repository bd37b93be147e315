"""Approximate queries based on sketches and sampling."""

from pyspark.sql import DataFrame, SparkSession

from farefolio.jobs.summaries import DailyRouteSketches
from farefolio.operators.sketches import estimate_column_cardinalities
from farefolio.plans import documents, estimates, samples
from farefolio.queries.inputs import read_clean_trips
from farefolio.sources.parquet import read_table
from farefolio.workspace import new_scratch_path


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and tail quantiles of fares, distances and tips by hour of day."""
    return estimates.approx_fare_quantiles(read_clean_trips(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counts for each column of the raw trips."""
    return estimate_column_cardinalities(
        read_table(spark, data_dir, "trips").drop("file_month")
    )


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct route counts per day and trailing week, from persisted daily sketches."""
    sketches = DailyRouteSketches(spark, new_scratch_path(spark, "route-sketches"))
    sketches.merge(read_table(spark, data_dir, "trips"))
    return estimates.estimate_rolling_distinct_routes(sketches.read())


def approx_corpus_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate vocabulary size of the documents, per language and overall."""
    return documents.approx_corpus_stats(read_table(spark, data_dir, "documents"))


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content words with a corpus frequency of at least 0.1%, found in bounded memory."""
    return documents.approx_frequent_words(read_table(spark, data_dir, "documents"))


def sampled_hourly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly demand and card payment share, estimated from a 10% random sample of clean trips."""
    return estimates.sampled_hourly_report(read_clean_trips(spark, data_dir))


def stratified_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A reproducible, weighted sample stratified by monthly file and borough, including rare strata."""
    trips = read_table(spark, data_dir, "trips")
    zones = read_table(spark, data_dir, "zones")
    return samples.stratified_sample(trips, zones)

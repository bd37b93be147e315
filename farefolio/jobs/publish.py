"""Publish catalog tables for SQL users."""

from pyspark.sql import DataFrame

from farefolio.plans.cleaning import clean_trips
from farefolio.plans.revenue import revenue_cube
from farefolio.sources.filesystem import check_safe_to_overwrite


def publish_revenue_cube(
    trips: DataFrame, zones: DataFrame, output_dir: str, table: str = "revenue_cube"
) -> DataFrame:
    """Create or overwrite catalog table ``table`` with the cube, stored under ``output_dir``."""
    path = f"{output_dir}/revenue_cube"
    cube = revenue_cube(clean_trips(trips), zones)
    check_safe_to_overwrite(cube, path)
    cube.write.saveAsTable(table, format="parquet", mode="overwrite", path=path)
    return trips.sparkSession.read.schema(cube.schema).parquet(path)

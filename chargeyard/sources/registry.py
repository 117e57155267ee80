"""CSV import and export for the station registry."""

from pyspark.sql import DataFrame, SparkSession

from chargeyard.sources.raw import SCHEMAS, STATIONS, RawTables

# RFC 4180: quotes are escaped by doubling, and backslashes and whitespace are treated literally.
_CSV_FORMAT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_registry_csv(stations: DataFrame, csv_path: str) -> None:
    """Export stations in the CSV format that ``read_registry_csv`` expects."""
    stations.write.options(**_CSV_FORMAT, quoteAll=True).csv(csv_path)


def read_registry_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Read stations with an explicit schema, so that zip codes keep their leading zeros.

    Empty and malformed fields become null. A header that does not match the schema is an error.
    """
    reader = spark.read.options(**_CSV_FORMAT, multiLine=True, enforceSchema=False)
    return reader.schema(SCHEMAS[STATIONS]).csv(csv_path)


def load_registry(spark: SparkSession, csv_path: str, raw_dir: str) -> DataFrame:
    """Overwrite the registry table from a CSV file and return its new contents."""
    registry = RawTables(spark, raw_dir).registry()
    registry.replace(read_registry_csv(spark, csv_path))
    return registry.read()

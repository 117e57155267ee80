"""SparkSession setup for the CLI."""

from collections.abc import Mapping

from pyspark import SparkConf
from pyspark.sql import SparkSession

# These settings do not affect results, so the library also works with externally created sessions.
DEFAULT_SPARK_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when doing so introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # A load runs a few hundred small stages, and streaming repeats them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def start_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding ``DEFAULT_SPARK_CONFIG``."""
    conf = SparkConf().setAll(
        list({**DEFAULT_SPARK_CONFIG, **(settings or {})}.items())
    )
    if master:
        conf.setMaster(master)
    return SparkSession.builder.appName("chargeyard").config(conf=conf).getOrCreate()

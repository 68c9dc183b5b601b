"""SparkSession builder with defaults tuned for the jobs. The library also works with any other session."""

from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Recording a Python call site for every expression takes longer than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use a single class loader and a large codegen cache so generated code is compiled once and reused.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# A local session is short-lived and has a dedicated JVM, so prioritize throughput over GC pause times.
# A fixed-size young generation reuses its memory, avoiding slow first-touch page faults on VMs.
_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m "
    "-Xms2g -Xmn640m"
)


def build_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Without `local_cores`, `spark-submit` determines the master."""
    options = dict(DEFAULT_SETTINGS)
    if local_cores is not None:
        options |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.driver.memory": f"{max(2, local_cores)}g",
            "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
            # Keep pages small: every sort, aggregate and broadcast zeroes a full page regardless of row count.
            "spark.buffer.pageSize": "4m",
            "spark.python.daemon.module": "newsloom.daemon",
            "spark.executorEnv.PYTHONPATH": str(Path(__file__).parents[1]),
        }
    return (
        SparkSession.builder.appName("newsloom")
        .config(map=options | dict(settings or {}))
        .getOrCreate()
    )

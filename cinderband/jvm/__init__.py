"""Registers the JVM geometry functions with a running Spark session.

They are small Java functions over the JTS library that Spark bundles, so geometry operations run in
generated code without serializing rows to Python. ``python -m cinderband.jvm`` rebuilds the jar.
"""

from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from cinderband.jvm.build import JAR, build_jar

FUNCTION_PREFIX = "cinderband_"

_installed_sessions: WeakSet[SparkSession] = WeakSet()
_install_lock = Lock()


def install(spark: SparkSession) -> None:
    """Ship the jar to the executors and register its functions, once per session."""
    with _install_lock:
        if spark in _installed_sessions:
            return
        if not JAR.exists():
            build_jar()
        jvm_session = spark._jsparkSession
        jvm_session.sessionState().resourceLoader().addJar(JAR.resolve().as_uri())
        loader = jvm_session.sharedState().jarClassLoader()
        loader.loadClass("cinderband.SqlFunctions").newInstance().register(jvm_session)
        _installed_sessions.add(spark)


def geoparquet_format(spark: SparkSession) -> str:
    """Make the GeoParquet writer loadable on the calling thread and return its format name.

    Spark resolves formats through the thread's context class loader, and adding a jar updates that
    loader only for the thread that added it.
    """
    install(spark)
    loader = spark._jsparkSession.sharedState().jarClassLoader()
    spark._jvm.Thread.currentThread().setContextClassLoader(loader)
    return "cinderband.GeoParquetFormat"

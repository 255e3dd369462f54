"""Session settings for jobs that run many short queries, such as late contraction rounds."""

LOW_LATENCY_CONF = {
    # Every round generates the same classes, but more than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Artifact isolation makes each query recompile its classes under its own class loader.
    "spark.sql.artifact.isolation.enabled": "false",
    # Avoid recording the Python call site of every column expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

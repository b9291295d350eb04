"""Helpers for catching problems locally that would otherwise only appear on a large cluster."""


def assert_scalable_plan(df):
    """Assert that the physical plan has no Cartesian products, nested loop joins or row-wise Python UDFs."""
    physical_plan = df._jdf.queryExecution().executedPlan().toString()
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert operator not in physical_plan


def simulate_executor_loss(spark):
    """Discard all shuffle output and cached blocks, as Spark does when their executor is lost."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)

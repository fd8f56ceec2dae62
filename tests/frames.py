"""Tiny input frames with the declared schemas, built by the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from contrail import schemas


def flights(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """On-time rows; unspecified columns are null."""
    names = [f.name for f in schemas.ON_TIME.fields]
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, schemas.ON_TIME)


def leg(tail, num="1", day=dt.date(2016, 1, 2), carrier="ZX", origin="SFG", dest="EAW", **extra) -> dict:
    return dict(FlightId=extra.pop("FlightId", None), TailNum=tail, FlightNum=num, FlightDate=day, Carrier=carrier,
                Origin=origin, Dest=dest, **extra)


def frame(spark: SparkSession, schema, rows: list[dict]) -> DataFrame:
    names = [f.name for f in schema.fields]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], schema)


def rows_read(df) -> int:
    """Rows that the Parquet scans of a finished query handed on."""
    df.collect()
    queue, total = [df._jdf.queryExecution().executedPlan()], 0
    while queue:
        node = queue.pop()
        if node.nodeName().startswith("AdaptiveSparkPlan"):
            queue.append(node.executedPlan())
            continue
        if "QueryStage" in node.getClass().getSimpleName():
            queue.append(node.plan())
            continue
        if node.nodeName().startswith("Scan parquet"):
            total += node.metrics().apply("numOutputRows").value()
        children = node.children()
        queue += [children.apply(i) for i in range(children.size())]
    return total

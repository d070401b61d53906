"""Helpers for collecting scan and shuffle metrics from executed query plans."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from typing import NamedTuple

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, expr, lit

from starmart.schema import CASE_REPORTS, MEASURES, REPORT_REVISIONS
from starmart.session import settings


class ShuffleMetrics(NamedTuple):
    fields: str
    rows: int
    senders: int


class ScanMetrics(NamedTuple):
    folders: str
    rows: int


def capture_shuffles(
    spark: SparkSession,
) -> AbstractContextManager[list[ShuffleMetrics]]:
    """Capture shuffle metrics for the block's writes and checkpoints, with auto-broadcast off."""
    return _capture_metrics(spark, _find_shuffles)


def capture_scans(spark: SparkSession) -> AbstractContextManager[list[ScanMetrics]]:
    """Like :func:`capture_shuffles`, but capture file scan metrics."""
    return _capture_metrics(spark, _find_scans)


@contextmanager
def _capture_metrics(spark: SparkSession, measure: Callable) -> Iterator[list]:
    metrics, df_class = [], type(spark.range(0))
    original_init = DataFrameWriter.__init__
    original_checkpoint = df_class.checkpoint

    def record_metrics(df: DataFrame) -> DataFrame:
        plan = df.select("*")._jdf.queryExecution().executedPlan()
        plan.execute().count()
        metrics.extend(measure(plan))
        return df

    with (
        pytest.MonkeyPatch.context() as patch,
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}),
    ):
        patch.setattr(
            DataFrameWriter,
            "__init__",
            lambda writer, df: original_init(writer, record_metrics(df)),
        )
        patch.setattr(
            df_class, "checkpoint", lambda df: original_checkpoint(record_metrics(df))
        )
        yield metrics


def count_shuffled_rows(field: str, shuffles: list[ShuffleMetrics]) -> int:
    """Count the rows written by shuffles whose schema includes ``field``."""
    return sum(shuffle.rows for shuffle in shuffles if f"{field}:" in shuffle.fields)


def count_scanned_rows(folder: str, scans: list[ScanMetrics]) -> int:
    """Count the rows read from ``folder``."""
    return sum(scan.rows for scan in scans if folder in scan.folders)


def generate_reports(spark: SparkSession, num_rows: int, **overrides: str) -> DataFrame:
    """Generate one day of reports, one per site. ``overrides`` are SQL expressions over ``id``."""
    column_exprs = {
        "tanggal": "concat('2021-03-0', sign(id + 1)::int)",
        "kode_prov": "id % 2",
        "kode_kab": "id % 4",
        "nama_kab": "concat('Kab ', id % 4)",
        "site_code": "id",
        "confirmation_cumulative": "id",
        **dict.fromkeys(MEASURES, "id % 5"),
        **overrides,
    }
    columns = (
        expr(column_exprs.get(f.name, "NULL")).cast(f.dataType) for f in CASE_REPORTS
    )
    return (
        spark.range(num_rows, numPartitions=8)
        .select(*columns)
        .toDF(*CASE_REPORTS.names)
    )


def generate_delete_revisions(reports: DataFrame) -> DataFrame:
    """Generate a revision log that deletes each report from :func:`generate_reports`."""
    revision_cols = {
        "revision_id": col("site_code").cast("bigint"),
        "issued_at": lit("2022-01-01").cast("timestamp_ntz"),
        "change_type": lit("delete"),
    }
    return reports.withColumns(revision_cols).select(*REPORT_REVISIONS.names)


def _find_shuffles(plan) -> Iterator[ShuffleMetrics]:
    for node in _find_plan_nodes(plan, "ShuffleExchangeExec"):
        num_rows = node.metrics().apply("shuffleRecordsWritten").value()
        yield ShuffleMetrics(node.schema().catalogString(), num_rows, node.numMappers())


def _find_scans(plan) -> Iterator[ScanMetrics]:
    for node in _find_plan_nodes(plan, "FileSourceScanExec"):
        folders = node.relation().location().rootPaths().mkString(" ")
        yield ScanMetrics(folders, node.metrics().apply("numOutputRows").value())


def _find_plan_nodes(node, target_type: str) -> Iterator:
    node_type = node.getClass().getSimpleName()
    if node_type == target_type:
        yield node
    elif node_type == "AdaptiveSparkPlanExec":
        yield from _find_plan_nodes(node.executedPlan(), target_type)
    elif node_type.endswith("QueryStageExec"):
        yield from _find_plan_nodes(node.plan(), target_type)
    for index in range(node.children().size()):
        yield from _find_plan_nodes(node.children().apply(index), target_type)

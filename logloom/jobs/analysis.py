"""End-to-end log analysis: parse, audit and clean raw lines, then write the reports and an export."""

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, when

from logloom import operators as ops
from logloom.functions.times import wall_clock
from logloom.jobs.export import export_verified
from logloom.operators.audits import missing_value_aggregates
from logloom.operators.integrity import observe_fingerprint, require_equal
from logloom.schemas import CLEAN_LOG, PARSED_LOG, RAW_LINES
from logloom.sources import read_back, read_log_lines, write_json
from logloom.sources.files import Files

logger = logging.getLogger(__name__)


def run_log_analysis(
    spark: SparkSession, source: DataFrame | str | Sequence[str], output_dir: str
) -> DataFrame:
    """Analyse a DataFrame of lines, or text files given as paths or globs, and write to a new ``output_dir``.

    Lines are parsed once into the Parquet table ``parsed``, which every report reads. The job also writes
    four JSON Lines tables: ``audit`` (null counts before and after cleaning), ``rejects`` (lines dropped
    for a missing status), ``reports`` and ``raw_lines`` (a verified copy of the input).
    The input is scanned twice, once to parse and once to export. Returns the reports.
    """
    fs = Files(spark)
    if fs.exists(output_dir):
        raise FileExistsError(output_dir)
    lines = (
        source
        if isinstance(source, DataFrame)
        else read_log_lines(spark, source, name_from="file")
    )
    source_columns = [name for name in ("log_name", "value") if name in lines.columns]

    is_rejected = col("status").isNull()
    audit = Observation()
    observed_lines, get_input_fingerprint = observe_fingerprint(
        lines.select(source_columns), RAW_LINES.names
    )
    parsed = ops.parse_access_log(observed_lines, keep=source_columns)
    parsed = parsed.observe(
        audit, array(*missing_value_aggregates(PARSED_LOG.names)).alias("stages")
    )
    parsed = parsed.withColumns(
        {"time": wall_clock("timestamp"), "value": when(is_rejected, col("value"))}
    )
    parsed.write.parquet(f"{output_dir}/parsed")
    parsed = spark.read.schema(parsed.schema).parquet(f"{output_dir}/parsed")

    stage_metrics = {row.stage: row for row in audit.get["stages"]}
    audit_lines = [json.dumps(row.asDict()) + "\n" for row in stage_metrics.values()]
    fs.create_text(f"{output_dir}/audit/stages.json", "".join(audit_lines))
    require_equal(
        "nulls left after cleaning",
        0,
        sum(stage_metrics["filled"][name] for name in PARSED_LOG.names),
    )
    n_lines = stage_metrics["parsed"].n_rows
    n_requests = stage_metrics["filled"].n_rows
    logger.info(
        "%d lines: %d requests, %d dropped for lack of a status",
        n_lines,
        n_requests,
        n_lines - n_requests,
    )
    # There are usually few rejects; rebalance to avoid writing one small file per input split.
    rejects = (
        parsed.filter(is_rejected)
        .drop("status", "content_size", "time")
        .hint("rebalance")
    )
    write_json(rejects, f"{output_dir}/rejects")

    reports = ops.standard_reports(
        ops.fill_missing_size(ops.drop_missing_status(parsed)).select(*CLEAN_LOG.names)
    )
    # Write a single file, since the reports have at most just over a thousand rows.
    write_json(reports.repartition(1), f"{output_dir}/reports")
    export_verified(
        lines.select("value"),
        f"{output_dir}/raw_lines",
        "json",
        expected_columns=RAW_LINES.names,
        expected_rows=n_lines,
        original=get_input_fingerprint(),
    )
    return read_back(spark, f"{output_dir}/reports", "json", reports.schema)

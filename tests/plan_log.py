"""Read executed physical plans from a Spark session's event log."""

import json
from contextlib import contextmanager
from pathlib import Path

_SQL_EVENT_PREFIX = "org.apache.spark.sql.execution.ui.SparkListener"
_EXCLUDED_EVENTS = [
    *[
        f"SparkListener{name}"
        for name in "TaskStart TaskEnd StageSubmitted StageCompleted JobStart JobEnd".split()
    ],
    *[
        f"{_SQL_EVENT_PREFIX}SQLAdaptive{name}"
        for name in ("ExecutionUpdate", "SQLMetricUpdates")
    ],
    f"{_SQL_EVENT_PREFIX}DriverAccumUpdates",
]


class PlanLog:
    @staticmethod
    def settings(log_dir):
        return {
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(log_dir),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(_EXCLUDED_EVENTS),
        }

    def __init__(self, spark):
        self.bus = spark.sparkContext._jsc.sc().listenerBus()
        self.path = next(Path(spark.conf.get("spark.eventLog.dir")).glob("local-*"))
        self.checked = 0

    def unchecked(self):
        """Return the plans of queries started since the last call."""
        plans, self.checked = self._since(self.checked)
        return plans

    @contextmanager
    def recording(self):
        """Yield a list that is populated on exit with the plans of queries started inside the block."""
        plans, (_, start_offset) = [], self._since(self.checked)
        yield plans
        plans += self._since(start_offset)[0]

    def _since(self, offset):
        self.bus.waitUntilEmpty(60_000)
        with self.path.open("rb") as log_file:
            log_file.seek(offset)
            lines = [
                line
                for line in log_file.read().splitlines(keepends=True)
                if line.endswith(b"\n")
            ]
        plans = [json.loads(line).get("physicalPlanDescription") for line in lines]
        return list(filter(None, plans)), offset + sum(map(len, lines))

"""Where a run reads its sources and keeps its stage tables.

A ``Workspace`` binds a session to one folder of raw tables. Stage tables
(keys, cohort, profiles, the integrated table, the model outputs) are written
once under a stage folder and read back, which cuts lineage and lets a stopped
run resume: a stage with a committed attempt is not rebuilt. Nothing is ever
overwritten or deleted: every write attempt gets a new folder.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fiscalflow.session import compile_wide_plans, ensure_checkpoint_dir, plan_by_memory
from fiscalflow.sources.io import write_table

RAW_TABLES = (
    "registry", "establishments", "activities", "obligations", "vat_returns", "exclusions",
    "income_personal", "income_corporate", "period_catalogue", "payments", "withholdings",
    "invoices",
)

# Session setting naming a stable stage folder (on shared storage for a cluster).
STAGE_DIR_CONF = "spark.fiscalflow.stageDir"
# Empty file that marks a stage table as complete and checked; readers of the table skip it.
CHECKED = "_CHECKED"
_WORKSPACES: dict = {}


def source_version(spark: SparkSession, root: str) -> str:
    """Sizes, file counts and change times of the raw tables; new data under the same path changes it."""
    found = []
    for name in RAW_TABLES:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if files.exists(path):
            held = files.getContentSummary(path)
            found.append(f"{name} {held.getLength()} {held.getFileCount()} {files.getFileStatus(path).getModificationTime()}")
    return "; ".join(found)


class Workspace:
    """Sources of one run plus its stage tables."""

    def __init__(self, spark: SparkSession, root: str, stage_dir: str | None = None):
        self.spark = spark
        plan_by_memory(spark)
        compile_wide_plans(spark)
        self.root = root.rstrip("/")
        tag = hashlib.sha1(f"{self.root} {source_version(spark, self.root)}".encode()).hexdigest()[:10]
        if stage_dir is None:
            fixed = spark.conf.get(STAGE_DIR_CONF, None)
            if fixed:
                # A stable folder: a restarted application resumes from the stages already written.
                stage_dir = os.path.join(fixed, tag)
            else:
                base = ensure_checkpoint_dir(spark)
                run = spark.sparkContext.applicationId
                stage_dir = os.path.join(base, "fiscalflow-stages", f"{run}-{tag}")
        self.stage_dir = stage_dir
        self._frames: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, root: str) -> Workspace:
        """The workspace of this session and folder, shared by all jobs of the session."""
        key = (spark.sparkContext.applicationId, spark.conf.get(STAGE_DIR_CONF, ""), root.rstrip("/"), source_version(spark, root))
        ws = _WORKSPACES.get(key)
        if ws is None:
            ws = cls(spark, root)
            _WORKSPACES[key] = ws
        return ws

    def raw_path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def raw(self, name: str) -> DataFrame:
        """A raw source table as it arrives."""
        return self.spark.read.parquet(self.raw_path(name))

    def stage_path(self, name: str) -> str:
        """The folder holding the attempts of stage ``name``."""
        return os.path.join(self.stage_dir, name)

    def new_path(self, name: str) -> str:
        """A fresh folder for one write attempt of ``name``; attempts never reuse a folder."""
        return os.path.join(self.stage_dir, name, f"attempt-{uuid.uuid4().hex}")

    def finished(self, name: str) -> str | None:
        """The folder of the committed attempt of stage ``name``, or None.

        An attempt counts once it carries the mark that ``stage`` leaves after
        the write has committed and the table has passed its check. One left
        by a stopped run or rejected by a check is ignored and left in place.
        """
        path = self._path(self.stage_path(name))
        files = path.getFileSystem(self._hadoop())
        if not files.exists(path):
            return None
        attempts = sorted(str(s.getPath()) for s in files.listStatus(path))
        return next((a for a in attempts if files.exists(self._path(a, CHECKED))), None)

    def _hadoop(self):
        return self.spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, *parts: str):
        return self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path("/".join(parts))

    def _accept(self, path: str) -> None:
        mark = self._path(path, CHECKED)
        mark.getFileSystem(self._hadoop()).create(mark).close()

    def has_stage(self, name: str) -> bool:
        """True when stage ``name`` has a committed attempt."""
        return self.finished(name) is not None

    def stage(
        self,
        name: str,
        build: Callable[[], DataFrame],
        expected_rows: Callable[[], int] | None = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> DataFrame:
        """The stage table ``name``, built and stored on first use, else read back.

        ``check`` runs on the stored table right after it is built (so the
        plan is not computed twice); it raises to reject the data.
        """
        if name in self._frames:
            return self._frames[name]
        path = self.finished(name)
        if path is not None:
            df = self.spark.read.parquet(path)
        else:
            path = self.new_path(name)
            df = write_table(build(), path, verify=True, expected_rows=expected_rows() if expected_rows else None)
            if check is not None:
                check(df)
            self._accept(path)
        self._frames[name] = df
        return df

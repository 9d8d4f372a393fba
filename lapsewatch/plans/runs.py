"""Run folders, stage files and the default parameters of the standard reports."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapsewatch import schemas
from lapsewatch.session import new_run_dir
from lapsewatch.sources.store import Layout, StoredTable

# Standard report parameters: weekly run day, 60 + 60 day windows, the main site.
RUN_DAY = dt.date(2024, 6, 30)
TRAINING_DAYS = 60
PREDICTION_DAYS = 60
HOST = "www.harbornews.example"
SEED = 42
PAGE_SIZE = 100
MODEL_STATISTICS_LIMIT = 20

# Latest scores are dealt into so many partitions by a hash of the client.
CLIENT_PARTS = 64


def layouts() -> dict[str, Layout]:
    """The lasting tables of a store."""
    snapshot = {"keys": tuple(schemas.SNAPSHOT_KEY), "written": "ingested_at", "part": "day_of_data_capture"}
    return {
        "web_sessions": Layout(schemas.WEB_SESSIONS, part="date"),
        "training_snapshots": Layout(schemas.TRAINING_SNAPSHOTS, **snapshot),
        "prediction_snapshots": Layout(schemas.PREDICTION_SNAPSHOTS, **snapshot),
        "training_features": Layout(schemas.TRAINING_FEATURES),
        "prediction_features": Layout(schemas.PREDICTION_FEATURES),
        "training_scaled": Layout(schemas.TRAINING_SCALED),
        "prediction_scaled": Layout(schemas.PREDICTION_SCALED),
        "model_registry": Layout(schemas.MODEL_REGISTRY),
        "saved_models": Layout(schemas.SAVED_MODELS),
        "score_history": Layout(schemas.SCORE_HISTORY, ("prediction_date", "client_id"), "scored_at", "prediction_date"),
        "latest_predictions": Layout(schemas.LATEST_SCORES, ("client_id",), "scored_at", "client_part",
                                     F.pmod(F.hash("client_id"), F.lit(CLIENT_PARTS))),
        "risk_statistics": Layout(schemas.RISK_STATISTICS, part="prediction_date"),
        "access_log": Layout(schemas.LOGGED_LOOKUPS),
    }


def now() -> dt.datetime:
    """The current time in UTC."""
    return dt.datetime.now(dt.timezone.utc)


def new_hash() -> str:
    """A fresh 20-character lower-case hex run id."""
    return uuid.uuid4().hex[:20]


@dataclass
class Run:
    """One job run.

    ``root`` is the run's own folder (extracts, stage files, quarantine);
    ``store`` holds the tables and models that outlive the run (snapshot
    stores, registry, published scores). Without a store the run keeps its
    tables in its own folder, which makes it self-contained.
    """

    spark: SparkSession
    root: str
    store: str | None = None
    stages_written: int = 0

    @classmethod
    def start(cls, spark: SparkSession, job: str, store: str | None = None) -> "Run":
        return cls(spark, new_run_dir(spark, job), store.rstrip("/") if store else None)

    @property
    def store_root(self) -> str:
        return self.store or self.root

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as a Parquet stage file and continue from the file.

        Cuts the lineage: later steps (and retries after a lost executor)
        read the stage instead of recomputing it.
        """
        self.stages_written += 1
        path = f"{self.root}/stages/{self.stages_written:03d}-{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path)

    def table(self, name: str) -> StoredTable:
        """A lasting table of the store."""
        return StoredTable(self.spark, self.store_path("tables", name), layouts()[name], self.stage)

    def path(self, *parts: str) -> str:
        """A location inside the run's own folder."""
        return "/".join([self.root, *parts])

    def store_path(self, *parts: str) -> str:
        """A location inside the store."""
        return "/".join([self.store_root, *parts])

    def unique_path(self, *parts: str) -> str:
        """A fresh location inside the run's folder (repeated steps never collide)."""
        return self.path(*parts, uuid.uuid4().hex[:12])

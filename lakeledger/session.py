"""Run-level settings read from the Spark session: storage folders and the run clock."""

from __future__ import annotations

import dataclasses
import datetime as dt
import uuid

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


def warehouse_root(spark: SparkSession) -> str:
    """Where published tables live by default: the session's warehouse folder."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def staging_root(spark: SparkSession) -> str:
    """Shared folder for intermediate results that must be pinned between two passes.

    This is the cluster's checkpoint folder (``spark.checkpoint.dir``, or the one
    set on the context).  Where none is configured, a folder beside the
    warehouse is used, which is shared storage too.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        configured = f"{warehouse_root(spark)}/_staging"
    return configured.rstrip("/")


def new_staging_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the staging root; nothing else ever writes there."""
    return f"{staging_root(spark)}/lakeledger/{purpose}-{uuid.uuid4().hex}"


@dataclasses.dataclass(frozen=True)
class RunClock:
    """The clock readings of a run, fixed once so that every table agrees.

    ``load_ts`` stamps every silver row of the run; ``as_of`` is the day after
    which birthdates count as in the future; ``build_id`` names the folders the
    run writes, so that no two runs ever write to the same place.
    """

    load_ts: dt.datetime
    as_of: dt.date
    build_id: str

    @classmethod
    def now(cls, as_of: dt.date | None = None) -> "RunClock":
        return cls.at(dt.datetime.now().replace(tzinfo=None), as_of)

    @classmethod
    def at(cls, load_ts: dt.datetime, as_of: dt.date | None = None) -> "RunClock":
        build_id = load_ts.strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
        return cls(load_ts=load_ts, as_of=as_of or load_ts.date(), build_id=build_id)

    def load_stamp(self) -> Column:
        """The load time as a ``TIMESTAMP_NTZ`` literal."""
        return F.lit(self.load_ts.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")

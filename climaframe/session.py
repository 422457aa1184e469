"""Session settings and shared folders.

Jobs that cut lineage (iterative fills, searches) or keep stream progress need a folder that every executor and a
restarted driver can reach. That folder is ``spark.checkpoint.dir``, read from the session. Only a local session
without one gets a fresh temporary folder, so tests and laptop runs work unchanged; stream progress, which must outlast the
session, then goes to the warehouse folder.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

from climaframe import __version__

# Settings a batch job over the reading archives wants: adaptive execution re-plans joins from measured sizes,
# coalesces small shuffle partitions and splits skewed ones (one station holds a large share of the rows).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Stream state (per station-day aggregates, deduplication keys) lives in RocksDB on local disk with
    # checkpointed changelogs, instead of executor heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app_name: str = "climaframe",
                  extra: dict | None = None, driver_memory: str = "8g") -> SparkSession:
    """A local session with the recommended settings, for tests and single-machine runs.

    In local mode every task runs inside the driver, so ``driver_memory`` is the memory of the whole job.
    """
    builder = (SparkSession.builder.master(f"local[{cores}]").appName(app_name)
               .config("spark.driver.memory", driver_memory)
               .config("spark.ui.enabled", "false").config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _context(spark: SparkSession):
    """The SparkContext of a classic session, or None where the session has none (Spark Connect)."""
    try:
        return spark.sparkContext
    except Exception:  # Spark Connect sessions expose no SparkContext
        return None


def _configured_root(spark: SparkSession) -> str | None:
    sc = _context(spark)
    found = spark.conf.get("spark.checkpoint.dir", None) or (sc and sc.getConf().get("spark.checkpoint.dir", None))
    return found.rstrip("/") if found else None


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    A local session without the setting gets a fresh temporary folder (set once per session); a cluster session
    without it is refused, since a machine-local folder would not survive the loss of that machine.
    """
    conf = _configured_root(spark)
    if conf:
        return conf
    sc = _context(spark)
    if sc is not None:
        fallback = getattr(sc, "_climaframe_local_root", None)
        if fallback:
            return fallback
        if sc.master.startswith("local"):
            fallback = tempfile.mkdtemp(prefix="climaframe-")
            sc._climaframe_local_root = fallback
            return fallback
    raise RuntimeError("spark.checkpoint.dir must name a folder shared by the cluster")


def enable_checkpoints(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write under the shared folder; returns the folder."""
    sc = _context(spark)
    if sc is None:
        return shared_root(spark)
    current = sc.getCheckpointDir()
    if current:
        return current
    sc.setCheckpointDir(f"{shared_root(spark)}/checkpoints")
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for the results of one run of a job, under the shared folder."""
    return f"{shared_root(spark)}/results/{job}-{uuid.uuid4().hex}"


def job_folder(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for one job over given inputs: stream progress and result tables live here, so a rerun
    over the same inputs resumes instead of starting again, and different inputs never share state. The library
    version is part of the name, so a release that changes a job's state starts that state afresh. A local session
    without ``spark.checkpoint.dir`` keeps them in its warehouse folder, where the next session finds them."""
    digest = hashlib.sha1("\n".join([__version__, *inputs]).encode()).hexdigest()[:12]
    root, sc = _configured_root(spark), _context(spark)
    if not root and sc is not None and sc.master.startswith("local"):
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    return f"{root or shared_root(spark)}/jobs/{job}-{digest}"

"""Session construction and shared-storage scratch folders.

Every job in this package is a plain DataFrame transform; the helpers here only
build a session with sane defaults and hand out fresh folders for outputs that a
job writes as a side effect (reports, checkpoints, staged copies).
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(128 * 1024 * 1024),
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Streaming state (emitted trip ids, running counts) lives in RocksDB on local
    # disk instead of the executor heap, and is checkpointed incrementally.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Checkpointed intermediate results are removed once no DataFrame uses them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


TARGET_PARTITION_BYTES = 128 * 1024 * 1024


# The driver keeps a size for every pair of map and reduce tasks, so their number is bounded.
MAX_SHUFFLE_PARTITIONS = 20_000


def recommended_shuffle_partitions(
    shuffled_bytes: int,
    target_bytes: int = TARGET_PARTITION_BYTES,
    minimum: int = 8,
    maximum: int = MAX_SHUFFLE_PARTITIONS,
) -> int:
    """Shuffle partitions so that each holds about ``target_bytes`` of what is shuffled.

    Count the bytes that cross the shuffle, after columns are pruned and partial
    aggregates merged, not the input's. Beyond ``maximum`` partitions grow instead, and
    tasks spill to disk; adaptive execution joins those that turn out small.
    """
    return min(maximum, max(minimum, -(-shuffled_bytes // target_bytes)))


def build_session(
    app_name: str = "lakeloom",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
    shuffled_bytes: int | None = None,
) -> SparkSession:
    """Return a session with UTC time, adaptive execution and skew handling on.

    On a cluster leave ``master`` unset so spark-submit decides. Pass
    ``shuffled_bytes`` (what the largest shuffle moves) to size shuffles at about
    128 MB per partition, or ``shuffle_partitions`` to set the count directly;
    adaptive execution coalesces small partitions and splits skewed ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffled_bytes and not shuffle_partitions:
        shuffle_partitions = recommended_shuffle_partitions(shuffled_bytes)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Reads the session's checkpoint directory (``spark.checkpoint.dir``). Only
    when none is configured and the session runs in local mode, as in tests, a
    private folder is created and registered so that ``DataFrame.checkpoint``
    works; on a cluster a missing setting is an error.
    """
    try:
        sc = spark.sparkContext
    except Exception:
        sc = None
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if sc is None:
        if not configured:
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        return configured
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="lakeloom-ckpt-"))
    else:
        raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path below the checkpoint root for one run's output."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/lakeloom/{name}-{uuid.uuid4().hex[:12]}"

"""Session settings the jobs are designed around, for large clusters.

The library never changes a caller's session.  These are the settings a
deployment should start from; pass them to ``SparkSession.builder.config`` or
``spark-submit --conf``.
"""

from __future__ import annotations

# Target bytes per shuffle partition after adaptive coalescing, and per scan split.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024
SCAN_SPLIT_BYTES = 256 * 1024 * 1024
# Broadcast only sides whose estimated size is under this; everything else sort-merges.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def cluster_conf(total_cores: int) -> dict[str, str]:
    """Recommended settings for a cluster with ``total_cores`` executor cores.

    * Adaptive execution re-plans joins from runtime sizes, coalesces small
      shuffle partitions and splits skewed ones (a hot order id or customer).
    * The initial shuffle width is generous (3 x cores) so that large
      aggregations and sorts spill little; adaptive coalescing shrinks it.
    * Timestamps are compared in UTC; the library's calendar helpers do not
      depend on it, but ad-hoc SQL over its outputs does.
    """
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.rebalancePartitionsSmallPartitionFactor": "0.2",
        "spark.sql.shuffle.partitions": str(max(200, 3 * total_cores)),
        "spark.sql.files.maxPartitionBytes": str(SCAN_SPLIT_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(BROADCAST_LIMIT_BYTES),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(BROADCAST_LIMIT_BYTES),
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.parquet.aggregatePushdown": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
    }

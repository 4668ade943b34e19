"""Size thresholds at which operators switch execution strategy.

Limits never drop rows: above a threshold, the operator splits the work or shuffles instead of
broadcasting. Each limit can be overridden through its Spark session config key.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame


class Limit(NamedTuple):
    key: str
    default: int

    def of(self, df: DataFrame) -> int:
        """Return the value configured in the Spark session of ``df``, or the default."""
        return int(df.sparkSession.conf.get(self.key, str(self.default)))


# Maximum measured size of the broadcast side of a join.
BROADCAST_BYTES = Limit("spark.soundloom.broadcastBytes", 32 * 2**20)

# Maximum number of vectors to broadcast to avoid shuffling the other side.
BROADCAST_VECTORS = Limit("spark.soundloom.broadcastVectors", 512)

# Maximum rows per key or group processed by a single task.
TASK_ROWS = Limit("spark.soundloom.taskRows", 250_000)

# Maximum values in a training set that is aggregated in local memory instead of by one Spark job per iteration.
MAX_COLLECTED_VALUES = Limit("spark.soundloom.collectedNumbers", 2**23)

# Rows on the left side of a tile of vector comparisons; the right side holds four times as many.
TILE_ROWS = Limit("spark.soundloom.tileRows", 4096)

# Maximum vector elements on either side of a large tile, which is subdivided within its task.
MAX_REGION_VALUES = Limit("spark.soundloom.regionNumbers", 2**23)

# Average number of rows per cell of the vector index.
ROWS_PER_CELL = Limit("spark.soundloom.cellRows", 1024)

# Maximum vector comparisons for a brute-force exact search. Below this, an index costs more than it saves.
MAX_BRUTE_FORCE_COMPARISONS = Limit("spark.soundloom.directComparisons", 2**29)

# Duplicates of an item scanned by every similarity search. The rest are scanned only by searches that may need them.
MAX_SEARCHED_DUPLICATES = Limit("spark.soundloom.searchedCopies", 512)

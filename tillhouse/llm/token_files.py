"""Store token ids in ORC files that support stripe-level reads and lookups by document id.

A token directory contains two ORC tables:

* ``tokens`` has one row per document, sorted by ascending ``doc_id`` within and across files. Ids
  are run-length encoded integers. Each stripe has a row index with ``doc_id`` min/max statistics
  and a Bloom filter for each row group.
* ``shards`` has one row per file, with the total token count of all preceding files. It is written
  last, so a directory without it is incomplete.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tillhouse.llm.tables import join_by_id, deduplicate_by_id
from tillhouse.llm.tokenizing import Batches, make_batch_encoder
from tillhouse.operators.ranking import with_running_totals

_TOKENS_SCHEMA = (
    "doc_id long, shard int, start_in_shard long, n_tokens long, ids array<int>"
)
_SHARDS_SCHEMA = (
    "shard int, shard_start long, documents long, first_id long, last_id long"
)


@dataclass(frozen=True)
class OrcLayout:
    """ORC file layout settings.

    Stripes are the unit of read parallelism; row groups of ``index_rows`` rows are the unit of
    data skipping.
    """

    stripe_bytes: int = 16 * 1024 * 1024
    index_rows: int = 1000
    bloom_false_positives: float = 0.01
    compression: str = "zstd"

    def options(self) -> dict[str, str]:
        """Return the ORC writer options. Format 0.12 enables run-length encoding v2."""
        return {
            "compression": self.compression,
            "orc.write.format": "0.12",
            "orc.encoding.strategy": "SPEED",
            "orc.stripe.size": str(self.stripe_bytes),
            "orc.rows.between.memory.checks": str(min(self.index_rows, 1000)),
            "orc.create.index": "true",
            "orc.row.index.stride": str(self.index_rows),
            "orc.bloom.filter.columns": "doc_id",
            "orc.bloom.filter.fpp": str(self.bloom_false_positives),
        }


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    eos_id: int,
    layout: OrcLayout = OrcLayout(),
) -> None:
    """Tokenize each document's full ``text``, append ``eos_id`` and write a new token directory.

    Null or blank text produces only ``eos_id``. Texts are shuffled once to range-partition them by
    ``doc_id``; token ids are written without a further shuffle. Fails if the output already exists.

    Rows with a null id are dropped, and duplicate ids keep the row with the greatest text.
    Other columns are ignored, and empty input writes a directory that reads back as empty.
    """
    spark = documents.sparkSession
    encode_batches = make_batch_encoder(tokenizer_path, eos_id)

    def encode_partition(batches: Batches) -> Batches:
        tokens_written = 0
        for batch, ids in encode_batches(batches):
            offsets = ids.offsets.to_numpy().astype(np.int64)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "shard": batch["shard"],
                    "start_in_shard": tokens_written + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": ids,
                }
            )
            tokens_written += offsets[-1]

    (
        deduplicate_by_id(documents.select(col("doc_id").cast("long"), "text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .withColumn("shard", spark_partition_id())
        .mapInArrow(encode_partition, _TOKENS_SCHEMA)
        .write.options(**layout.options())
        .orc(f"{path}/tokens")
    )
    shards = (
        spark.read.schema(_TOKENS_SCHEMA)
        .orc(f"{path}/tokens")
        .groupBy("shard")
        .agg(
            F.sum("n_tokens").alias("tokens"),
            count("*").alias("documents"),
            F.min("doc_id").alias("first_id"),
            F.max("doc_id").alias("last_id"),
        )
    )
    with_running_totals(shards, ["first_id"], end=col("tokens")).selectExpr(
        "shard", "end - tokens AS shard_start", "documents", "first_id", "last_id"
    ).hint("rebalance").write.orc(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``doc_id`` with its global token offset (``start``), ``n_tokens`` and ``ids``.

    Spark splits large files across tasks by stripe. Filters on ``doc_id`` are pushed down to the
    ORC reader, which skips files, stripes and row groups using min/max statistics and Bloom
    filters.
    """
    tokens = spark.read.schema(_TOKENS_SCHEMA).orc(f"{path}/tokens")
    shards = (
        spark.read.schema(_SHARDS_SCHEMA)
        .orc(f"{path}/shards")
        .select("shard", "shard_start")
    )
    return join_by_id(tokens, shards, "inner").selectExpr(
        "doc_id", "shard_start + start_in_shard AS start", "n_tokens", "ids"
    )

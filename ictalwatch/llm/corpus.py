"""Corpus table readers, and settings shared by the corpus queries and pipeline."""

from __future__ import annotations

import os
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from ictalwatch.llm.vocabulary import Vocabulary, load_vocabulary
from ictalwatch.session import configure

# Weights are assigned to sources round-robin.
SOURCE_WEIGHTS = (5, 2, 1)
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"

# A row may be a whole book, so limit the byte size of Arrow batches sent to Python. Spark's default is 64 MB.
_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch", "4m"


def configure_for_texts(spark: SparkSession) -> SparkSession:
    """Apply the library defaults and a small Arrow batch size, without overriding existing session settings."""
    if spark.conf.get(_ARROW_BATCH_CONF[0], None) is None:
        spark.conf.set(*_ARROW_BATCH_CONF)
    return configure(spark)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Configure the session and read ``<data_dir>/<table>.parquet``."""
    return configure_for_texts(spark).read.parquet(
        f"{str(data_dir).rstrip('/')}/{table}.parquet"
    )


@cache
def piece_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the ``SENTENCEPIECE_MODEL`` vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return load_vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], SENTENCEPIECE_MODEL)
    )

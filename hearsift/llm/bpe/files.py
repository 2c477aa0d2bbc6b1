"""Locate tokenizer files and broadcast them to executors."""

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

MAX_TOKENIZER_BYTES = 64 * 1024 * 1024


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path to `name` in `folder` (default: the TOKENIZER_DIR environment variable)."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a tokenizer file, which only needs to exist on the driver."""
    if Path(path).stat().st_size > MAX_TOKENIZER_BYTES:
        raise ValueError(f"{path} is too large to be a tokenizer file")
    return spark.sparkContext.broadcast(Path(path).read_text("utf-8"))

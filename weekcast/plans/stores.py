"""Where jobs keep their tables when a caller gives no folder: a fresh
folder inside the session's shared checkpoint folder, never a machine-local
temporary path."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from weekcast.session import checkpoint_dir


def fresh_store(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_dir(spark).rstrip('/')}/stores/{name}-{uuid.uuid4().hex[:12]}"

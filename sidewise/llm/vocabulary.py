"""Load a tokenizer file and broadcast it to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from sidewise.llm.kernels.encoding import Encoder


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory`` (default: the ``TOKENIZER_DIR`` environment variable)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BroadcastTokenizer:
    """A ``tokenizers`` JSON file, read on the driver and broadcast to the executors."""

    def __init__(self, spark: SparkSession, path: str, specials_as_text: bool = False):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.size: int = Tokenizer.from_str(tokenizer_json).get_vocab_size()
        self._shared = spark.sparkContext.broadcast(
            {"settings": (tokenizer_json, specials_as_text)}
        )

    def encoder(self) -> Encoder:
        """Return this worker's encoder. It is stored on the broadcast value, so later tasks reuse its cache."""
        worker_state = self._shared.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = Encoder(*worker_state["settings"])
        return worker_state["encoder"]

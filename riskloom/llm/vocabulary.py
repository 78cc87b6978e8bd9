"""Load a pretrained tokenizer and broadcast it for use in Spark tasks."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskloom.llm.columns import configure_arrow_batch_size
from riskloom.llm.kernels.shared import WorkerCachedBroadcast
from riskloom.llm.kernels.tokens import TextEncoder

UINT16, UINT32 = "<u2", "<u4"


@dataclass(frozen=True)
class Vocabulary:
    """A broadcast encoder, its end-of-document token id, and the little-endian unsigned dtype for stored token ids."""

    encoder: WorkerCachedBroadcast
    end_id: int
    dtype: str

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, end_id: int, dtype: str | None = None
    ) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file on the driver. Executors do not need a copy of the file.

        ``dtype`` defaults to the narrowest supported type that can hold every token id.
        """
        configure_arrow_batch_size(spark)
        tokenizer = Tokenizer.from_file(path)
        max_token_id = max([end_id, *tokenizer.get_vocab().values()])
        dtype = dtype or (UINT16 if max_token_id < 2**16 else UINT32)
        if end_id < 0 or max_token_id > np.iinfo(dtype).max:
            raise ValueError(f"The ids do not fit the type {dtype}.")
        return cls(WorkerCachedBroadcast(spark, TextEncoder(tokenizer)), end_id, dtype)

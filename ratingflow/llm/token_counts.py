"""Token counts of whole documents."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingflow.llm.pretokens import pretokenizer


def token_counts(docs: DataFrame, tokenizer: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """Bytes and tokens of each text: the id, ``n_bytes`` and ``n_tokens``.

    ``tokenizer`` is the path of a tokenizer file that every executor can
    open.  Each task finds the pre-tokens of its texts, has each different one
    tokenized once, and joins those counts to the texts' pre-tokens; token ids
    of texts are never made.  The counts are those of the whole text: special
    tokens written in it count as one.  Null and empty texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("n_bytes"), pa.array(pretokenizer(tokenizer).counts(texts))],
                names=["id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"),
                        F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long").alias("n_bytes"))
            .mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long")
            .withColumnRenamed("id", id_column))

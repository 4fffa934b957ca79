"""Bounded sampling of labelled texts for training small classifiers on the driver."""

from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, lit, octet_length, xxhash64

from tillhouse.llm.columns import text_or_empty
from tillhouse.sources.files import Steps


def sample_labelled(
    docs: DataFrame,
    labels: DataFrame,
    classes: Sequence,
    rows_per_class: int,
    max_bytes: int,
) -> tuple[pa.Array, np.ndarray]:
    """Return a stratified sample of untruncated texts and each label's index in `classes`.

    Samples by hash, up to `rows_per_class` ids per class and `max_bytes` of text in total. Texts
    are deduplicated within each class. Null ids and labels not in `classes` are excluded.
    """
    sampled_ids = reduce(
        DataFrame.union,
        (
            labels.filter(col("label") == label)
            .select("doc_id", lit(class_index).alias("class"))
            .distinct()
            .orderBy(xxhash64("doc_id"))
            .limit(rows_per_class)
            for class_index, label in enumerate(classes)
        ),
    )
    with Steps(docs.sparkSession) as steps:
        # Broadcast the ids to avoid shuffling the corpus. The limits above bound their size.
        examples = steps.store(
            docs.select("doc_id", "text")
            .join(broadcast(sampled_ids), "doc_id")
            .select(text_or_empty("text").alias("text"), "class")
            .distinct()
            .withColumns(
                {"draw": xxhash64("text", "class"), "bytes": octet_length("text")}
            )
            .filter(col("bytes") <= max_bytes)
        )
        sizes = examples.select("draw", "bytes").orderBy("draw")
        sizes = sizes.limit(rows_per_class * len(classes)).toArrow()
        selected_hashes = sizes["draw"].to_numpy()[
            np.cumsum(sizes["bytes"].to_numpy()) <= max_bytes
        ]
        within_budget = (
            col("draw") <= int(selected_hashes[-1])
            if len(selected_hashes)
            else lit(False)
        )
        sample = examples.filter(within_budget).toArrow().sort_by("draw")
    return sample["text"].combine_chunks(), sample["class"].to_numpy()

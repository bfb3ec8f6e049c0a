"""Score documents for toxicity with a small recurrent network.

The model is trained on a bounded sample of the labelled documents and serialized with the tasks.
Scoring is then a single scan over all overlapping windows of every text, with no shuffle.
"""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, octet_length, xxhash64

from tallyhouse.llm.arrays import slice_batches
from tallyhouse.llm.expressions import sanitize_text
from tallyhouse.llm.staging import stage
from tallyhouse.llm.toxicity_model import ToxicitySettings, ToxicityModel


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 4_000,
    max_bytes: int = 16 << 20,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Train on the documents whose ``toxic`` value in ``labels`` is 0 or 1, joined on ``doc_id``.

    For each label, up to ``max_examples`` distinct, untruncated texts totalling at most
    ``max_bytes`` are sampled by hash. Null ids and null labels are ignored. A text with both labels
    counts as toxic.
    """
    valid_labels = labels.filter(col("toxic").cast("int").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max(col("toxic").cast("int")).alias("toxic")
    )
    texts = docs.select(
        "doc_id", xxhash64(sanitize_text()).alias("lot"), sanitize_text().alias("text")
    )
    text_sizes = texts.select("doc_id", "lot", octet_length("text").alias("bytes"))
    grouped_by_text = text_sizes.join(valid_labels, "doc_id").groupBy("lot", "bytes")
    text_labels = grouped_by_text.agg(F.max("toxic").alias("toxic"))
    candidates = stage(text_labels.filter(col("bytes") <= max_bytes)).rows

    label_by_hash = {}
    for label in (0, 1):
        sampled_rows = (
            candidates.filter(col("toxic") == label).orderBy("lot").take(max_examples)
        )
        cumulative_bytes = accumulate(row["bytes"] for row in sampled_rows)
        label_by_hash |= {
            row["lot"]: label
            for row, total in zip(sampled_rows, cumulative_bytes)
            if total <= max_bytes
        }

    sampled_hashes = docs.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(label_by_hash, pa.int64())})
    )
    sampled_texts = (
        texts.drop("doc_id")
        .join(broadcast(sampled_hashes), "lot", "left_semi")
        .distinct()
    )
    sample = sampled_texts.toArrow().sort_by("lot")
    toxic = np.array(
        [label_by_hash[text_hash] for text_hash in sample["lot"].to_pylist()], np.int64
    )
    return ToxicityModel(sample["text"].combine_chunks(), toxic, settings)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id, score`` for every row, scoring each text 0 to 1 by its most toxic window.

    The score depends only on the text. A text that is null or has no words scores 0.
    """

    @arrow_udf("double")
    def predict_toxicity(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in text_batches:
            batches = slice_batches([pa.record_batch({"text": texts})])
            yield pa.array(
                np.concatenate([model.scores(batch["text"]) for batch in batches])
            )

    return docs.select("doc_id", predict_toxicity(sanitize_text()).alias("score"))

"""What training a classifier holds on the driver."""

from __future__ import annotations

import random
import tracemalloc

import pyarrow as pa

from cellcast.llm import toxicity


def test_training_holds_few_copies_of_its_features(spark):
    pick = random.Random(2)
    vocabulary = ["".join(pick.choices("abcdefghiklmnoprstuvé", k=pick.randint(4, 14))) for _ in range(40_000)]
    rows = [(k, " ".join(pick.sample(vocabulary, 1000)), k % 2) for k in range(1200)]  # made-up texts and labels
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, toxic int").repartition(8).cache()
    numbers = sum(len(toxicity.distinct(*toxicity.features(pa.array([text])))[1]) for _, text, _ in rows)
    tracemalloc.start()
    toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000 + 12 * numbers, (peak, numbers)

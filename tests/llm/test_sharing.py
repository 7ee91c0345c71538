from collections import Counter

import numpy as np
from pyspark.sql.functions import col

from closebook.llm.arrays import mix
from closebook.llm.blocks import stream_groups
from closebook.llm.sharing import find_shared_keys, keys_to_tags
from tests.llm.corpus import table


def test_large_group_is_streamed_in_batches(spark, as_if_large):
    def get_batch_sizes(batches):
        return ({"size": [len(batch)]} for batch in batches)

    single_group_df = spark.range(100).withColumn("key", col("id") * 0)
    sizes = [
        row.size
        for row in stream_groups(
            single_group_df, ["key"], get_batch_sizes, "size int"
        ).collect()
    ]
    assert sum(sizes) == 100
    assert max(sizes) <= int(
        spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    )


def test_aggregates_counts_across_blocks_and_batches(spark, as_if_large):
    """Each document has three keys: one shared by all, one shared with the document 100 IDs away, and one unique."""

    def extract_keys(block):
        keys = np.array([text.split() for text in block["text"].to_pylist()], np.uint64)
        return mix(keys.reshape(-1)), block["doc_id"].to_numpy().repeat(3)

    texts = {doc_id: f"1 {100 + doc_id % 100} {1000 + doc_id}" for doc_id in range(200)}
    rows = find_shared_keys(table(spark, texts), extract_keys, 600).collect()
    global_tag, *pair_tags = keys_to_tags(
        mix(np.array([1, *range(100, 200)], np.uint64))
    ).tolist()
    totals = sorted((row.tag, row.occurrences) for row in rows if row.owner is None)
    assert totals == sorted([(global_tag, 200), *((tag, 2) for tag in pair_tags)])
    owner_tag_counts = Counter(
        (row.owner, row.tag) for row in rows if row.owner is not None
    )
    assert owner_tag_counts == Counter(
        (doc_id, tag)
        for doc_id in texts
        for tag in (global_tag, pair_tags[doc_id % 100])
    )

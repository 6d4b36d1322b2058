"""Python workers are used again for later tasks, which should find their memory free."""

import gc
import os

import pyarrow as pa

from tracklake.llm.byte_pairs import BytePairs, encode_documents


def _encoders_kept(batches):
    for _ in batches:
        yield pa.RecordBatch.from_pydict({"kept": [sum(isinstance(each, BytePairs) for each in gc.get_objects())]})


def test_workers_keep_no_encoder_after_encoding(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = spark.createDataFrame([(i, f"text {i}") for i in range(8)], "doc_id long, text string").repartition(4)
    assert encode_documents(docs, ranks).where("is_exact").count() == 8
    kept = spark.range(0, 8, 1, 4).mapInArrow(_encoders_kept, "kept long").collect()
    assert sum(row.kept for row in kept) == 0

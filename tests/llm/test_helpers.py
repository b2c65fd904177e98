"""Tests for the batching and sampling helpers shared by the operators."""

import pyarrow as pa
from pyspark.sql.functions import col, greatest, lit

from drawlake.llm.arrays import make_batch_udf
from drawlake.llm.tables import bounded_sample
from tests.comparison import collect_sorted


def test_batch_udf_receives_bounded_slices_in_row_order(spark):
    texts = spark.range(0, 300, numPartitions=1).selectExpr(
        "id", "repeat('x', int(id)) AS text"
    )

    def describe_batch(batch):
        return pa.array(
            [(len(text), len(batch), batch.nbytes) for text in batch.to_pylist()]
        )

    describe_udf = make_batch_udf(describe_batch, "array<long>", slice_bytes=200)
    for row_id, (length, batch_rows, batch_bytes) in texts.select(
        "id", describe_udf("text")
    ).collect():
        assert length == row_id and (batch_bytes <= 200 or batch_rows == 1)


def test_invalid_bytes_do_not_fail_a_task(spark):
    # The first value is intentionally invalid UTF-8.
    texts = spark.createDataFrame([(b"a\xffb",), (None,)], "data binary").coalesce(1)
    identity_udf = make_batch_udf(
        lambda batch: pa.array(batch.to_pylist(), pa.string()), "string"
    )
    assert collect_sorted(texts.select(identity_udf(col("data").cast("string")))) == [
        (None,),
        ("a�b",),
    ]


def test_sample_is_bounded_deterministic_and_unbiased_by_duplicates(spark):
    df = spark.range(30_000).select(greatest("id", lit(10_000)).alias("value"))
    sample = collect_sorted(bounded_sample(df, 500))
    assert len(set(sample)) == 500 and sample == collect_sorted(
        bounded_sample(df.repartition(3), 500)
    )
    assert 200 < sum(value < 20_000 for (value,) in sample) < 300
    assert collect_sorted(bounded_sample(df.filter("value < 10002"), 20_000)) == [
        (10_000,),
        (10_001,),
    ]

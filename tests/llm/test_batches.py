from tests.llm.texts import documents
from waybill.llm.batches import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, map_chunks

TEXT_BYTES = 1 << 20


def rows_per_batch(texts_df):
    counts_df = map_chunks(
        texts_df,
        lambda chunk: [[len(chunk)]],
        {"n_rows": "bigint"},
        chunk_bytes=1 << 40,
    )
    return [row.n_rows for row in counts_df.collect()]


def test_long_texts_are_batched_by_byte_limit(spark):
    texts_df = (
        spark.newSession()
        .range(40, numPartitions=1)
        .selectExpr(f"rpad(id, {TEXT_BYTES}, 'a')")
    )
    batch_sizes = rows_per_batch(texts_df)
    assert sum(batch_sizes) == 40
    assert max(batch_sizes) * TEXT_BYTES <= BATCH_BYTES + TEXT_BYTES


def test_configured_batch_size_is_not_overridden(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES_CONFIG_KEY, "32m")
    assert sum(rows_per_batch(documents(session, ["a", "b"]).select("text"))) == 2
    assert session.conf.get(BATCH_BYTES_CONFIG_KEY) == "32m"

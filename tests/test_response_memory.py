"""Check that Python processes large responses in small batches. All bodies are synthetic."""

import tracemalloc

import pyarrow as pa
from pyspark.sql.functions import arrow_udf

from tickbell.functions import quote_xml
from tickbell.operators import quotes
from tickbell.plans import history
from tickbell.sources import quote_service


def test_parser_input_batches_are_limited_to_a_few_megabytes(
    spark, tmp_path, monkeypatch
):
    def batch_size_as_symbol(bodies: pa.Array) -> pa.Array:
        return pa.array([[[str(len(bodies))]]] * len(bodies))

    parser = arrow_udf(batch_size_as_symbol, "array<array<string>>")
    monkeypatch.setattr(quotes, "quote_fields", parser)
    responses = spark.range(200, numPartitions=1).selectExpr(
        "DATE'2015-01-01' AS start_date",
        "DATE'2015-06-30' AS end_date",
        "array('AAA') AS symbols",
        "rpad(string(id), 100000, 'x') AS body",
    )
    sizes = [
        int(bar.symbol)
        for bar in history.ingest_responses(responses, str(tmp_path)).collect()
    ]
    assert len(sizes) == 200 and max(sizes) < 40


def test_documents_are_deserialized_one_at_a_time():
    quote = '<quote Symbol="AAA"><Date>2015-01-02</Date><Open>1.5</Open></quote>'
    bodies = pa.array(
        [f"<query><results>{quote * 50}</results></query>"] * 500 + [None, "<cut"]
    )
    tracemalloc.start()
    try:
        parsed = quote_xml._parse_documents(bodies)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    fields = ["AAA", "2015-01-02", "1.5", "", "", "", "", ""]
    assert parsed.to_pylist() == [[fields] * 50] * 500 + [None, None]
    assert peak < bodies.nbytes / 2


def test_fetched_bodies_are_batched_by_size():
    columns = [range(70), [None] * 70, [None] * 70, [["AAA"]] * 70]
    requests = pa.record_batch(
        columns, ["chunk_no", "start_date", "end_date", "symbols"]
    )
    batches = list(
        quote_service._fetch_batches(
            lambda row: f"{row['chunk_no']:<400000}", [requests]
        )
    )
    responses = [
        (row["chunk_no"], row["body"].strip())
        for batch in batches
        for row in batch.to_pylist()
    ]
    assert responses == [(n, str(n)) for n in range(70)]
    assert max(batch.nbytes for batch in batches) < 2_000_000

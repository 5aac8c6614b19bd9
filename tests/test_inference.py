"""The value classifier: held-out accuracy, trimming, and spec proposals."""

from pyspark.sql import functions as F

from sparksynth.operators import classify, columns
from sparksynth.queries import inference as I

EXPECTED = {"full_name": "name", "mailing_address": "address", "phone": "phone_number",
            "birth_date": "date", "email": "email", "homepage": "url"}


def test_heldout_accuracy(spark, sf01):
    train, held = I.split(spark.read.parquet(f"{sf01}/labeled_values.parquet"))
    assert I.accuracy(classify.predict(classify.fit(train), held)) >= 0.9


def test_classifier_output_and_trim(spark, sf01):
    values = spark.read.parquet(f"{sf01}/labeled_values.parquet")
    out = I.value_method_classifier(spark, sf01)
    want = values.filter(F.col("method").isNull() | (F.col("value_id") % 5 == 0)).count()
    assert out.count() == want == out.select("value_id").distinct().count()
    methods = {r.method for r in values.select("method").distinct().collect() if r.method}
    assert {r.predicted for r in out.select("predicted").distinct().collect()} <= methods
    train, _ = I.split(values)
    model = classify.fit(train)
    sample = values.filter(F.col("method").isNotNull()).limit(200)
    padded = sample.select("value_id", F.concat(F.lit("  "), "value", F.lit(" ")).alias("value"))
    a = classify.predict(model, sample.select("value_id", "value")).select("value_id", "predicted")
    b = classify.predict(model, padded).select("value_id", "predicted")
    assert a.exceptAll(b).count() == 0


def test_spec_inference(spark, sf01):
    rows = {r.column_name: r for r in I.spec_inference(spark, sf01).collect()}
    assert set(rows) == set(EXPECTED)
    assert sum(rows[c].faker_method == m for c, m in EXPECTED.items()) >= 5
    contact = spark.read.parquet(f"{sf01}/contact_rows.parquet")
    n = contact.count()
    for c in EXPECTED:
        nulls = contact.filter(F.col(c).isNull()).count()
        assert rows[c].null_percent == round(100 * nulls / n, 1)


def test_spec_inference_accuracy(spark, sf01):
    rows = I.spec_inference_accuracy(spark, sf01).collect()
    assert len({r.month for r in rows}) == len(rows) and all(r.month.day == 1 for r in rows)
    assert sum(r.correct for r in rows) >= 0.85 * sum(r.columns_judged for r in rows)
    known = spark.read.parquet(f"{sf01}/known_columns.parquet").filter("method is not null and exists(cells, c -> c is not null)")
    assert sum(r.columns_judged for r in rows) == known.count()


def test_patterns_are_counted_without_a_row_for_each(spark):
    cells = spark.createDataFrame([("a", " Ab1 "), ("a", "Ab1"), ("b", ""), ("b", None), (None, "x")], "k string, v string")
    counts = columns._counts(cells, "k", "v")
    assert "Generate" not in counts._jdf.queryExecution().executedPlan().toString()
    got = {(r.k, r.pattern): r.n for r in counts.collect()}
    assert got == {("a", p): 2 for p in ("^ab", "ab1", "b1$", "^UL", "ULD", "LD$", "")} | {
        ("a", p): 8 for p in ("length 3", "words 1", "form ULD")} | {("b", ""): 1} | {("b", p): 4 for p in ("length 0", "words 1", "form ")}

"""Aggregation queries over exports, runs and requests, checked against DuckDB SQL."""

import pytest
from pyspark.sql import functions as F

from sparksynth.queries import contacts as C
from sparksynth.queries import labels as L
from sparksynth.queries import runs as R
from oracle import assert_same, duck

CASES = [
    (C.null_rate_audit, C.NULL_RATE_AUDIT_SQL),
    (C.shape_audit, C.SHAPE_AUDIT_SQL),
    (C.duplicate_contact_rows, C.DUPLICATE_CONTACT_ROWS_SQL),
    (C.email_domain_counts, C.EMAIL_DOMAIN_COUNTS_SQL),
    (C.birth_year_histogram, C.BIRTH_YEAR_HISTOGRAM_SQL),
    (C.contact_profile, C.CONTACT_PROFILE_SQL),
    (R.run_status_daily, R.RUN_STATUS_DAILY_SQL),
    (R.failure_reasons, R.FAILURE_REASONS_SQL),
    (R.request_status_upsert, R.REQUEST_STATUS_UPSERT_SQL),
    (R.request_dedupe, R.REQUEST_DEDUPE_SQL),
    (R.request_lateness, R.REQUEST_LATENESS_SQL),
    (R.top_requested_specs, R.TOP_REQUESTED_SPECS_SQL),
    (R.parse_output_locations, R.PARSE_OUTPUT_LOCATIONS_SQL),
    (R.runs_without_output, R.RUNS_WITHOUT_OUTPUT_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_query_matches_sql(spark, request, folder, query, sql):
    sf_dir = request.getfixturevalue(folder)
    assert_same(query(spark, sf_dir), sf_dir, sql)


def test_birth_years_cover_all_rows(spark, sf01):
    total = spark.read.parquet(f"{sf01}/contact_rows.parquet").count()
    assert C.birth_year_histogram(spark, sf01).agg(F.sum("rows")).first()[0] == total


def test_duration_quantiles_rank_error(spark, sf01):
    got = {r.status_code: r for r in R.run_duration_quantiles(spark, sf01).collect()}
    rows = duck(sf01, "SELECT status_code, (epoch_us(finished_at) - epoch_us(started_at)) / 1e6 FROM run_log "
                      "WHERE finished_at IS NOT NULL")
    groups = {}
    for code, d in rows:
        groups.setdefault(code, []).append(d)
    assert set(got) == set(groups)
    for code, ds in groups.items():
        ds.sort()
        n = len(ds)
        assert got[code].runs == n
        for q, v in ((0.5, got[code].p50), (0.95, got[code].p95), (0.99, got[code].p99)):
            lo = sum(1 for x in ds if x < v)
            hi = sum(1 for x in ds if x <= v)
            exact = q * n
            assert lo - 0.01 * n - 1 <= exact <= hi + 0.01 * n + 1


def test_approx_distinct_within_five_percent(spark, sf01):
    got = {r.column_name: r.approx_distinct for r in C.approx_distinct_contacts(spark, sf01).collect()}
    for c in C.CONTACT_COLUMNS:
        exact = duck(sf01, f"SELECT count(DISTINCT {c}) FROM contact_rows")[0][0]
        assert abs(got[c] - exact) <= 0.05 * exact + 1, (c, got[c], exact)


def test_request_status_merges_in_any_batches(spark, sf01, tmp_path):
    runs = spark.read.parquet(f"{sf01}/run_log.parquet")
    a, b, c = runs.randomSplit([0.3, 0.3, 0.4], seed=11)
    p1 = R.upsert_status(spark, c, None, str(tmp_path / "v1"))
    p2 = R.upsert_status(spark, a, p1, str(tmp_path / "v2"))
    p3 = R.upsert_status(spark, b, p2, str(tmp_path / "v3"))
    batched = R.status_view(spark.read.parquet(p3))
    whole = R.request_status_upsert(spark, sf01)
    assert batched.exceptAll(whole).count() == 0 and whole.exceptAll(batched).count() == 0


def test_pseudonymize(spark, sf01):
    df = C.pseudonymize_contacts(spark, sf01)
    orig = spark.read.parquet(f"{sf01}/contact_rows.parquet")
    j = orig.alias("o").join(df.alias("p"), "row_id")
    for c in C.CONTACT_COLUMNS:
        assert j.filter(F.col(f"o.{c}").isNull() != F.col(f"p.{c}").isNull()).count() == 0
        assert j.filter(F.col(f"o.{c}") == F.col(f"p.{c}")).count() == 0
        per = j.filter(F.col(f"o.{c}").isNotNull()).groupBy(f"o.{c}").agg(F.countDistinct(f"p.{c}").alias("n"))
        assert per.filter("n > 1").count() == 0
    assert df.count() == orig.count()
    assert df.filter(~F.col("email").rlike(C.EMAIL_SHAPE)).count() == 0
    assert df.filter(~F.col("homepage").rlike(C.URL_SHAPE)).count() == 0


def test_luhn_and_iban_audits(spark, sf01):
    def luhn(s):
        s = s.strip()
        if not (s.isdigit() and 12 <= len(s) <= 19):
            return False
        total = 0
        for i, ch in enumerate(reversed(s)):
            d = int(ch)
            if i % 2 == 1:
                d = d * 2 - 9 if d * 2 > 9 else d * 2
            total += d
        return total % 10 == 0

    def iban(s):
        s = s.strip().replace(" ", "")
        import re
        if not re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", s):
            return False
        r = s[4:] + s[:4]
        return int("".join(str(int(ch, 36)) for ch in r)) % 97 == 1

    vals = {r.value_id: r.value for r in spark.read.parquet(f"{sf01}/labeled_values.parquet").collect()}
    for r in L.luhn_audit(spark, sf01).collect():
        assert r.valid == luhn(vals[r.value_id]), vals[r.value_id]
    for r in L.iban_audit(spark, sf01).collect():
        assert r.valid == iban(vals[r.value_id]), vals[r.value_id]
        assert r.country == vals[r.value_id].strip().replace(" ", "")[:2]


def test_column_without_values_is_profiled(spark, sf001, tmp_path):
    rows = spark.read.parquet(f"{sf001}/contact_rows.parquet")
    rows.withColumn("homepage", F.lit(None).cast("string")).write.parquet(f"{tmp_path}/contact_rows.parquet")
    got = {r.column_name: r for r in C.contact_profile(spark, str(tmp_path)).collect()}
    assert len(got) == len(C.CONTACT_COLUMNS)
    assert (got["homepage"].non_null, got["homepage"].distinct_values, got["homepage"].max_len) == (0, 0, None)


def test_equal_stand_in_is_drawn_again(spark):
    rows = spark.createDataFrame([("a",), (None,)], "v string")
    # As if the first draw had given the original back.
    got = [r[0] for r in rows.selectExpr(C.other_than("full_name", "v", "v")).collect()]
    want = [r[0] for r in rows.selectExpr(C.stand_in("full_name", "v", 1)).collect()]
    assert got == [want[0], None] and got[0] != "a"

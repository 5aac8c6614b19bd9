"""Audits of exported contact rows: null rates, shapes, copies, domains, years and profiles.

Every query reads ``contact_rows`` and is one or two aggregations with
map-side partial aggregation, so a spec or a value that holds a large share of
the rows costs one partial row per task rather than one huge group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparksynth.functions.vocab import DEFAULT_LOCALE
from sparksynth.plans.generate import value_sql, with_cells
from sparksynth.plans.spec import ColumnSpec
from sparksynth.session import table

CONTACT_COLUMNS = ("full_name", "mailing_address", "phone", "birth_date", "email", "homepage")

# The generator each exported contact column came from.
CONTACT_METHODS = {"full_name": "name", "mailing_address": "address", "phone": "phone_number",
                   "birth_date": "date", "email": "email", "homepage": "url"}


def contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "contact_rows")


def unpivot(df: DataFrame, ids: list[str], columns=CONTACT_COLUMNS) -> DataFrame:
    """``(ids..., column_name, value)``: one row per cell of the named columns."""
    return df.unpivot(ids, list(columns), "column_name", "value")


def _stack(df: DataFrame, ids: list[str], per_column: dict[str, list[Column]], names: list[str]) -> DataFrame:
    """Turn one wide aggregate row per id into one row per (id, column)."""
    structs = [F.struct(F.lit(c).alias("column_name"), *[e.alias(n) for e, n in zip(exprs, names)])
               for c, exprs in per_column.items()]
    return df.select(*ids, F.explode(F.array(*structs)).alias("s")).select(*ids, "s.*")


# ---------------------------------------------------------------- null rates

NULL_RATE_AUDIT_SQL = """
WITH cells AS (
  SELECT spec_id, 'full_name' AS column_name, full_name AS value FROM contact_rows
  UNION ALL SELECT spec_id, 'mailing_address', mailing_address FROM contact_rows
  UNION ALL SELECT spec_id, 'phone', phone FROM contact_rows
  UNION ALL SELECT spec_id, 'birth_date', birth_date FROM contact_rows
  UNION ALL SELECT spec_id, 'email', email FROM contact_rows
  UNION ALL SELECT spec_id, 'homepage', homepage FROM contact_rows
)
SELECT spec_id, column_name, count(*) AS rows,
       count(*) FILTER (WHERE value IS NULL) AS nulls,
       count(*) FILTER (WHERE value IS NULL) / count(*) AS null_rate
FROM cells GROUP BY spec_id, column_name
"""


def null_rate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null share of each exported column per spec (empty strings are not null)."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [
        F.sum(F.col(c).isNull().cast("long")).alias(f"n_{c}") for c in CONTACT_COLUMNS]
    wide = contacts(spark, data_dir).groupBy("spec_id").agg(*aggs)
    per = {c: [F.col("rows"), F.col(f"n_{c}")] for c in CONTACT_COLUMNS}
    out = _stack(wide, ["spec_id"], per, ["rows", "nulls"])
    return out.select("spec_id", "column_name", "rows", "nulls", (F.col("nulls") / F.col("rows")).alias("null_rate"))


# ---------------------------------------------------------------- shapes

PHONE_SHAPE = r"^[0-9 +\-.()x]*\z"
EMAIL_SHAPE = r"^[a-z0-9._]+@[a-z0-9.-]+\z"
URL_SHAPE = r"^https?://[^/ ]+/[^ ]*\z"


def real_date(s: Column) -> Column:
    """The date of a ``yyyy-MM-dd`` or ``dd/MM/yyyy`` text, null unless it is a real date."""
    iso = F.when(s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.call_function("try_to_date", s, F.lit("yyyy-MM-dd")))
    dmy = F.when(s.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.call_function("try_to_date", s, F.lit("dd/MM/yyyy")))
    return F.coalesce(iso, dmy)


def violates(column: str, v: Column) -> Column:
    """True when a non-null value lacks the shape its generator promises."""
    if column == "full_name":
        return v.rlike(r"^\s|\s$")
    if column == "mailing_address":
        return v.contains("\n") | v.contains("\r")
    if column == "phone":
        return (F.length(F.regexp_replace(v, "[^0-9]", "")) < 7) | ~v.rlike(PHONE_SHAPE)
    if column == "birth_date":
        return real_date(v).isNull()
    if column == "email":
        return ~v.rlike(EMAIL_SHAPE)
    if column == "homepage":
        return ~v.rlike(URL_SHAPE)
    raise ValueError(column)


SHAPE_AUDIT_SQL = r"""
WITH cells AS (
  UNPIVOT (SELECT full_name, mailing_address, phone, birth_date, email, homepage FROM contact_rows)
  ON full_name, mailing_address, phone, birth_date, email, homepage INTO NAME column_name VALUE value
)
SELECT column_name, count(*) AS checked,
       count(*) FILTER (WHERE CASE column_name
         WHEN 'full_name' THEN regexp_matches(value, '^\s|\s$')
         WHEN 'mailing_address' THEN value LIKE '%' || chr(10) || '%' OR value LIKE '%' || chr(13) || '%'
         WHEN 'phone' THEN length(regexp_replace(value, '[^0-9]', '', 'g')) < 7
                            OR NOT regexp_full_match(value, '[0-9 +\-.()x]*')
         WHEN 'birth_date' THEN coalesce(
              CASE WHEN regexp_full_match(value, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(value, '%Y-%m-%d') END,
              CASE WHEN regexp_full_match(value, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(value, '%d/%m/%Y') END
            ) IS NULL
         WHEN 'email' THEN NOT regexp_full_match(value, '[a-z0-9._]+@[a-z0-9.-]+')
         WHEN 'homepage' THEN NOT regexp_full_match(value, 'https?://[^/ ]+/[^ ]*')
       END) AS violations
FROM cells
GROUP BY column_name
"""


def shape_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: non-null cells checked and those without their generator's shape."""
    df = contacts(spark, data_dir)
    aggs = []
    for c in CONTACT_COLUMNS:
        v = F.col(c)
        aggs.append(F.count(v).alias(f"k_{c}"))
        aggs.append(F.sum(F.when(v.isNotNull() & violates(c, v), 1).otherwise(0)).cast("long").alias(f"v_{c}"))
    wide = df.agg(*aggs)
    per = {c: [F.col(f"k_{c}"), F.col(f"v_{c}")] for c in CONTACT_COLUMNS}
    return _stack(wide, [], per, ["checked", "violations"])


# ---------------------------------------------------------------- copies

DUPLICATE_CONTACT_ROWS_SQL = """
SELECT min(row_id) AS first_row_id, count(*) AS copies, count(DISTINCT run_id) AS runs
FROM contact_rows
GROUP BY full_name, mailing_address, phone, birth_date, email, homepage
HAVING count(*) >= 2
"""


def duplicate_contact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of rows whose six values are equal (null equals null, exact comparison).

    The distinct run count is planned by Spark as two aggregations: first on
    (values, run_id), then on the values, so even one very large group of
    copies is spread over many tasks before its final row is formed.
    """
    return (contacts(spark, data_dir).groupBy(*CONTACT_COLUMNS)
            .agg(F.min("row_id").alias("first_row_id"), F.count(F.lit(1)).alias("copies"),
                 F.countDistinct("run_id").alias("runs"))
            .filter("copies >= 2").select("first_row_id", "copies", "runs"))


# ---------------------------------------------------------------- domains

EMAIL_DOMAIN_COUNTS_SQL = """
WITH d AS (
  SELECT lower(trim(split_part(email, '@', -1))) AS domain
  FROM contact_rows WHERE email IS NOT NULL AND contains(email, '@')
)
SELECT domain, count(*) AS emails, count(*) / (SELECT count(*) FROM d) AS share
FROM d GROUP BY domain
"""


def with_total_share(counts: DataFrame, count_col: str, share_col: str) -> DataFrame:
    """Add ``count / sum(count)``; the one-row total is joined by a broadcast equi-join."""
    total = counts.agg(F.sum(count_col).alias("_total")).withColumn("_k", F.lit(0))
    return (counts.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
            .withColumn(share_col, F.col(count_col) / F.col("_total")).drop("_k", "_total"))


def email_domain_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported email addresses per domain (text after the last '@', trimmed, lower case)."""
    e = F.col("email")
    domains = (contacts(spark, data_dir).filter(e.isNotNull() & e.contains("@"))
               .select(F.lower(F.trim(F.substring_index(e, "@", -1))).alias("domain")))
    counts = domains.groupBy("domain").agg(F.count(F.lit(1)).alias("emails"))
    return with_total_share(counts, "emails", "share")


# ---------------------------------------------------------------- birth years

BIRTH_YEAR_HISTOGRAM_SQL = """
WITH t AS (SELECT trim(birth_date) AS b FROM contact_rows)
SELECT year(coalesce(
         CASE WHEN regexp_full_match(b, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(b, '%Y-%m-%d') END,
         CASE WHEN regexp_full_match(b, '[0-9]{2}/[0-9]{2}/[0-9]{4}') THEN try_strptime(b, '%d/%m/%Y') END
       ))::INTEGER AS year,
       count(*) AS rows
FROM t GROUP BY 1
"""


def birth_year_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per birth year, reading ``yyyy-MM-dd`` and ``dd/MM/yyyy``; null year for the rest."""
    year = F.year(real_date(F.trim(F.col("birth_date")))).cast("int")
    return contacts(spark, data_dir).groupBy(year.alias("year")).agg(F.count(F.lit(1)).alias("rows"))


# ---------------------------------------------------------------- profiles

CONTACT_PROFILE_SQL = """
WITH cells AS (
  FROM (SELECT full_name, mailing_address, phone, birth_date, email, homepage FROM contact_rows)
  UNPIVOT INCLUDE NULLS (value FOR column_name IN (full_name, mailing_address, phone, birth_date, email, homepage))
)
SELECT column_name, count(value) AS non_null, count(DISTINCT value) AS distinct_values,
       min(length(value))::INTEGER AS min_len, max(length(value))::INTEGER AS max_len,
       avg(length(value)) AS avg_len
FROM cells GROUP BY column_name
"""


def contact_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column: non-null cells, exact distinct values and length range in code points.

    Cells are unpivoted and grouped on (column, value) first, so the exact
    distinct count never gathers one column's values into one task. A column
    that is null throughout has counts of 0 and no lengths.
    """
    cells = unpivot(contacts(spark, data_dir).select(*CONTACT_COLUMNS), [])
    per_value = cells.groupBy("column_name", "value").agg(F.count("value").alias("n"))
    length = F.length("value")
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("non_null"), F.count("value").alias("distinct_values"),
        F.min(length).cast("int").alias("min_len"), F.max(length).cast("int").alias("max_len"),
        F.try_divide(F.sum(length * F.col("n")), F.sum("n")).alias("avg_len"))


def approx_distinct_contacts(spark: SparkSession, data_dir: str, bits: int = 14) -> DataFrame:
    """Estimated distinct non-null values per column (HyperLogLog sketches, about 1% error)."""
    wide = contacts(spark, data_dir).agg(
        *[F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, bits)), F.lit(0)).alias(c) for c in CONTACT_COLUMNS])
    per = {c: [F.col(c)] for c in CONTACT_COLUMNS}
    return _stack(wide, [], per, ["approx_distinct"])


# ---------------------------------------------------------------- stand-ins

KEY_MASK = (1 << 62) - 1
#: A stand-in equals its original about once in thousands of draws, so so many in a row never do.
MOST_REDRAWS = 20


def value_key(v: str, salt: int | str = 0) -> str:
    """SQL of a non-negative long key derived from the SQL of a value (equal values give equal keys)."""
    return f"(xxhash64({salt}, {v}) & {KEY_MASK}L)"


def stand_in(column: str, v: str, salt: int | str = 0, seed: int = 42, locale: str | None = None) -> str:
    """SQL of a generated value of the column's kind that depends only on seed, column, ``salt`` and ``v``."""
    return value_sql(CONTACT_METHODS[column], column, value_key(v, salt), locale, seed)


def other_than(column: str, v: str, first: str, seed: int = 42, locale: str | None = None) -> str:
    """SQL of ``first``, or where it equals the original ``v`` of the next stand-in that doesn't; null stays null.

    Later stand-ins are computed only on rows that need them.
    """
    later = f"IF(found = {v}, {stand_in(column, v, 'salt', seed, locale)}, found)"
    return (f"CASE WHEN {v} IS NULL THEN NULL WHEN {first} <> {v} THEN {first} "
            f"ELSE aggregate(sequence(1, {MOST_REDRAWS}), {first}, (found, salt) -> {later}) END")


def pseudonymize_contacts(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Personal columns replaced by consistent generated stand-ins (map-only, no shuffle)."""
    df = contacts(spark, data_dir).select("row_id", *[F.col(c).alias(f"_old_{c}") for c in CONTACT_COLUMNS])
    df = df.withColumns({f"_key_{c}": F.expr(value_key(f"_old_{c}")) for c in CONTACT_COLUMNS})
    df = with_cells(df, [(f"_key_{c}", ColumnSpec(c, CONTACT_METHODS[c])) for c in CONTACT_COLUMNS], DEFAULT_LOCALE, seed)
    return df.select("row_id", *[F.expr(other_than(c, f"_old_{c}", c, seed)).alias(c) for c in CONTACT_COLUMNS])

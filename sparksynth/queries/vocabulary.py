"""Generation queries that need more than one projection: collision-free emails,
popularity-weighted names and a check that values ignore partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparksynth.functions.draw import draw_expr, tag_words_expr
from sparksynth.plans.generate import value_sql, with_generated
from sparksynth.queries.contacts import KEY_MASK
from sparksynth.session import kept, table

KEY = "c_custkey"


def email_draw(key: str, r: int, seed: int, locale: str | None) -> Column:
    """The email of redraw round ``r`` for the key column ``key``; round 0 draws for the key itself."""
    return F.expr(value_sql("email", "email", f"bigint({key})" if r == 0 else f"(xxhash64({r}, bigint({key})) & {KEY_MASK}L)", locale, seed))


def unique_emails(keys: DataFrame, key: str = KEY, seed: int = 42, locale: str | None = None) -> DataFrame:
    """``(key, email)`` with all emails distinct ignoring case.

    Round 0 draws every key's usual email. In each round a drawn address goes to the smallest
    key that drew it, and every other key draws again in the next round. Round r adds an
    underscore and r digits to the user part, so addresses of different rounds never meet and
    each round has ten times the room of the one before: the loop ends for any number of keys.
    """
    k = F.col(key).cast("long")
    pending, accepted, r = kept(keys.select(k.alias(key)).distinct(), "pending"), None, 0
    while accepted is None or not pending.isEmpty():
        email = email_draw(key, r, seed, locale)
        if r:
            number = F.lpad(F.pmod(F.xxhash64(F.lit(seed), F.lit(r), key), F.lit(10 ** min(r, 18))).cast("string"), r, "0")
            email = F.concat(F.substring_index(email, "@", 1), F.lit("_"), number, F.lit("@"), F.substring_index(email, "@", -1))
        drawn = kept(pending.select(key, email.alias("email")), "drawn")
        winners = drawn.groupBy(F.lower("email")).agg(F.min(F.struct(key, "email")).alias("w")).select("w.*")
        winners = kept(winners, "winners")
        accepted = winners if accepted is None else accepted.unionByName(winners)
        pending = kept(pending.join(winners.select(key), key, "left_anti"), "pending")
        r += 1
    return accepted


def unique_emails_iterative(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """One email per customer, distinct ignoring case; keys with a unique first draw keep it."""
    keys = table(spark, data_dir, "customer").select(KEY)
    return unique_emails(keys, KEY, seed).select(KEY, "email")


# ---------------------------------------------------------------- weighted names

BUCKETS_PER_WORD = 4


def weighted_pick(keys: DataFrame, key: str, words: DataFrame, seed: int, tag: str) -> DataFrame:
    """For every key and every locale of ``words`` (locale, value, weight > 0), one value drawn
    with probability weight / total weight of its locale.

    Each locale's words get cumulative intervals over [0, total); a key's draw is
    a point in that range. Words are spread over equal-width buckets so the
    point finds its word by an equi-join on (locale, bucket) and one interval
    test, never by pairing a key with every word.
    """
    w = Window.partitionBy("locale").orderBy("word_id")
    lw = (words.filter(F.col("weight") > 0)
          .withColumn("hi", F.sum("weight").over(w.rowsBetween(Window.unboundedPreceding, 0)))
          .withColumn("lo", F.lag("hi", 1, 0.0).over(w)))
    totals = lw.groupBy("locale").agg(F.max("hi").alias("total"), F.count(F.lit(1)).alias("n_words"))
    lw = lw.join(totals, "locale").withColumn("nb", F.col("n_words") * BUCKETS_PER_WORD)
    bucket = lambda x: F.least(F.floor(x / F.col("total") * F.col("nb")), F.col("nb") - 1).cast("long")
    intervals = lw.select("locale", "value", "lo", "hi",
                          F.explode(F.sequence(bucket(F.col("lo")), bucket(F.col("hi")))).alias("b"))
    resolution = 1 << 30
    # The locales of the vocabulary: a short list, one fan-out row per key and locale.
    locales = [r.locale for r in totals.select("locale").collect()]
    k1, k2 = tag_words_expr(F.lit(seed), F.lit(tag), F.col("locale"))
    u = draw_expr(F.col(key).cast("long"), k1, k2, resolution)
    per_locale = totals.join(lw.select("locale", "nb").distinct(), "locale")
    pts = (keys.select(key, F.explode(F.array(*[F.lit(x) for x in locales])).alias("locale"))
           .join(F.broadcast(per_locale), "locale")
           .withColumn("x", u / F.lit(float(resolution)) * F.col("total")))
    pts = pts.withColumn("b", bucket(F.col("x")))
    hit = pts.join(intervals, ["locale", "b"]).filter((F.col("lo") <= F.col("x")) & (F.col("x") < F.col("hi")))
    return hit.select(key, "locale", "value")


def weighted_vocab_names(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """For each locale, one given name per customer drawn by the vocabulary's popularity weights."""
    keys = table(spark, data_dir, "customer").select(KEY)
    words = table(spark, data_dir, "locale_words").filter(F.col("kind") == "given_name")
    picked = weighted_pick(keys, KEY, words.select("word_id", "locale", "value", "weight"), seed, "given_name")
    return picked.select(KEY, "locale", F.col("value").alias("given_name"))


# ---------------------------------------------------------------- partition invariance

CHECK_COLUMNS = [("full_name", "name"), ("mailing_address", "address"), ("phone", "phone_number"),
                 ("birth_date", "date"), ("email", "email"), ("homepage", "url")]


def partition_invariance_check(spark: SparkSession, data_dir: str, seed: int = 42,
                               partitions: tuple[int, int] | None = None) -> DataFrame:
    """Generated columns compared key by key between two layouts: different partition
    counts (keys shuffled randomly) and reversed column order. One row per column with
    the keys compared and the values that differ (null-safe); all differences should be 0."""
    cores = spark.sparkContext.defaultParallelism
    partitions = partitions or (cores, 3 * cores + 1)
    keys = table(spark, data_dir, "customer").select(KEY)
    a = with_generated(keys.repartition(partitions[0]), KEY, CHECK_COLUMNS, None, seed)
    b = with_generated(keys.repartition(partitions[1], F.rand(seed)), KEY, list(reversed(CHECK_COLUMNS)), None, seed)
    names = [c for c, _ in CHECK_COLUMNS]
    j = a.alias("a").join(b.alias("b"), KEY, "full_outer")
    aggs = [F.count(F.lit(1)).alias("keys")]
    for c in names:
        aggs.append(F.sum((~F.col(f"a.{c}").eqNullSafe(F.col(f"b.{c}"))).cast("long")).alias(c))
    wide = j.agg(*aggs)
    stacked = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("differences"))
                                  for c in names]))
    return wide.select("keys", stacked.alias("s")).select(
        "s.column_name", "keys", "s.differences",
        F.lit(f"{partitions[0]} vs {partitions[1]} partitions, column order reversed").alias("layouts"))

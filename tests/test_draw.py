from pyspark.sql import functions as F

from sparksynth.functions.draw import draw_expr, draw_python, tag_words


def test_draw_vector_is_fixed(spark):
    k1, k2 = tag_words(42, "Email ID", "null")
    df = spark.range(0, 5).select(draw_expr(F.col("id"), F.lit(k1), F.lit(k2), 10000).alias("d"))
    assert [r.d for r in df.orderBy("id").collect()] == [2712, 806, 2739, 6821, 4247]


def test_draw_matches_python_for_large_keys(spark):
    k1, k2 = tag_words(7, "c", "t")
    keys = [0, 1, 2**32 - 1, 2**32, 2**32 + 5, 2**53 + 3, 2**62 + 11]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    got = {r.k: r.d for r in df.select("k", draw_expr(F.col("k"), F.lit(k1), F.lit(k2), 1000003).alias("d")).collect()}
    assert got == {k: draw_python(k, k1, k2, 1000003) for k in keys}


def test_draw_does_not_depend_on_partitioning(spark):
    k1, k2 = tag_words(1, "x", "y")
    a = spark.range(0, 2000, 1, 1).select("id", draw_expr(F.col("id"), F.lit(k1), F.lit(k2), 97).alias("d"))
    b = spark.range(0, 2000, 1, 7).select("id", draw_expr(F.col("id"), F.lit(k1), F.lit(k2), 97).alias("d"))
    assert a.exceptAll(b).count() == 0


def test_draw_is_roughly_uniform(spark):
    k1, k2 = tag_words(42, "u", "t")
    counts = (spark.range(0, 100000).select(draw_expr(F.col("id"), F.lit(k1), F.lit(k2), 10).alias("d"))
              .groupBy("d").count().collect())
    assert sorted(r.d for r in counts) == list(range(10))
    # binomial sd for p=0.1, n=1e5 is ~95; allow 5 sd
    assert all(abs(r["count"] - 10000) < 475 for r in counts)

"""Exported files loaded into one table, and the copy of tables for testers."""

from pyspark.sql import functions as F

from sparksynth.queries import copies
from sparksynth.session import kept, new_folder, table
from sparksynth.sources import exports as cells
from sparksynth.sources import load

# Made up for the test: one file of each kind, and broken ones.
FILES = [
    (1, "csv", 'Full Name,City\r\nAnn,"a\r\nb"\r\n,\r\n'),
    (2, "JSON", '[{"City": "x", "Age": 3}, {"Full Name": null}]'),
    (3, "xml", '<root><item type="dict"><Full_Name type="str">B</Full_Name><City type="null"></City></item></root>'),
    (4, "csv", "City\r\n"),
    (5, "csv", 'City\r\n"open'),
    (6, "csv", "A b,a_b\r\n1,2\r\n"),
    (7, "json", '[{"a": 1, "a": 2}]'),
    (8, "parquet", "x"),
    (9, "csv", None),
    (10, "csv", 'City\r\n""\r\nx\r\n'),
    (11, "csv", "a,b\r\n1\r\n"),
]


def _files(spark, rows):
    return spark.createDataFrame(rows, "file_id long, format string, content string")


def test_load_keeps_rows_and_turns_down_bad_files(spark):
    folder = new_folder(spark, "loads")
    load.load_files(_files(spark, FILES), folder)
    log = {r.file_id: r for r in load.load_log(spark, folder).collect()}
    assert {i for i, r in log.items() if r.reason} == {5, 6, 7, 8, 9, 11}
    assert log[1].column_names == ["city", "full_name"] and log[4].column_names == ["city"]
    rows = load.loaded_table(spark, folder)
    assert set(rows.columns) == {"file_id", "row_no", "full_name", "city", "age"}
    assert {tuple(r) for r in rows.select("file_id", "row_no", "full_name", "city", "age").collect()} == {
        (1, 1, "Ann", "a\r\nb", None), (1, 2, None, None, None), (2, 1, None, "x", "3"), (2, 2, None, None, None),
        (3, 1, "B", None, None), (10, 1, None, None, None), (10, 2, None, "x", None)}


def test_long_fields_blank_lines_and_key_names_load(spark):
    # Made up: a field of 200,000 characters, a blank line in a file of one column, and columns named like the table's keys.
    rows = [(1, "csv", "a\r\n" + "x" * 200_000 + "\r\n"), (2, "csv", "a\r\n\r\nb\r\n"), (3, "json", '[{"file_id": "7", "row no": "8"}]')]
    folder = new_folder(spark, "loads")
    load.load_files(_files(spark, rows), folder)
    assert load.load_log(spark, folder).filter("reason IS NOT NULL").isEmpty()
    got = load.loaded_table(spark, folder)
    assert sorted((r.file_id, r.row_no, len(r.a or ""), r["own file_id"], r["own row_no"]) for r in got.collect()) == [
        (1, 1, 200_000, None, None), (2, 1, 0, None, None), (2, 2, 1, None, None), (3, 1, 0, "7", "8")]
    read = cells.parse_files(_files(spark, rows))
    assert {(r.file_id, r.row_no) for r in cells.cells(read).collect()} == {(r.file_id, r.row_no) for r in got.collect()}


def test_load_in_batches_gives_the_same(spark):
    once, parts = new_folder(spark, "loads"), new_folder(spark, "loads")
    load.load_files(_files(spark, FILES), once)
    for part in (FILES[6:], FILES[:3], FILES, FILES + FILES[:2]):
        load.load_files(_files(spark, part), parts)
    for read in (load.load_log, load.loaded_table):
        a, b = read(spark, once), read(spark, parts)
        assert set(a.columns) == set(b.columns) and a.count() == b.count()
        assert a.exceptAll(b.select(*a.columns)).isEmpty()


def test_copy_gives_the_same_figures(spark, odd):
    folder = new_folder(spark, "copy")
    found = copies.test_database_copy(spark, odd, folder).cache()
    n = table(spark, odd, "customer").filter("c_custkey is not null").select("c_custkey").distinct().count()
    assert found.count() == n == found.select("copy_key").distinct().count()
    assert found.filter("copy_key = c_custkey").isEmpty()
    want = copies.customer_figures(spark, odd).toDF("c_custkey", "orders", "price", "lines")
    different = found.join(want, "c_custkey", "left").filter(
        "n_orders <> coalesce(orders, 0) or n_lines <> coalesce(lines, 0) or abs(coalesce(total_price - price, 0)) > 0.01"
        " or (total_price is null) <> (price is null)")
    assert different.isEmpty()
    for name in ("customer", "orders", "lineitem"):
        a, b = table(spark, odd, name), table(spark, folder, name)
        assert a.schema == b.schema and a.count() == b.count()
        rest = [c for c in a.columns if c not in ("c_custkey", "c_name", "o_custkey", "o_orderkey", "l_orderkey")]
        assert a.select(*rest).exceptAll(b.select(*rest)).isEmpty()


def test_other_keys_are_one_to_one(spark):
    keys = spark.range(-3000, 3000).union(spark.createDataFrame([(2**63 - 1,), (-2**63,), (None,)], "id long"))
    # Stored in between: Spark would put the first keys' expression into the second one's at every mention.
    other = kept(keys.withColumn("other", copies.other_key(F.col("id"), 1, "x")), "other")
    other = kept(other.withColumn("back", copies.other_key(F.col("other"), 1, "x")), "back")
    assert other.filter("id <=> back and not (id <=> other and id is not null)").count() == 6003
    assert other.select("other").distinct().count() == 6003

"""The key of stored results follows the files of the tables."""

from threadline.sources.stored import table_state


def test_state_changes_with_the_files(spark, tmp_path):
    folder = str(tmp_path)
    spark.range(5).write.parquet(f"{folder}/tweets.parquet")
    spark.range(3).write.parquet(f"{folder}/taxonomy.parquet")
    before = table_state(spark, folder, ["tweets", "taxonomy"])
    assert before == table_state(spark, folder, ["tweets", "taxonomy"]) != table_state(spark, folder, ["tweets"])
    spark.range(1).write.mode("append").parquet(f"{folder}/tweets.parquet")
    assert table_state(spark, folder, ["tweets", "taxonomy"]) != before

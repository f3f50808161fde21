"""Merging of small files: the packing laws, and real files of a table."""

import glob
import os
import random
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tessera import workspace
from tessera.operators import compaction
from tessera.plans import table_upkeep


@pytest.mark.parametrize("seed", range(20))
def test_new_files_are_full_enough(seed):
    rng = random.Random(seed)
    sizes = [rng.choice([0, 1, 5, 30, 49, 50, 51, 74]) for _ in range(rng.randrange(60))]
    held = defaultdict(int)
    for size, number in zip(sizes, compaction.pack(sizes, 100)):
        held[number] += size
    assert all(s <= 100 for s in held.values()) and all(a + b > 100 for a, b in combinations(held.values(), 2))


def test_plan_of_the_members_table(spark, data_dir):
    for folder in ("sf0.01", "odd"):
        root = os.path.join(data_dir, folder)
        rows = table_upkeep.small_file_plan_of_members(spark, root).collect()
        files = spark.read.parquet(f"{root}/data_files.parquet").where("table_name = 'members' and file_size_bytes < 201326592")
        version = table_upkeep.versions.current_version(spark.read.parquet(f"{root}/table_commits.parquet"), "members")
        assert {r.file_path for r in rows} == {r.file_path for r in files.where(F.col("version") == version).collect()}
        held = defaultdict(int)
        for r in rows:
            held[r.partition_value, r.new_file] += r.file_size_bytes
        by = defaultdict(list)
        for (part, _), size in held.items():
            by[part].append(size)
        assert len(rows) == len({r.file_path for r in rows}) and max(held.values()) <= 268435456
        assert all(len(s) < 2 or sum(sorted(s)[:2]) > 268435456 for s in by.values())


def test_small_files_merge_and_large_ones_stay(spark):
    area = workspace.new_area(spark, "files")
    inventory = []
    for part, rows in (("A", 10), ("A", 20), ("A", 5000), ("B", 3), ("B", 3), (None, 7)):
        path = f"{area}/data/{len(inventory)}"
        spark.range(rows).select("id", F.lit(part).cast("string").alias("part"), F.rand(1).alias("noise")).coalesce(1).write.parquet(path)
        file = glob.glob(f"{path}/*.parquet")[0]
        inventory.append((f"file://{file}", "t", 4, part, os.path.getsize(file), rows))
    files = spark.createDataFrame(
        inventory, "file_path string, table_name string, version bigint, partition_value string, file_size_bytes bigint, record_count bigint"
    ).withColumn("added_at", F.localtimestamp())
    plan = compaction.small_file_plan(files, "t", 4, target_bytes=20_000)
    after = compaction.merge_small_files(spark, files, plan, "t", 4, f"{area}/new").collect()
    assert sorted((str(r.partition_value), r.record_count, r.version) for r in after) == [("A", 30, 5), ("A", 5000, 5), ("B", 6, 5), ("None", 7, 5)]
    assert {inventory[2][0], inventory[5][0]} == {r.file_path for r in after} & {i[0] for i in inventory}
    old, new = (spark.read.schema("id bigint, part string, noise double").parquet(*paths) for paths in ([i[0] for i in inventory], [r.file_path for r in after]))
    assert old.exceptAll(new).isEmpty() and new.exceptAll(old).isEmpty()
    none = compaction.merge_small_files(spark, files, plan.where("false"), "t", 4, f"{area}/none")
    assert {r.file_path for r in none.collect()} == {i[0] for i in inventory}

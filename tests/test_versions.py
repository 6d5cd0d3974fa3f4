"""Rows that are stored again and again: the newest version is read, from few folders, also after writes that were cut off."""

import os
import random

from timefeat.streaming import versions

SCHEMA = "key string, tile int, value int"


def test_newest_version_of_every_row_from_few_folders(spark, scratch):
    draw, path, expected = random.Random(2), f"{scratch}/rows", {}
    for n in range(30):
        new = {(draw.choice(["a", "b", None]), draw.randint(0, 9)): draw.choice([n, None]) for _ in range(4)}
        expected |= new
        versions.write(spark.createDataFrame([(*k, v) for k, v in new.items()], SCHEMA).coalesce(1), path, ["key", "tile"], fan_in=3)
        if n == 11:  # a merge and a write that did not finish
            os.makedirs(f"{path}/3-0-11-cut")
            os.makedirs(f"{path}/0-12-12-cut")
    found = versions.current_rows(spark, path, ["key", "tile"])
    assert {(r.key, r.tile): r.value for r in found.collect()} == expected
    read = {os.path.dirname(f) for f in found.inputFiles()}
    assert len(read) <= 2 * 4 and len(os.listdir(path)) > 30


def test_write_without_rows(spark, scratch):
    none = spark.createDataFrame([], SCHEMA)
    versions.write(none, f"{scratch}/rows", ["key", "tile"], fan_in=2)
    assert versions.current_rows(spark, f"{scratch}/rows", ["key", "tile"]).count() == 0
    versions.write(none, f"{scratch}/rows", ["key", "tile"], fan_in=2)
    assert versions.current_rows(spark, f"{scratch}/rows", ["key", "tile"]).count() == 0

"""Per-tile text files whose columns differ."""

from __future__ import annotations

from pyspark.sql.types import DoubleType, LongType, StringType, StructType

from sylvan.sources.tile_files import read_tile_files

SCHEMA = StructType().add("HEXID", StringType()).add("GRID", StringType()).add("nTrees", LongType()).add("P95_HT", DoubleType())


def write(folder, files):
    for name, lines in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_text("\n".join(lines) + "\n")


def test_columns_meet_by_name_and_broken_lines_are_set_aside(spark, tmp_path):
    """Made-up files: another order, a missing and an extra column, odd keys, and damaged lines."""
    write(tmp_path / "files", {
        "GRID=007/a.csv": ["HEXID,nTrees,P95_HT", "001,5,1.5", '" a ""b"", c",,NaN', "1,2", "2,x,1.0"],
        "GRID=007/b.csv": ["HEXID,nTrees,P95_HT", "002,6,2.5"],
        "GRID=g 1/a.csv": ["note,nTrees,HEXID", "kept out,7,3", "a,b,c,d", '"x,1",8.5,4'],
        "GRID=empty/a.csv": ["HEXID,nTrees"],
    })
    table, broken = read_tile_files(spark, str(tmp_path / "files"), SCHEMA, str(tmp_path / "stored"))
    assert [(f.name, f.dataType) for f in table.schema] == [(f.name, f.dataType) for f in SCHEMA]
    assert sorted(map(str, map(tuple, table.collect()))) == sorted(map(str, [
        ("001", "007", 5, 1.5), (' a "b", c', "007", None, float("nan")), ("002", "007", 6, 2.5), ("3", "g 1", 7, None)]))
    assert sorted(map(tuple, broken.collect())) == [
        ("007", "1,2", "not 3 fields"), ("007", "2,x,1.0", "nTrees is no bigint"),
        ("g 1", '"x,1",8.5,4', "nTrees is no bigint"), ("g 1", "a,b,c,d", "not 3 fields")]

import zlib
from pathlib import Path
from types import SimpleNamespace

import pytest

from millrace.plans.ingest import import_files, load_text_files
from millrace.session import create_small_dataframe
from millrace.sources.delimited import read_delimited
from millrace.sources.lines import read_lines
from millrace.storage.scratch import create_scratch_dir
from millrace.storage.warehouse import Warehouse
from tests.support import assert_rows_equal, to_line_rows, write_text_files

FILES = {
    "pages/part-0": ["a,1", "", "é"],
    "pages/part-1": ["b,2"],
    "visits/deep/a b+c%41, [x]": ["  kept  ", "  kept  "],
}
FILE_SIZES = [
    ("pages/part-0", 3, 5),
    ("pages/part-1", 1, 3),
    ("visits/deep/a b+c%41, [x]", 2, 16),
]


def _write_in_format(spark, base_dir: Path, source_format: str) -> str:
    for index, (name, lines) in enumerate(FILES.items()):
        path = base_dir / "source" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        content = "".join(f"{line}\n" for line in lines).encode()
        if source_format == "text":
            path.write_bytes(content)
        elif source_format == "text-deflate":
            Path(f"{path}.deflate").write_bytes(zlib.compress(content))
        else:
            codec = (
                "org.apache.hadoop.io.compress.SnappyCodec"
                if "snappy" in source_format
                else None
            )
            records = spark.sparkContext.parallelize(
                [(bytearray(), line) for line in lines], 1
            )
            records.saveAsSequenceFile(str(base_dir / str(index)), codec)
            path.write_bytes((base_dir / str(index) / "part-00000").read_bytes())
    return str(base_dir / "source")


@pytest.mark.parametrize(
    "source_format", ["text", "text-deflate", "sequence", "sequence-snappy"]
)
def test_every_format_imports_the_same_lines(spark, tmp_path, source_format):
    source_dir = _write_in_format(spark, tmp_path, source_format)
    sizes = import_files(spark, source_dir, str(tmp_path / "out"), source_format)
    assert_rows_equal(sizes, [(source_format, *size) for size in FILE_SIZES])
    imported = Warehouse(spark, str(tmp_path / "out")).read(f"imported_{source_format}")
    assert_rows_equal(imported.drop("data_set"), to_line_rows(FILES))


def test_import_supports_filters_and_is_idempotent(spark, tmp_path):
    source_dir = write_text_files(tmp_path / "source", FILES)
    output_dir = str(tmp_path / "out")
    first_file_only = import_files(
        spark, source_dir, output_dir, data_sets=["pages"], first_files=1
    )
    assert_rows_equal(first_file_only.drop("source_format"), FILE_SIZES[:1])
    import_files(spark, source_dir, output_dir)
    assert_rows_equal(
        import_files(spark, source_dir, output_dir, data_sets=["pages"]).drop(
            "source_format"
        ),
        FILE_SIZES,
    )


def test_unknown_format_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="unknown source format"):
        import_files(spark, str(tmp_path), source_format="avro")


def test_line_numbers_do_not_depend_on_splits(spark, tmp_path, configure):
    files = {"long": [f"line {n}" * (n % 5) for n in range(2000)], "short": ["only"]}
    source_dir = write_text_files(tmp_path, files)
    configure({"spark.sql.files.maxPartitionBytes": 2000})
    assert spark.read.text(source_dir).rdd.getNumPartitions() > 10
    assert_rows_equal(read_lines(spark, source_dir), to_line_rows(files))


def test_reload_overwrites_line_table(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    load_text_files(spark, write_text_files(tmp_path / "old", FILES), output_dir)
    reloaded = load_text_files(
        spark, write_text_files(tmp_path / "new", {"f": ["x"]}), output_dir
    )
    assert_rows_equal(reloaded, [("f", 1, "x")])


def test_delimited_files_use_schema_on_read(spark, tmp_path):
    source_dir = write_text_files(tmp_path, {"f": ["a|1|2.5", "\\N|x"]})
    df = read_delimited(
        spark, source_dir, "name string, n bigint, x double", separator="|"
    )
    assert_rows_equal(df, [("a", 1, 2.5), (None, None, None)])


def test_append_matches_columns_by_position(spark):
    warehouse = Warehouse(spark)
    warehouse.declare("t", "a string, b string")
    for _ in range(2):
        warehouse.append(
            "t",
            create_small_dataframe(spark, [("first", "second")], "b string, a string"),
        )
    assert_rows_equal(warehouse.read("t").select("a", "b"), [("first", "second")] * 2)


@pytest.mark.parametrize("name", ["", "..", "a/b", "*"])
def test_table_name_validation_prevents_path_traversal(spark, tmp_path, name):
    with pytest.raises(ValueError, match="not a valid table name"):
        Warehouse(spark, str(tmp_path)).path(name)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first = create_scratch_dir(spark)
    second = create_scratch_dir(spark)
    assert first != second
    assert first.startswith(spark.sparkContext.getCheckpointDir())

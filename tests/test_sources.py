"""Tests for file I/O and table storage. All file contents, including malformed lines, are synthetic."""

import csv
import math
from dataclasses import replace
from datetime import datetime
from itertools import product
from types import SimpleNamespace

import pytest

from riskloom.operators.coercion import RejectedRecordError
from riskloom.plans.datasets import card_clean
from riskloom.sources.batch_table import BatchTable
from riskloom.sources.csv_tables import read_csv, write_csv
from riskloom.sources.raw_folder import RawFolder
from riskloom.sources.tables import create_local_dataframe, write_table
from riskloom.workspace import scratch_folder, shared_folder
from tests.helpers import assert_same_rows, column, settings

SPECIAL_CHARACTERS = " ,\"\\\n\r\t#'\0\ufeff\u2028aé🦊"


def csv_round_trip(spark, path, records, schema) -> list[tuple]:
    write_csv(create_local_dataframe(spark, records, schema), str(path))
    return sorted(map(tuple, read_csv(spark, str(path), schema).collect()))


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(SPECIAL_CHARACTERS, repeat=length)
    ]
    records = [
        (row_id, text, text)
        for row_id, text in enumerate([*texts, " NA", "x" * 10_000])
    ]
    schema = {"row_id": "bigint", "middle": "string", "last": "string"}
    assert csv_round_trip(spark, tmp_path, records, schema) == records


def test_csv_round_trip_preserves_numbers_and_timestamps(spark, tmp_path):
    schema = {
        "row_id": "bigint",
        "number": "double",
        "time": "timestamp_ntz",
        "text": "string",
    }
    lossless_records = [
        (-(2**63), 5e-324, datetime(1, 1, 1), "a"),
        (1, 0.1 + 0.2, datetime(2025, 3, 9, 2, 30, 0, 1), "b"),
        (2, -1.7976931348623157e308, datetime(9999, 12, 31, 23, 59, 59, 999_999), "c"),
    ]
    actual = csv_round_trip(
        spark, tmp_path, [*lossless_records, (2**63 - 1, math.nan, None, "N/A")], schema
    )
    assert actual == [*lossless_records, (2**63 - 1, None, None, None)]


@pytest.mark.parametrize("write", [write_csv, write_table])
def test_write_refuses_to_overwrite_unrelated_files(spark, tmp_path, write):
    (tmp_path / "notes.txt").write_text("keep me")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write(spark.range(1), str(tmp_path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


class TestRawFolder:
    @pytest.fixture
    def raw(self, spark, tmp_path):
        contents = {
            "purchases/a.csv": '\nuser_id,source,class\r\n1,"x, ""y""",0\r\n2,short\r\n3,z,maybe\r\n',
            "purchases/b.csv": '\ufeff"class","note","user_id"\n1.0,\\,4\n',
            "cards/a.csv": "Class,Amount,Time,V2\n1,9.5,3,junk\n",
            "ranges/a.csv": "country,lower_bound_ip_address,upper_bound_ip_address\n"
            + "".join(f"c{i},{i},10.0.0.1\n" for i in range(400)),
        }
        for name, text in contents.items():
            (tmp_path / name).parent.mkdir(exist_ok=True)
            (tmp_path / name).write_bytes(text.encode())
        return RawFolder(spark, str(tmp_path))

    def test_columns_are_mapped_by_header_per_file(self, raw):
        tables = raw.tables()
        assert_same_rows(
            tables["purchases"]
            .select("row_id", "user_id", "source", "class")
            .collect(),
            [(3, 1, 'x, "y"', 0), (7, 4, None, 1)],
        )
        card = tables["cards"].select("time_s", "v1", "v2", "amount", "class").first()
        assert tuple(card) == (3.0, None, None, 9.5, 1)
        assert tables["ranges"].filter("upper_bound_ip_address IS NULL").count() == 400

    def test_quarantined_records_include_file_name_and_reason(self, raw):
        rejected = [
            (row.file_name[-5:], row.reason, row.record)
            for row in raw.load("purchases").quarantined.collect()
        ]
        assert_same_rows(
            rejected,
            [("a.csv", "malformed", "2,short"), ("a.csv", "bad_label", "3,z,maybe")],
        )
        with pytest.raises(RejectedRecordError, match="malformed: 2,short"):
            raw.load("purchases", strict=True)

    def test_explicit_path_overrides_default_and_must_exist(self, raw):
        assert column(
            raw.table("purchases", f"{raw.root}/purchases/b.csv"), "user_id"
        ) == [4]
        with pytest.raises(FileNotFoundError, match="'cards' is not at"):
            raw.table("cards", f"{raw.root}/elsewhere")

    def test_line_numbers_are_independent_of_input_splits(self, spark, raw):
        spark.conf.set("spark.sql.files.maxPartitionBytes", "500")
        try:
            lines_df = raw.lines("ranges")
            assert lines_df.rdd.getNumPartitions() > 5
            lines_by_id = {row.line_id: row.line for row in lines_df.collect()}
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert [lines_by_id[i + 2].split(",")[0] for i in range(400)] == [
            f"c{i}" for i in range(400)
        ]

    @pytest.mark.parametrize("multiline", [False, True])
    def test_no_rows_are_lost_when_split_size_changes_before_collect(
        self, spark, raw, multiline
    ):
        records_df = replace(raw, multiline=multiline).records("ranges")
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
            assert {row.row_id: row.country for row in records_df.collect()} == {
                n + 2: f"c{n}" for n in range(400)
            }

    @pytest.mark.parametrize("multiline", [False, True])
    def test_line_endings_and_bom_do_not_affect_parsing(
        self, spark, tmp_path, multiline
    ):
        for i, (bom, newline) in enumerate(product(["", "\ufeff"], ["\n", "\r\n"])):
            (tmp_path / f"{i}.csv").write_bytes(
                newline.join([f"{bom}class,source", '0,"a,b"', "1,c", ""]).encode()
            )
        expected = [(0, "a,b"), (1, "c")] * 4
        df = RawFolder(spark, "unused", multiline).table("purchases", str(tmp_path))
        assert_same_rows(df.select("class", "source").collect(), expected)
        assert_same_rows(
            read_csv(spark, str(tmp_path / "1.csv"), {"source": "string"}).collect(),
            [("a,b",), ("c",)],
        )

    def test_large_multiline_csv_is_read_into_multiple_partitions(
        self, spark, tmp_path
    ):
        sources = [f'{n} "x"' + '\r\n,\n"\n' * (n % 3) for n in range(300)]
        with open(tmp_path / "export.csv", "w", newline="") as csv_file:
            csv.writer(csv_file).writerows(
                [("source", "class"), *((source, 0) for source in sources)]
            )
        with settings(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
            df = RawFolder(spark, "unused", multiline=True).table(
                "purchases", str(tmp_path)
            )
        assert column(df, "source") == sources and df.rdd.getNumPartitions() > 5

    def test_missing_label_column_raises(self, spark, tmp_path):
        (tmp_path / "export.csv").write_text("source,Class\na,0\n")
        with pytest.raises(Exception, match="export.csv lacks the column class"):
            RawFolder(spark, "unused", multiline=True).table("purchases", str(tmp_path))

    def test_files_are_validated_against_expected_schema(self, raw):
        report_df = (
            raw.check()
            .filter("dataset = 'purchases'")
            .orderBy("file_name")
            .drop("dataset", "file_name")
        )
        assert list(map(tuple, report_df.collect())) == [
            (8, 0, 1, 1, 2),
            (9, 1, 0, 0, 1),
        ]

    def test_multiline_mode_allows_newlines_in_quoted_fields(self, spark, tmp_path):
        (tmp_path / "export.csv").write_text('class,source\n0,"two\nlines"\n1,one\n')
        df = RawFolder(spark, "unused", multiline=True).table(
            "purchases", str(tmp_path / "export.csv")
        )
        assert_same_rows(
            df.select("row_id", "source", "age").collect(),
            [(2, "two\nlines", None), (4, "one", None)],
        )


class TestBatchTable:
    @pytest.fixture
    def stored(self, spark, tmp_path):
        table = BatchTable(
            spark, str(tmp_path), {"name": "string", "n": "int"}, key=["name"]
        )
        table.commit(
            0,
            create_local_dataframe(spark, [("a", 1), ("b", 1), (None, 1)], table.types),
        )
        deletes_df = create_local_dataframe(spark, [("a", 1), ("b", 1)], table.types)
        table.commit(
            1,
            create_local_dataframe(spark, [("a", 2), (None, 2)], table.types),
            deletes_df,
        )
        return table

    def test_read_applies_upserts_and_deletes_in_batch_order(self, stored):
        assert_same_rows(stored.read().collect(), [("a", 2), (None, 2)])
        assert_same_rows(
            stored.read(before=1).collect(), [("a", 1), ("b", 1), (None, 1)]
        )
        assert stored.read(before=0).isEmpty()

    def test_commit_is_idempotent_per_batch_number(self, spark, stored):
        stored.commit(1, create_local_dataframe(spark, [("z", 9)], stored.types))
        assert_same_rows(stored.read().collect(), [("a", 2), (None, 2)])

    def test_partially_written_batch_is_ignored_and_can_be_retried(
        self, spark, stored, tmp_path
    ):
        (tmp_path / "0000000002-changes").mkdir()
        (tmp_path / "0000000002-changes" / "part-00000.parquet").write_text("cut off")
        assert (stored.read().count(), stored.next_batch_no()) == (2, 2)
        stored.commit(2, create_local_dataframe(spark, [("c", 3)], stored.types))
        assert stored.read().count() == 3

    def test_compaction_preserves_rows_and_supersedes_earlier_batches(
        self, spark, stored
    ):
        stored.compact()
        stored.commit(2, create_local_dataframe(spark, [("a", 3)], stored.types))
        assert_same_rows(stored.read().collect(), [("a", 3), (None, 2)])
        assert {path.split("/")[-2] for path in stored.read().inputFiles()} == {
            "0000000001-snapshot",
            "0000000002-changes",
        }
        assert stored.read(before=1).count() == 3


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    first = scratch_folder(spark, "test")
    second = scratch_folder(spark, "test")
    assert first != second
    assert first.startswith(f"{shared_folder(spark)}/")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_batch_table_supports_partition_pruning(spark, tmp_path):
    table = BatchTable(
        spark,
        str(tmp_path),
        {"week": "int", "n": "int"},
        sort_by=["n"],
        partition_by=["week"],
    )
    for batch_no, records in enumerate(
        [[], [(-1, 1), (2, 2)], [], [(2, 3), (None, 4)]]
    ):
        table.commit(batch_no, create_local_dataframe(spark, records, table.types))
    assert table.read(before=1).collect() == []
    assert_same_rows(table.read().collect(), [(-1, 1), (2, 2), (2, 3), (None, 4)])
    (pruned_file,) = tmp_path.glob("*/week=-1/part-*")
    pruned_file.write_text("damaged")
    assert_same_rows(table.read().filter("week = 2").collect(), [(2, 2), (2, 3)])


def test_partitioned_table_is_overwritten_unless_it_contains_unrelated_files(
    spark, tmp_path
):
    for week in (1, 2):
        df = create_local_dataframe(spark, [(7, week)], {"n": "int", "week": "int"})
        assert_same_rows(
            write_table(df, str(tmp_path), ["week"]).collect(), [(7, week)]
        )
    (tmp_path / "week=2" / "notes.txt").write_text("mine")
    with pytest.raises(FileExistsError, match="notes.txt"):
        write_table(df, str(tmp_path), ["week"])

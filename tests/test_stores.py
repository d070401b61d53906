import uuid
from datetime import date
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql.functions import assert_true, col, lit, rand
from pyspark.sql.types import StructType

from starmart.errors import LoadError, SchemaError
from starmart.session import settings
from starmart.sources import files, folder
from starmart.sources.csv_files import read_csv, write_csv
from starmart.sources.database import DatabaseStore
from starmart.sources.namespace import NamespaceStore
from tests.support import row_multiset, list_data_files, table

KEYED_SCHEMA = "k string, n bigint, month string"
DELETE_FLAG_SCHEMA = f"{KEYED_SCHEMA}, gone boolean"


@pytest.fixture(scope="module")
def database(spark) -> DatabaseStore:
    return DatabaseStore.embedded(spark)


@pytest.fixture(params=["folder", "namespace", "database"])
def any_store(request, spark, store, database):
    return {
        "folder": store,
        "namespace": NamespaceStore(spark, "stores"),
        "database": database,
    }[request.param]


@pytest.fixture
def name() -> str:
    return f"t{uuid.uuid4().hex}"


def test_replace_overwrites_rows_and_schema(spark, any_store, name):
    assert not any_store.exists(name)
    any_store.replace(name, table(spark, "a string, b bigint", [("old", 1)]))
    any_store.replace(name, table(spark, "c double", [(1.5,), (None,)]))
    assert any_store.read(name).dtypes == [("c", "double")]
    assert row_multiset(any_store.read(name)) == row_multiset([(1.5,), (None,)])


def test_reload_preserves_schema_and_matches_columns_by_name(spark, any_store, name):
    any_store.reload(
        name, table(spark, "a string, b bigint, remark string", [("old", 1, "x")])
    )
    any_store.reload(name, table(spark, "b int, a string", [(2, "new")]))
    assert any_store.read(name).dtypes == [
        ("a", "string"),
        ("b", "bigint"),
        ("remark", "string"),
    ]
    assert row_multiset(any_store.read(name)) == row_multiset([("new", 2, None)])


def test_reload_rejects_unknown_column_before_truncating(spark, any_store, name):
    any_store.reload(name, table(spark, "a string", [("kept",)]))
    with pytest.raises(SchemaError, match="surplus"):
        any_store.reload(name, table(spark, "a string, surplus int", [("new", 1)]))
    assert row_multiset(any_store.read(name)) == row_multiset([("kept",)])


def test_recreate_applies_the_declared_schema(spark, any_store, name):
    any_store.replace(name, table(spark, "other int", [(1,)]))
    df = table(spark, "total bigint, area bigint", [(7, 32)])
    any_store.recreate(name, df, StructType.fromDDL("area string, total double"))
    assert any_store.read(name).dtypes == [("area", "string"), ("total", "double")]
    assert row_multiset(any_store.read(name)) == row_multiset([("32", 7.0)])


def test_append_creates_the_table_and_matches_columns_by_name(spark, any_store, name):
    any_store.append(name, table(spark, "a string, b string", [("a1", "b1")]))
    any_store.append(
        name, table(spark, "b string, a string", [("b1", "a1"), ("b2", "")])
    )
    assert row_multiset(any_store.read(name)) == row_multiset(
        [("a1", "b1"), ("a1", "b1"), ("", "b2")]
    )
    assert any_store.read(name).filter(col("a") == "").count() == 1


def test_database_supports_long_text_reserved_names_and_nested_values(spark, database):
    long_name = "Kota \u00e9\u6570\U0001f33a, " * 10_000
    df = table(spark, "`meta.name` string, tags array<string>", [(long_name, ["a"])])
    database.replace("case", df)
    assert row_multiset(database.read("case")) == row_multiset([(long_name, '["a"]')])


def test_partitioned_jdbc_read_returns_each_row_once(
    spark, database, name, monkeypatch
):
    rows = [(number,) for number in [None, *range(-3, 50)]]
    database.replace(name, table(spark, "id bigint", rows))
    monkeypatch.setattr(database, "connections", 4)
    for result_df in (database.read(name, split_by="id"), database.read(name)):
        assert result_df.rdd.getNumPartitions() == 4
        assert row_multiset(result_df) == row_multiset(rows)


def test_exists_raises_on_database_connection_failure(spark, database, tmp_path):
    assert not database.exists("absent")
    with pytest.raises(Py4JJavaError):
        DatabaseStore(spark, {"url": f"jdbc:derby:{tmp_path / 'nowhere'}"}).exists(
            "absent"
        )


def test_database_load_detects_duplicate_writes(spark, database, name, monkeypatch):
    original_write = database._write

    def write_with_simulated_task_retry(target, rows, mode, truncate):
        original_write(target, rows, mode, truncate)
        original_write(target, rows, "append", False)

    monkeypatch.setattr(database, "_write", write_with_simulated_task_retry)
    with pytest.raises(LoadError, match="2 rows instead of 1"):
        database.replace(name, table(spark, "id bigint", [(1,)]))


@pytest.mark.parametrize("table_name", ["", "..", "../other", "a/b", ".hidden"])
def test_table_name_validation_prevents_path_traversal(spark, store, table_name):
    with pytest.raises(ValueError):
        store.replace(table_name, spark.range(1))


def test_folder_store_reads_and_reloads_externally_written_table(spark, store):
    table(spark, "a string, b bigint", [("old", 1)]).write.parquet(store.path("t"))
    assert row_multiset(store.read("t")) == row_multiset([("old", 1)])
    store.reload("t", table(spark, "b int, a string", [(2, "new")]))
    assert row_multiset(store.read("t")) == row_multiset([("new", 2)])


def test_replace_partition_leaves_other_partitions_unchanged(spark, store):
    monday = date(2022, 1, 3)
    tuesday = date(2022, 1, 4)
    store.replace_partition("t", spark.range(2), "night", monday)
    files_before = list_data_files(store.path("t"))
    store.replace_partition("t", spark.range(3), "night", tuesday)
    store.replace_partition("t", spark.range(1), "night", tuesday)
    assert row_multiset(store.read("t")) == row_multiset(
        [(0, monday), (1, monday), (0, tuesday)]
    )
    assert files_before.items() <= list_data_files(store.path("t")).items()


def test_merge_rewrites_only_affected_partitions_and_can_empty_them(spark, store):
    existing_rows = [
        ("a", 1, "01"),
        ("a", 2, "01"),
        ("b", 3, "01"),
        ("c", 4, "02"),
        ("d", 5, "03"),
    ]
    store.replace(
        "t",
        table(spark, KEYED_SCHEMA, [*existing_rows, (None, 6, None)]),
        partition_by="month",
    )
    files_before = list_data_files(store.path("t"))
    changes = [
        ("a", 9, "01", False),
        ("e", 7, "04", None),
        ("d", 0, "03", True),
        (None, 0, None, True),
    ]
    for _ in range(2):
        store.merge(
            "t",
            table(spark, DELETE_FLAG_SCHEMA, changes),
            ["k"],
            "month",
            delete_flag="gone",
        )
        assert row_multiset(store.read("t")) == row_multiset(
            [("a", 9, "01"), ("b", 3, "01"), ("c", 4, "02"), ("e", 7, "04")]
        )
    assert list_data_files(store.path("t"))["month=02"] == files_before["month=02"]


def test_delete_from_nonexistent_partition_writes_nothing(spark, store):
    store.replace(
        "t", table(spark, KEYED_SCHEMA, [("a", 1, "01")]), partition_by="month"
    )
    files_before = list_data_files(store.path("t"))
    store.merge(
        "t",
        table(spark, DELETE_FLAG_SCHEMA, [("b", 0, "02", True)]),
        ["k"],
        "month",
        "gone",
    )
    assert list_data_files(store.path("t")) == files_before


@pytest.mark.parametrize("all_written", [False, True])
def test_merge_interrupted_before_or_during_partition_swap_loses_no_data(
    spark, store, tmp_path, all_written
):
    store.replace(
        "t",
        table(spark, KEYED_SCHEMA, [("a", 1, "01"), ("b", 2, "01")]),
        partition_by="month",
    )
    # Simulate a crash: the merged rows are still in staging and the old partition may be missing.
    writer = table(
        spark, KEYED_SCHEMA, [("a", 9, "01"), ("b", 2, "01")]
    ).write.partitionBy("month")
    writer = writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", all_written
    )
    writer.parquet(f"{store.path('t')}/.spark-staging-1")
    store.save_note("t", "pending", {"partitions": ["month=01"], "leftovers": []})
    if all_written:
        Path(store.path("t"), "month=01").rename(tmp_path / "swapped out")
    with pytest.raises(LoadError, match="did not finish"):
        store.read("t")

    for change in [("c", 3, "02"), ("b", 4, "01")]:
        store.merge("t", table(spark, KEYED_SCHEMA, [change]), ["k"], "month")
    recovered_row = ("a", 9 if all_written else 1, "01")
    assert row_multiset(store.read("t")) == row_multiset(
        [recovered_row, ("b", 4, "01"), ("c", 3, "02")]
    )


def test_merge_writes_each_row_of_affected_partitions_once(spark, store, monkeypatch):
    existing_rows = [("a", 1, "01"), ("b", 2, "01"), ("c", 3, "02")]
    store.replace("t", table(spark, KEYED_SCHEMA, existing_rows), partition_by="month")
    row_counts, original_writer = [], folder._writer

    def spy_writer(rows, *args, **kwargs):
        row_counts.append(rows.count())
        return original_writer(rows, *args, **kwargs)

    monkeypatch.setattr(folder, "_writer", spy_writer)
    store.merge("t", table(spark, KEYED_SCHEMA, [("a", 9, "01")]), ["k"], "month")
    assert row_counts == [2]


@pytest.mark.parametrize("load", ["replace", "reload"])
def test_failed_load_preserves_existing_rows(spark, store, database, name, load):
    failing_df = (
        table(spark, "n string", [("junk",)])
        .repartition(1)
        .select(col("n").cast("bigint"))
    )
    for target in (store, database):
        target.replace(name, table(spark, "n bigint", [(1,)]))
        with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
            getattr(target, load)(name, failing_df)
        assert row_multiset(target.read(name)) == row_multiset([(1,)])


def test_interrupted_replace_is_unreadable_until_next_write_completes_it(
    spark, store, monkeypatch
):
    store.replace("t", table(spark, "old string", [("old",)]))
    original_move = files.move

    def move_then_interrupt(*args):
        original_move(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "move", move_then_interrupt)
        store.replace("t", spark.range(6, numPartitions=3))
    with pytest.raises(LoadError):
        store.read("t")
    store.append("t", spark.range(6, 7))
    assert row_multiset(store.read("t")) == row_multiset(spark.range(7))


def test_read_raises_after_failed_initial_load(spark, store):
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.replace("t", spark.range(1).filter(assert_true(rand() > 2).isNull()))
    with pytest.raises(LoadError):
        store.read("t")


@pytest.mark.parametrize("bad_id", [1, None])
def test_primary_key_rejects_duplicate_or_null_id(spark, database, name, bad_id):
    df = table(spark, "id bigint", [(1,), (2,)])
    database.recreate(name, df, df.schema, primary_key="id")
    with pytest.raises(Py4JJavaError, match="duplicate key|NULL value"):
        database.append(name, table(spark, "id bigint", [(bad_id,)]))
    assert row_multiset(database.read(name)) == row_multiset(df)


@pytest.mark.parametrize("product, quote", [("mysql", "`"), ("postgresql", '"')])
def test_ddl_uses_dialect_of_configured_database(spark, monkeypatch, product, quote):
    jdbc_conf = {"url": f"jdbc:{product}://db.example/mart", "connections": "24"}
    with settings(
        spark, {f"spark.starmart.jdbc.{key}": value for key, value in jdbc_conf.items()}
    ):
        jdbc_store = DatabaseStore.configured(spark)
        statements = []
    monkeypatch.setattr(jdbc_store, "replace", lambda *_: None)
    monkeypatch.setattr(jdbc_store, "execute", statements.append)
    jdbc_store.recreate("fact", spark.range(1), spark.range(1).schema, primary_key="id")
    jdbc_store.add_index("staging", "slice")
    assert jdbc_store.connections == 24
    assert [statement.replace(quote, "'") for statement in statements] == [
        "ALTER TABLE 'fact' ADD PRIMARY KEY ('id')",
        "CREATE INDEX 'staging_slice' ON 'staging' ('slice')",
    ]


def test_exists_raises_on_insufficient_privilege(database, monkeypatch):
    monkeypatch.setattr(database, "_sql_state", lambda _: "42501")
    with pytest.raises(Py4JJavaError):
        database.exists("absent")


def test_incremental_writes_do_not_overwrite_table_without_success_marker(spark, store):
    existing_df, changes_df = (
        table(spark, KEYED_SCHEMA, [row]) for row in [("a", 1, "01"), ("b", 2, "02")]
    )
    writer = existing_df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    writer.partitionBy("month").parquet(store.path("t"))
    files_before = list_data_files(store.path("t"))
    with pytest.raises(LoadError):
        store.merge("t", changes_df, ["k"], "month")
    with pytest.raises(LoadError):
        store.replace_partition("t", changes_df, "month", 2)
    assert list_data_files(store.path("t")) == files_before


def test_merge_can_be_retried_after_failed_table_creation(spark, store):
    df = table(spark, KEYED_SCHEMA, [("a", 1, "01")])
    failing_df = df.repartition(1).filter(assert_true(rand() > 2).isNull())
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        store.merge("t", failing_df, ["k"], "month")
    Path(store.path("t")).mkdir(exist_ok=True)
    store.merge("t", df, ["k"], "month")
    assert row_multiset(store.read("t")) == row_multiset(df)


def test_merge_rejects_table_with_mismatched_partitioning(spark, store):
    df = table(spark, KEYED_SCHEMA, [("a", 1, "01")])
    store.replace("t", df)
    with pytest.raises(SchemaError, match="not partitioned by month"):
        store.merge("t", df, ["k"], "month")


def test_csv_round_trip_is_lossless(spark, tmp_path):
    tokens = [
        "",
        " ",
        "a",
        '"',
        ",",
        "\\",
        "\\N",
        "\n",
        "\r",
        "\t",
        "#",
        "007",
        "\ufeff",
        "\u6570",
    ]
    texts = [
        None,
        "null",
        "x" * 100_000,
        *(a + b + c for a in tokens for b in tokens for c in tokens),
    ]
    schema = StructType.fromDDL("first string, n bigint, last string")
    rows = [(text, None if not text else -(2**62), text) for text in texts]
    write_csv(
        table(spark, schema, rows).withColumn("part", lit(1)),
        str(tmp_path / "csv"),
        "part",
    )
    assert row_multiset(read_csv(spark, str(tmp_path / "csv"), schema)) == row_multiset(
        rows
    )

"""Test input loading, the shared checkpoint directory, and atomic table store commits."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lanewright import Tables, TableStore
from lanewright.plans.validation import REPORT_TABLE, input_load_validation
from lanewright.sources import store as store_module
from lanewright.sources.schemas import INPUT_SCHEMAS, SchemaError
from lanewright.sources.scratch import (
    CHECKPOINT_DIR_KEY,
    IterationState,
    materialize,
    materialize_all,
    scratch_scope,
    get_checkpoint_dir,
)
from tests.compare import collect_sorted_rows
from tests.networks import make_arrow_table, rows


def get_first_input_file(df) -> Path:
    return Path(df.inputFiles()[0].removeprefix("file://"))


def write_demand_files(input_dir: str, *parts: pa.Table) -> str:
    table_dir = Path(input_dir, "sku_demand.parquet")
    table_dir.unlink()
    table_dir.mkdir()
    for i, part in enumerate(parts):
        pq.write_table(part, table_dir / f"part [{i}].parquet")
    return input_dir


@pytest.fixture
def frame(spark):
    return lambda *values: spark.createDataFrame(list(values), "key string, value int")


@pytest.mark.parametrize(
    ("columns", "complaint"),
    [
        ({"item": ["X"]}, "loc is missing"),
        ({"item": ["X"], "loc": [1]}, "loc is bigint"),
    ],
)
def test_rejects_input_with_schema_mismatch(spark, network, columns, complaint):
    input_dir = network()
    assert Tables.open(spark, input_dir).sku.isEmpty()
    pq.write_table(pa.table(columns), f"{input_dir}/sku.parquet")
    with pytest.raises(SchemaError, match=complaint):
        Tables.open(spark, input_dir).require(INPUT_SCHEMAS)


def test_accepts_files_with_extra_columns_all_nulls_or_extreme_values(spark, network):
    all_nulls = make_arrow_table("sku_demand", [{}])
    extremes = make_arrow_table(
        "sku_demand", rows("category qty", (-2147483647, "-98765.43"))
    )
    input_dir = write_demand_files(
        network(), all_nulls, extremes, all_nulls.append_column("remark", pa.array([1]))
    )
    assert Tables.open(spark, input_dir).sku_demand.count() == 3


def test_opening_tables_does_not_modify_session_config(spark, untidy_tables):
    session = spark.newSession()
    original_conf = session.conf.getAll
    Tables.open(session, untidy_tables).require(INPUT_SCHEMAS)
    assert session.conf.getAll == original_conf


def test_tables_support_custom_loader(spark):
    input_df = spark.sql("SELECT 'extra' AS remark, ' ' AS loc, '' AS item")
    assert collect_sorted_rows(Tables(spark, {"sku": input_df}.get).sku) == [
        (None, " ")
    ]


@pytest.mark.parametrize(
    "codes", [[("X",), ("X",)], [("",)]], ids=["repeated", "empty"]
)
def test_invalid_master_key_fails_load_before_writing(spark, network, output, codes):
    with pytest.raises(SchemaError, match="item_master"):
        input_load_validation(spark, network(item_master=rows("item", *codes)), output)
    assert not Path(output).exists()


def test_load_stores_cleaned_tables_and_reports_unknown_codes(spark, network, output):
    input_dir = network(
        item_master=rows("item u_stock", ("X", "")),
        loc_master=rows("loc", ("P",)),
        sku=rows("item loc", ("X", "P"), ("x ", "P"), ("X", "Q")),
    )
    input_load_validation(spark, input_dir, output)
    store = TableStore(spark, output)
    assert store.table_names == sorted([*INPUT_SCHEMAS, REPORT_TABLE])
    assert collect_sorted_rows(store.read("item_master"), "u_stock") == [(None,)]
    assert collect_sorted_rows(store.read(REPORT_TABLE)) == [
        ("sku", "item", "x ", True, '{"item":"x ","loc":"P"}'),
        ("sku", "loc", "Q", False, '{"item":"X","loc":"Q"}'),
    ]


def test_materialize_writes_to_configured_checkpoint_dir(spark, frame):
    assert get_first_input_file(materialize(frame(("a", 1)))).is_relative_to(
        spark.conf.get(CHECKPOINT_DIR_KEY)
    )


def test_scratch_scope_deletes_only_files_written_inside_it(spark, frame):
    outer_df = materialize(frame(("a", 1)))
    with scratch_scope(spark):
        scoped_paths = [
            get_first_input_file(df) for df in materialize_all(outer_df, outer_df)
        ]
        assert all(path.exists() for path in scoped_paths)
    assert get_first_input_file(outer_df).exists() and not any(
        path.exists() for path in scoped_paths
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_iteration_state_keeps_only_latest_checkpoint(frame):
    state = IterationState(frame(("a", 1), ("b", 2)))
    initial_path = get_first_input_file(state.rows)
    state.advance(state.rows.where("value > 1"))
    assert (state.pending, collect_sorted_rows(state.rows), initial_path.exists()) == (
        1,
        [("b", 2)],
        False,
    )


def test_writes_are_not_visible_until_committed(spark, frame, output):
    store = TableStore(spark, output)
    store.start_with(one=frame(("a", 1)), two=frame(("a", 1)))
    changes = [store.append("one", frame(("b", 2))), store.replace("two", frame())]
    old_reader = TableStore(spark, output)
    store.commit(*changes, progress={"job": 7})

    assert (
        collect_sorted_rows(old_reader.read("one"))
        == collect_sorted_rows(old_reader.read("two"))
        == [("a", 1)]
    )
    new_reader = TableStore(spark, output)
    assert (new_reader.count("one"), new_reader.count("two"), new_reader.progress) == (
        2,
        0,
        {"job": 7},
    )


def test_concurrent_writer_cannot_overwrite_commit(spark, frame, output):
    first_writer = TableStore(spark, output)
    second_writer = TableStore(spark, output)
    first_writer.start_with(table=frame(("a", 1)))
    with pytest.raises(FileExistsError):
        second_writer.start_with(table=frame(("b", 2)))
    assert collect_sorted_rows(TableStore(spark, output).read("table")) == [("a", 1)]


def test_append_rejects_schema_mismatch(spark, frame, output):
    store = TableStore(spark, output)
    store.start_with(table=frame(("a", 1)))
    with pytest.raises(ValueError, match="has columns"):
        store.commit(store.append("table", frame(("b", 2)).drop("value")))


def test_merge_upserts_and_deletes_by_key_and_compaction_preserves_result(
    spark, frame, output
):
    store, key = TableStore(spark, output), ["key"]
    store.start_with(table=frame(("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1)))
    store.commit(
        store.merge("table", frame(("a", 3), (None, 3)), key, delete=frame(("b", 0)))
    )
    assert collect_sorted_rows(store.read("table")) == [(None, 3), ("a", 3), ("c", 1)]
    store.compact()
    assert store.version == 2, "a small merge must not rewrite the table"

    store.commit(store.append("table", frame(("a", 4))))
    store.commit(
        store.merge("table", frame(("b", 5), ("b", 5), ("d", 5)), key, frame(("c", 0)))
    )
    expected = [(None, 3), ("a", 3), ("a", 4), ("b", 5), ("b", 5), ("d", 5)]
    assert (collect_sorted_rows(store.read("table")), store.count("table")) == (
        expected,
        6,
    )
    store.compact()
    assert (
        store.version,
        collect_sorted_rows(TableStore(spark, output).read("table")),
    ) == (5, expected)


def test_many_small_appends_are_compacted(spark, frame, output, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 3)
    store = TableStore(spark, output)
    store.commit(*(store.append("table", frame(("a", value))) for value in range(3)))
    store.compact()
    df = store.read("table")
    assert (df.count(), len({Path(path).parent for path in df.inputFiles()})) == (3, 1)

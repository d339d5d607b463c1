from dataclasses import replace
from datetime import date

import pytest
from pyspark.errors import PySparkException

from quotacast.operators.joins import BROADCAST_LIMIT_SETTING
from quotacast.sources import store as store_module
from quotacast.sources.store import Store, Table
from tests.helpers import get_file_mtimes

LOG = Table("log")
PRICES = Table("prices", keys=("item",), newest_by=("edition",))
MONTHS = Table("months", partition_by="month_start")


def make_prices(spark, *rows):
    return spark.createDataFrame(
        rows, "item string, edition int, price double"
    ).selectExpr("*", "ascii(item) AS aisle")


def test_commits_are_visible_after_reopening_store(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(LOG.append(spark.range(2)), progress={"job": 0})
    store.commit(LOG.append(spark.range(5, 6)))
    reopened = Store(spark, tmp_path)
    assert sorted(row.id for row in reopened.read(LOG).collect()) == [0, 1, 5]
    assert [row.id for row in reopened.read(LOG, since_version=1).collect()] == [5]
    assert (
        reopened.progress("job"),
        reopened.progress("other"),
        reopened.has(PRICES),
    ) == (0, None, False)


def test_multi_table_commit_is_atomic_on_failure(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(LOG.append(spark.range(2)))
    failing_df = spark.range(1).selectExpr("string(raise_error('lost')) AS item")
    with pytest.raises(PySparkException, match="lost"):
        store.commit(
            LOG.append(spark.range(100)),
            PRICES.replace(failing_df),
            progress={"job": 1},
        )
    reopened = Store(spark, tmp_path)
    reopened.commit(LOG.append(spark.range(1)))
    assert (
        reopened.read(LOG).count(),
        reopened.has(PRICES),
        reopened.progress("job"),
    ) == (3, False, None)


@pytest.mark.parametrize("broadcast_limit", [0, 20, 1 << 20])
@pytest.mark.parametrize(
    "layout", [{}, {"partition_by": "aisle"}, {"defer_merging": True}], ids=str
)
def test_upsert_keeps_latest_row_per_key(
    spark, tmp_path, settings, layout, broadcast_limit
):
    settings({BROADCAST_LIMIT_SETTING: str(broadcast_limit)})
    store = Store(spark, tmp_path)
    table = replace(PRICES, **layout)
    store.commit(
        table.upsert(
            make_prices(
                spark, ("a", 2, 1.0), ("b", None, 2.0), (None, 1, 3.0), ("ab", 1, 4.0)
            )
        )
    )
    store.commit(
        table.upsert(
            make_prices(
                spark, ("a", 1, 9.0), ("b", 1, 8.0), ("c", 1, 7.0), (None, 1, 6.0)
            )
        )
    )
    expected = [
        (None, 1, 6.0),
        ("a", 2, 1.0),
        ("ab", 1, 4.0),
        ("b", 1, 8.0),
        ("c", 1, 7.0),
    ]
    assert store.read(table).drop("aisle").orderBy("item").collect() == expected
    store.compact(table)
    assert store.read(table).drop("aisle").orderBy("item").collect() == expected


def test_upsert_does_not_rewrite_unaffected_partitions(spark, tmp_path):
    store = Store(spark, tmp_path)
    table = replace(PRICES, partition_by="aisle")
    store.commit(
        table.upsert(make_prices(spark, ("a", 1, 1.0), ("ab", 1, 2.0), ("b", 1, 3.0)))
    )
    unaffected_files = set(store.read(table, partitions=[ord("b")]).inputFiles())
    store.commit(table.upsert(make_prices(spark, ("a", 2, 9.0))))
    assert unaffected_files and unaffected_files < set(store.read(table).inputFiles())
    assert sorted(row.item for row in store.read(table, since_version=1).collect()) == [
        "a",
        "ab",
    ]
    assert store.read_matching(table, make_prices(spark, ("a", 2, 9.0))).count() == 1


def test_compaction_limits_directory_count_for_append_only_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "_COMMITS_PER_MERGE", 3)
    store, dir_counts = Store(spark, tmp_path), []
    for i in range(8):
        store.commit(LOG.append(spark.range(i, i + 1, numPartitions=1)))
        store.tidy(LOG)
        dir_counts.append(
            len({path.rpartition("/")[0] for path in store.read(LOG).inputFiles()})
        )
    assert dir_counts == [1, 1, 2, 2, 3, 1, 2, 2]
    assert sorted(row.id for row in Store(spark, tmp_path).read(LOG).collect()) == list(
        range(8)
    )


def test_single_partition_can_be_overwritten_and_read(spark, tmp_path):
    january = date(2018, 1, 1)
    february = date(2018, 2, 1)
    schema = "month_start date, amount int"
    store = Store(spark, tmp_path)
    store.commit(MONTHS.replace(spark.createDataFrame([], schema)))
    assert store.read(MONTHS).isEmpty()
    store.commit(
        MONTHS.replace(
            spark.createDataFrame([(january, 1), (february, 2), (february, 3)], schema)
        )
    )
    store.commit(
        MONTHS.replace_partitions(spark.createDataFrame([(february, 9)], schema))
    )
    assert set(store.read(MONTHS).collect()) == {(january, 1), (february, 9)}
    assert store.read(MONTHS).filter("month_start = DATE'2018-01-01'").collect() == [
        (january, 1)
    ]


def test_table_overwrite_preserves_snapshot_for_existing_readers(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(LOG.append(spark.range(3)))
    snapshot_df = store.read(LOG)
    original_mtimes = get_file_mtimes(tmp_path)
    store.commit(LOG.replace(spark.range(1)))
    assert (snapshot_df.count(), store.read(LOG).count()) == (3, 1)
    assert original_mtimes.keys() <= get_file_mtimes(tmp_path).keys()


def test_stale_writer_cannot_commit(spark, tmp_path):
    writer = Store(spark, tmp_path)
    stale_writer = Store(spark, tmp_path)
    writer.commit(LOG.append(spark.range(1)))
    with pytest.raises(FileExistsError):
        stale_writer.commit(LOG.append(spark.range(9)))
    assert Store(spark, tmp_path).read(LOG).count() == 1


def make_stock(spark, end_id, edition, step=1):
    return spark.range(0, end_id, step).selectExpr(
        "id AS item", f"{edition} AS edition", "int(id >= 100) AS aisle"
    )


def test_read_matching_prefilters_rows_when_keys_exceed_broadcast_limit(
    spark, tmp_path, settings
):
    settings({BROADCAST_LIMIT_SETTING: "4000"})
    store = Store(spark, tmp_path)
    table = replace(PRICES, partition_by="aisle")
    store.commit(table.upsert(make_stock(spark, 100_000, 1)))
    candidates_df = store.read_matching(
        table, make_stock(spark, 100_000, 2, step=10).select(*table.order)
    )
    assert candidates_df.filter("item % 10 = 0").count() == 10_000
    assert candidates_df.count() < 25_000


def test_upsert_merges_full_partition_when_keys_exceed_bitmap_capacity(
    spark, tmp_path, settings
):
    settings({BROADCAST_LIMIT_SETTING: "1"})
    store = Store(spark, tmp_path)
    table = replace(PRICES, partition_by="aisle")
    store.commit(table.upsert(make_stock(spark, 1000, 1)))
    store.commit(table.upsert(make_stock(spark, 1000, 2, step=10)))
    expected = [(item, 1 if item % 10 else 2) for item in range(1000)]
    assert sorted(store.read(table).drop("aisle").collect()) == expected


def test_equal_keys_match_regardless_of_binary_representation(spark, tmp_path):
    store, nan = Store(spark, tmp_path), float("nan")
    store.commit(
        LOG.append(
            spark.createDataFrame(
                [(1, 0.0), (2, nan), (None, None)], "id bigint, amount double"
            )
        )
    )
    keys_df = spark.createDataFrame(
        [(1, -0.0), (2, -nan), (None, None)], "id int, amount double"
    )
    assert store.read_matching(LOG, keys_df).count() == 3

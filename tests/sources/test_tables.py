import pytest

from tallyframe.plans.ads import queries
from tallyframe.sources.tables import (
    COLUMN_ALIASES,
    SchemaError,
    read_table,
    select_columns,
    table_path,
)
from tests.support import assert_rows, make_table


def test_select_columns_resolves_aliases_and_case_variants(spark):
    df = spark.createDataFrame(
        [(1, 2, 3, 4)], ["SibSp", "PassengerId", "date", "other"]
    )
    selected_df = select_columns(df, ["passenger_id", "sibsp", "event_date"])
    assert selected_df.first().asDict() == {
        "passenger_id": 2,
        "sibsp": 1,
        "event_date": 3,
    }


def test_select_columns_prefers_exact_name_match(spark):
    df = spark.createDataFrame([(1, 2, 3)], ["date", "event_date", "EventDate"])
    assert select_columns(df, ["event_date"]).first().event_date == 2


def test_schema_error_lists_all_missing_columns(spark):
    with pytest.raises(SchemaError, match="missing columns: a, b"):
        select_columns(spark.range(1), ["a", "id", "b"])


def test_ads_queries_accept_aliased_column_names(spark, data_dir, tmp_path):
    aliased_df = read_table(spark, data_dir, "ads_data").withColumnsRenamed(
        COLUMN_ALIASES
    )
    aliased_df.write.partitionBy("date").parquet(table_path(tmp_path, "ads_data"))
    for query in (queries.ads_daily, queries.ads_click_before_view):
        assert_rows(query(spark, str(tmp_path)), query(spark, data_dir))


def test_missing_column_raises_instead_of_reading_as_null(spark, tmp_path):
    make_table(spark, "ads_data", [{}]).drop("event_date").write.parquet(
        table_path(tmp_path, "ads_data")
    )
    with pytest.raises(SchemaError, match="event_date"):
        queries.ads_daily(spark, str(tmp_path))

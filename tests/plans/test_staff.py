from tallyframe.plans.staff import employees, offices, queries
from tallyframe.sources.tables import SCHEMAS, read_table
from tests.support import assert_rows, make_table, rows


def make_employees(spark, *names):
    return make_table(
        spark,
        "employee",
        [{"id": employee_id, "name": name} for employee_id, name in enumerate(names)],
    )


def test_preview_returns_ten_source_rows(spark, data_dir):
    preview = set(rows(queries.employee_preview(spark, data_dir)))
    assert len(preview) == 10 and preview <= set(
        rows(read_table(spark, data_dir, "employee").drop("salary"))
    )


def test_full_name_keeps_separator_when_parts_are_null(spark):
    assert rows(employees.full_names(make_employees(spark, "Ann", None))) == [
        (0, "Ann "),
        (1, " "),
    ]


def test_name_length_and_initials_use_unicode_code_points(spark):
    employees_df = make_employees(
        spark, "A\U0001f600\nb", "Ae\u0301", "\U0001f600x", "", None
    )
    counts = employees.count_by_segment(
        employees_df, employees.standard_segments()
    ).first()
    assert (counts.starts_with_a, counts.a_and_four_long, counts.four_long) == (2, 1, 1)
    assert [
        row.name_alias for row in employees.with_initials(employees_df).collect()
    ] == ["A", "A", "\U0001f600", "", None]


def test_count_by_segment_accepts_sql_predicate(spark):
    counts_df = employees.count_by_segment(
        make_employees(spark, "Ann", None, None), {"unnamed": "name IS NULL AND id > 1"}
    )
    assert counts_df.first().asDict() == {"unnamed": 1}


def test_same_name_companies_are_deduplicated_only_in_company_countries(spark):
    companies_df = spark.createDataFrame(
        [(1, "Same"), (2, "Same"), (3, None), (4, "Idle")], SCHEMAS["company"]
    )
    company_ids = [1, 1, 2, 3, 99, None]
    offices_df = spark.createDataFrame(
        [(i, company_id, "X") for i, company_id in enumerate(company_ids)],
        SCHEMAS["office"],
    )
    assert_rows(
        offices.office_companies(offices_df, companies_df),
        [("Same", "X")] * 3 + [(None, "X")],
    )
    assert rows(offices.company_countries(offices_df, companies_df)) == [
        ("Same", "X"),
        (None, "X"),
    ]

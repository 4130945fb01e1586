"""Tests for dunning, late interest, month-end close and sales facts on hand-calculated cases."""

from collections import defaultdict
from decimal import Decimal
from fractions import Fraction

from duebook.periods import Period
from duebook.plans.books import close_months, late_interest_run
from duebook.queries import products
from duebook.queries.statements import load_statement
from duebook.reports.dunning import dunning_worklist
from duebook.reports.facts import sales_facts
from duebook.sources.schemas import LEDGER_SCHEMA
from tests.support.compare import assert_same_table, collect_rows, collect_sorted_rows
from tests.support.extracts import make_df, run_sql
from tests.support.rules import day, make_ledger_df, order


def test_dunning_escalates_after_thirty_days_and_excludes_credit_notes(spark):
    due_dates = ["2014-06-30", "2014-05-31", "2014-05-30", "2013-01-15"]
    orders = [
        order(n, n // 3, "2013-01-01", "2014-07-01", 14, due_date)
        for n, due_date in enumerate(due_dates)
    ]
    orders += [orders[1]._replace(order_id=8, total_due=-5)]
    orders += [orders[1]._replace(order_id=9, paid_date=day("2014-06-30"))]
    worklist_df = dunning_worklist(make_ledger_df(spark, orders), day("2014-06-30"))
    assert collect_sorted_rows(
        worklist_df.drop("customer_id", "total_due", "due_date")
    ) == [
        (1, 30, 1, 2, 200),
        (2, 31, 2, 2, 200),
        (3, 531, 4, 4, 100),
    ]


def test_interest_accrues_through_paid_date_and_is_charged_once(spark, warehouse):
    paid = order(1, 1, "2012-01-16", "2012-02-02", 14, "2012-01-30", total=1000)
    unpaid = order(2, 1, "2012-02-13", None, 14, "2012-02-27", total=365)
    ledger_df = make_ledger_df(spark, [paid, unpaid])
    for end_date in ("2012-02-28", "2012-03-10"):
        charges_df = late_interest_run(
            warehouse, ledger_df, day(end_date), Fraction("0.08")
        )
    assert [(row[1].month, *row[2:]) for row in collect_sorted_rows(charges_df)] == [
        (1, 1, 1000, Decimal("0.2191"), Decimal("0.2191")),
        (2, 2, 2730, Decimal("0.5983"), Decimal("0.8174")),
        (3, 1, 3650, Decimal("0.8"), Decimal("1.6174")),
    ]


def test_closed_month_is_immutable_and_late_arriving_data_is_restated(spark, warehouse):
    def run_close(period, orders):
        orders_df = make_df(spark, orders, f"{LEDGER_SCHEMA}, entered_at timestamp_ntz")
        months_df = close_months(
            warehouse, orders_df, corrections_df, Period.parse(period)
        )
        return [(row[1].month, *row[2:]) for row in collect_sorted_rows(months_df)]

    corrections_df = make_df(
        spark, [(1, 1, "2012-03-05", "2012-02-10")], "payment_corrections"
    )
    on_time = (*order(1, 1, "2012-01-05", "2012-01-20", total=100), "2012-01-05")
    entered_late = (*order(2, 1, "2012-01-25", total=30), "2012-03-01")
    arrived_late = (*order(3, 1, "2012-01-26", total=4), "2012-01-26")
    assert run_close("2012-01-01..2012-01-31", [on_time, entered_late]) == [
        (1, 0, 0, 100, 100, 0)
    ]
    assert run_close(
        "2012-01-01..2012-03-31", [on_time, entered_late, arrived_late]
    ) == [
        (1, 0, 0, 100, 100, 0),
        (2, 0, 104, 0, 0, 104),
        (3, 104, 30, 0, 100, 34),
    ]


def test_sales_facts_allocate_order_total_and_use_territory_as_of_order_date(spark):
    orders = [
        order(1, 1, "2011-01-01"),
        order(2, 1, "2012-05-05", total=-1),
        order(3, 2, "2012-05-05"),
    ]
    line_totals = [
        (1, 10),
        (1, -20),
        (1, None),
        (2, 0),
        (2, None),
        (2, 0),
        (3, 5),
        (4, 5),
    ]
    lines = [
        (n, order_id, 7, 1, None, total)
        for n, (order_id, total) in enumerate(line_totals)
    ]
    customer_versions = [
        (1, 3, "2011-06-01"),
        (1, 4, "2011-06-01"),
        (1, 5, "2011-06-01T10:00:00"),
    ]
    customer_versions += [
        (1, None, "2012-05-05T23:00:00"),
        (1, 6, "2012-05-05T23:00:00"),
        (1, 7, "2012-05-06"),
    ]
    tables = {"order_lines": lines, "products": [], "customers": customer_versions}
    extract_dfs = (make_df(spark, rows, name) for name, rows in tables.items())
    facts_df = sales_facts(make_ledger_df(spark, orders), *extract_dfs)
    assert [(row[3], str(row[-1])) for row in collect_sorted_rows(facts_df)] == [
        *((4, share) for share in ("33.3333", "66.6667", "0.0000")),
        *((6, share) for share in ("-0.3333", "-0.3333", "-0.3334")),
        (None, "100.0000"),
    ]


def test_published_facts_match_reference_sql_and_pro_rata_allocation(
    spark, awkward_folder
):
    sql = f"""
        SELECT line_id, order_id, customer_id, (
                SELECT territory_id FROM customers AS c WHERE c.customer_id = o.customer_id
                ORDER BY if(modified_at::DATE <= order_date, modified_at, NULL) DESC NULLS LAST,
                    modified_at, territory_id DESC NULLS LAST LIMIT 1
            ) AS home_territory_id,
            product_id, product_name, order_date, term_days, due_date, paid_date, order_qty,
            line_total
        FROM ({load_statement("distinct_lines")}) JOIN ({load_statement("build_ledger")}) o USING (order_id)
        LEFT JOIN ({load_statement("distinct_products")}) USING (product_id)
    """
    facts_df = products.publish_sales_facts(spark, awkward_folder)
    assert_same_table(
        facts_df.drop("billed_value").toArrow(), run_sql(awkward_folder, sql)
    )

    order_totals = dict(
        collect_rows(
            run_sql(awkward_folder, "SELECT order_id, total_due FROM sales_orders")
        )
    )
    lines_by_order = defaultdict(list)
    for order_id, line_total, billed in collect_rows(
        facts_df.select("order_id", "line_total", "billed_value")
    ):
        lines_by_order[order_id].append(
            (abs(Fraction(line_total or 0)), Fraction(billed))
        )
    for order_id, lines in lines_by_order.items():
        total_weight, total_billed = map(sum, zip(*lines))
        assert total_billed == order_totals[order_id]
        for weight, billed in lines:
            expected = (
                total_billed * weight / total_weight
                if total_weight
                else total_billed / len(lines)
            )
            assert abs(billed - expected) < Fraction(1, 10_000)

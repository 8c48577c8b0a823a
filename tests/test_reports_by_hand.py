"""Edge-case tests for reports, using small synthetic inputs and hand-computed results."""

import pytest

from clubmart.queries import QUERIES
from clubmart.schemas import SCHEMAS
from tests.awkward_tables import write_tables
from tests.support import assert_rows, member, make_purchase

CATALOG = [
    (n, f"Item {n}", "Acme" if n < 3 else "Zed", "1.00", "1.000") for n in (1, 2, 3, 4)
]


@pytest.fixture
def report(spark, tmp_path):
    def run_report(name, **tables):
        return QUERIES[name](
            spark, write_tables(tmp_path, dict.fromkeys(SCHEMAS, ()) | tables)
        )

    return run_report


def make_purchase_line(transaction_id, item_id, quantity=1):
    return transaction_id, item_id, quantity, "1.00", "1.000"


def make_access_log_entry(log_id, day, verb, role=None, table=None):
    targets = table and [{"table_name": table, "column_name": None}]
    return log_id, f"2026-06-0{day}", "ann", verb, role, targets


def make_application(
    application_id, hour, email="a@x.com", born="1990-01-05", mobile="12345678"
):
    return (
        application_id,
        *2 * [f"2026-07-02 0{hour}:00"],
        "Ada Tan",
        email,
        born,
        mobile,
    )


def test_item_after_exactly_80_or_95_percent_of_revenue_gets_next_class(report):
    lines = [
        make_purchase_line(1, 3, 80),
        make_purchase_line(1, 2, 15),
        make_purchase_line(1, 1, 5),
        make_purchase_line(1, 99, 1000),
    ]
    assert_rows(
        report("item_revenue_classes", catalog_items=CATALOG, purchase_lines=lines),
        [
            (3, "80", 1, "80", "A"),
            (2, "15", 2, "95", "B"),
            (1, "5", 3, "100", "C"),
            (4, "0", 4, "100", "C"),
        ],
    )


def test_grand_total_counts_multi_manufacturer_purchase_once(report):
    purchases = [
        make_purchase(1, at="2026-01-31 23:59:59"),
        make_purchase(2, at="2026-02-01"),
    ]
    lines = [
        make_purchase_line(1, 1, 2),
        make_purchase_line(1, 2),
        make_purchase_line(1, 3),
        make_purchase_line(2, 1),
        make_purchase_line(9, 1),
        make_purchase_line(2, 99),
    ]
    tables = {"catalog_items": CATALOG, "purchases": purchases, "purchase_lines": lines}
    assert_rows(
        report("manufacturer_sales_rollup", **tables),
        [
            ("Acme", "2026-01-01", 3, 1, "3"),
            ("Acme", "2026-02-01", 1, 1, "1"),
            ("Acme", None, 4, 2, "4"),
            ("Zed", "2026-01-01", 1, 1, "1"),
            ("Zed", None, 1, 1, "1"),
            (None, None, 5, 2, "5"),
        ],
    )


def test_noop_role_changes_are_ignored_and_adjacent_periods_are_not_merged(report):
    changes = [
        (1, "revoke"),
        (2, "grant"),
        (3, "grant"),
        (4, "revoke"),
        (4, "grant"),
        (4, "revoke"),
    ]
    log = [
        make_access_log_entry(log_id, day, verb, "sales")
        for log_id, (day, verb) in enumerate([*changes, (5, "grant")])
    ]
    assert_rows(
        report("role_membership_periods", access_log=2 * log).drop(
            "user_name", "role_name"
        ),
        [
            (1, "2026-06-02", "2026-06-04"),
            (4, "2026-06-04", "2026-06-04"),
            (6, "2026-06-05", None),
        ],
    )


def test_privilege_usage_includes_previous_roles_and_excludes_denied_requests(report):
    log = [
        make_access_log_entry(1, 1, "grant", "analytics"),
        *2 * [make_access_log_entry(2, 2, "select", table="members")],
        make_access_log_entry(3, 3, "revoke", "analytics"),
        make_access_log_entry(4, 3, "grant", "logistics"),
        make_access_log_entry(5, 4, "select", table="members"),
        make_access_log_entry(6, 4, "update", table="members"),
    ]
    assert_rows(
        report("unused_privileges", access_log=log),
        [("ann", "select", 1, "2026-06-02", False), ("ann", "update", 0, None, True)],
    )


def test_backlog_closes_only_completed_purchases_and_never_before_purchase_date(report):
    outcomes = [
        ("completed", "2026-01-03"),
        ("completed", "2025-01-01"),
        ("pending", "2026-01-09"),
    ]
    purchases = [
        (*make_purchase(i)[:5], *outcome) for i, outcome in enumerate(outcomes)
    ]
    assert_rows(
        report("fulfilment_backlog_daily", purchases=purchases),
        [
            ("2026-01-01", 3, 1, 2, "2"),
            ("2026-01-02", 0, 0, 2, "2"),
            ("2026-01-03", 0, 1, 1, "1"),
        ],
    )


def test_cohort_includes_inactive_members_and_excludes_pre_cohort_purchases(report):
    timestamps = ["2025-12-31 23:59", "2026-01-01", "2026-01-31", "2026-03-01"]
    purchases = [
        *(make_purchase(i, at=ts) for i, ts in enumerate(timestamps)),
        make_purchase(9, 99),
    ]
    assert_rows(
        report(
            "member_cohort_retention",
            members=[member(1), member(2)],
            purchases=purchases,
        ),
        [("2026-01-01", 0, 2, 1, 0.5, "2"), ("2026-01-01", 2, 2, 1, 0.5, "1")],
    )


def test_applications_are_matched_on_normalized_email_but_validated_on_raw_input(
    report,
):
    applications = [
        make_application(1, 3),
        make_application(2, 1, "A@x.com "),
        make_application(3, 2, "A@x.com"),
    ]
    applications += [
        make_application(4, 1, " "),
        make_application(5, 1, "b@x.com", mobile="1"),
    ]
    members = [member(1, email=" B@X.COM")]
    assert_rows(
        report("reapplication_funnel", applications=applications, members=members),
        [("a@x.com", 3, 2, 2, False), ("b@x.com", 1, 0, None, True)],
    )


def test_date_can_count_toward_both_day_first_and_month_first_or_neither(report):
    dates = [
        " 1/13/1990",
        "13/13/1990",
        "12/12/1990",
        "1/2-1990",
        "1990-01-13",
        "1-2-90",
        None,
    ]
    applications = [
        make_application(i, 1, born=birth_date) for i, birth_date in enumerate(dates)
    ]
    assert_rows(
        report("date_format_profile", applications=applications),
        [("/", 3, 1, 2, 1, "month_first"), ("-", 0, 0, 0, 0, "unknown")],
    )

"""Test member loading and deduplication. All personal data is synthetic."""

import functools

import pytest

from clubmart.operators.constraints import ConstraintError
from clubmart.plans.members import loading, merging, queries, stamped
from tests.support import (
    assert_rows,
    get_file_mtimes,
    populate_warehouse,
    make_df,
    member,
    make_purchase,
    write_files,
)


def member_file(*names, birthday="19900105", mobile="01234567", flag="True"):
    records = (
        f"Tan_1,{name},Tan,a@x.com,{birthday},{mobile},{flag}\n" for name in names
    )
    return "any header\n" + "".join(records)


def test_files_load_atomically_exactly_once_in_arrival_order(
    spark, tmp_path, warehouse, stop_before_publishing
):
    files = {
        "a.csv": member_file("Cy", '" Di,\n"', flag="FALSE"),
        "b.csv": member_file("Bo", "Al", "Al") + "\n",
        "bad.csv": member_file("Ok", "", "Too,many")
        + "Li_1,Ed,Li,a@x.com,19900230,01234567,true",
        "flag.csv": member_file("Flo", flag="yes"),
        "mobile.csv": member_file("Mo", mobile="1234567"),
        "none.csv": "",
    }
    folder = write_files(tmp_path / "in", files)
    arrival_rows = [
        (f"in/{name}", f"2026-07-01 0{2 if name == 'a.csv' else 1}:00")
        for name in files
    ]
    arrivals = make_df(spark, "file_path string, landed_at timestamp", arrival_rows)
    populate_warehouse(warehouse, members=[member(40)])

    with stop_before_publishing():
        loading.load_member_files(warehouse, folder, arrivals)
    assert_rows(
        loading.load_member_files(warehouse, folder, arrivals),
        [
            ("in/a.csv", 2, 0, 2, "loaded"),
            ("in/b.csv", 3, 0, 3, "loaded"),
            ("in/bad.csv", 4, 3, 0, "refused"),
            ("in/flag.csv", 1, 1, 0, "refused"),
            ("in/mobile.csv", 1, 1, 0, "refused"),
            ("in/none.csv", 0, 0, 0, "loaded"),
        ],
    )

    write_files(folder, {"mobile.csv": member_file("Mo")})
    loading.load_member_files(warehouse, folder, now="2026-07-02")
    assert_rows(
        warehouse.read("members").select(
            "member_id", "first_name", "above_18", "loaded_at"
        ),
        [
            (40, "Ada", True, "2026-01-01"),
            (41, "Bo", True, "2026-07-01 01:00"),
            (42, "Al", True, "2026-07-01 01:00"),
            (43, "Al", True, "2026-07-01 01:00"),
            (44, "Cy", False, "2026-07-01 02:00"),
            (45, " Di,\n", False, "2026-07-01 02:00"),
            (46, "Mo", True, "2026-07-02"),
        ],
    )
    problems = ["empty_field", "field_count", "date_of_birth", "above_18", "mobile_no"]
    assert_rows(
        warehouse.read("quarantine/member_files").select("problem"), zip(problems)
    )


def test_only_completed_runs_load_atomically_exactly_once(
    tmp_path, warehouse, stop_before_publishing
):
    def write_run(day, **files):
        folder = (
            tmp_path
            / "out"
            / "successful"
            / f"applications_successful_2026070{day}_000000"
        )
        write_files(
            folder, {name.replace("_csv", ".csv"): text for name, text in files.items()}
        )

    def load_runs():
        report = stamped.load_completed_runs(warehouse, f"{tmp_path}/out")
        return [row.status for row in report.collect()]

    assert load_runs() == []
    write_run(2, a_csv=member_file("Bo"), _SUCCESS="")
    write_run(1, z_csv=member_file("Al"), _SUCCESS="")
    write_run(
        3, a_csv=member_file("Cy"), b_csv=member_file("Di", mobile="1"), _SUCCESS=""
    )
    write_run(4, a_csv=member_file("Ed"))
    with stop_before_publishing():
        load_runs()
    assert load_runs() == ["loaded", "loaded", "refused"]
    write_run(1, again_csv=member_file("Al"))
    assert load_runs() == ["skipped", "skipped", "refused"]
    assert_rows(
        warehouse.read("members").select("member_id", "first_name", "loaded_at"),
        [(1, "Al", "2026-07-01"), (2, "Bo", "2026-07-02")],
    )
    assert_rows(
        warehouse.read("quarantine/member_files").select("problem"), [("mobile_no",)]
    )


def test_merge_reassigns_purchases_to_first_member_record(
    warehouse, stop_before_publishing
):
    emails = ["a@x.com", "A@X.com", "a@x.com ", "", "", "é@x.com", "É@x.com"]
    members = [
        member(member_id, email=email) for member_id, email in enumerate(emails, 1)
    ]
    populate_warehouse(
        warehouse,
        members=members,
        purchases=[make_purchase(1, 2), make_purchase(2, 3), make_purchase(3, 99)],
    )
    with stop_before_publishing():
        merging.merge_duplicate_members(warehouse)
    assert_rows(warehouse.read("members"), members)

    merging.merge_duplicate_members(warehouse)
    assert_rows(warehouse.read("members"), members[:1] + members[2:])
    assert_rows(
        warehouse.read("purchases"),
        [make_purchase(1, 1), make_purchase(2, 3), make_purchase(3, 99)],
    )
    assert_rows(warehouse.read(merging.MERGED_MEMBERS), [(2, 1)])
    mtimes_before = get_file_mtimes(warehouse.root)
    merging.merge_duplicate_members(warehouse)
    assert get_file_mtimes(warehouse.root) == mtimes_before


def test_single_constraint_violation_aborts_entire_append(spark, warehouse):
    members = make_df(
        spark, "members", [member(0), member(0, mobile_no="1234567")]
    ).drop("member_id")
    with pytest.raises(
        ConstraintError, match="mobile_no"
    ), warehouse.release() as release:
        loading.append_members(release, members, ["mobile_no"])
    assert warehouse.read("members").count() == 0


@functools.cache
def edit_distance(one, other):
    costs = list(range(len(other) + 1))
    for char in one:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, other_char in enumerate(other):
            costs.append(
                min(
                    costs[i] + 1,
                    prev_costs[i + 1] + 1,
                    prev_costs[i] + (char != other_char),
                )
            )
    return costs[-1]

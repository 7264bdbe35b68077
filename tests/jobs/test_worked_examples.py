"""Test reports against small synthetic inputs with hand-calculated expected values."""

from datetime import date, datetime, timedelta

from martkit.jobs import history, market, modelling, people, privacy, quality, salaries
from tests.support import assert_same_rows, write_warehouse

START = datetime(2024, 1, 1)
HOUR = timedelta(hours=1)


def table(columns: str, *rows: tuple, **constants) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in rows]


def write_salary_warehouse(tmp_path, *amounts: int | None) -> str:
    fact_rows = table(
        "job_id salary_year_avg", *enumerate(amounts, 1), job_title_short="A"
    )
    return write_warehouse(tmp_path, job_postings_fact=fact_rows)


def test_quartiles_are_interpolated(spark, tmp_path):
    data_dir = write_salary_warehouse(tmp_path, 80_000, 100_000, 120_000, 200_000, None)
    expected = [("A", 5, 1, 125_000.0, 95_000.0, 110_000.0, 140_000.0, 120_000)]
    assert_same_rows(salaries.median_salary_by_title(spark, data_dir), expected)


def test_tied_salaries_share_a_rank(spark, tmp_path):
    ranks_df = salaries.salary_ranks(
        spark, write_salary_warehouse(tmp_path, 30, 50, 30, 10, None)
    )
    expected = [
        (2, "A", 50, 1, None, 30, 1, 1, 0.0, 0.25, 1, True),
        (1, "A", 30, 2, 50, 30, 2, 2, 1 / 3, 0.75, 2, False),
        (3, "A", 30, 3, 30, 10, 2, 2, 1 / 3, 0.75, 2, False),
        (4, "A", 10, 4, 30, None, 4, 3, 1.0, 1.0, 3, False),
    ]
    assert_same_rows(ranks_df, expected)


def test_peer_salary_band_bounds_are_inclusive(spark, tmp_path):
    peers_df = salaries.salary_peers(
        spark, write_salary_warehouse(tmp_path, 100, 85, 115, 116, -5)
    )
    expected = [
        (1, 100, 2, -15, 15, 100.0),
        (2, 85, 0, None, None, None),
        (3, 115, 2, -15, 1, 108.0),
        (4, 116, 2, -16, -1, 107.5),
        (5, -5, 0, None, None, None),
    ]
    assert_same_rows(peers_df, expected)


def test_gap_of_exactly_one_week_keeps_session_open(spark, tmp_path):
    times = [
        (1, START),
        (2, START + 168 * HOUR),
        (2, START + 168 * HOUR),
        (3, START + 337 * HOUR),
    ]
    events = table(
        "event_id event_timestamp", *times, candidate_id=9, event_type="view"
    )
    sessions_df = people.candidate_sessions(
        spark, write_warehouse(tmp_path, candidate_events=events)
    )
    last_ts = times[-1][1]
    assert_same_rows(
        sessions_df,
        [(9, 1, START, times[1][1], 7, 2, 0), (9, 2, last_ts, last_ts, 0, 1, 0)],
    )


def test_skill_pairs_count_duplicate_links_once(spark, tmp_path):
    links = table(
        "job_id skill_id", (1, 1), (1, 1), (1, 900), (2, 1), (2, 900), (2, 3), (3, 1)
    )
    pairs_df = market.skill_pairs(
        spark, write_warehouse(tmp_path, skills_job_dim=links)
    )
    assert_same_rows(pairs_df, [(1, 3, 1, 3, 1), (1, 900, 2, 3, 2), (3, 900, 1, 1, 2)])


def test_org_hierarchy_classifies_rooted_orphan_and_cyclic_rows(spark, tmp_path):
    employees = table(
        "employee_id manager_id", (1, None), (2, 1), (3, 2), (4, 99), (5, 5), (6, 5)
    )
    hierarchy_df = people.org_hierarchy(
        spark, write_warehouse(tmp_path, employees=employees)
    )
    rooted = [
        (1, "rooted", 1, 1, "1"),
        (2, "rooted", 1, 2, "1/2"),
        (3, "rooted", 1, 3, "1/2/3"),
    ]
    unrooted = [(4, "orphan"), (5, "cycle"), (6, "cycle")]
    assert_same_rows(
        hierarchy_df, [*rooted, *((*row, None, None, None) for row in unrooted)]
    )


def test_actor_resolves_only_against_table_for_its_type(spark, tmp_path):
    actors = (
        (1, "company", 7),
        (2, "employee", 7),
        (3, "system", None),
        (4, "company", None),
    )
    data_dir = write_warehouse(
        tmp_path,
        job_change_log=table("change_id actor_type actor_id", *actors, actors[0]),
        company_dim=table("company_id company_name", (7, "Acme")),
    )
    expected = [
        (1, 7, None, "Acme", "resolved"),
        (2, None, 7, None, "orphan"),
        (3, None, None, None, "untyped"),
        (4, None, None, None, "orphan"),
    ]
    assert_same_rows(modelling.change_actor_resolution(spark, data_dir), expected)


def test_audit_trail_diffs_consecutive_row_images(spark, tmp_path, store):
    changes = table(
        "change_id operation_type job_title_short salary_year_avg job_work_from_home actor_type",
        (1, "INSERT", "SENIOR dev", 150_001, None, "company"),
        (2, "UPDATE", "SENIOR dev", None, True, "employee"),
        (3, "UPDATE", "SENIOR dev", None, True, "system"),
        (4, "DELETE", "ignored", 5, True, "company"),
        (5, "INSERT", None, 150_000, None, "company"),
        job_id=1,
        changed_at=START,
        actor_id=7,
    )
    data_dir = write_warehouse(tmp_path / "data", job_change_log=changes * 2)
    audit_df = history.posting_change_audit(spark, data_dir, store.root)
    expected = [
        (1, ["job_title_short", "salary_year_avg"], 6, 0, START, 7, None, True),
        (2, ["salary_year_avg", "job_work_from_home"], 3, 0, START, None, 7, True),
        (3, [], 0, 0, START, None, None, False),
        (
            4,
            ["job_title_short", "job_work_from_home"],
            5,
            150_001,
            START,
            7,
            None,
            True,
        ),
        (5, ["salary_year_avg"], 0, None, None, 7, None, True),
    ]
    assert_same_rows(audit_df.drop("job_id", "changed_at"), expected)
    assert_same_rows(store.table("unattributed_changes").read(), [(3, 1, START)])


def test_schema_drift_reports_type_change_as_drop_and_add(spark, tmp_path):
    later_ts = START + 72 * HOUR
    payloads = table(
        "extracted_at raw_payload",
        (START, '{"pay": "5", "tags": [], "gone": null}'),
        (START + 24 * HOUR, "{} junk"),
        (later_ts, r'{"pay": "5", "pay": 1e400, "tags": [{}]}'),
        (later_ts, "{}"),
        source_name="board",
        payload_format="json",
    )
    data_dir = write_warehouse(tmp_path, job_postings_raw=payloads)
    expected = [
        (date(2024, 1, 1), "pay", "string", 1, 1, "baseline"),
        (date(2024, 1, 1), "tags", "array", 1, 1, "baseline"),
        (date(2024, 1, 4), "pay", "string", 2, 0, "dropped"),
        (date(2024, 1, 4), "pay", "number", 2, 1, "added"),
        (date(2024, 1, 4), "tags", "array", 2, 1, "unchanged"),
    ]
    assert_same_rows(
        quality.payload_schema_drift(spark, data_dir).drop("source_name"), expected
    )


def test_flags_groups_that_violate_k_anonymity(spark, tmp_path, store):
    data_dir = write_salary_warehouse(tmp_path / "data", None, None, None, 1, 1, 2)
    risk_rows = privacy.reidentification_risk(
        spark, data_dir, store.root, k=3
    ).collect()
    by_salary = {("salary_year_avg" in row.column_set, *row[1:]) for row in risk_rows}
    assert len(risk_rows) == 15 and by_salary == {
        (True, 3, 1, 1, 3),
        (False, 1, 6, 0, 0),
    }
    assert_same_rows(store.table("exposed_postings").read(), [(4, 2), (5, 2), (6, 1)])

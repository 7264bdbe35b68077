"""A small test warehouse with many ties, nulls, duplicates and boundary values.

All data is synthetic, including the names, addresses and corrupted payloads.
"""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

TITLES = ["Data Engineer"] * 4 + [
    "Data Analyst",
    "Senior Data Analyst",
    "SENIOR dev",
    "Édito",
    "",
]
LOCATIONS = ["Remote"] * 4 + [
    "Ulm, DE",
    "ulm ,\tde",
    " Åre,SE ",
    "Ely, NV",
    "NV",
    "NV\n",
    "",
    None,
]
WORDS = "Data data ENGINEER engineers machine-learning machine junior analyst 分析 é_1".split()
SOURCES = ["alpha", "alpha", "alpha", "beta", "", None]
SKILLS = {1: "Python", 2: "SQL", 3: "SQL", 4: " Élan ", 5: "Go", 6: "R", 700: "Unused"}
ASSETS = ["job_postings_fact.salary_year_avg", *(f"mart.c{n}" for n in range(25)), None]

_SALARY_BOUNDARIES = (
    0,
    15_000,
    20_000,
    30_000,
    60_000,
    80_000,
    100_000,
    120_000,
    150_000,
    500_000,
)
SALARIES = [
    boundary + offset for boundary in _SALARY_BOUNDARIES for offset in (-1, 0, 1)
]
SALARIES += [85_000, 115_000, 130_000, -500, 10**12] + [100_000] * 8 + [None] * 6

_BOUNDARY_DATE_STRINGS = """2024-01-01 2024-01-15 2024-02-01 2024-03-01 2024-03-10 2024-03-15 2024-03-20 2024-03-24
    2024-03-25 2024-03-28 2024-03-29 2024-03-30 2024-03-31""".split()
BOUNDARY_DATES = [date.fromisoformat(day) for day in _BOUNDARY_DATE_STRINGS]
_OTHER_DATE_STRINGS = "1900-01-01 2017-03-31 2022-01-01 2022-03-31 2023-01-01 2023-06-30 2025-02-03".split()
OTHER_DATES = [date.fromisoformat(day) for day in _OTHER_DATE_STRINGS]

ONE_MICROSECOND = timedelta(microseconds=1)
_BASE_DELAYS = [timedelta(minutes=minutes) for minutes in (0, 0, 0, 15, 180, 24 * 60)]
DELAYS = [
    delay + offset
    for delay in _BASE_DELAYS
    for offset in (0 * ONE_MICROSECOND, ONE_MICROSECOND)
]
DELAYS += [timedelta(hours=-30), timedelta(days=20)]
TIMES_OF_DAY = [timedelta(hours=hours) for hours in (0, 0, 0, 2.5, 6, 12, 18)]
TIMES_OF_DAY += [
    ONE_MICROSECOND,
    -ONE_MICROSECOND,
    timedelta(seconds=-5),
    timedelta(hours=6) - ONE_MICROSECOND,
]

CSV_FIELDS = (
    (["7", "8", "009"], [" 12 ", "", "J-1", "1" * 19, '"13"', "-4", "NULL"]),
    (
        ["Analyst", '"Dev, ""nights"""'],
        ["", "N/A", 'a"b', '"open', '""', '"a\\"', '"two\nlines"'],
    ),
    (
        ["90000", "", "NULL"],
        ['"1,200.99"', "-5", "90k", " 7 ", "1.", "-0.5", '","', "1e3"],
    ),
    (["true", "FALSE"], ["", "yes", " True", "1"]),
    (
        ["2024-03-31", "2024-01-05"],
        ["2024-04-01", "02/29/2024", "2023-02-29", "2024-1-5", ""],
    ),
    (['"Ulm, DE"', "Remote"], ["", " N/A ", "a,b", '" x "', '"x"y', "#1", "\tÅre"]),
)
JSON_FIELDS = {
    "schema_version": ([1, 2], [3, "1", None, True]),
    "id": (
        list(range(140, 180)),
        ["150", "007", -3, 1.5, "x", None, 10**18, 2**63, [1], True],
    ),
    "title": (["Analyst", " é\n"], [5, None, {"a": 1}, ""]),
    "salary": (
        [90_000, "80000", None],
        ["-5", -7, 81_250.5, 100.0, "1,000", "", 10**18, True, []],
    ),
    "remote": ([True, False], ["TRUE", "false", "yes", 1, None, [True]]),
    "posted_date": (
        ["2024-01-05"],
        ["2024-02-30", "2024-1-5", "2024-01-05T10:00", 20240105, None],
    ),
    "posted_at": (
        ["2024-01-05T10:00:00"],
        ["2024-01-05", "2024-13-01T00", "today", 7, None],
    ),
    "location": (["Ulm, DE"], ["", None, 3, ["Ulm"]]),
}
DETAIL_FIELDS = {
    "company_name": (["Acme", "acme", "Söhne"], [None, 5, ""]),
    "location": ([{"city": "Ulm"}], [{"city": 1}, {}, "Ulm", None, [{"city": "Ulm"}]]),
    "remote": ([True, False], ["true", "TRUE", 1, None]),
    "skills": (
        [["SQL", "Go", "SQL"], ["é"]],
        [[], None, "SQL", [None, 1, "Go", ["R"]], {"a": 1}],
    ),
    "benefits": (
        [["remote", "gym", "remote"], ["gym", "Zoo", "é"]],
        [[], None, "gym", [1, None]],
    ),
    "reviewed": ([False], [None, {"by": None}]),
}
MALFORMED_JSON = [
    None,
    "",
    "null",
    "[]",
    '"text"',
    '{"id": 1',
    "{'id': 1}",
    '{"id":1}x',
    '[{"id":1}]',
]


class EdgeCaseDataGenerator:
    """Generate reproducible random rows for every table from ``seed``."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def tables(self) -> dict[str, list[dict]]:
        return {
            "job_postings_fact": [self._fact(job_id) for job_id in range(-5, 160)],
            "job_postings_feed": [self._feed(feed_id) for feed_id in range(400)],
            "job_postings_raw": [self._raw(raw_id) for raw_id in range(400)],
            "job_change_log": self._with_copies(
                [self._change(change_id) for change_id in range(350)]
            ),
            "candidate_events": self._with_copies(
                [self._event(event_id) for event_id in range(700)]
            ),
            "company_dim": [self._company(company_id) for company_id in range(8)],
            "skills_job_dim": [self._link() for _ in range(700)],
            "skills_dim": [
                {"skill_id": key, "skill_name": name} for key, name in SKILLS.items()
            ],
            "employees": [self._employee(employee_id) for employee_id in range(120)],
            "cost_ledger": [self._step(ledger_id) for ledger_id in range(40)],
            "location_geocoding": [
                self._place(location) for location in dict.fromkeys(LOCATIONS[:-1])
            ],
            "currency_rates": [
                self._rate(code, day)
                for code in ("EUR", "CHF", "USD")
                for day in BOUNDARY_DATES[1:9:2]
            ],
        }

    def _with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows, k=30) + [rows[0]] * 20
        self.random.shuffle(rows)
        return rows

    def _maybe(self, value):
        return None if self.random.random() < 0.08 else value

    def _usually(self, typical_values: list, edge_cases: list):
        return self.pick(edge_cases if self.random.random() < 0.2 else typical_values)

    def _job_id(self) -> int:
        return self.pick([7, self.random.randrange(30), self.random.randrange(-5, 200)])

    def _day(self) -> date:
        return self._usually(BOUNDARY_DATES, OTHER_DATES) - timedelta(
            self.pick([0, 0, 0, 1, 2, 7, 30])
        )

    def _time(self) -> datetime:
        day = self.pick(BOUNDARY_DATES) - timedelta(self.pick([0, 0, 0, 7]))
        return datetime(day.year, day.month, day.day) + self.pick(TIMES_OF_DAY)

    def _object(self, fields: dict) -> dict:
        included_keys = [key for key in fields if self._maybe(True)]
        return {key: self._usually(*fields[key]) for key in included_keys}

    def _json(self, value: object) -> str | None:
        return self._usually([json.dumps(value)], MALFORMED_JSON)

    def _posting(self) -> dict:
        return {
            "job_title_short": self._maybe(self.pick(TITLES)),
            "salary_year_avg": self.pick(SALARIES),
            "job_work_from_home": self.pick([True, True, False, None]),
            "job_posted_date": self._maybe(self._day()),
            "job_location": self.pick(LOCATIONS),
            "company_id": self._maybe(self.pick([1, 1, 1, 2, 3, 4, 99])),
            "job_source": self.pick(SOURCES),
        }

    def _fact(self, job_id: int) -> dict:
        titles = [
            "Engineer_2",
            "ARCHITECT, 05+ Years",
            "éengineer 3 yr 4year",
            "9" * 11 + " years",
        ]
        skills = [
            {"skill_name": self.pick(["SQL", "sql", "", None])},
            None,
            {"skill_name": "SQL"},
        ]
        return self._posting() | {
            "job_id": job_id,
            "job_title_short": self.pick(TITLES),
            "salary_currency": self.pick(
                ["USD", " usd", "EUR", "eur ", "CHF", "XTS", "", None]
            ),
            "job_title": self.pick([*titles, "machine", "🙂", "", None]),
            "job_description": self._maybe(
                " ".join(self.random.choices(WORDS, k=job_id % 9))
            ),
            "job_details": self._json(self._object(DETAIL_FIELDS)),
            "required_skills": self._maybe(skills[: job_id % 4]),
            "load_timestamp": self._time(),
        }

    def _feed(self, feed_id: int) -> dict:
        load_timestamp = self._time()
        return self._posting() | {
            "feed_id": feed_id,
            "partition_id": feed_id % 3,
            "log_offset": feed_id * 2,
            "job_id": self._job_id(),
            "job_skills": self.pick(
                ["SQL, sql ,,ÉLAN", "Python,new", " , ", "", "Go", None]
            ),
            "event_time": self._maybe(load_timestamp - self.pick(DELAYS)),
            "load_timestamp": load_timestamp,
        }

    def _raw(self, raw_id: int) -> dict:
        records = [
            self._usually([self._object(JSON_FIELDS)], [None, 1, []]) for _ in range(3)
        ]
        fields = [self._usually(*choices) for choices in CSV_FIELDS]
        payloads = {
            "csv": self._maybe(",".join(fields[: self._usually([6], [6, 6, 5, 0])])),
            "json": self._json(self._object(JSON_FIELDS)),
            "page": self._json(
                {"data": self._usually([records], [[], None, records[0], "x"])}
            ),
        }
        payload_format = self.pick(["csv", "csv", "json", "json", "page"])
        return {
            "raw_id": raw_id,
            "source_name": self.pick(SOURCES[:-1]),
            "payload_format": payload_format,
            "raw_payload": payloads[payload_format],
            "extracted_at": self._time(),
            "load_id": f"load-{raw_id % 5}",
        }

    def _change(self, change_id: int) -> dict:
        fixed_title_posting = {
            "job_title_short": "Data Engineer",
            "job_posted_date": self._day(),
        }
        return self.pick([self._posting(), fixed_title_posting, {}]) | {
            "change_id": change_id,
            "job_id": self._job_id(),
            "operation_type": self.pick(
                ["INSERT", "UPDATE", "UPDATE", "UPDATE", "DELETE"]
            ),
            "changed_at": self._time(),
            "effective_date": self._usually(
                [self._day()], [self._day()] * 9 + [date.max]
            ),
            "actor_type": self.pick(["company", "employee", "system", "Company", None]),
            "actor_id": self._maybe(self.pick([1, 2, 50, 500])),
        }

    def _event(self, event_id: int) -> dict:
        event_time = self._time()
        return {
            "event_id": event_id,
            "candidate_id": self._maybe(self.pick([1, self.random.randrange(12)])),
            "job_id": self._maybe(self._job_id()),
            "event_type": self.pick(
                "view view view apply apply interview hire close".split()
            ),
            "event_timestamp": self._maybe(event_time),
            "received_at": event_time + self.pick(DELAYS),
        }

    def _company(self, company_id: int) -> dict:
        return {
            "company_id": company_id,
            "company_name": self.pick(["Acme", "Söhne", "", None]),
            "company_industry": self.pick(["software", "health", None]),
            "company_size": self._maybe(10),
            "company_hq_location": self.pick(LOCATIONS),
        }

    def _link(self) -> dict:
        return {
            "job_id": self._job_id(),
            "skill_id": self.pick([*range(-1, 8), 255, 256, 10**12]),
        }

    def _employee(self, employee_id: int) -> dict:
        manager_ids = [employee_id - 1] * 9 + [
            3,
            3,
            employee_id,
            employee_id + 2,
            999,
            None,
            None,
        ]
        return {
            "employee_id": employee_id,
            "employee_name": self.pick(["Zoë O'Test 2", "𝐀da ٣", "", None]),
            "email": self.pick(
                ["A.b1@x@example.test", "none", "", f"{employee_id}@a.test", None]
            ),
            "manager_id": self.pick(manager_ids),
            "department": self.pick(["data", "data", "Data", "", None]),
            "salary": self.pick(SALARIES),
            "job_title_short": self.pick([*TITLES, "Unposted", None]),
            "previous_job_title": self._usually([None], [*TITLES, "Unposted"]),
        }

    def _step(self, ledger_id: int) -> dict:
        return {
            "ledger_id": ledger_id,
            "workflow": self.pick(["nightly", "hourly", "rare"]),
            "run_id": f"run-{ledger_id % 7}",
            "step_name": "load",
            "started_at": self._time(),
            "rows_processed": self.pick([0, 0, 200, 7, None]),
            "bytes_scanned": self.pick([10 * 1024**3, 10 * 1024**3 + 1, None]),
            "estimated_cost_usd": self.pick([Decimal("0.0001"), Decimal("-2.5"), None]),
            "run_status": self.pick(["success", "success", "Success", None]),
            "source_assets": self._maybe(self.random.choices(ASSETS, k=ledger_id % 4)),
            "target_asset": self.pick(ASSETS),
        }

    def _place(self, raw_location: str) -> dict:
        return {
            "location_raw": raw_location,
            "location_standardized": self.pick(["Ulm, DE", None]),
            "city": self.pick(["Ulm", None]),
            "country": self._maybe(self.pick(["DE", "US"])),
            "region_name": self.pick(
                ["us_east", "us_south", "eu_west", "", "a/b=c", None]
            ),
            "region_residency": self.pick(["EU", "US", "eu", None]),
            "loaded_at": datetime(2024, 3, 30, 23),
        }

    def _rate(self, code: str, day: date) -> dict:
        rate = self.pick([Decimal("1.000005"), Decimal("0.915"), Decimal("2"), None])
        loaded_at = datetime(2024, 3, 24)
        return {
            "currency_code": code,
            "rate_date": day,
            "usd_rate": rate,
            "loaded_at": loaded_at,
        }

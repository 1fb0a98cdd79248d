"""A small edge-case warehouse with unique keys that violates every other data quality expectation.

All people, codes and malformed lines are synthetic test data.
"""

from __future__ import annotations

import json
import random
from datetime import UTC, date, datetime, timedelta

from gradeloom.sources.schemas import CREDIT_QUOTAS

HUGE_ID = 2**62 + 1
STUDENT_IDS = [-7, *range(1, 41), 55, HUGE_ID]
HISTORY_IDS = [-1, *range(100, 145), HUGE_ID]
DATES = {
    20080301: (2008, 1),
    20100901: (2010, 2),
    20210301: (2021, 1),
    20210302: (2021, 1),
    20210901: (2021, 2),
    20220301: (2022, 1),
    5: (2023, 1),
}
CODES = {
    46: ["2025972"],
    29: ["1000048-B", "1000048_b", "1000048-b"],
    10: ["1000005-B", None],
    -3: ["a.b c", "`tick`", "it's \\ ${env:HOME}"],
    7: ["", "Ñ-1,;{}()=\n", "7"],
    8: [None],
}
TEXTS = [
    "Ana  Li",
    " ana li\t",
    'say "hi" \\',
    "line\nbreak\x01",
    "é é 𠮷 ",
    "",
    "None",
    "NaN",
]
GRADES = [0.0, 1.005, 2.5, 2.995, 3.0, 3.1, 4.0, 4.125, 5.0, -1.0, -0.004, 35.0]
FEED_START = datetime(2023, 6, 1, 23, tzinfo=UTC)

MALFORMED_LINES = [
    None,
    "",
    " \t\r\n",
    "[]",
    "null",
    "7",
    '"text"',
    "[{KEY}]",
    "{}",
    "{KEY",
    "{KEY,}",
    "{KEY} trailing",
    "{KEY}{KEY}",
    "{KEY},{KEY}",
    "{KEY}]",
    "{KEY, 'name': 'single'}",
    '{KEY, "name": "bad \\q escape"}',
    '{KEY, "name": "raw\ttab"}',
    '{KEY, "name": tru, "city": "x"}',
    '{KEY, "other": Infinity}',
    '{KEY, "other": -NaN}',
    '{KEY, "other": 01}',
    '  {KEY, "name": "NaN \\" NaN \\\\", "other": [NaN, {"x": [[NaN]]}], "city": NaN}\r\n',
    '{KEY, "Name": "case counts", "\\u006eame": "\\ud842\\udfb7\\/"}',
    '{KEY, "academic_histories": null}',
    '{KEY, "academic_histories": [null, {}, {"grades": [null, {}]}]}',
    '{KEY, "academic_histories": [{"academic_history_id": ["7"]}]}',
    '{KEY, "academic_histories": [{"program_id": ""}], "credits": "NaN"}',
    '{"student_id": "5", "academic_history_id": 1, "course_id": 1}',
    '{"student_id": 5.0, "academic_history_id": 1, "course_id": 1}',
    '{"student_id": true, "academic_history_id": 1, "course_id": 1}',
    '{"student_id": NaN, "academic_history_id": 1, "course_id": 1}',
    '{"student_id": 99999999999999999999, "academic_history_id": 1, "course_id": 1}',
    '{"student_id": 900, "academic_history_id": [1], "course_id": 1}',
]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def pick(values, null_rate=0.08):
        return None if rng.random() < null_rate else rng.choice(list(values))

    def pick_date():
        return pick(
            [date(1500, 2, 3), date(1999, 12, 31), date(2020, 2, 29), date(2021, 7, 1)]
        )

    groups = [
        {
            "course_id": course_id,
            "group_id": group_id,
            "sia_code": rng.choice(codes),
            "name": pick(TEXTS),
            "credits": pick([-1, 0, 2, 3, 3, 4, 2**31 - 1]),
            "hourly_intensity": 4,
            "group_number": pick(range(3)),
            "seats": pick([-1, 0, 2, 30]),
            "hourly_intensity_am": pick(range(3)),
        }
        for course_id, codes in CODES.items()
        for group_id in (1298, 1299, 1300, HUGE_ID + course_id)
    ]

    def make_fact():
        history_id = rng.choice([113] * 15 + HISTORY_IDS[3:])
        student_id = STUDENT_IDS[history_id % len(STUDENT_IDS)]
        group = rng.choice(groups)
        return {
            "student_id": pick([student_id] * 150 + [999, HUGE_ID, 2], 0.02),
            "academic_history_id": pick([history_id] * 40 + [999, -1], 0.02),
            "program_id": pick([history_id % 3] * 20 + [-5, HUGE_ID], 0.02),
            "course_id": pick([group["course_id"]] * 30 + [999], 0.02),
            "group_id": pick([group["group_id"]], 0.02),
            "professor_id": pick([1, 1, 2, 3, 999]),
            "grade_date_id": pick([*DATES, *DATES, 19000101], 0.03),
            "grade": pick(GRADES, 0.15),
            "approved": pick([True, False]),
        }

    facts = [row for row in (make_fact() for _ in range(1300)) if row["course_id"] != 7]
    facts += rng.choices(facts, k=80)
    update_targets = rng.sample(facts, 40) + [make_fact() for _ in range(60)]
    updates = [
        {
            **rng.choice(update_targets),
            "update_id": update_id,
            "batch_no": rng.choice([-2, 1, 4]),
            "posted_at": FEED_START
            + timedelta(
                days=rng.choice([0, 7, 14]),
                minutes=30 * rng.randrange(9),
                microseconds=rng.choice([0, 0, 1]),
            ),
            "grade": pick(GRADES, 0.25),
            "approved": pick([True, False]),
        }
        for update_id in range(-5, 300)
    ]

    def make_person(id_column, person_id):
        return {
            id_column: person_id,
            "name": pick(TEXTS),
            "birthdate": pick_date(),
            "nationality": pick(["all", "All ", "Unknown", " ", "Ñu"]),
            "gender": pick(["F", "f", " M", ""], 0.03),
        }

    def make_grade_record():
        return {
            "course_name": pick(TEXTS),
            "course_id": pick([10, 10, 29]),
            "group_id": HUGE_ID,
            "credits": pick([3] * 60 + ["3"]),
            "grade": pick([*GRADES * 4, 4, float("nan"), float("nan"), "3,5"]),
            "approved": pick([True, False]),
        }

    def make_history():
        return {
            "status": pick(["GRADUATED", "GRADUATED", "graduated"]),
            "academic_history_id": pick([3, [4]]),
            "end_date": pick(["NaT", "None", "2001-02-03"]),
            "grades": pick([[make_grade_record() for _ in range(rng.randrange(4))]]),
        }

    def make_json_lines(make_fields):
        texts = [
            json.dumps(
                {
                    **make_person("student_id", pick(STUDENT_IDS)),
                    "birthdate": pick(["None", "1970-01-01"]),
                }
                | make_fields(),
                ensure_ascii=rng.random() < 0.5,
            )
            for _ in range(90)
        ]
        for index, line in enumerate(MALFORMED_LINES):
            key = f'"student_id": {1000 + index}, "academic_history_id": 1, "course_id": 1'
            texts.append(line and line.replace("KEY", key))
        rng.shuffle(texts)
        return [
            {"line_id": 3 * index - 9, "line_text": text}
            for index, text in enumerate(texts)
        ]

    def make_change_feed(rows):
        changes = [
            {
                **row,
                "change_id": change_id,
                "posted_at": FEED_START + timedelta(days=rng.randrange(2)),
            }
            for change_id, row in enumerate(rows)
        ]
        return changes + changes[:3]

    return {
        "grades_fact": facts,
        "grade_updates": updates + rng.choices(updates, k=30),
        "student": [
            {
                **make_person("student_id", student_id),
                "country": pick(["X", "Y"], 0.03),
                "city": pick(TEXTS),
            }
            for student_id in STUDENT_IDS
        ],
        "academic_history": [
            {
                "academic_history_id": history_id,
                "program_id": pick([0, 1, 2, 999]),
                "start_date": pick_date(),
                "end_date": pick_date(),
                "status": pick(
                    ["GRADUATED", "graduated ", "WITHDRAWN", " withdrawn", "ACTIVE"]
                ),
            }
            for history_id in HISTORY_IDS
        ],
        "course_group": groups,
        "date_dim": [
            {"date_id": key, "year": term[0], "semester": term[1]}
            for key, term in DATES.items()
        ],
        "professor": [
            {**make_person("professor_id", i), "entrance_date": pick_date()}
            for i in range(1, 9)
        ],
        "study_program": [
            {
                "program_id": program_id,
                "sia_code": "007",
                "name": pick(TEXTS),
                **{
                    unit: pick(["North", "north"], 0.4)
                    for unit in ("campus", "faculty", "department")
                },
                **{
                    quota: pick([10 * program_id, (2**31 - 1) * (program_id % 2)], 0.3)
                    for quota in CREDIT_QUOTAS
                },
            }
            for program_id in (-5, 0, 1, 2, 3)
        ],
        "student_json_lines": make_json_lines(
            lambda: {
                "academic_histories": [make_history() for _ in range(rng.randrange(3))]
            }
        ),
        "grade_json_lines": make_json_lines(
            lambda: {
                "academic_history_id": pick([1]),
                "history_end_date": "NaT",
                **make_grade_record(),
            }
        ),
        "student_changes": make_change_feed(
            {
                **make_person("student_id", student_id),
                "country": "X",
                "city": pick(TEXTS, 0.2),
            }
            for student_id in [*rng.choices(STUDENT_IDS, k=30), 999, 12345]
        ),
        "academic_history_changes": make_change_feed(
            {
                "academic_history_id": key,
                "program_id": pick([0, 1]),
                "end_date": pick_date(),
                "status": pick(["ACTIVE"]),
            }
            for key in [*rng.choices(HISTORY_IDS, k=20), 999]
        ),
        "course_group_changes": make_change_feed(
            {
                **group,
                "sia_code": pick(
                    [group["sia_code"], "New-1", "new_1", "2025972"], 0.15
                ),
                "credits": pick([3]),
            }
            for group in [
                *rng.choices(groups, k=24),
                *({**group, "course_id": 999} for group in groups[:2]),
            ]
        ),
    }

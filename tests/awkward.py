"""Synthetic source tables with far more dirty data than production. All ids, phones and chat texts are fake.

Timestamps lie on a coarse grid, so ties and events exactly on a window, gap or cutoff boundary
are common. One skewed account holds a third of the rows, and some rows have many duplicates.
"""

from __future__ import annotations

import math
import random
from datetime import datetime

from tests.support import (
    START,
    SourceRow,
    assessment_row,
    at,
    roster_row,
    landing_file_row,
    message,
    video_row,
    prompt_row,
    update,
)

SKEWED_STUDENT_ID = "it's ${shared}\\"

_STUDENTS = [*(f"S{n}" for n in range(24)), "s1", " S2 ", "", "é", "\U0001f600", None]
_ACTIVITIES = [*(f"A{n}" for n in range(7)), "a1", "", "Ａ", "\U0001f3ac", None]
_SCHOOLS = ["north", "north", "south", "a/b=c", "", None]
_PHONES = [
    None,
    "",
    "n/a",
    *(f"{code}{n:03d}" for code in ("+999 ", "(999)") for n in range(25)),
]

_EDGE_CASE_TIMESTAMPS = [
    None,
    "",
    "  ",
    "yesterday",
    "2026-08-10",
    "2026-8-10 9:00:00",
    "2026-02-30 10:00:00",
    "2026-08-10 24:00:00",
    "2026-08-10 10:00:60",
    "2026-08-10 10:00:00.1234567",
    "2026-08-10 10:00:00\n",
    "\t2026-08-10 10:00:00",
    "0000-01-01 00:00:00",
    "1899-12-30 00:00:00",
    "1900-01-01 00:00:00",
    "1970-01-01 00:00:00",
    "2026-09-06 00:30:00",
    "2099-01-01 00:00:00",
    "0001-01-01 00:00:00",
    "1582-10-10 00:00:00",
]

_PAYLOADS = [
    None,
    "",
    '{"topic": "Clay"}',
    '{"topic": "D\\u00e9bat", "subject": "Clay"}',
    '{"topic": "Débat"}',
    '{"topic": 7, "subject": "Maps"}',
    '{"topic": null}',
    '{"inner": {"topic": "Hidden"}}',
    '[{"topic": "Listed"}]',
    '{"topic": "Cut',
    '{"topic": "Trailing"} x',
    "{'topic': 'Quoted'}",
    '{\n  "text": "the clip will not open"}',
    '{"text": "that was good fun"}',
    '{"text": ""}',
]

_EXPORTS = {
    "one/crm_students.csv": "\ufeffstudent_id,grade,parent_phone,note\r\n007,7,+9990001,x\r\n"
    "\r\nS2,seven,NA\r\nS3,99999999999999999999\r\n S4 ,+8,,\r\n",
    "one/bq_messages.csv": "student_id,activity_id,message_ts,direction,message_type,payload\n"
    '007,A,2026-08-03 08:00:00,outbound,video_link,"{""text"": ""a, b\\n\r\n\nc""}"\n'
    '007,B,2026-08-05 08:00:00,outbound,video_link,"NULL"\n',
    "one/bq_video_events.csv": "progress_percent,event_type,event_ts,activity_id,student_id\n"
    "5e1,video_progress,2026-08-03 09:00:00,B,007\n"
    "half,video_progress,2026-08-05 09:00:00,B,007\n"
    "90d,video_completed,2026-08-05 09:10:00,C,007\n",
    "two [1]/bq_video_events.csv": "student_id,event_ts\nS9,2026-08-03 09:00:00\nS9\n",
    "two [1]/bq_assessment_events.csv": "student_id,activity_id,event_ts,assessment_type,"
    "event_type\n007,A,2026-08-04 09:00:00,quiz,completed",
    "two [1]/Staff List.csv": "name,Name,hours\nAda,x,1.5\n",
    "three/bq_video_events.csv": "student_id,event_ts\nS1,2026-08-03 09:00:00\nS1,too,many\n",
    "three/bq_messages.csv": "student_id,activity_id\n",
    "three/crm_students.csv": "",
    "three/old/crm_students.csv": "student_id\nold\n",
    "three/crm_students.CSV": "student_id\nupper\n",
    "four/bq_video_events.csv": "\n\n",
    "f%20ive/bq_video_events.csv": "student_id\nS5\n",
    "six/bq_video_events.csv": "",
    "loose.csv": "student_id\nloose\n",
}


def generate_edge_case_rows(seed: int) -> list[SourceRow]:
    """Generate edge-case rows for all source tables."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_student_id() -> str | None:
        return SKEWED_STUDENT_ID if rng.random() < 1 / 3 else choice(_STUDENTS)

    def random_event_fields() -> dict:
        student_id = random_student_id()
        student_rng = random.Random(student_id)
        first_day = student_rng.randrange(40)
        day = first_day + rng.randrange(student_rng.choice([3, 10, 10, 70 - first_day]))
        hours = 24 * day + choice([0, 0, 0.5, 0.5, 1, 1.75, 23.5])
        ts = str(at(hours))
        utc_ts = ts.replace(" ", "T") + "Z"
        ts_variants = [utc_ts, f" {ts}+05:30 ", f"{ts}.000", f"{ts}.25"]
        return {
            "student": student_id,
            "activity": choice([_ACTIVITIES[day // 2 % 7]] * 20 + _ACTIVITIES),
            "time": choice(
                [ts] * 30 + ts_variants + [choice(_EDGE_CASE_TIMESTAMPS)] * 2
            ),
            "loaded": hours + choice([0, 0.25, 0.25, 1, 5, 24, 25, 240, 500, -2]),
        }

    def random_message() -> SourceRow:
        outbound_types = [
            "video_link",
            "quiz_start_prompt",
            "project_prompt",
            "quiz_start",
            "text",
            None,
        ]
        valid_cases = [("outbound", outbound_types)] * 6 + [
            ("inbound", ["help", "text"])
        ] * 4
        direction, message_types = choice(
            [*valid_cases, (None, outbound_types), ("In", outbound_types)]
        )
        return message(
            **random_event_fields(),
            direction=direction,
            kind=choice(message_types),
            payload=choice(_PAYLOADS),
        )

    def random_video_event() -> SourceRow:
        event_types = [
            "video_started",
            "video_completed",
            *["video_progress"] * 4,
            "paused",
            None,
        ]
        edge_value = choice([None, None, -1.0, -1.0, -0.0, 140.0, math.nan])
        progress = choice(
            [
                0.0,
                9.9,
                10.0,
                35.2,
                35.2,
                50.0,
                79.9,
                80.0,
                100.0,
                edge_value,
                edge_value,
            ]
        )
        return video_row(
            **random_event_fields(), progress=progress, kind=choice(event_types)
        )

    def random_assessment_event() -> SourceRow:
        score = choice([0.0, 3.0, 4.5, 7.0, 10.0, choice([None, -1.0, 30.0, math.nan])])
        max_score = choice(
            [10.0, 10.0, 20.0, 20.0, choice([None, 0.0, math.inf, math.nan])]
        )
        return assessment_row(
            **random_event_fields(),
            kind=choice(["quiz", "quiz", "quiz", "project", "project", "Quiz", None]),
            step=choice(
                [
                    "started",
                    "completed",
                    "completed",
                    "scored",
                    "scored",
                    "scored",
                    None,
                ]
            ),
            marks=(score, max_score),
        )

    def random_attributes() -> dict:
        return {
            "school": choice(_SCHOOLS),
            "grade": choice([7, 7, 7, 8, 70, None]),
            "phone": choice(_PHONES + ["+999 office 1"] * 15),
            "city": choice(["Port", None]),
            "gender": choice(["other", None]),
        }

    def random_update(number: int, recurring_states: list[dict]) -> SourceRow:
        student_id = random_student_id()
        hours = 168 * rng.randrange(10)
        deleted = rng.random() < 0.2
        return update(
            number,
            student_id,
            hours,
            deleted,
            **choice([*recurring_states, random_attributes()]),
        )

    events = [
        factory()
        for factory in (random_message, random_video_event, random_assessment_event)
        for _ in range(1000)
    ]
    events += rng.sample(events, 200) + rng.sample(events, 9) * 30
    roster = [roster_row(choice(_STUDENTS), **random_attributes()) for _ in range(45)]
    roster += map(
        roster_row, [SKEWED_STUDENT_ID, SKEWED_STUDENT_ID, "silent", "quiet", "absent"]
    )
    states = [random_attributes() for _ in range(3)]
    updates = [random_update(number, states) for number in range(90)]
    events += _cutoff_boundary_rows(max(row["loaded_at"] for _, row in events))
    rng.shuffle(events)
    return [
        *events,
        *roster,
        *updates,
        *(landing_file_row(*file) for file in _EXPORTS.items()),
    ]


def _cutoff_boundary_rows(latest_load: datetime) -> list[SourceRow]:
    """Return rows on both sides of each cutoff measured back from the latest load time."""
    now = (latest_load - START).total_seconds() / 3600
    week = 168
    return [
        *(
            prompt_row(student_id, "A1", now - 48)
            for student_id in ("silent", "quiet", "absent")
        ),
        video_row("silent", now - 2 * week - 1, 50.0),
        video_row("quiet", now - 2 * week, 50.0, activity="A2"),
        prompt_row("quiet", "A2", now - 2 * week, loaded=now),
        prompt_row(SKEWED_STUDENT_ID, "A6", 1, loaded=now),
        prompt_row(None, "late", now - week, loaded=now),
        prompt_row(None, "too new", now - week + 1, loaded=now),
    ]

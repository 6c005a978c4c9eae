"""Edge-case input tables. All rows are synthetic, and many are deliberately malformed."""

from __future__ import annotations

import random

from tests.builders import at, log_line

MALFORMED_LINES = [
    None,
    "",
    "   ",
    "--------- ring main opens here",
    "02-",
    "02-28 22:00:00.000 1 1 W Clock:",
    "02-28 22:00:00.000 1 1 W Clock: ",
    "02-28 22:00:00.000 1 1 I net.sync: dotted id=1",
    "02-28 22:00:00.000 1 1 I vold    : padded",
    "02-28 22:00:00.000 1 1 I Größe:tight",
    "02-28\t22:00:00.000\x0b1\f1\r\nI\tClock:\n\ttabs and breaks n=1",
    "junk 2024-02-28 22:00:00.000 99999999999 007 I Clock: oversized pid",
    "first part\n02-28 22:00:00.000 1 1 I Clock: second part x=1\nthird part y=2",
    "02-28 22:00:00.000 1 1 E Net: glued02-28 22:00:01.000 1 1 I Net: lines",
    "02-30 10:00:00.000 1 1 I Clock: no such day n=1",
    "13-01 10:00:00.000 1 1 I Clock: no such month",
    "00-00 10:00:00.000 1 1 I Clock: zeros",
    "02-28 24:00:00.000 1 1 I Clock: no such hour",
    "02-28 23:60:00.000 1 1 I Clock: no such minute",
    "02-28 23:59:60.000 1 1 I Clock: no such second",
    "02-29 00:00:00.000 1 1 I Clock: leap day",
    "01-01 00:00:00.001 1 1 V Clock: clock was reset",
    "٠٢-٢٨ 22:00:00.000 1 1 I Clock: other digits",
    log_line("lower case level", "d"),
    log_line("stray level", "7"),
]

CONTENTS = [
    "Failed to open the socket",
    "The screen is not on THE desk",
    "retry retry failed: eth0 café retry",
    "no\u00a0break\u3000wide\u2003em space=\u00a0x\u3000y",
    "cut here a=1\u2028b=2",
    "cut here a=1\u0085b=2",
    "on=TRUE, idle = false mode=eco ok=falſe",
    "n=1 n=2 m=x n=text m=3",
    "id=1 ID=2 Id=3 id_2=4",
    "a=-1.5e2 b=10d c=0x1F d=nan e=1e999 f=1_000 g=.5 h=5. i=+7 j=-0 k=inf l=007",
    "state: id=5",
    "{id=7} [temp:21.5] when=1709625699739",
    "at 12:30 see http://host.invalid/p?q=1",
    "größe=3 задержка=9 𐐀𐐁=4 x𐐀y=5 ½=6 e\u0301=7",
    "a==b c:=d ::e f=,g=1 =h i= j",
    "𐐀𐐁 接続 配置 🔋 ok🔋 Ошибка $1 \\n p=$2\\",
    "trailing spaces   ",
    "x" * 12_000 + " dump=" + "f" * 3_000,
    " ".join(f"k{i % 700}={i} word{'abc'[i % 3]}" for i in range(1_500)),
]

COMPONENTS = ["Clock", "clock", "KELXTo2Hub", "On_The__Net_", "ABCDef", "_", "x9Y"]


def _build_log_lines() -> list[tuple]:
    rng = random.Random(11)
    raw_lines = [*MALFORMED_LINES]
    for content in CONTENTS:
        raw_lines += [
            log_line(
                content,
                rng.choice("DEIVW"),
                rng.choice(COMPONENTS),
                at(hours=rng.randrange(150)),
            )
        ] * 2
    for _ in range(140):
        event_time = at(
            hours=rng.choice([0, 1, 2, 3, 30, 97, 98, 140]), minutes=rng.randrange(6)
        )
        content = f"{rng.choice(['tick', 'slow lease'])} latency_ms={rng.choice([1, 4, 4, 5, 7, 90, 'true', '3ms'])}"
        raw_lines += [
            log_line(
                content, rng.choice("DDEEIF"), rng.choice(COMPONENTS[:3]), event_time
            )
        ] * rng.choice([1, 1, 2, 9])
    raw_lines += [
        log_line("steady", "V", "Pump", at(minutes=minute))
        for minute in [*range(40), *[7] * 60, *[9] * 6]
    ]
    raw_lines += [log_line("newcomer", "W", "Late", at(hours=145))]
    rng.shuffle(raw_lines)
    return [
        (
            1000 - 7 * i,
            rng.choice([1, 1, 1, 2, 3, -4, 99]),
            i + 1,
            rng.choice([1, 1, 2, None]),
            text,
        )
        for i, text in enumerate(raw_lines)
    ] + [
        (5000 + i, 5, i + 1, 1, None if i % 2 else "\ufeffsent again")
        for i in range(30)
    ]


def _build_live_lines() -> list[tuple]:
    rng = random.Random(12)
    rows = [
        (rng.choice([1, None]), at(minutes=3), text)
        for text in [*MALFORMED_LINES, *map(log_line, CONTENTS)]
    ]
    for _ in range(160):
        minute = rng.randrange(130)
        line = log_line(
            f"battery={rng.choice([20, 80, 'low'])} ok=true",
            rng.choice("DE"),
            when=at(minutes=minute),
        )
        delay = rng.choice([0, 0, 5, 600, 600.001, -600, -600.001, 2_000_000])
        rows += [
            (rng.choice([1, 2, None]), at(minutes=minute, seconds=delay), line)
        ] * rng.choice([1, 1, 2, 6])
    messages = [(message_id, *row) for message_id, row in enumerate(rows)]
    messages += rng.choices(messages, k=80)
    rng.shuffle(messages)
    return messages


def _build_csv_lines() -> list[tuple]:
    header = "col1,col2,charging,note,level"
    lines_by_file = {
        1: [
            header,
            "1.5,2,true,plain,D",
            "1.5,2,true,plain,D",
            '"2.5","",FALSE,"cold, then ""warm""",',
            "1e2,-3,, padded ,stray",
            ",,,,",
            '3,4,true,"""",I',
            "3,4,true,back\\slash\\,I",
            "#5,4,true,hash,I",
            "5,4,true,nul\0inside\0,\0",
            "\x005,4,true,nul first,I",
            None,
            "",
            header,
            "1,2,true,short",
            "1,2,true,long,I,extra",
            '1,2,true,"open,I',
            '1,2,true,ba"re,I',
            '1,2,true,"tail"x,I',
            " 1,2,true,space,I",
            "NaN,2,true,nan,I",
            "1f,2,true,suffix,I",
            "1e999,2,true,overflow,I",
            "1,2,yes,flag,I",
        ],
        2: [
            header,
            "2147483647,2147483648,TRUE,,+5",
            "-2147483648,-1,false,,9223372036854775808",
        ],
        3: [None, "1,2,true,no header,E"],
        4: [header],
        5: ["7,8,true,first line is data,W", "9,10,false,second,W"],
    }
    rows = [
        (file_id, line_no, line)
        for file_id, lines in lines_by_file.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [(row_id, *row) for row_id, row in enumerate(rows)]


def _build_holdout_results() -> list[tuple]:
    rng = random.Random(13)
    confidences = [None, float("nan"), -0.1, 0.0, 0.3, 0.7, 0.95, 1.0, 1.2]
    return [
        (
            result_id,
            rng.choice([1, 1, 2, 3, 77]),
            rng.choice([0, 0, 1, 2, 9, None]),
            rng.choice([0, 0, 1, 4, -1, None]),
            rng.choice(confidences),
            at(hours=rng.randrange(60)),
        )
        for result_id in range(300)
    ] + [
        (300, 4, None, 1, 0.5, at(days=9)),
        (301, 6, 0, 0, 0.5, at()),
        (302, 7, 1, 1, 0.5, at()),
    ]


EDGE_CASE_TABLES = {
    "log_lines": _build_log_lines(),
    "log_files": [
        (1, "logs/bug report.log", at(days=3)),
        (5, "logs/bug report.log", at(days=3)),
        (2, "logs/bug report.log", at(days=1)),
        (3, "logs/Bug report.log", at(days=9)),
        (-4, "logs/bug report.log", at(days=8)),
        (6, "logs/no lines.log", at(days=2)),
    ],
    "live_lines": _build_live_lines(),
    "unlabeled_logs": [
        (record_id, [None, "", "Clock", "clock ", "Unseen"][record_id % 5], content)
        for record_id, content in enumerate(
            [None, "", 'a "quoted",\r\nbroken\\ line', "unheard words", *CONTENTS]
        )
    ],
    "csv_lines": _build_csv_lines(),
    "holdout_results": _build_holdout_results(),
    "model_runs": [
        (1, "level", "logistic", 0.1),
        (2, "spike", "forest", None),
        (3, "Level", "logistic", 1.0),
        (4, "level", "forest", None),
        (5, "level", "logistic", 0.3),
        (6, "level", "logistic", 0.5),
        (7, "level", "logistic", 0.7),
    ],
    "stop_words": [
        *[
            ("english", word)
            for word in ("the", "the", "IS", "not", "on", "to", "ошибка")
        ],
        *[("log_noise", word) for word in ("The", "tick", "tick", "café")],
    ],
}

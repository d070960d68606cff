"""Generators for small tables with many nulls, ties, duplicates and boundary values.

All data, including the passwords and malformed text, is synthetic.
"""

import json
import math
import random
from datetime import timedelta

from tallyard.period import AS_OF
from tests.support import append_to_tables, feb, format_log_record

TICK = timedelta(microseconds=1)
MIDNIGHT_BOUNDARIES = [
    feb(day) + offset
    for day in (0, 1, 21, 22, 27, 28, 29)
    for offset in (-TICK, timedelta(0), TICK)
]
RECENT_TIMESTAMPS = [
    AS_OF + timedelta(seconds=seconds) + offset
    for seconds in (-86_400, -1500, -900, -600, -300, -60, -30, 0, 300, 600)
    for offset in (-TICK, timedelta(0))
]
ENVIRONMENTS = range(1, 40)
TASKS = ["load", "Load", "load ", "extract_1", "_", "", "é"]
STATES = [
    None,
    "success",
    "success",
    "failed",
    "FAILED",
    "upstream_failed",
    "skipped",
    "queued",
    "running",
]
OWNERS = [None, "", " ", "ann", "Ann"]
PACKAGES = ["a", "A", "a-b", "A_b", "a.-b", " c\t", "d", "e"]
PASSWORDS = [None, "", "pw", "pw2", "p.*", "$1\\", "***", "é(", "a@b:c/d"]
URIS = [
    None,
    "",
    "/",
    "h",
    "h:1",
    "db://u:p@ss@h_1:5432/n",
    "db://u:p/w@h:1",
    "db://[::1]:80",
    "a://h:1:2",
    "//@:x",
]
SETTINGS = {
    "CORE__EXECUTOR": [
        "LocalExecutor",
        "LocalExecutor",
        "SequentialExecutor",
        "SequentialExecutor ",
    ],
    "CORE__SQL_CONN": URIS,
    "POSTGRES_HOST": ["db", "db", "db", "DB"],
    "POSTGRES_PORT": ["1", "1", "1", "1", "00099", "123456", "-1", " 5", "５"],
    "my_ToKeN": ["x"],
    "A": ["x", "x", "x", "x", "y", "see a://b:c@d and e://f:g@h"],
}


class RandomValueGenerator(random.Random):
    def __call__(self, *options):
        return self.choice(options)

    def some(self, options, max_size):
        return self.choices(options, k=self.randint(0, max_size))

    def text(self, lines, max_lines=4):
        return self(
            None, *["\n".join(self.some(lines, max_lines)) + self("", "\n")] * 9
        )


def order_payloads(pick):
    keys = ['"1"', '"\\u0031"', '"01"', '""', '"é"', '"a\\"b"']
    amounts = ["0", "1.005", "-1.005", "0.004", "7", "1428e-2", "2E3"] * 4
    amounts += ["1e15", "null", '"1"', "true", "{}", "NaN"]
    for payload_id in range(400):
        text = (
            "{"
            + ", ".join(f"{key}: {pick(*amounts)}" for key in pick.some(keys, 4))
            + "}"
        )
        text = pick(
            *[text] * 20, None, " ", "[1]", text[:-1], f"{text} x", f"\n{text}\t"
        )
        yield (
            payload_id,
            pick(1, 1, 2, 3, 99),
            pick(None, *MIDNIGHT_BOUNDARIES),
            pick(*MIDNIGHT_BOUNDARIES),
            text,
        )


def orders(pick):
    for key in range(100):
        yield (
            key,
            pick(None, 0.0, 2.675, -0.005, 1e-9, 9e14, 1e15, math.nan, math.inf),
            pick(None, *MIDNIGHT_BOUNDARIES),
        )


def workflows(pick):
    for workflow_id in range(1, 13):
        names = [*TASKS, None]
        tasks = [
            (name, pick(None, pick.some(names, 2)), pick(*OWNERS))
            for name in pick.some(names, 8)
        ]
        start_date = (
            feb(26).date()
            if workflow_id == 1
            else pick(None, *[ts.date() for ts in MIDNIGHT_BOUNDARIES])
        )
        yield (
            workflow_id,
            1,
            "w",
            start_date,
            pick(None, True, False),
            pick(None, True, False),
            pick(*OWNERS),
            tasks,
        )


def workflow_limits(pick):
    limits = [None, 0, -1, 540, 2**31 - 1]
    for workflow_id in range(2, 15):
        task_limits = pick(
            None,
            *[[(name, pick(*limits)) for name in pick.some([*TASKS, None], 6)]] * 4,
        )
        yield (
            workflow_id,
            pick(*limits),
            pick(None, 0, 2),
            pick(None, 0, 1),
            task_limits,
        )


def task_runs(pick):
    for job_id in range(600):
        task = (
            pick.randint(1, 13),
            pick(*ENVIRONMENTS),
            pick(*TASKS),
            pick(*MIDNIGHT_BOUNDARIES[-8:-3]),
            pick(1, 2),
        )
        outputs = pick(
            None,
            (
                pick(None, 2**53 + 1),
                pick(None, math.nan, -math.inf),
                pick(None, ""),
                None,
            ),
        )
        timestamps = (pick(None, *RECENT_TIMESTAMPS), pick(None, *RECENT_TIMESTAMPS))
        yield (
            job_id,
            *task,
            pick(*STATES),
            pick(None, "q"),
            None,
            *timestamps,
            pick(None, "", "{}"),
            outputs,
        )


def task_logs(pick):
    json_fields = {
        "asctime": "2025-02-01 10:00:00,001",
        "filename": "a",
        "lineno": 0,
        "levelname": "ERROR",
    }
    for job_id in range(0, 600, 3):
        env_id = pick(1, 2, 3, 4)
        path = f"{pick('w', 'é', '', 'a/b')}/t/2025-02-{pick(26, 27, 30)}T00:00:00+00:00/{pick('1', '01', 'x')}.log"
        for line_no in pick.sample(
            [1, 2, 3, 1023, 1024, 5000, 2**31 - 1], pick.randint(1, 7)
        ):
            message = " ".join(
                pick.some(["12", "3", "٣", "", "\r", *filter(None, PASSWORDS)], 3)
            )
            records = [
                format_log_record(message, level)
                for level in ("INFO", "WARNING", "ERROR", "CRITICAL", "ERRORS")
            ]
            records.append(
                json.dumps(json_fields | {"message": message}).replace(
                    "ERROR", pick("ERROR", "\\u0045RROR")
                )
            )
            text = pick(
                *records,
                None,
                message,
                f"a.BError: {message}",
                "Exception",
                "BError:",
                "x" * 12_000,
            )
            yield (job_id, env_id, path, line_no, text, pick(*RECENT_TIMESTAMPS))


def heartbeats(pick):
    for _ in range(900):
        state = pick(*[None, "running"] * 4, "success", "failed", "Failed")
        job_type = pick(*["task"] * 6, "scheduler", "Task")
        yield (
            pick.randrange(250),
            pick(*ENVIRONMENTS),
            job_type,
            state,
            pick(None, *RECENT_TIMESTAMPS),
            pick(*RECENT_TIMESTAMPS),
        )


def environments(pick):
    lines = [
        'declare -x A="1"',
        'declare -- A=""',
        'declare -r A="2"',
        'declare -rx B="\\"\\\\"',
        "declare -ir C",
        "",
    ]
    for env_id in ENVIRONMENTS[1:]:
        image = pick(None, "one", "one", "two", "unknown")
        python_version = pick(None, "3.10", "3.10.1", "3.100", "3.1")
        seconds = pick(
            None, math.nan, -1.0, 1e9, 0.0, 0.0005, 2.0, 7.2495, 300.5, 1234567.0
        )
        yield (
            env_id,
            "e",
            image,
            python_version,
            pick(None, 0, 1, 124),
            seconds,
            pick.text([*lines, 'declare -x D="a"\r']),
        )


def env_settings(pick):
    for setting_id in range(900):
        name = pick(*SETTINGS)
        layer = pick("default", "alias", "explicit", "fixed", "startup", "Fixed")
        yield (
            setting_id,
            pick(*ENVIRONMENTS),
            layer,
            pick(*[name] * 9, f"{name} "),
            pick(None, "", *SETTINGS[name]),
        )


def saved_connections(pick):
    fields = [
        '"a": 1',
        '"a": "x"',
        '"\\u0061": null',
        '"Secrets": ""',
        '"b": [1]',
        '"c": {}',
        '"": false',
    ]
    for connection_id in range(60):
        extras = pick(
            None, "", "[1]", '{"a":', *["{" + ",".join(pick.some(fields, 4)) + "}"] * 8
        )
        yield (
            connection_id,
            pick(1, 1, 1, 2, 9),
            "c",
            pick(*URIS),
            pick(*PASSWORDS),
            extras,
        )


def stored_files(pick):
    lines = [
        "a==1",
        "A_b [x] == 2 ; y",
        "d==1 # -c x",
        "d===1",
        "e>=1",
        "-e==1",
        "--constraint x",
        "DAG",
        "flowkit\r",
    ]
    paths = [
        "dags/a.py",
        "dags/A.PY",
        "Dags/a.py",
        "plugins/a",
        "plugins/É",
        "plugins/.a",
        "plugins/b/c",
    ]
    for env_id in ENVIRONMENTS:
        for location in ("remote", "local", "backup"):
            for path in pick.sample([*paths, "requirements/requirements.txt"], 5):
                text = pick.text(lines)
                yield (
                    env_id,
                    location,
                    path,
                    pick(None, feb(1)),
                    pick(None, 1),
                    None if text is None else text.encode(),
                )


def package_reports(pick):
    for report_id in range(700):
        requires = "Requires:" + ",".join(pick.some([*PACKAGES, "", "unreported"], 3))
        text = pick.text(
            [
                "Version: 1",
                "Version: v2",
                "Version: 1\r",
                "Version: none",
                requires,
                requires,
            ],
            2,
        )
        yield (
            report_id,
            pick(*ENVIRONMENTS[:20]),
            pick(*PACKAGES),
            pick(*MIDNIGHT_BOUNDARIES[:5]),
            text,
        )


def write_edge_case_tables(tables_dir, seed):
    pick = RandomValueGenerator(seed)
    unique_row_generators = (
        orders,
        workflows,
        task_runs,
        environments,
        env_settings,
        saved_connections,
        package_reports,
    )
    tables = {
        generator.__name__: list(generator(pick))
        for generator in (*unique_row_generators, workflow_limits)
    }
    for generator in (order_payloads, task_logs, heartbeats, stored_files):
        tables[generator.__name__] = [
            row for row in generator(pick) for _ in range(pick(1, 1, 1, 2))
        ]
    pins = [
        (tag, name, pick("1", "2"), name != "d")
        for tag in ("one", "two")
        for name in ("a", "a-b", "d")
    ]
    append_to_tables(tables_dir, version_pins=pins)
    for rows in tables.values():
        pick.shuffle(rows)
    for batch_index in (0, 1):
        append_to_tables(
            tables_dir, **{name: rows[batch_index::2] for name, rows in tables.items()}
        )

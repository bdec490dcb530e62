"""Small edge-case input tables with nulls, duplicates, ties and malformed values.

All addresses, hosts, log lines and corrupted text are synthetic test data.
"""

from datetime import UTC, datetime, timedelta
from math import inf, nan

import numpy as np

from tests.support import to_line_rows

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
NBSP = "\N{NO-BREAK SPACE}"
START = datetime(2024, 3, 10, 9, 59, 56, tzinfo=UTC)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


RANKINGS = [
    ("a", 2000, None),
    ("a", 2000, 7),
    ("a", 1500, 9),
    ("a", None, 1),
    ("b", 1000, 2),
    ("b", 1000, 2),
    ("c", None, None),
    ("é", 1001, None),
    ("", 11, 3),
    (None, 5000, 4),
]

VISITS = [
    ("10.0.0.1", "a", "1980-02-01", 1.0, None, "SE", None, "x"),
    ("10.0.0.2", "b", "1980-02-30", 2.0, None, "SE", None, "X"),
    (None, "b", "1980-03-01", 2.0, None, "", None, "x"),
    ("10.0.0.100", "c", "1980-01-01", 90.0, None, "NO", None, ""),
    ("10.0.0.101", "c", "1980-04-01", 80.0, None, None, None, "x"),
    ("10.0.0.1012345", "é", "1999-1-1", nan, None, "NO", None, None),
    ("", "", "1982-01-01", None, None, "NO", None, "y"),
    ("😀😀😀😀😀😀😀😀😀", "A", "1981-01-01", -1.0, None, "SE", None, "x"),
    ("10.0.0.3", None, "1981-01-01", 500.0),
    ("10.0.0.3", "a ", None, 500.0),
    ("10.0.0.4", "a", "1981-01-01\n", 700.0),
]

CRAWL = {
    "crawl/one": [
        f"{BOM}see http://early.example/ first",
        "http://a.example/ 10.0.0.1 20240101 text/html 10",
        "http://x.example/ and http://x.example/ again, and more",
        f'<a href="https://y.example/\\N">y</a>\thttp://z{NBSP}z\vhttp://v\fhttp://f',
        "",
        "HTTP://upper.example/ http:// https://http://nested http://cut\rhttp://é\nhttp://n",
        "httpd    ",
        "http://x.example/\N{LINE SEPARATOR}tail",
        "\\N",
        "http://nul\0byte http://control\1\x1c\x85byte",
    ],
    "crawl/_two, [odd] %41+é": [
        "  no header, http://x.example/",
        "http://a.example/ 1 2 3 4",
        "",
    ],
    "crawl/one/"
    + "long" * 80: ["http://b.example/ 1 2 3 4 5", "http://b.example/ 1 2 3 4\n"],
}

IMPORTS = {
    "rankings/a": ["a,2000,1", "", ",,", "\\N,\\N,+07"],
    "rankings/b": ["b, 1,1.0,more", "c,2147483648,-2147483648", "d,12\n"],
    "uservisits/a": [
        "1.1.1.1,a,1980-02-01, 1e1 ,agent,SE,sv,word,3",
        '1.1.1.2,a,,NaN,"x, y",SE,sv,word,3',
        "\\N,a,1981-01-01,.5",
        ",,,1e999",
        ",,,1d",
        ",,,\t2",
    ],
    "train/a": [
        "10 1:1 3:2.5",
        " 1e1  2:-1e-2 ",
        "+2 3:.5",
        "-0 1:1",
        "0",
        "7 2:1 2:1",
        "7 0:1",
        "7 9:1e999",
        "7 9:",
        "7 1234567890:1",
        "# note",
        "",
        "NaN 1:1",
        "2\t1:1",
    ],
    "test/a": ["10.0 003:1", "2 4:1", "-1"],
    "trainer/a": ["5 1:1"],
}

_PAIRS = [
    ("7", "1"),
    ("0000000007", "+2"),
    ("7", "2147483647"),
    ("7", "2147483647"),
    ("-3", "-5"),
    (None, "3"),
    (None, None),
    ("", ""),
    ("k", " 1"),
    ("k", "1\n"),
    ("k\t", "1.0"),
    ("😀", "٣"),
    ("\uffff", "ff"),
    ("big", "9223372036854775807"),
    ("big", "1"),
    ("back", "9223372036854775807"),
    ("back", "5"),
    ("back", "-6"),
    ("over", "9223372036854775808"),
]
RECORDS = [
    (-42, 9, None, at(0), f"{BOM}first", "1"),
    *(
        (n, n % 4 + 1, at(-7 * n), at(n // 2 * 0.999), *pair)
        for n, pair in enumerate(_PAIRS)
    ),
    *[(12345678901, 1, at(2), at(2), "7", "9")] * 2,
]


def _make_points() -> list[tuple]:
    """Build points with a constant, a duplicate and a large-offset feature, then append invalid rows.

    There are fewer valid training rows than category codes.
    """
    rng = np.random.default_rng(0)
    rows = []
    for point_id in range(24):
        features = rng.normal(size=16).round(1)
        features[3], features[4], features[5] = 0.1, features[0], features[5] + 1000
        codes = [*rng.integers(0, 2, 8).tolist(), *rng.integers(0, 20, 8).tolist()]
        labels = (
            float(features[0] + features[1] > 0),
            float(point_id % 3),
            features[:3].sum(),
        )
        rows.append(
            (
                point_id,
                "train" if point_id % 4 else "test",
                *labels,
                codes,
                features.tolist(),
            )
        )
    _, _, *labels, codes, features = rows[1]
    invalid_features = [
        None,
        [],
        features[1:],
        *([bad, *features[1:]] for bad in (None, nan, inf, -inf)),
    ]
    invalid_codes = [
        None,
        [],
        codes[:8],
        [None, *codes[1:]],
        [2, *codes[1:]],
        [*codes[:15], 20],
    ]
    invalid_rows = [
        *(("train", *labels, codes, invalid) for invalid in invalid_features),
        *(("train", *labels, invalid, features) for invalid in invalid_codes),
        ("train", -1.0, 2.5, nan, codes, features),
        ("test", None, None, None, codes, features),
        ("spare", -0.0, 4.0, inf, codes, features),
    ]
    return rows + [(2**40 + offset, *row) for offset, row in enumerate(invalid_rows)]


RATINGS = [
    (1, 10, 4.0, 1.0, "train"),
    (1, 10, 2.0, 0.0, "train"),
    (1, 11, 5.0, 1.0, "train"),
    (1, 11, 1.0, 0.0, "test"),
    (1, 11, 1.0, 0.0, "test"),
    (2**40, 11, 3.0, 1.0, "train"),
    (2**40, 10, 3.5, 1.0, "test"),
    (2**40 + 1, -(2**35), 0.0, 0.0, "train"),
    (3, 10, 1.0, 1.0, "test"),
    (1, 12, 1.0, 1.0, "test"),
    (1, 10, nan, 2.0, "test"),
    (None, 10, 1.0, 1.0, "train"),
    (1, None, 1.0, None, "train"),
    (1, 10, 1.0, 1.0, "spare"),
]

EDGES = [
    (1, 2, 0.5),
    (1, 2, 0.5),
    (2, 1, 1.0),
    (2, 3, -1.0),
    (3, 3, 2.0),
    (3, 1, 0.0),
    (2**40, -1, 1.0),
    (4, 1, nan),
    (None, 1, 1.0),
    (1, 4, None),
]

BASKETS = [
    (1, 1, at(0), [12, 3, 3, None]),
    (2, 1, at(0), [7]),
    (3, 1, at(3600), [3, 12]),
    (5, 2, at(0), [7, -1]),
    (4, 2, at(3600), [12, 3]),
    (6, 3, at(0), None),
    (7, 3, at(0), []),
    (8, 4, at(0), [None]),
    (9, None, at(0), [3]),
]

CORPUS = [
    (1, 1, "a b  a b a b a b a b "),
    (2, 1, f"A a\tb c{NBSP}d e\N{COMBINING ACUTE ACCENT} é"),
    (3, -(2**40), f"{BOM}a\rb\nc"),
    (4, 3, ""),
    (5, 3, "  "),
]

BLOCKS = [
    ("a", 0, 5, 2, 3, [1.0, 2.0, 3.0, 4.0, 5.0, 6.0]),
    ("a", 0, 2**40, 16, 16, [float(n) for n in range(256)]),
    ("a", 1, 5, 1, 1, [nan]),
    ("a", 2, 5, 17, 1, [1.0] * 17),
    ("a", 3, 5, 2**30, 2**30, []),
    ("a", 4, 6, 1, 1, [1.0]),
    ("b", 5, -1, 3, 1, [1.0, 0.5, 2.0]),
    ("b", 2**40, -1, 1, 16, [0.5] * 16),
    ("b", 5, 7, 1, 2, [1.0, None]),
    ("c", 5, 8, 1, 1, [1.0]),
]


def task_finished_line(
    timestamp: str, millis: int | str, host: str, task: str = "3.0"
) -> str:
    return f"{timestamp} INFO [t] Manager - Finished task {task} in stage 1 (TID 9) in {millis} ms on {host}"


def process_stats_line(pid: int | str, name: str, heap: str = "512m") -> str:
    return f" {pid} {name}\t{heap} 2048m 60m n/a 85.50% 1%"


_WORKER_LOGS = {
    "disk": [
        "xvdb 9",
        "Device: x",
        "xvdb 1 40.0",
        "\txvdc  60 ",
        "xvdb1 5",
        "xvdb 1.",
        "Device",
        "Device",
    ],
    "jvmtop": [
        process_stats_line(42, "ExecutorBackend"),
        process_stats_line(424, "ExecutorBackend", "1.5m") + " more",
        process_stats_line(9, "ExecutorBackend", "1g"),
        "",
        " \t",
        "noise",
        "",
        process_stats_line("0041", "tanode.DataNode"),
        process_stats_line(1234567890, "tanode.DataNode"),
    ],
    "net": [
        "java/424/0\t1.5\t2",
        "java/4240/0 8 8",
        "x/41/0 1 1",
        "",
        "",
        "a:50010-b 3 4",
        "j/424/0 -1 2",
    ],
    "iftop": ["", "text"],
}

LOGS = {
    "r1/hosts": ["w9", "w1 slots=0", "w8", "", "w1 slots=8", "w1", " w2"],
    "r2/hosts": ["", "w1"],
    "r1/spark.log": [
        task_finished_line("2024-03-10 02:00:01", 3500, "w1"),
        task_finished_line("2024-03-10 02:00:01", 3500, "w1 (1/2)"),
        task_finished_line("2024-03-10 01:59:59", 999, "w/é=%"),
        task_finished_line("2024-03-10 02:00:03", 1000, "garbled" * 50),
        task_finished_line("2024-02-30 02:00:01", 1, "w1"),
        task_finished_line("2024-03-10 24:00:01", 1, "w1"),
        task_finished_line("2024-03-10 02:00:01", "1.5", "w1"),
        task_finished_line("2024-03-10 02:00:01", 1, ""),
        task_finished_line("2024-03-10 02:00:01", 1, "w1", task="3."),
        "Finished task",
    ],
    "r1/w1/spark.log": [task_finished_line("2020-01-01 00:00:00", 1, "w1")],
    **{
        f"{run}/w1/{tool}-query-3a.log": log
        for tool, log in _WORKER_LOGS.items()
        for run in ("r1", "r2")
    },
    "r1/w2/net-query-3a.log": _WORKER_LOGS["net"],
    "r1/w2/disk-query-a-query-b.log": ["Device", "xvdb 5"],
    "r1/w2/-query-a-query-b.log": ["no tool"],
    "r1/w2/disk-query-.log": ["Device"],
    "r1/batches.txt": [
        *(f"(execution: {n % 7}.5 s)" for n in range(14)),
        "(execution: 1 s) cut",
        "(execution: . s)",
    ],
    "r2/batches.txt": ["(execution: 1 s)"] * 10,
    "r1/timings-4.txt": [f"Time taken: {n} seconds" for n in (1, 2, 4, 8, 16)]
    + ["INFO Time: 3"],
    "r2/timings-4_b.txt": ["Time: 1", "Time: 2", "Time: 3"],
    "r1/timings-1a.txt": [
        "Time: 1.5",
        "a: b Time: 2",
        "Time: 3s",
        "time: 4",
        "MapReduce Time: 5",
    ],
    "r2/timings-1a.txt": ["nothing"],
    "r1/trials.txt": [
        'results: {"testName":"t","results":[1,"2",3.5,{"a":1e1,"b":"2","A":-1,"c":null},[4],null,true]}',
        'jsonResults: {"results":[{"a\\"":1},"{\\"a\\":1}",{"n":{"a":1}},2],"testName":"\\u00e9"} ',
        'results: {"testName":"t","results":[1,2',
        'results: {"testName":"t","results":[1]} trailing',
        'results: {"testName":"t","results":[1]},{"end":true}]',
        'results: {"testName":7,"results":[1]}',
        'results: {"testName":"t","results":{"a":1}}',
        "results: {'testName':'t','results':[1]}",
        'results: [{"testName":"t","results":[1]}]',
        "results: 1.0,2.0",
    ],
}

EDGE_CASE_TABLES = {
    "rankings": RANKINGS,
    "uservisits": VISITS,
    "crawl": to_line_rows(CRAWL),
    "import_lines": to_line_rows(IMPORTS),
    "cluster_logs": to_line_rows(LOGS),
    "kv_records": RECORDS,
    "points": _make_points(),
    "ratings": RATINGS,
    "similarity_edges": EDGES,
    "baskets": BASKETS,
    "corpus_lines": CORPUS,
    "matrix_blocks": BLOCKS,
    "embeddings": [
        (1, [0.1] * 64),
        (2, [0.1] * 64),
        (3, [1.0] + [0.1] * 63),
        (4, None),
        (5, [nan] * 64),
    ],
}

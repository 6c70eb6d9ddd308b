"""Generators for the standard tables with edge-case data. All content is synthetic, including corrupted text and user info."""

import random
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from linktally.sources import schemas

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"

SUFFIX_RULES = [
    ("example", "plain", False),
    ("xa", "plain", False),
    ("co.xa", "plain", False),
    ("o'k.xa", "plain", False),
    ("a.b.co.xa", "plain", False),
    ("town.xa", "wildcard", False),
    ("city.town.xa", "exception", False),
    ("zz", "wildcard", False),
    ("www.zz", "exception", False),
    ("a.www.zz", "plain", False),
    ("both.xa", "plain", False),
    ("both.xa", "wildcard", False),
    ("pages.example", "plain", True),
]
AUTHORS = [
    *["hot"] * 9,
    *(
        None,
        "",
        " ",
        "null",
        "NA",
        "007",
        "ann",
        "Ann",
        "ann ",
        "[UNK]",
        'a,"b"\\',
        "two\nlines",
        "cr\r\nlf",
        "#x",
    ),
    *("\N{ROCKET}", "\N{FULLWIDTH DIGIT TWO}"),
]
WORDS = [
    "data",
    "ai",
    "computer",
    "null",
    "nan",
    "uptodate",
    "c",
    "html5",
    "said",
    "zero",
    "k",
]
TITLE_PIECES = [
    *WORDS,
    *("", " ", "\t", "\n", "\x1f", NO_BREAK, WIDE_SPACE, "\N{ZERO WIDTH SPACE}"),
    *("Up-to-date", "C++", "HTML5?!", "DATA", "Open  Source", "GitHub", "Python"),
    *("\N{ARABIC-INDIC DIGIT THREE}", "x\N{SUPERSCRIPT TWO}", "\N{ROCKET}"),
    *("caf\N{LATIN SMALL LETTER E WITH ACUTE}", "\N{KELVIN SIGN}"),
]
CORPUS_WORDS = [
    *["the"] * 12,
    *(
        "",
        "",
        "The",
        "null",
        "nan",
        "NA",
        "[UNK]",
        "a,b",
        '"so"',
        '"',
        "a\\",
        "tab\tbed",
        "two\nlines",
        "\r",
        "#1",
    ),
    *(NO_BREAK, "\N{ROCKET}", "\N{FULLWIDTH DIGIT TWO}"),
]
HOST_LABELS = [
    "a",
    "b",
    "www",
    "co",
    "City",
    "A_b",
    "",
    "x\ny",
    "\N{ROCKET}",
    "long" * 12,
]
PATHS = [
    "",
    "/",
    "/a.PDF",
    "/Own er/x.tar.gz?q=1",
    "?to=a@b.xa/c.d",
    "#/x.y",
    '/a,"b"\\',
    "/x.toolong",
    "/a.b\n",
]
TIMESTAMPS = [
    datetime(2024, 1, 1, tzinfo=UTC),
    datetime(2025, 1, 1, tzinfo=UTC),
    datetime(2023, 1, 15, 10, 30, tzinfo=UTC),
    datetime(2024, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
    datetime(2024, 11, 3, 4, 15, tzinfo=UTC),
    datetime(1969, 12, 31, 23, 59, 59, 500000, tzinfo=UTC),
]
SCORES = [None, -1, 0, *[1] * 8, 2, 2, 5, 6, 15, 16, 50, 51, 100, 101, 150, 151, 4000]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "float": pa.float32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write each named table to Parquet using its standard schema and return the directory path."""
    folder.mkdir(exist_ok=True)
    for name, rows in tables.items():
        fields = (field.split() for field in getattr(schemas, name.upper()).split(", "))
        schema = pa.schema(
            {column: _ARROW_TYPES[type_name] for column, type_name in fields}
        )
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def random_edge_case_url(rng: random.Random) -> str | None:
    """Generate a URL from edge-case schemes, user info, hosts, ports and paths."""
    if rng.random() < 0.08:
        return rng.choice(
            [
                None,
                "",
                " ",
                "https://",
                "localhost",
                "http://192.0.2.1/",
                "https://[::1]/a.b",
                "no link",
            ]
        )
    if rng.random() < 0.3:
        return "https://www.hot.example/owner/page"
    labels = rng.choices(HOST_LABELS, k=rng.randrange(4))
    parts = [
        rng.choice(["", "", "", "", " ", NO_BREAK]),
        rng.choice(
            [
                "https://",
                "https://",
                "https://",
                "http://",
                "http://",
                "",
                "HTTP://",
                "ftp://",
                "//",
            ]
        ),
        rng.choice(["", "", "", "guest@", "a:b@c@", " "]),
        ".".join(
            [
                *labels,
                rng.choice(
                    [*(suffix for suffix, _, _ in SUFFIX_RULES), "EXAMPLE", "unknown"]
                ),
            ]
        ),
        rng.choice(["", "", "", ".", "..", ":8080", "\x1f", ". "]),
        rng.choice(PATHS),
    ]
    return "".join(parts)


def _random_title(rng: random.Random) -> str | None:
    return (
        None
        if rng.random() < 0.05
        else " ".join(rng.choices(TITLE_PIECES, k=rng.choice([0, 1, 1, 2, 5, 9, 70])))
    )


def _random_timestamp(rng: random.Random) -> datetime | None:
    if rng.random() < 0.4:
        return rng.choice([None, *TIMESTAMPS, TIMESTAMPS[2], TIMESTAMPS[2]])
    return datetime(2022, 6, 1, tzinfo=UTC) + timedelta(
        minutes=rng.randrange(1_500_000)
    )


def _random_author(rng: random.Random) -> str | None:
    return f"rare{rng.randrange(400)}" if rng.random() < 0.2 else rng.choice(AUTHORS)


def _random_item(rng: random.Random, item_id: int) -> tuple:
    item_type = rng.choice([*["story"] * 12, "Story", "comment", None])
    text = rng.choice([None, None, "", "body"])
    dead = rng.choice([None, None, None, False, False, True])
    return (
        item_id,
        item_type,
        _random_author(rng),
        _random_timestamp(rng),
        _random_title(rng),
        text,
        random_edge_case_url(rng),
        rng.choice(SCORES),
        dead,
    )


def _random_post(rng: random.Random, post_id: int) -> tuple:
    timestamp = _random_timestamp(rng)
    epoch_seconds = timestamp and int(timestamp.timestamp())
    return (
        post_id,
        _random_title(rng),
        random_edge_case_url(rng),
        rng.choice(SCORES),
        epoch_seconds,
        rng.choice([None, 0, 7]),
        _random_author(rng),
    )


def _random_document(rng: random.Random, length: int | None) -> str | None:
    if length is None:
        return None
    return " ".join(
        rng.choice(CORPUS_WORDS) if rng.random() < 0.7 else f"w{rng.randrange(500)}"
        for _ in range(length)
    )


def _random_load_run(rng: random.Random, run_id: int) -> tuple:
    tables = rng.choice(["items", "Items"]), rng.choice(
        ["a", "A", "", "x/y", *(f"t{i}" for i in range(12))]
    )
    timestamps = [rng.choice([None, *TIMESTAMPS[:3]]) for _ in range(3)]
    status = rng.choice(["running", "failed", "completed", "Running", None])
    return (
        run_id,
        *tables,
        timestamps[0],
        rng.choice([None, 0, 9]),
        rng.choice([None, 5]),
        *timestamps[1:],
        status,
    )


def _random_log_entry(rng: random.Random, log_id: int) -> tuple:
    key_fields = (
        rng.randrange(40),
        rng.randint(1, 3),
        rng.choice(["train", "test", "other"]),
        rng.randrange(2),
    )
    loss = rng.choice(
        [
            None,
            float("nan"),
            float("inf"),
            float("-inf"),
            0.5,
            0.5,
            0.5,
            1.25,
            rng.random(),
        ]
    )
    return (
        log_id,
        *key_fields,
        rng.choice([-1, 0, 3, 128, 128]),
        loss,
        rng.choice(TIMESTAMPS[:2]),
    )


def _random_model_tables(rng: random.Random) -> dict[str, list[tuple]]:
    def random_vector(dim: int, stddev: float = 1.0) -> list[float]:
        return [rng.gauss(0, stddev) for _ in range(dim)]

    vectors = {word: random_vector(300) for word in WORDS} | {"zero": [0.0] * 300}
    vectors |= {"nan": vectors["null"], "c": [2 * value for value in vectors["null"]]}
    entities = {
        "author": ["[UNK]", "hot", "ann", "", "null"],
        "domain": ["[UNK]", "hot.example", "a.co.xa"],
    }
    layer_sizes = [337, 6, 5, 4, 1]
    return {
        "word_vectors": [
            (word, index, values)
            for index, (word, values) in enumerate(vectors.items())
        ],
        "entity_vectors": [
            (kind, name, random_vector(16))
            for kind in entities
            for name in entities[kind]
        ],
        "model_layers": [
            (
                layer,
                unit,
                random_vector(layer_sizes[layer - 1], layer_sizes[layer - 1] ** -0.5),
                rng.random(),
            )
            for layer in range(1, len(layer_sizes))
            for unit in range(layer_sizes[layer])
        ],
    }


def write_edge_case_tables(folder: Path, scale: int, seed: int = 7) -> str:
    """Write all standard tables to ``folder`` in random row order. At scale 0, only the rule and model tables have rows."""
    rng = random.Random(seed)

    def add_duplicates(rows: list[tuple]) -> list[tuple]:
        return rows + rows[::5]

    doc_lengths = [None, 0, 1, 4, 5, 6, 40, 40, 1020, 1060, 1090, 5000] * scale
    tables = {
        "site_items": [_random_item(rng, 5 * i) for i in range(4500 * scale)],
        "item_refreshes": add_duplicates(
            [
                (
                    i,
                    *_random_item(rng, rng.choice([0, rng.randrange(300), 2**40])),
                    rng.choice(TIMESTAMPS),
                )
                for i in range(700 * scale)
            ]
        ),
        "url_export": add_duplicates(
            [(i, random_edge_case_url(rng)) for i in range(2500 * scale)]
        ),
        "load_runs": [_random_load_run(rng, i) for i in range(150 * scale)],
        "posts": [_random_post(rng, 2**60 + i) for i in range(900 * scale)],
        "prediction_requests": add_duplicates(
            [
                (
                    i,
                    _random_title(rng) or "",
                    _random_author(rng) or "",
                    random_edge_case_url(rng) or "",
                    _random_timestamp(rng),
                    rng.choice(TIMESTAMPS),
                )
                for i in range(150 * scale)
            ]
        ),
        "corpus_docs": [
            (3 * i - 4, _random_document(rng, length))
            for i, length in enumerate(doc_lengths)
        ],
        "training_log": add_duplicates(
            [_random_log_entry(rng, i) for i in range(700 * scale)]
        ),
        "suffix_rules": list(SUFFIX_RULES),
        **_random_model_tables(rng),
    }
    for name, rows in tables.items():
        rng.shuffle(rows)
    return write_tables(folder, **tables)

"""Small edge-case inputs that every corpus operator must handle. All texts are synthetic."""

import base64
import json
import random
import textwrap

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = "id key row spans names verdict kept toxic fingerprint match turns root term".split()

FRAGMENTS = [
    *(" ", " ", "  ", "\n", "\r\n", "\t", "\v", "\x00", "\x1c", "\x85", " ", "　"),
    *(
        "a",
        "The",
        "th",
        "ing",
        "'s",
        ".",
        ",",
        "=",
        "-",
        "#",
        "|",
        "0",
        "É",
        "é",
        "中",
        "😀",
    ),
]


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    words = (
        "".join(rng.choices("aeioubcdlmnrst", k=rng.randint(2, 7)))
        for _ in range(num_words)
    )
    return "".join(word + rng.choice([" "] * 11 + [".\n"]) for word in words)


def generate_random_texts(
    count: int, fragments=FRAGMENTS, max_fragments: int = 40
) -> list[str]:
    rng = random.Random(count)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def edge_case_rows(long_words: int = 30_000) -> list[tuple[int | None, str | None]]:
    """Return (id, text) rows with null, empty, blank, long and tied texts.

    Also includes a duplicate row and a null id.
    """
    texts = [
        None,
        "",
        " \n\t",
        "x",
        "same",
        "same",
        generate_prose(1, 80),
        generate_prose(2, long_words),
        "=" * 5000,
    ]
    rows = list(enumerate(texts + generate_random_texts(20)))
    return [
        *rows,
        rows[6],
        (None, generate_prose(3, 60)),
        (-(2**40), generate_prose(4, 3)),
    ]


def wrapped_private_key_samples() -> tuple[list[str], list[str]]:
    """Return the body lines of a fake random-byte key, and texts embedding it in several formats."""
    body = textwrap.wrap(base64.b64encode(random.Random(0).randbytes(299)).decode(), 64)
    begin, end = (f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END"))
    encryption_headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    formatters = [
        "\r\n".join,
        lambda lines: json.dumps({"key": "\n".join(lines)}).replace("/", "\\/"),
        lambda lines: json.dumps(json.dumps({"key": "\n".join(lines)})),
        lambda lines: "key: |\n" + textwrap.indent("\n".join(lines), "    "),
        lambda lines: " +\n".join(f'  "{line}\\n"' for line in lines),
        lambda lines: "\n".join([lines[0], *encryption_headers, *lines[1:]]),
    ]
    keys = [
        formatter([begin, *body, *footer])
        for formatter in formatters
        for footer in ([end], [])
    ]
    return body, [f"Before it.\n{key}\nAfter it comes prose." for key in keys]


def create_test_df(spark, rows, schema="doc_id long, text string", partitions: int = 3):
    """Create a repartitioned DataFrame with extra columns that expose name collisions."""
    arrow_types = {"long": pa.int64(), "string": pa.string()}
    fields = [column.split() for column in schema.split(",")]
    table = pa.table(
        {
            name: pa.array([row[i] for row in rows], arrow_types[t])
            for i, (name, t) in enumerate(fields)
        }
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMNS
        if name not in table.column_names
    }
    return (
        spark.createDataFrame(table).withColumns(extra_columns).repartition(partitions)
    )


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)

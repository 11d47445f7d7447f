"""Build a small test dataset with edge-case rows and hot keys in every table.

All data is synthetic, including the addresses and the deliberately invalid UTF-8.
"""

from __future__ import annotations

import gzip
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from termloom.sources.tables import SCHEMAS

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", tz="UTC"),
}
TOPICS = {
    name: [f"{name}{letter}" for letter in "abcdefghijklmnop"]
    for name in ("sea", "farm", "law", "music")
}
FILLER_WORDS = [
    "the",
    "The",
    "of",
    "and",
    "don't",
    "the,",
    "(of)",
    "thing",
    "x=1",
    "$5",
    "«Été»",
    "snake_case",
    "日本語",
    "😀",
]
SEPARATORS = [" "] * 14 + [
    "  ",
    "\t",
    "\n",
    "\r\n",
    "\r",
    "\f",
    "\v",
    "\N{NO-BREAK SPACE}",
    ", ",
    ". ",
    "-",
]
STOPWORD_ENTRIES = [
    "the",
    "of",
    "and",
    "the",
    "",
    " thing ",
    "don't",
    "The",
    "lawp musicp",
    "farmp\t",
    "# note",
    "unused",
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "---",
    "the of and",
    "seaa",
    "e\N{COMBINING ACUTE ACCENT} é " + "long" * 300,
    "bob@mail.example",
]
QUERIES = {
    "query.txt": [
        "seaa",
        "farmb",
        "seaa",
        "Lawa",
        "lawb lawc",
        " musica\t",
        "",
        "the",
        "nowhere",
    ],
    "sea.txt": ["seaa", "seab"],
    "same-as-sea.txt": ["seab", "seaa", "seab"],
    "law.txt": ["lawa", "lawb", ""],
    "symbols.txt": ["x=1", "été", "😀"],
    "faint.txt": ["rarity"],
    "nothing.txt": ["nowhere", "SEAA"],
    "blank.txt": [""],
}
BASE_TIMESTAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)


def build_tables() -> dict[str, list[tuple]]:
    rng = random.Random(7)
    topic_by_file = {
        f"doc {i:03d}+é=%.txt": rng.choice(list(TOPICS)) for i in range(90)
    }
    corpus = _build_corpus_rows(rng, topic_by_file)
    file_names = [row[0] for row in corpus]
    return {
        "corpus_files": corpus,
        "documents": [
            (doc_id, text and text.replace("seaa", "heat"))
            for doc_id, (*_, text) in enumerate(corpus)
        ],
        "text_lines": _build_line_rows(rng),
        "text_pairs": _pairs(rng),
        "inbox_files": _build_inbox_rows(rng),
        "stop_words": list(enumerate(STOPWORD_ENTRIES, 1)),
        "query_lines": [
            (name, *line)
            for name, entries in QUERIES.items()
            for line in enumerate(entries, 1)
        ],
        "file_changes": _build_change_rows(rng, file_names),
        "search_requests": _build_request_rows(rng),
        "judgments": _build_judgment_rows(rng, topic_by_file),
        "file_labels": _labels(rng, topic_by_file),
    }


def write_tables(tables: dict[str, list[tuple]], data_dir: Path) -> str:
    """Write each table as Parquet and return the directory path. Tables missing from ``tables`` are written empty."""
    for name, schema_ddl in SCHEMAS.items():
        schema = pa.schema(
            [
                (field, ARROW_TYPES[type_name])
                for field, type_name in map(str.split, schema_ddl.split(","))
            ]
        )
        rows = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)


def generate_text(
    rng: random.Random, topic: str | None = None, n_words: int = 30
) -> str:
    topic_words = TOPICS[topic or rng.choice(list(TOPICS))]
    words = [
        rng.choice(topic_words) if rng.random() < 0.65 else rng.choice(FILLER_WORDS)
        for _ in range(rng.randint(8, n_words))
    ]
    return "".join(word + rng.choice(SEPARATORS) for word in words)


def _build_corpus_rows(
    rng: random.Random, topic_by_file: dict[str, str]
) -> list[tuple]:
    texts = {name: generate_text(rng, topic) for name, topic in topic_by_file.items()}
    texts |= {f"copy{i}.txt": "Seaa seab, the thing.\nfarmb seaa" for i in range(45)}
    texts |= {f"Odd{i}.TXT": text for i, text in enumerate(EDGE_CASE_TEXTS)}
    for name in ("glossary", "gazetteer"):
        texts[f"{name}.txt"] = "seaa lawa lawb rarity " + " ".join(
            f"{name}{i}" for i in range(400)
        )
    month_ends = [
        datetime(2024, month, 1, tzinfo=timezone.utc) - timedelta(seconds=1)
        for month in (2, 3, 7)
    ]
    collections = ["big", "big", "big", "small", "Zed", "unfiled", None]
    rows = [
        (name, rng.choice(collections), rng.choice(month_ends), text)
        for name, text in texts.items()
    ]
    october_start = datetime(2024, 10, 1, tzinfo=timezone.utc)
    return rows + [
        ("mute.txt", "wordless", october_start, "..."),
        ("alone.txt", "solo", month_ends[0], "seaa lawa"),
    ]


def _build_line_rows(rng: random.Random) -> list[tuple]:
    files = [
        ("epic.txt", "input1", 120),
        ("epic.txt", "input2", 15),
        ("aside.txt", "elsewhere", 5),
    ]
    files += [(f"tale{i}.txt", f"input{1 + i % 2}", 25) for i in range(8)]
    rows = [
        ("mute.txt", "input2", 1, None),
        ("mute.txt", "input2", 2, "the ..."),
        ("hush.txt", "input1", 1, ""),
    ]
    for name, folder, n_lines in files:
        for line_no in range(1, n_lines + 1):
            line = (
                rng.choice([None, "", "RUNNING header", "solo solo"])
                if line_no % 7 == 0
                else generate_text(rng, n_words=14)
            )
            rows.append(
                (
                    name,
                    folder,
                    line_no,
                    line and line.replace("\r", " ").replace("\n", " "),
                )
            )
    return rows


def _pairs(rng: random.Random) -> list[tuple]:
    file_names = [f"tale{i}.txt" for i in range(8)]
    pairs = [
        (rng.choice(["epic.txt", rng.choice(file_names)]), rng.choice(file_names))
        for _ in range(12)
    ]
    pairs += [
        pairs[0],
        pairs[0][::-1],
        ("epic.txt", "epic.txt"),
        ("mute.txt", "hush.txt"),
        ("mute.txt", "epic.txt"),
    ]
    pairs += [(None, "epic.txt"), ("epic.txt", "EPIC.txt"), (None, None)]
    return [(pair_id, *pair) for pair_id, pair in enumerate(pairs)]


def _build_inbox_rows(rng: random.Random) -> list[tuple]:
    contents = {f"upload{i}.txt": generate_text(rng).encode() for i in range(12)}
    contents |= {
        "a b+c@d=e%20(f,é).txt": b"seaa\r\nfarmb\rlawa\n\nlast",
        "12:30 #1?[x]{y}*\\z .txt ": b"farmb at half past",
        "twin.txt": contents["upload0.txt"],
        "empty.txt": b"",
        "empty %+.txt": b"",
        "only-mark.txt": b"\xef\xbb\xbf",
        "marked.txt": b"\xef\xbb\xbfthe\n\xef\xbb\xbfseaa\n",
        "broken.txt": b"seaa \xed\xa0\x80 \xe2\x82\nfarmb\xff",
        "wordless.txt": b"\xef\xbb\xbfthe --- of\n",
        "notes.gz": b"\xef\xbb\xbfseaa plain\r\n\r\nfarmb\rtext\n",
        "packed é%41.GZ": gzip.compress(b"seaa " * 50, mtime=0),
        "blank.bz2": b"",
        "c._COPYING_": b"farmb on its way",
        "_d._COPYING_": b"seaa",
        "folder._COPYING_/inner.gz": b"seaa",
        ".draft.swp": b"seaa",
        "_SUCCESS": b"",
        "_key=value": b"seaa",
        "_metadata": b"seaa",
        "old/upload0.txt": b"seaa seaa",
        "year=2024/note.txt": b"seaa",
        "_temporary/part.txt": b"\xff",
    }
    return [
        (path, BASE_TIMESTAMP + timedelta(days=rng.randrange(28)), content)
        for path, content in contents.items()
    ]


def _build_change_rows(rng: random.Random, file_names: list[str]) -> list[tuple]:
    targets = (
        file_names[:12] + ["new1.txt", "new2.txt", "never.txt"] + [file_names[0]] * 8
    )
    rows = []
    for change_id in rng.sample(range(1_000), 70):
        name = rng.choice(targets)
        action = (
            "delete"
            if name == "never.txt"
            else rng.choice(["put"] * 5 + ["delete", "delete", "touch", "PUT"])
        )
        changed_at = BASE_TIMESTAMP + timedelta(days=rng.randrange(4))
        values = (
            (rng.choice(["big", None]), rng.choice([generate_text(rng)] * 6 + [None]))
            if action == "put"
            else (None, None)
        )
        rows.append(
            (
                change_id,
                name,
                action,
                changed_at,
                changed_at + timedelta(days=rng.randrange(6)),
                *values,
            )
        )
    rows += rng.sample(rows, 15)
    return rng.sample(rows, len(rows))


def _build_request_rows(rng: random.Random) -> list[tuple]:
    words = [word for topic in TOPICS.values() for word in topic] + ["the", "thing"]
    edge_cases = [
        None,
        "",
        " \t",
        "Seaa",
        " seaa\t \r\nlawb",
        "sea seaaa xeaa zzzzzz",
        "a\tb",
        "日本",
        "long" * 299 + "lung",
    ]
    rows = []
    for request_id in range(120):
        text = rng.choice(
            [
                "seaa thing",
                rng.choice(edge_cases),
                " ".join(rng.choices(words, k=rng.randint(1, 9))),
            ]
        )
        requested_at = BASE_TIMESTAMP + timedelta(
            days=rng.randrange(3), hours=rng.choice([0, 23])
        )
        rows.append(
            (
                request_id,
                rng.choice([requested_at] * 5 + [None]),
                requested_at + timedelta(days=5),
                text,
            )
        )
    rows += [
        (200 + i, BASE_TIMESTAMP, BASE_TIMESTAMP, text)
        for i, text in enumerate(edge_cases)
    ]
    rows += rng.sample(rows, 20)
    return rng.sample(rows, len(rows))


def _build_judgment_rows(
    rng: random.Random, topic_by_file: dict[str, str]
) -> list[tuple]:
    rows = []
    for judgment_id in range(300):
        query = rng.choice(
            ["sea.txt", "sea.txt", "law.txt", "query.txt", "nothing.txt", "retired.txt"]
        )
        name = rng.choice([*topic_by_file, "gone.txt", "mute.txt", "copy3.txt"])
        on_topic = query.startswith(topic_by_file.get(name, "?"))
        grade = rng.choice([2, 2, 3, 1, None] if on_topic else [0, 0, 0, 0, 1, 2, None])
        rows.append((judgment_id, query, name, grade))
    return rows


def _labels(rng: random.Random, topic_by_file: dict[str, str]) -> list[tuple]:
    label_by_file = dict(list(topic_by_file.items())[:80]) | {
        "copy1.txt": None,
        "mute.txt": "sea",
    }
    rows = [
        (name, topic, BASE_TIMESTAMP + timedelta(days=rng.choice([3, 20, 21])))
        for name, topic in label_by_file.items()
    ]
    return rows + [("gone.txt", "aardvarks", BASE_TIMESTAMP)]

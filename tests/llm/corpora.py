"""Small test corpora. All texts, addresses and credentials in them are synthetic."""

import random
import re
import string
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()})

_SYLLABLES = "ka lo mi ne su ta ri vo be du fé schü".split()
_ASCII_LOWER_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words=60):
    """Generate a text of synthetic words in which short words are the most frequent."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.choice((1, 1, 2, 3))))
        for _ in range(n_words)
    )


def make_edge_case_rows():
    """Return rows covering null and duplicate ids, null, empty and long texts, duplicate rows, and case variants."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r"),
        (4, "One"),
        (5, "oNE"),
        (6, "ÉCOLE İstanbul ẞ 😀 漢字 no break\x85here"),
        (7, "école İstanbul ẞ 😀 漢字 no break\x85here"),
        (8, generate_text(8, 60_000)),
        (9, generate_text(9)),
        (9, generate_text(9)),
        (10, generate_text(10)),
        (10, generate_text(11)),
        (None, generate_text(10)),
        (None, generate_text(12)),
        (None, None),
        (-(2**63), "x" * 70_000),
        (
            2**63 - 1,
            "write to ann@example.org, token = 0123456789abcdef0123456789abcdef",
        ),
    ]


def table(rows, schema=DOCUMENTS_SCHEMA):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def documents(spark, rows):
    return spark.createDataFrame(table(rows))


def create_docs_from_texts(spark, texts):
    return documents(spark, list(enumerate(texts)))


def write_corpus(data_dir, rows, labels=()):
    """Write the ``documents`` and ``labels`` tables, and return their directory."""
    Path(data_dir).mkdir(exist_ok=True)
    pq.write_table(table(rows), Path(data_dir) / "documents.parquet")
    pq.write_table(table(labels, LABELS_SCHEMA), Path(data_dir) / "labels.parquet")
    return str(data_dir)


def read_rows(data_dir, name="documents", columns=("doc_id", "text")):
    return list(
        zip(
            *pq.read_table(Path(data_dir) / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def lowercase_ascii(text):
    return (text or "").translate(_ASCII_LOWER_TABLE)


def split_into_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", lowercase_ascii(text))


def sort_nulls_first(rows):
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

"""Small synthetic corpora and helpers for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Output and intermediate column names that could collide with input columns.
CLASHING_NAMES = (
    *(
        "document",
        "row",
        "count",
        "word",
        "words",
        "line",
        "host",
        "number",
        "content",
        "group",
    ),
    *(
        "length",
        "piece",
        "start",
        "end",
        "spans",
        "kept",
        "kept_text",
        "fingerprint",
        "n_words",
    ),
    *(
        "score",
        "label",
        "statistics",
        "probability",
        "sampled",
        "n_tokens",
        "cosine",
        "owner",
        "_",
    ),
)
_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), **dict.fromkeys(["text", "lang", "source"], pa.string())}
).append(pa.field("n_chars", pa.int64()))


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "en"
    source: str | None = "web"
    n_chars: int | None = None


def random_text(seed: int, num_words: int, alphabet: str = "etaoinshrdlu") -> str:
    """Generate lines of random words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )
    return "".join(word + rng.choice(" " * 19 + "\n") for word in words).strip()


EDGE_CASE_DOCS = [
    Doc(900, None, None, None),
    Doc(901, ""),
    Doc(902, " \t\n\x0b\x0c\r "),
    Doc(903, "one"),
    Doc(904, "Two  WORDS", None),
    Doc(
        905,
        "ÉCOLE naïve \U0001f3c0 a\0b c İ 12 3.5 <|endoftext|> it's #1 *",
        source=None,
    ),
    Doc(906, random_text(906, 14_000)),
    Doc(907, "x" * 3_000),
    Doc(908, "12 34 ?!"),
    Doc(-909, "go on go on go on\n\ngo on go on go on\n \n \n"),
    *[Doc(910, random_text(910, 120))] * 3,
    Doc(911, random_text(911, 90)),
    Doc(911, random_text(912, 90)),
    Doc(None, random_text(913, 90)),
    Doc(None, random_text(914, 90)),
]


def make_docs(texts: Iterable[str | None]) -> list[Doc]:
    """Create documents with sequential IDs starting at 0."""
    return [Doc(doc_id, text) for doc_id, text in enumerate(texts)]


def make_documents_table(docs: Iterable[Doc]) -> pa.Table:
    """Build an Arrow table with the `documents` schema."""
    return pa.Table.from_pylist([doc._asdict() for doc in docs], _SCHEMA)


def documents(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    """Build a three-partition DataFrame with an extra column for each of `CLASHING_NAMES`."""
    df = spark.createDataFrame(make_documents_table(docs)).repartition(3)
    return df.withColumns(dict.fromkeys(CLASHING_NAMES, lit("theirs")))


def write_corpus(
    data_dir: Path, docs: Iterable[Doc], labels: dict[int, int | None]
) -> str:
    """Write documents and quality labels as Parquet and return the directory path."""
    pq.write_table(make_documents_table(docs), data_dir / "documents.parquet")
    ids = pa.array(list(labels), pa.int64())
    quality = pa.array(labels.values(), pa.int32())
    pq.write_table(
        pa.table({"doc_id": ids, "quality": quality}), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_input_docs(data_dir: str) -> list[Doc]:
    """Read the documents in an input directory, sorted by ID."""
    return sorted(
        Doc(**row) for row in pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    )


def words_of(text: str | None, fold_case: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    data = (text or "").encode()
    return [word.decode() for word in (data.lower() if fold_case else data).split()]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching `collect_sorted_rows`."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

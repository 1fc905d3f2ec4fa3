"""Small test corpora and shared test helpers. All text is synthetic."""

import hashlib
import pickle
import random
import subprocess
import sys
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROOT = Path(__file__).parents[2]
# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "id",
    "high",
    "position",
    "fingerprint",
    "root",
    "size",
    "kept",
    "n_words",
    "start",
    "a.b",
)
_COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
    "labels": {"doc_id": pa.int64(), "toxic": pa.int32()},
    "conversations": {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    },
}
_SYLLABLES = (
    "an",
    "ber",
    "cho",
    "de",
    "é",
    "fu",
    "gim",
    "ho",
    "ing",
    "ka",
    "lö",
    "mu",
    "ne",
    "or",
    "pa",
    "the",
)


def random_text(seed: int, n_words: int) -> str:
    """Generate random nonsense words. Texts from different seeds have no phrases in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(n_words)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering null, blank, non-ASCII and very long texts; null, negative and shared ids; and duplicates."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c\n"),
        (9004, "ÄÖÜ İstanbul ΣΟΦΟΣ 東京 🙂🙂 no break here\x00\x85 ▁mark"),
        (9005, random_text(9005, 30_000)),
        (9006, "a" * 20_000),
        (9007, random_text(9007, 40)),
        (9007, random_text(9007, 40)),
        (9008, random_text(9008, 40)),
        (9008, random_text(9009, 40)),
        (-5, random_text(9010, 40)),
        (None, random_text(9011, 40)),
        (None, None),
    ]


def create_text_df(
    spark: SparkSession, rows: Iterable[Sequence], id_column: str = "doc_id"
) -> DataFrame:
    return spark.createDataFrame(list(rows), f"{id_column} long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(output_dir, **tables: Sequence[Sequence]) -> str:
    """Write the corpus tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, columns in _COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, ())]
        if name == "documents":
            columns = columns | {
                "lang": pa.string(),
                "source": pa.string(),
                "n_chars": pa.int64(),
            }
            rows = [
                row
                | {
                    "source": "made-up",
                    "n_chars": row["text"] and len(row["text"]) or None,
                }
                for row in rows
            ]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def read_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    return list(
        zip(
            *pq.read_table(
                f"{data_dir}/{table_name}.parquet", columns=list(_COLUMNS[table_name])
            )
            .to_pydict()
            .values()
        )
    )


def sha256(value: str | bytes) -> str:
    return hashlib.sha256(
        value.encode() if isinstance(value, str) else value
    ).hexdigest()


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset for order-independent comparison, converting nested lists to tuples."""

    def to_hashable(value):
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        map(to_hashable, rows.collect() if isinstance(rows, DataFrame) else rows)
    )


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


_PEAK_MEMORY_SCRIPT = """
import pickle, re, sys
work, arguments = pickle.load(sys.stdin.buffer)
result = work(*arguments)
pickle.dump((result, int(re.search(r"VmHWM:\\s*(\\d+)", open("/proc/self/status").read())[1]) >> 10), sys.stdout.buffer)
"""


def run_with_peak_memory_mb(func: Callable, *args) -> tuple[object, int]:
    """Run ``func`` in a subprocess and return its result and peak RSS in MB, including memory-mapped files."""
    payload = pickle.dumps((func, args))
    return pickle.loads(
        subprocess.check_output(
            [sys.executable, "-c", _PEAK_MEMORY_SCRIPT],
            input=payload,
            cwd=ROOT,
            timeout=600,
        )
    )

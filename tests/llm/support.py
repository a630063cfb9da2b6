"""Helpers for building small synthetic test corpora."""

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "th er on an in ing ed ly wh st".split(),
    "bb": "ción ña que ll rr os as ez ja ó".split(),
    "cc": "sch keit ung ü ß pf tz ein ber ä".split(),
}

# Column names that collide with the operators' internal columns or require quoting.
CLASHING_COLUMNS = (
    "row",
    "document",
    "key",
    "bucket",
    "kept",
    "size",
    "group",
    "shard",
    "line",
    "host",
    "path",
    "rule",
    "score",
    "fingerprint",
    "component",
    "ids",
    "prediction",
    "_key_hash",
    "a.b",
    "with space",
)


def prose(seed: object, n_words: int, lang: str = "aa") -> str:
    rng = Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def table(spark: SparkSession, rows: Iterable[tuple], **column_types: str) -> DataFrame:
    """Create a DataFrame with the given Arrow column types, coalesced to at most three partitions."""
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types.items()))
    ).coalesce(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a documents DataFrame that also includes all `CLASHING_COLUMNS`."""
    return with_clashing_columns(table(spark, rows, doc_id="int64", text="string"))


def sorted_rows(rows: DataFrame | Iterable[tuple], *columns: str) -> list[tuple]:
    """Return rows as tuples in a deterministic order, optionally selecting `columns` from a DataFrame."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return sorted(map(tuple, rows), key=repr)


def levenshtein(left: str, right: str) -> int:
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (left_char != right_char),
                )
            )
    return costs[-1]


def apply_random_edits(
    text: str, n_edits: int, rng: Random, alphabet: str = "abé😷"
) -> str:
    """Apply up to `n_edits` random insertions, deletions and substitutions to the text."""
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", rng.choice(alphabet)])
            + text[pos + rng.randrange(2) :]
        )
    return text

"""Builders for small test corpora. All text is synthetic, including the junk text and corrupted copies."""

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "aa": "ka lo mi ta ru ne so pa ki nu".split(),
    "bb": "sch ein ung über ach ßt pfe zwi ört erg".split(),
    "cc": "жи ло вар ско ду пре ны ть ще бы".split(),
}

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Column names used by the operators themselves, for testing name collisions.
CLASHING_NAMES = (
    "doc_key document row key count size score fingerprint bucket line lines spans removed kept found good copies "
    "copy n_rows matches target start place weight turn"
).split()


def generate_text(seed: int, num_words: int, lang: str = "aa") -> str:
    """Generate words of one to four syllables. The output is deterministic for a given seed and language."""
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def paragraphs(seed: int, count: int, lang: str = "aa") -> str:
    return "\n".join(
        f"{generate_text(seed * 1000 + index, 15, lang).capitalize()}."
        for index in range(count)
    )


def generate_near_duplicates(seed: int, count: int, num_words: int = 70) -> list[str]:
    """Generate variants of one paragraph, each with one word replaced by a number."""
    base_words = generate_text(seed, num_words).split()
    return [
        " ".join(
            [*base_words[: n % num_words], str(n), *base_words[n % num_words + 1 :]]
        )
        for n in range(count)
    ]


def generate_edge_case_rows() -> list[tuple]:
    """Generate (doc_id, text, lang, source) rows with nulls, empty and very long texts, and duplicate IDs and rows."""
    rows = [
        (n, paragraphs(n, 1 + n % 5, lang), lang, f"s{n % 4}")
        for n, lang in enumerate([*SYLLABLES] * 12)
    ]
    return rows + [
        (100, None, None, None),
        (101, "", "aa", "s0"),
        (102, " \t\n\r\n", "aa", "empty source"),
        (103, "12 + 34 = 46 …", "bb", "s1"),
        (104, "One", None, "s1"),
        (105, "Two wörds ÜBER\x00all 😀 \x0b\x0c\x1f\x85 end", "bb", None),
        (106, paragraphs(1060, 12_000), "aa", "s2"),
        (107, "ha " * 400, "aa", "s2"),
        (108, rows[4][1], "bb", "s3"),
        (-(2**63), paragraphs(109, 2), "aa", "S9"),
        (2**63 - 1, paragraphs(109, 3), "aa", "é"),
        (None, paragraphs(110, 2), "aa", "s0"),
        (None, rows[9][1], "aa", "s0"),
        (None, None, None, None),
        (3, paragraphs(111, 2) + "\n" + rows[3][1], "aa", "s3"),
        rows[7],
        rows[7],
    ]


def table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow documents table from (doc_id, text) or (doc_id, text, lang, source) rows."""
    padded_rows = ((*row, "aa", "s0")[:4] if len(row) == 2 else row for row in rows)
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, (*row, len(row[1] or "")))) for row in padded_rows],
        SCHEMA,
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    return spark.createDataFrame(table(rows)).repartition(num_partitions)


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.selectExpr(
        "*",
        "map('a', 1) AS `odd.name`",
        *(f"'extra' AS `{name}`" for name in CLASHING_NAMES),
    )


def read_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )

"""Helpers for building small, synthetic test corpora."""

import random

DOCS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key",
    "part",
    "row",
    "id",
    "digest",
    "group",
    "score",
    "name",
    "hash",
    "dotted.name",
)


def make_docs_df(spark, rows, partitions=3):
    return spark.createDataFrame(rows, DOCS_SCHEMA).repartition(partitions)


def with_clashing_columns(docs, *extra_cols):
    return docs.selectExpr(
        "*", *[f"'{name}' AS `{name}`" for name in (*CLASHING_COLUMNS, *extra_cols)]
    )


def words(rng: random.Random, count: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(rng: random.Random, count: int, vocabulary: int = 5000) -> str:
    return " ".join(words(rng, count, vocabulary))


def edge_case_rows(rng: random.Random, long_words: int = 20_000) -> list[tuple]:
    """Return rows covering null, blank and long texts, a duplicate row, a reused id and null ids."""
    duplicate_text = random_text(rng, 40)
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\r\n\v\f"),
        (9003, random_text(rng, long_words)),
        (9004, duplicate_text),
        (9004, duplicate_text),
        (9005, random_text(rng, 30)),
        (9005, random_text(rng, 31)),
        (None, random_text(rng, 25)),
        (None, duplicate_text),
        (-7, "Ünïcödé 漢字 🙂 \x00 İß"),
    ]


def sorted_tuples(rows) -> list[tuple]:
    return sorted((tuple(row) for row in rows), key=repr)


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()

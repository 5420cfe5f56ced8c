"""Small made-up documents with odd rows: nulls, empty and wordless texts, copies, a long text, repeated rows."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, block int, size string"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(("the", "of", "and")) if rng.random() < 0.2 else "".join(rng.choices("aeiostrnl", k=rng.randint(2, 7)))
                    for _ in range(n))


@pytest.fixture(scope="session")
def texts() -> list[tuple]:
    rng = random.Random(5)
    shared, long = prose(rng, 60), prose(rng, 12_000)
    rows = {k: prose(rng, rng.randint(1, 200)) for k in range(1, 40)}
    rows |= {40: None, 41: "", 42: " \t\n", 43: "12 34 !!", 44: rows[7], 45: rows[7].upper(), 46: long,
             47: f"Start here. {shared} The end.", 48: f"{prose(rng, 30)} {shared}\n{prose(rng, 70)}", 49: "same line\n" * 80,
             50: f" odd\x1cspace   and 'll  tabs\t\tİstanbul ẞ 漢字 🙂 12th  ", 51: long + " tail"}
    return [*rows.items(), (7, rows[7])]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The columns block and size clash with names that the operators use themselves."""
    rows = [(i, text, None if i % 9 == 0 else "xx", None if i % 5 == 0 else f"s{i % 4}", None, 1, "large") for i, text in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def none(spark):
    return spark.createDataFrame([], SCHEMA)

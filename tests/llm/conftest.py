"""Small documents made up for the tests, with odd rows among them."""

from __future__ import annotations

import random

import pytest

WORDS = "the of and river stone light winter garden market letter window silver morning paper bridge".split()


def prose(seed: int, count: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice("abcdefghij") for _ in range(count))


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Texts that are NULL, empty, blank, repeated, very long, or written with unusual characters."""
    shared = prose(1, 60)
    return [None, "", " \n\t ", "One", "one two", shared, shared, shared.upper(), prose(2, 30) + " " + shared,
            shared + "\n" + prose(3, 30), "a b c " * 40, prose(4, 20_000), "ΑΣ ΣΑΣ\u00a0x\u2003y É e\u0301 \U0001f600 漢字",
            "\n".join(["same line here"] * 5 + ["", "other line"]), "x\x1cy\x85z", "a" * 3000]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents; ids descend, and an extra column has a name that operators use themselves."""
    rows = [(100 - i, text, None if i % 5 == 0 else f"host{i % 2}", i) for i, text in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string, text_key int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")


@pytest.fixture(scope="session")
def sample_docs(spark, data_root):
    return spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")

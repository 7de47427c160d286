"""Small document tables made up for the tests, with odd rows and clashing column names."""

from __future__ import annotations

import random

import pytest

SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, hash string, n_words string, "
          "component string, `key` string, anchor string")


def made_up_texts(seed: int = 5) -> list[str | None]:
    """Invented texts: plain, copied, nearly copied, repetitive, empty, null, very long and very short ones."""
    pick = random.Random(seed)
    words = ["".join(pick.choices("aeioulnrst", k=pick.randint(2, 7))) for _ in range(600)]
    passage = " ".join(pick.choices(words, k=90))
    texts: list[str | None] = [None, "", " \n\t ", "one", "Two words", "é à", "x" * 2500, "a b " * 700]
    for k in range(30):
        text = pick.choices(words, k=pick.randint(1, 260))
        texts.append(" ".join(text))
        if k % 3 == 0:
            texts.append(" ".join(text))
            near = list(text)
            near[pick.randrange(len(near))] = "Changed."
            texts.append(" ".join(near))
        if k % 4 == 0:
            texts.append(" ".join(text) + "\n" + passage + "\nénd " + str(k))
    texts.append(" ".join(pick.choices(words, k=9000)))
    texts += ["same line\nsame line\nother\nsame line", "same line\nsame line\nother\nsame line"]
    return texts


@pytest.fixture(scope="session")
def texts() -> list[str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 11 == 0 else f"s{i % 3}", None, "h", "w", "c", "k", "a")
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("doc_id < 0")


def by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    out = {row[key]: row.asDict() for row in rows}
    assert len(out) == len(rows)
    return out

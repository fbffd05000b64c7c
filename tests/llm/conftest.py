"""Made-up documents shared by the tests, odd ones included."""

from __future__ import annotations

import re

import numpy as np
import pytest

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau".split()
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score double, kept string"


def prose(seed: int, n: int = 60) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(f"{w}{k % 7}" for k, w in enumerate(rng.choice(WORDS, n)))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: copies, near copies, null, empty, blank, very short, symbols and one very long text."""
    base = prose(1).split()
    near = [" ".join(base[:k] + ["changed"] + base[k + 1 :]) for k in (0, 59)]
    out = [prose(1), prose(1), prose(1).upper(), *near, None, "", " \n\t ", "one", "One", "a\nb", "a\nb", "###  $$$\u00a0x", "漢字 é\n\n\n  z ", prose(2, 40_000)]
    return dict(enumerate(out + [prose(k, 80) for k in range(3, 30)]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", f"s{i % 3}" if i % 5 else None, None, 1.5, "clash") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")

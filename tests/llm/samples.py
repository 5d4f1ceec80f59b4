"""Small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_arrow_table, make_df

SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "ko", "la", "ma", "ni"],
    "bb": ["sch", "ber", "ung", "ter", "rich", "zu", "ger", "st"],
    "cc": ["é", "eau", "qué", "oi", "vè", "pou", "deux", "ç"],
    "dd": ["да", "не", "по", "ли", "ст", "ов", "ра", "ку"],
}
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " \t\r\n\x0b\x0c",
        "x",
        "X",
        "12 34",
        "?!",
        "\x00",
        "a\x00 a",
        "É é É",
        "a\xa0b c\x1cd\x85e",
    ],
    *[
        "İ ΣΟΦΟΣ ß",
        "\U0001f600 \U0001f600",
        "e ́ é",
        "日本語のテキスト",
        "<|endoftext|> it's",
        '" "',
        "@ $ *",
    ],
    *["w" * 40_000, "w" * 39_999 + "v", "ab " * 5000],
]
# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    score lang_pred ambiguous language label doc report earlier text_key node size digest copies row word count
    component_id contaminated spans start length offset sequence_id ids group payload sha1 refers_to _salt
""".split()


def generate_text(rng: random.Random, num_words: int, language: str = "aa") -> str:
    """Generate text in a synthetic language, with two to four syllables per word."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def make_near_duplicate(rng: random.Random, text: str, num_edits: int) -> str:
    """Create a near-duplicate by replacing ``num_edits`` randomly chosen words."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with positional IDs and extra columns to test for name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", enumerate(texts))
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.coalesce(3).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMN_NAMES}
    )


def write_corpus(output_dir: Path, size: int) -> str:
    """Write all corpus tables with edge-case rows, or empty tables if ``size`` is 0."""
    rng = random.Random(5)
    items = [
        generate_text(rng, 30),
        generate_text(rng, 13),
        "Short item, whole.",
        "",
        None,
    ]
    languages = rng.choices(list(SYLLABLES), k=size)
    texts = [
        generate_text(rng, rng.randint(40, 120), language) for language in languages
    ]
    if size:
        base = texts[0]
        texts += [base, base.upper(), make_near_duplicate(rng, base, 1)]
        texts += [f"{base} {items[0]}", "short ITEM whole", "a@b.org 1.2.3.4"]
        texts += EDGE_CASE_TEXTS
    languages += [None] * (len(texts) - size)
    rows = [
        (doc_id, text, languages[doc_id], None, None)
        for doc_id, text in enumerate(texts)
    ]
    labels = [
        (doc_id, *rng.choices([0, 1, None], k=2))
        for doc_id in range(0, 2 * len(texts), 2)
    ]
    vectors = [
        [rng.choice([-0.5, 0, 0.25, 1]) for _ in range(3)] for _ in range(3 * size)
    ]
    if size:
        vectors[48:52] = [
            [1, None, 1],
            [1, float("nan"), 1],
            None,
            [float("-inf"), 1, 1],
        ]
    tables = {
        "documents": make_arrow_table(
            "doc_id bigint, text string, lang string, source string, n_chars bigint",
            rows,
        ),
        "labels": make_arrow_table(
            "doc_id bigint, quality bigint, toxic bigint", labels
        ),
        "benchmark": make_arrow_table(
            "item_id bigint, text string",
            [*enumerate(items, 9), (None, items[0])][:size],
        ),
        "pages": make_arrow_table(
            "page_id bigint, url string, html string",
            [(row[0], None, row[1]) for row in rows],
        ),
        "embeddings": pa.table(
            [
                pa.array(range(len(vectors)), pa.int64()),
                pa.array(vectors, pa.list_(pa.float32())),
            ],
            names=["vec_id", "embedding"],
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)

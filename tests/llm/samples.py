"""Test document builders. All text, ids and labels are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from sunweave.session import create_small_df

COMMON_WORDS = "the of and to in is was for with that".split()
_SYLLABLES = "ba ce di fo gu ka le mi no pu ra se ti vo zu é ñi".split()

# Column names that the operators use internally.
CLASHING_COLUMNS = """
    row document score kept shard position size lines runs words tokens label block place draw node first language
    leaks spans text_hash n_words hash start part content _order
""".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate a single line of synthetic words mixed with common English words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        is_common = rng.random() < 0.3
        return (
            rng.choice(COMMON_WORDS)
            if is_common
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )

    return " ".join(generate_word() for _ in range(n_words))


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank and very long texts, a very long word, duplicate rows and ids, and null ids."""
    long_text = "\n".join(
        generate_text(first_id + line_idx, 100) for line_idx in range(2500)
    )
    texts = [
        None,
        "",
        " \t\n\n",
        long_text,
        "x" * 70_000,
        "😀 ａ b “Ünï” İ\x00 日本語。",
    ]
    duplicate_row = (first_id + 10, generate_text(-20001, 30))
    duplicate_id = first_id + 11
    return [
        *enumerate(texts, start=first_id),
        duplicate_row,
        duplicate_row,
        (duplicate_id, generate_text(-20002, 30)),
        (duplicate_id, generate_text(-20003, 30)),
        (None, generate_text(-20004, 30)),
        (None, None),
    ]


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a documents DataFrame from (id, text) or (id, text, lang, source) tuples. Null text gets null metadata."""

    def fill_defaults(doc_id, text, lang="en", source="web") -> tuple:
        return (
            (doc_id, None, None, None, None)
            if text is None
            else (doc_id, text, lang, source, len(text))
        )

    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    return create_small_df(spark, [fill_defaults(*row) for row in rows], schema)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add columns that operators must tolerate: names that collide with internal columns, and a dotted name."""
    return df.withColumns(
        {name: lit(f"own {name}") for name in [*CLASHING_COLUMNS, "with.dot"]}
    )


def normalize_rows(rows: Iterable) -> list[str]:
    """Convert rows to sorted strings for order-independent, null-safe comparison."""
    return sorted(repr(tuple(row)) for row in rows)

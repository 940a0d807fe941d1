"""Small test corpora. All texts, addresses and insults are synthetic."""

import random

from tests.builders import table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "text_hash item key start place line kept group score ids queue own count a.b".split()


def generate_text(
    seed, num_words: int, syllables: str = "ba de ki lo mu ne ra si tu vo"
) -> str:
    """Generate a text of random pseudo-words, deterministic for a given seed."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark, texts, ids=None, **columns):
    """Create a documents DataFrame shuffled into three partitions; IDs default to input order."""
    values = {"doc_id": ids or range(len(texts)), "text": texts, **columns}
    rows = [
        dict(zip(values, row, strict=True))
        for row in zip(*values.values(), strict=True)
    ]
    return table(spark, DOCUMENT_SCHEMA, rows[::-1]).repartition(3)


def with_conflicting_columns(df):
    """Add each of `CONFLICTING_COLUMNS` as a literal column containing its own name."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def collect_sorted(df, key: str = "doc_id") -> list:
    """Collect the rows sorted by `key`, with nulls last."""
    return sorted(df.collect(), key=lambda row: (row[key] is None, row[key]))

"""Small test corpora. All texts are synthetic."""

import re

import numpy as np
import pandas as pd

from barlytics.session import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

# Names that collide with columns the operators create internally.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "score",
    "size",
    "number",
    "shard",
    "label",
    "hash",
    "copies",
    "words",
    "turn",
    "carried",
)


def tokenize(text):
    """Split text on ASCII whitespace, lowercasing only A-Z."""
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""),
    )


def generate_text(
    rng, n_words, syllables=("ta", "ri", "mo", "ne", "lu", "ka", "so", "vi", "de", "pa")
):
    """Generate a text of random words with two to four syllables each."""
    samples = rng.choice(syllables, (n_words, 4)).tolist()
    lengths = rng.integers(2, 5, n_words)
    return " ".join(
        "".join(sample[:length]) for sample, length in zip(samples, lengths)
    )


def documents(spark, texts):
    return create_local_dataframe(spark, enumerate(texts), "doc_id long, text string")


def make_edge_case_rows():
    """Build rows covering nulls in every column, empty and very long texts, duplicate texts and rows, and extreme IDs."""
    rng = np.random.default_rng(0)
    typical_text = generate_text(rng, 60) + ".\n" + generate_text(rng, 30)
    long_text = "\n".join(generate_text(rng, 12) for _ in range(5_000))
    texts = [
        None,
        "",
        " \t\r\n",
        "1234 !!",
        "x" * 300_000,
        long_text,
        typical_text,
        typical_text,
        "Ünï ΣΟΦΊΑ 漢字 🙂 \x00 a\x0bb",
    ]
    rows = [
        (n, text, "aa" if n % 3 else None, "web" if n % 2 else None)
        for n, text in enumerate(texts)
    ]
    edge_id_rows = [
        (None, "no id at all", "aa", "web"),
        (-(2**63), "first", "aa", "é"),
        (2**63 - 1, "last", "aa", "Z"),
    ]
    return [*rows, rows[6], *edge_id_rows]


def make_edge_case_documents(spark):
    rows = [
        (*row, *["extra"] * len(CONFLICTING_COLUMN_NAMES))
        for row in make_edge_case_rows()
    ]
    return create_local_dataframe(
        spark,
        rows,
        ", ".join(
            [DOCUMENT_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMN_NAMES)]
        ),
    )


def read(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def to_sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)

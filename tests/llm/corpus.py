"""Small test corpora. All text, including insults and addresses, is synthetic."""

import random
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starloom import llm
from starloom.llm.tables import DOCUMENTS, LABELS
from tests.support import make_df

SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly".split(),
    "de": "sch ung keit ein ach zu pf tz ver ü ö ß".split(),
    "ru": "по на ст ов ка ли ре ни ый то".split(),
}
STOP_WORDS = {
    "en": "the of and to in is".split(),
    "de": "der die und das mit ist".split(),
    "ru": "и в не что как он".split(),
}
# Column names that the operators use internally, plus names that require quoting.
CONFLICTING_COLUMN_NAMES = """
    row key rank bytes count word bits size features label prediction probability rawPrediction
    wording root node parts document target copies tokens basket _position _salt a.b
""".split()


def prose(seed, n_words=120, lang="en") -> str:
    """Generate sentences of synthetic words, deterministically for the given arguments."""
    rng = random.Random(seed)

    def generate_word(position):
        pseudoword = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 3)))
        word = rng.choice(STOP_WORDS[lang]) if rng.random() < 0.35 else pseudoword
        return {0: word.capitalize(), 11: f"{word}."}.get(position % 12, word)

    return " ".join(map(generate_word, range(n_words)))


def make_documents(texts, **columns) -> DataFrame:
    """Build a documents DataFrame with sequential IDs from 0. Pass other columns as lists."""
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    for name, values in columns.items():
        for row, value in zip(rows, values):
            row[name] = value
    return make_df(DOCUMENTS, rows)


def make_labels_df(label_col, values) -> DataFrame:
    return make_df(
        LABELS,
        [{"doc_id": doc_id, label_col: value} for doc_id, value in enumerate(values)],
    )


LONG_TEXT = prose("long", 150_000)
EDGE_CASE_ROWS = [
    (1, None, None, None, None),
    (2, "", "en", "a", 0),
    (3, " \t\n\x0b\x0c\r", "en", "a", 6),
    (None, prose("no id"), "en", "a", 1),
    (None, prose("no id either"), None, None, 1),
    *[(4, prose("repeated"), "en", "b", 1)] * 2,
    (4, prose("same id"), "de", "b", 1),
    (5, "\x00 😀 İ\u00a0é\u2028 字", "en", "", 1),
    (6, LONG_TEXT, "en", "b", 1),
    (7, "x" * 300_000, "en", "b", 1),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def edge_case_documents() -> DataFrame:
    """Build a documents DataFrame of edge cases.

    Covers nulls in every column, empty and very long texts, duplicates, and extra columns with
    conflicting names.
    """
    return with_clashing_columns(make_df(DOCUMENTS, EDGE_CASE_ROWS))


def assert_preserves_extra_columns(rows, replaced=()) -> None:
    preserved_columns = [
        name for name in CONFLICTING_COLUMN_NAMES if name not in replaced
    ]
    assert {row[name] for row in rows for name in preserved_columns} == {"mine"}


def statement(name: str) -> str:
    return (Path(llm.__file__).parent / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )

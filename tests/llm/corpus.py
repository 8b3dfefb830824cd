"""Synthetic test documents, including deliberate edge cases."""

import random
import re

from pyspark.sql.functions import lit

from reviewlens.llm.tables import DOCUMENTS
from reviewlens.sources.small_tables import create_local_dataframe

SYLLABLES = "ka lo mi nu re sa ti vo ber dan fel gor hün ját".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "two words",
    "a a a a a a a a a a a a",
    "É no\N{NO-BREAK SPACE}break next\x85line unit\x1fsep nul\0byte 日本語 👍🏽 e\N{COMBINING ACUTE ACCENT}",
    "line\nline\n\n \n \nline\r\nLine",
    "#*$%&|<> " * 12,
    "x" * 20_000,
]

# Column names the operators use internally, added to their input to test for name collisions.
CONFLICTING_COLUMN_NAMES = (
    "size salt salts count bucket tile digest version start end spans left right share block epoch weight tokens "
    "pool pools point group counts kept distance component_id n_shingles n_words source_key id key part message"
).split()


def generate_text(seed, num_words=120):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 10]).capitalize() + "." for i in range(0, num_words, 10)
    )
    return "".join(sentence + rng.choice("  \n") for sentence in sentences).rstrip()


def mutate_text(text, num_changes, seed):
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_changes):
        words[i] = f"new{rng.getrandbits(30)}"
    return " ".join(words)


def reference_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, lang="en", source="web"):
    """Build a DataFrame from texts (numbered from 0), ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` rows."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    rows = [(*row, lang, source)[:4] for row in rows]
    return create_local_dataframe(
        spark, [(*row, len(row[1] or "")) for row in rows], DOCUMENTS.schema
    )


def with_conflicting_columns(df):
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def uses_python_udf(df):
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )

"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter

from pyspark.sql.functions import lit

from tasteloom.llm.texts import WORD

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  words",
    "  It's what they're for; WE'LL see!!  \n\n 12345 x=y ",
    "naïve café e\u0301te\u0301 İstanbul ΣΟΦΟΣ straße \u212a",
    "日本語のテキスト、句読点。한국어 \u1112\u1161\u11ab 👩\u200d👩\u200d👧 𝕏",
    "no\u00a0break\u2003em\u3000wide\u0085next\u00a0 \x1c \x00 end",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> !<|endof <s> </s> <unk> <0x41>",
    "same line\nsame line\n \n \nother\nsame line\r\nsame line",
    "la la la la la la la la",
    "word " * 30_000 + "x" * 50_000,
]

# Column names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMNS = (
    "size source_size target taken copies row key serial origin weight identity spans verdict ids "
    "kept score n_tokens start head payload address host path rule rank cell vector canonical_url"
).split()


def with_conflicting_columns(df):
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def make_edge_case_rows():
    """Return `(doc_id, text)` rows with nulls in both, a duplicate row and an ID with two texts."""
    rows = list(enumerate(EDGE_CASE_TEXTS))
    return [*rows, rows[5], (4, "another text"), (None, "no id"), (None, None)]


def create_documents_df(spark, rows):
    return with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string")
    )


def extract_words(text):
    return re.findall(WORD, text or "")


def generate_text(seed, n_words):
    """Generate deterministic sentences of nonsense words that differ for each seed."""
    rng = random.Random(seed)
    syllables = "th er in an re on at en nd ti es or ble tion ing ly".split()

    def generate_word():
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        return rng.choice(
            [word, word, word + ".", "the", "of", word, word, "and", word, word + ","]
        )

    return " ".join(generate_word() for _ in range(n_words))


def to_multiset(rows):
    """Return the rows as a multiset, converting list values to tuples."""
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )

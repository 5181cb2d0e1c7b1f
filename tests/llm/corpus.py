"""Helpers for building small test corpora. All text, including low-quality text, is synthetic."""

from __future__ import annotations

import random
from functools import cache

import duckdb
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.support import make_df, sort_rows, write_parquet
from tillhouse.llm.recipes import TOKENIZER_FILE
from tillhouse.llm.tokenizing import resolve_tokenizer_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
}

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or nt ea ti st ing".split(),
    "de": "sch ung ge be ver lich keit zu ach ü ö ä pf tz ein ie ß".split(),
    "el": "κα το πο λο γι με να ση ρα θε".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Élan élan",
    "a b c d\u0085e \x1c \x00 \x01 x\x01y",
    "it's we're 'll 'r 'v'd ''s !'s don'T 'RE 'l' '",
    "<|endoftext|>a<|startoftext|>'s <|ENDOFTEXT|> <|endoftext| ≯ <|endoftext|≯",
    "é ́e İstanbul ΟΔΟΣ ǅ ß ẞ 각 Å",
    "2024-01-05 3.14 ½ ٣ x2y 😀👍🏽 日本語のテキスト。",
    "!!! ??? ... end.'s we'r.e it's!? A;b é, x.́",
]


def prose(seed, words, lang="en"):
    """Generate random text with the given word count. Each seed produces a different text."""
    rng = random.Random(f"{seed}{lang}")
    lengths = rng.choices([1, 2, 3, 4], k=words)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths
    )


def junk(seed, words):
    """Generate low-quality text: all caps, repeated words or excessive symbols."""
    base_words = prose(seed, words).split()
    variants = [
        [f"{word.upper()}!!" for word in base_words],
        [word for word in base_words[: words // 15 + 1] for _ in range(15)],
        [f"{word}$$$" for word in base_words],
    ]
    return " ".join(variants[seed % 3])


def replace_random_words(text, seed, n_edits):
    """Return the text with ``n_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def documents(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, list(enumerate(texts)), "doc_id long, text string")


def write_corpus(data_dir, **tables):
    """Write the corpus tables as Parquet and return the directory. Omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(
            data_dir / f"{name}.parquet",
            tables.get(name, []),
            StructType.fromDDL(schema),
        )
    return str(data_dir)


def run_duckdb_query(query, **tables):
    """Run a DuckDB query against the given DataFrames and return the sorted rows."""
    connection = duckdb.connect()
    for name, df in tables.items():
        connection.register(name, df.toArrow())
    return sort_rows(connection.sql(query).fetchall())


@cache
def _tokenizer(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def get_reference_token_ids(text, name=TOKENIZER_FILE):
    """Encode the full text with the ``tokenizers`` library and return its token IDs."""
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids

"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
import string
from collections.abc import Iterable, Mapping

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from examlake.sources.dataset import get_source_path
from examlake.sources.summaries import summary_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "a",
    "One two",
    "ONE  two\n",
    "... !!! ---",
    "It's 12.5 km; they'LL go, we've said.",
    "nul\x00byte \x1c \x1f\x7f controls",
    "no break   wide　spaces\u0085 and  lines᠎   end  ",
    "é combining ́ J̌ İstanbul ΟΔΟΣ ẞ ﬁn",
    "漢字かな交じり文、空白なし。" * 30,
    "👩‍👩‍👧 emoji 🏳️‍🌈 \U0001e4d0 \U0010ffff �",
    "x<|endoftext|>y  <|endoftext|> <|startoftext|><|ENDOFTEXT|> <|endoftext",
    "runs   of\n\n\n  space \n \n\t\tend   ",
    "a" * 3000,
    "ab " * 700,
]


def random_text(seed: object, num_words: int, vocab_size: int = 5000) -> str:
    """Generate text by sampling words from a fixed synthetic vocabulary."""
    rng = random.Random(str(seed))
    return " ".join(
        vocabulary_word(rng.randrange(vocab_size)) for _ in range(num_words)
    )


def vocabulary_word(word_id: int) -> str:
    """Return the synthetic vocabulary word for `word_id`."""
    rng = random.Random(word_id)
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))


def documents(spark: SparkSession, texts: Iterable | Mapping) -> DataFrame:
    """Create a documents DataFrame in up to three partitions, with mapping keys or positions as IDs."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return summary_frame(spark, rows, "doc_id long, text string").coalesce(3)


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect a dict from `doc_id` to the value of one column, or a tuple for multiple columns."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows), "a document has several rows"
    return values_by_id


def read_source_table(data_dir: str, name: str = "documents") -> pd.DataFrame:
    """Read a source table into pandas, indexed by its first column."""
    table = pd.read_parquet(get_source_path(data_dir, name))
    return table.set_index(table.columns[0])

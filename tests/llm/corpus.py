"""Helpers for building small test corpora. All texts, addresses and numbers are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
TEXT_SCHEMA = "doc_id BIGINT, text STRING"
SYLLABLES = {
    "aa": "ka ta na ma la ra sa pa",
    "oo": "zug wur dof gol buk hup jor vox",
    "ee": "qé cè yî éç fê ïx üb ëd",
}

# Names that the operators use for output and intermediate columns.
CLASHING_NAMES = """
    id key row word bits place fields result numbers size count tokens term entity spans mentions edits cell rate
    copies draw shard piece bucket batch score rejected lang_pred label block group cells vector rank host rule
    verdict own found directory origin license kept component_id topic n_rows sanitized_text a.b""".split()


def generate_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    syllables = SYLLABLES[lang].split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def create_texts_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return create_df(spark, TEXT_SCHEMA, enumerate(texts))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
    )


def split_ascii_words(text: str | None) -> list[bytes]:
    """Lowercase ASCII letters and split the text on ASCII whitespace."""
    return (text or "").encode().lower().split()

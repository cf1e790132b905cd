"""Small synthetic corpora for testing the text operators."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shoptrail.llm.corpus import DOCUMENT_SCHEMA
from tests.support import create_dataframe

SYLLABLES = {
    "en": "th he in er an re on at en nd ti es".split(),
    "de": "sch ei ch ung ver keit pf tz ü ö ge au".split(),
    "es": "ción ue ll rr ñ os as do ja ez í ó".split(),
}
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row copy key_id key_digest cuts cut bits size start shard block score prediction n_words "
    "rejected_by copies weight held_out count tree removed_spans digest position"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def prose(seed: int, num_sentences: int = 8, lang: str = "en") -> str:
    """Generate sentences of random pseudo-words, a few sentences per line."""
    rng = random.Random(seed)

    def generate_sentence() -> str:
        words = [
            "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
            for _ in range(12)
        ]
        return " ".join(words[: rng.randint(7, 12)]).capitalize() + rng.choice(
            [". ", ". ", ".\n"]
        )

    return "".join(generate_sentence() for _ in range(num_sentences)).strip()


def make_edge_case_rows(long_text_sentences: int = 1500) -> list[tuple]:
    """Return ``(doc_id, text, lang, source)`` rows with nulls, duplicates, empty and long texts."""
    return [
        (900, None, "en", "a"),
        (901, "", None, None),
        (902, " \t\r\n\x0b\x0c ", "en", "a"),
        (903, "One", "en", None),
        (904, "  Ünï CÖDE stays\x00whole 😀 İ 日本語。次\x85x \n\n END ", None, "b"),
        (905, prose(905, long_text_sentences), "en", "b"),
        (906, prose(906), "en", "a"),
        (906, prose(906), "en", "a"),
        (907, prose(907), "en", "b"),
        (907, prose(908), "en", "b"),
        (None, prose(909), "en", "a"),
        (-5, "x" * 3000, "en", "é"),
    ]


def make_duplicate_rows() -> list[tuple]:
    """Return two ``(doc_id, text)`` rows, repeated 300 times each. One has a null id."""
    return [(800, prose(800)), (None, prose(801))] * 300


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang, source])`` rows, adding conflicting columns."""
    padded = [(*row, None, None)[:4] for row in rows]
    df = create_dataframe(
        spark, [(*row, len(row[1] or "")) for row in padded], DOCUMENT_SCHEMA
    )
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMN_NAMES}
    ).repartition(3)

"""Builders for small test corpora. All prose, junk text and credentials are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = (
    "th er on an re he in ed nd ha at en es or nt ea ti ing tion sch ü é ción ñ".split()
)
COMMON_WORDS = "the of and to in a is that for with".split()
JUNK_KINDS = ("symbols", "shouting", "menu", "stutter")

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "Two WORDS",
    " padded  on\tall\r\nsides ",
    "it's we'll THEY'RE I'm don't 'quoted' ''s 's",
    "no\u00a0break\u2003em \u0085 next\u2028line \u3000 wide\u00a0 \n x\x1c\x1f y",
    "ΟΔΟΣ Σ İstanbul ǅ ß ẞ e\u0301 A\u030a \u212b ﬁ",
    "日本語のテキスト 한국어 \u1112\u1161\u11ab русский текст ٣٤٥ ½ ²",
    "😀 👩\u200d👩\u200d👧 \ufeffmark \x00 nul \U0010ffff",
    "a<|endoftext|>b <|endoftext|> <|startoftext|><|endoftext|>  <|ENDOFTEXT|> <|endoftext",
    "line\nline\n\n \nline \nline\r\n\n \nother",
    "a" * 700 + " " + "=" * 333 + " " * 90 + "ab" * 200 + "\n" * 40,
    "1234567890 3.14159 -- ... !!!??? <b>x</b> a|b #1 $5 100% &c *",
]
# Input column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    "hashed _hashed page bitmap group RANK fingerprint copies component component_id score label features counts "
    "spans kept keep_id text_sha256 original start length offset ids seed doc_key variant both a.b"
).split()


def generate_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words."""
    sentences = []
    while n_words > 0:
        words = [_generate_word(rng) for _ in range(min(n_words, rng.randint(4, 16)))]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= len(words)
    return "".join(sentences).strip()


def generate_junk(rng: random.Random, kind: str, n_words: int) -> str:
    """Generate low-quality text by applying one of the ``JUNK_KINDS`` corruptions to prose."""
    words = generate_prose(rng, n_words).split()
    corrupted_by_kind = {
        "symbols": [word + 3 * rng.choice("#*$%&") for word in words],
        "shouting": [f"{word.upper()}!!" for word in words],
        "menu": [f"{word} |" for word in words if word not in COMMON_WORDS],
        "stutter": [word for word in words[:8] for _ in range(n_words // 8)],
    }
    return " ".join(corrupted_by_kind[kind])


def replace_random_words(rng: random.Random, text: str, edits: int = 1) -> str:
    """Return the text after ``edits`` random word replacements."""
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = _generate_word(rng)
    return " ".join(words)


def generate_rated_texts(seed: int, count: int) -> list[tuple[str, int]]:
    """Generate (text, quality label) pairs in which every fourth text is junk."""
    rng = random.Random(seed)

    def generate_junk_text(index: int) -> str:
        return generate_junk(
            rng, JUNK_KINDS[index % len(JUNK_KINDS)], rng.randint(60, 300)
        )

    return [
        (
            (generate_prose(rng, rng.randint(20, 300)), 1)
            if i % 4
            else (generate_junk_text(i // 4), 0)
        )
        for i in range(count)
    ]


def generate_mixed_texts(seed: int) -> list[str | None]:
    """Generate edge cases, one very long text, and prose with exact duplicates, near duplicates and a shared passage."""
    rng = random.Random(seed)
    originals = [generate_prose(rng, rng.randint(150, 900)) for _ in range(12)]
    passage = generate_prose(rng, 60)
    return [
        *EDGE_CASE_TEXTS,
        generate_prose(rng, 30_000),
        *originals,
        *originals[:3],
        originals[0].replace(" ", " \t"),
        *(replace_random_words(rng, text) for text in originals[2:8] for _ in range(3)),
        *(
            f"{generate_prose(rng, rng.randint(0, 80))} {passage} {generate_prose(rng, rng.randint(0, 80))}"
            for _ in range(9)
        ),
        *(generate_junk(rng, kind, 400) for kind in JUNK_KINDS),
    ]


def make_docs_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame with at most three partitions from (doc_id, text) pairs."""
    rows = list(rows)
    ids = pa.array([row[0] for row in rows], pa.int64())
    texts = pa.array([row[1] for row in rows], pa.string())
    return spark.createDataFrame(pa.table({"doc_id": ids, "text": texts})).coalesce(3)


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add each of ``CONFLICTING_COLUMNS`` as a literal column containing its own name."""
    return docs_df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def write_corpus(
    corpus_dir: Path, rated_texts: Sequence[tuple[str | None, int | None]]
) -> str:
    """Write the documents and labels tables with sequential IDs from 0 and return the corpus directory."""
    ids = pa.array(range(len(rated_texts)), pa.int64())
    texts = pa.array([text for text, _ in rated_texts], pa.string())
    placeholders = pa.array(["x"] * len(rated_texts), pa.string())
    n_chars = pa.array(
        [None if text is None else len(text) for text, _ in rated_texts], pa.int64()
    )
    tables = {
        "documents": {
            "doc_id": ids,
            "text": texts,
            "lang": placeholders,
            "source": placeholders,
            "n_chars": n_chars,
        },
        "labels": {
            "doc_id": ids,
            "quality": pa.array([quality for _, quality in rated_texts], pa.int32()),
        },
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def _generate_word(rng: random.Random) -> str:
    return (
        rng.choice(COMMON_WORDS)
        if rng.random() < 0.3
        else "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4)))
    )

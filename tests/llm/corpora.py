"""Small synthetic test corpora, generated from random syllables."""

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hoplake.sources.tables import create_small_df

DOCUMENT_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)

SYLLABLES = {
    "hill": "tha wor ing ock sty ght bre ush".split(),
    "lake": "eau çon ié ouv lle què ail eux".split(),
    "snow": "ска пр ово жен ить ный дру га".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "part size n ids count key salt digest content length carried others lines kept new node chunk "
    "piece ahead score n_words n_removed n_lines fingerprint keep_id component_id no_text _salt"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def generate_text(rng: Random, n_words: int, lang: str = "hill") -> str:
    words = (rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(n_words))
    return " ".join(map("".join, words))


def replace_random_words(rng: Random, text: str, n_edits: int) -> str:
    """Return the text with ``n_edits`` random word substitutions."""
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def make_document(doc_id: int | None, text: str | None, **overrides) -> dict:
    n_chars = None if text is None else len(text)
    row = {
        "doc_id": doc_id,
        "text": text,
        "lang": "hill",
        "source": "web",
        "n_chars": n_chars,
    }
    return row | overrides


def make_edge_case_documents() -> list[dict]:
    """Build documents with duplicates, shared passages and edge-case values."""
    rng = Random(5)
    passage = generate_text(rng, 60)
    original = generate_text(rng, 400)
    texts = [
        *(
            "\n".join(generate_text(rng, rng.randint(1, 40)) for _ in range(4))
            for _ in range(25)
        ),
        *(
            f"{generate_text(rng, n)}\n{passage}\t {generate_text(rng, 9 - n)}"
            for n in range(10)
        ),
        *(replace_random_words(rng, original, n % 4) for n in range(12)),
        *(" ".join(passage.split()[:n]) for n in (1, 3, 4, 12, 13, 14)),
        *(
            None,
            None,
            "",
            " \t\r\n\x0b\x0c",
            "\n\n",
            "12 + 34",
            "ab c",
            "a bc",
            " a  b\nc",
            "AB C",
        ),
        *("Éa éa ÉA", "a b c\x1cd\x85e\x00f", "🙂 é 漢字", "same " * 50, "x" * 40_000),
        generate_text(rng, 30_000),
    ]
    ids = [-(2**63), 2**63 - 1, *rng.sample(range(-50, 500), len(texts) - 2)]
    rng.shuffle(ids)
    sources = ["web", "web", "books", None]
    rows = [
        make_document(i, text, source=rng.choice(sources))
        for i, text in zip(ids, texts)
    ]
    rows[3] |= {"lang": None, "n_chars": None}
    return [*rows, rows[0], rows[26], rows[-1], make_document(None, passage)]


def get_id_text_pairs(rows: Iterable[dict]) -> list[tuple[int, str]]:
    """Return ``(doc_id, text)`` pairs, skipping null ids as the operators do."""
    return [
        (row["doc_id"], row["text"] or "") for row in rows if row["doc_id"] is not None
    ]


def create_documents_df(spark: SparkSession, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with a few partitions and extra columns that expose name collisions."""
    extra_columns = {name: F.lit("extra") for name in CLASHING_COLUMNS}
    return (
        create_small_df(spark, rows, DOCUMENT_SCHEMA)
        .withColumns(extra_columns)
        .coalesce(3)
    )


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}

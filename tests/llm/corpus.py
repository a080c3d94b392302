"""Small test corpora. All texts are synthetic, and the unusual or malformed ones are intentional."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

SYLLABLES = "ka lo mi ren tas vu pé zor qui ñá bel dra".split()
FUNCTION_WORDS = "the of and to with".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "a" * 3000,
    "ab " * 700,
    "=" * 257 + "\n" + "-" * 300,
    "I'm sure they'll say it's Bob's, we've 'd 'r 'v 'l ''s !'s 'RE 'lL x're'",
    "İstanbul ΟΔΟΣ ǅ ﬁ Straße é ́x Å Å 1½ ²³ ٣",
    "日本語の文章には空白がありません。" * 60,
    "emoji 👩‍👩‍👧 🇫🇷 \U0010ffff nul\x00byte \x1c\x1f \x85 no break em  ",
    "a <|endoftext|>b<|startoftext|><|endoftext|≯ <|ENDOFTEXT|> <|endoftext",
    "spaces   before\n\n\n  and  after    é \n é  ",
    "3.14159 2024-01-01 100000000000000 0x1F",
]
# Column names that the operators add to their output or use internally.
CONFLICTING_COLUMN_NAMES = """
    kept n_words fingerprint component_id score ids n_tokens decoded block bucket others findings data row weight
    removed_spans kept_bytes shard slot count length start offset sequence_id node root cell cells part share
    digest payload first content _record _identity _copy _findings _salt _before _position _shard a.b
""".split()


def generate_text(seed: int, num_words: int = 200) -> str:
    rng = random.Random(seed)

    def random_word() -> str:
        return (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(SYLLABLES, k=3))
        )

    return "".join(
        random_word() + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0]
        for _ in range(num_words)
    )


def documents(spark, rows: Iterable[tuple[int | None, str | None]]) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Build rows covering edge-case texts, a very long text, a duplicate row, and duplicate, null and negative ids."""
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(1, 30_000),
                generate_text(2),
                generate_text(3),
            ]
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-2][0], generate_text(4)),
        (None, generate_text(5)),
        (-7, generate_text(6)),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    nested_expr = "struct(map('a', array(1.50)), TIMESTAMP '2021-03-28 01:30:00Z', TIMESTAMP_NTZ '2021-03-28 02:30:00')"
    return df.withColumns(
        {
            "meta": expr(nested_expr),
            **{name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES},
        }
    )


def read_sample_rows(
    folder, table: str = "documents", columns=("doc_id", "text")
) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(f"{folder}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def assert_same_rows(actual: DataFrame, expected: Iterable[tuple]) -> None:
    assert sorted(map(tuple, actual.collect()), key=repr) == sorted(expected, key=repr)

"""Small corpora and helpers for operator tests. All texts are synthetic."""

from random import Random

import pyarrow.parquet as pq

from tests.support import create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that collide with the operators' internal columns and variables.
CONFLICTING_COLUMNS = (
    "row id_key text_key fingerprint root spans score model count piece c x seed slice position "
    "removed_words ids part step message end bundle members"
).split()

EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\n"),
    (903, "one"),
    (904, "twice the same row"),
    (904, "twice the same row"),
    (904, "the same id with another text"),
    (None, "a text without an id"),
    (905, "ÀÉ 漢字 😀\N{NO-BREAK SPACE}x\x0by\x1cz\x00"),
]


def prose(rng, num_words, vocab_size=5_000):
    """Generate text with a skewed word frequency distribution, as in natural language."""
    return " ".join(
        _generate_word(int(vocab_size ** rng.random())) for _ in range(num_words)
    )


def _generate_word(word_id):
    rng = Random(word_id)
    syllables = ["ka", "lo", "mi", "ne", "ru", "sta", "ven", "or", "ith", "pe"]
    return "".join(rng.choices(syllables, k=len(str(word_id))))


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def create_corpus_df(spark, rows, schema=DOCUMENT_SCHEMA):
    return with_conflicting_columns(create_df(spark, schema, rows)).repartition(3)


def read_table_rows(data_dir, table_name, *columns):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_query_plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def edge_case_texts():
    """Return texts on which tokenizers differ: special tokens, long runs and many Unicode scripts."""
    code_points = [*range(0xD800), *range(0xF900, 0x12000), *range(0x1D000, 0x20000)]
    blocks = (
        code_points[start : start + 16] for start in range(0, len(code_points), 16)
    )
    return [
        *(text for _, text in EDGE_CASE_ROWS),
        "It's <|endoftext|><|startoftext|> we'RE <|ENDOFTEXT|>  !'s \n\n 1234 x</w> ",
        "ΟΔΟΣ İstanbul ǅ ﬁ cafe\N{COMBINING ACUTE ACCENT} \N{KELVIN SIGN}",
        "ab" * 30_000,
        " " * 1_200_000 + "end",
        prose(Random(9), 50_000),
        *(
            "".join(f"a{chr(c)}b {chr(c)}1 !{chr(c)}'s " for c in block)
            for block in blocks
        ),
    ]

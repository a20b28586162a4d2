"""Small test corpora. All text is synthetic, including the junk text and license lines."""

import os
import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "aa": "ka lo mi tu ne sa ri po".split(),
    "bb": "sch ung ei ße ver ö ach ten".split(),
    "cc": "жи ро на ст ве ло ми ка".split(),
}
# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = (
    "row key kept score value name size group id rank count words level start length chunk place fingerprint rows "
    "text_tag quality content metadata bytes units lead component ids piece offset shard slot trains _range _salt"
).split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "12 345 !?",
    "two words",
    "  ÀB c\xa0d e \x1f İ K \x00 é ́x",
    "it's <|endoftext|> ~ a~b ▁marked▁ 梦𝔘𝔫 👩‍👩‍👧",
]


def generate_prose(rng, lang="aa", words=80):
    sentences = []
    while words > 0:
        length = min(rng.randrange(4, 14), words)
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4)))
            for _ in range(length)
        )
        sentences.append(sentence.capitalize() + rng.choice([". ", ". ", ".\n"]))
        words -= length
    return "".join(sentences).strip()


def generate_junk_text(rng, lang="aa"):
    words = generate_prose(rng, lang).split()
    return rng.choice(
        [
            " ".join([words[0]] * 90),
            "!! ".join(words[:12] * 6).upper(),
            " ".join(f"{word}###" for word in words),
        ]
    )


def odd_rows(seed=0, ordinary=60):
    """Return edge-case (doc_id, text) rows: nulls in both, empty and very long texts, ties, duplicate rows and ids."""
    rng = random.Random(seed)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            generate_prose(rng, rng.choice("aa bb cc".split()), rng.randrange(3, 300))
            for _ in range(ordinary)
        ),
    ]
    texts += [
        texts[10],
        texts[10].replace(" ", "\n "),
        texts[11] + " ka",
        generate_prose(rng, words=60_000),
        "lo" * 3000,
    ]
    rows = list(enumerate(texts))
    return [
        *rows,
        rows[12],
        rows[12],
        rows[0],
        (None, texts[13]),
        (None, "ka lo"),
        (14, "other"),
        (-(2**63), ""),
    ]


def documents_table(rows):
    """Build an Arrow documents table from (doc_id, text) rows, optionally followed by lang and source."""
    records = [
        dict(zip(DOCUMENTS.names, row), n_chars=None if row[1] is None else len(row[1]))
        for row in rows
    ]
    return pa.Table.from_pylist(records, DOCUMENTS)


def documents(spark, rows, num_partitions=3):
    """Build a repartitioned documents DataFrame with extra columns to expose column name collisions."""
    extra_cols = {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    return (
        spark.createDataFrame(documents_table(rows))
        .repartition(num_partitions)
        .withColumns(extra_cols)
    )


def write_corpus(data_dir, rows, labels=()):
    pq.write_table(documents_table(rows), data_dir / "documents.parquet")
    schema = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})
    labels_table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in labels], schema
    )
    pq.write_table(labels_table, data_dir / "labels.parquet")
    return str(data_dir)


def tokenizer_path(filename):
    return os.path.join(os.environ["TOKENIZER_DIR"], filename)


def sort_null_safe(rows):
    """Return rows as tuples in a deterministic order, even if they contain nulls."""
    return sorted(map(tuple, rows), key=repr)

"""Synthetic corpora and reference implementations for testing the operators."""

import random
import re
import string
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
TEXT_SCHEMA = "doc_id bigint, text string"
LABEL_SCHEMA = "doc_id bigint, label int"

# Names that collide with columns created by the operators.
CONFLICTING_COLUMNS = (
    "score label size key count rank length content words spans token_ids keep_id group_size kind"
    " copies copy_no held_out row target _salt _word _word_no _key dotted.name"
).split()

INSULTS = ["idiot", "moron", "loser", "scum"]
# Insults in a fictional language, absent from the predefined lexicons.
FOREIGN_INSULTS = [f"zorgl{suffix}" for suffix in ("ub", "ax", "ette", "ón")]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "one",
    "ONE",
    "Über İ K 😀 ▁ \x00    end",
    "x" * 70_000,
    "again " * 20_000,
]

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_SYLLABLES = "ka lo mi ne ru sa ti vo pe da fü ré".split()


def lower(text):
    return (text or "").translate(_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", lower(text))


def assign_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


def generate_words(rng, n_words):
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def apply_random_edits(rng, words, n_edits):
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randint(0, 1)] = [f"x{rng.random()}"] * rng.randint(0, 1)
    return words


def create_docs_df(spark, texts, schema=TEXT_SCHEMA):
    return spark.createDataFrame(list(enumerate(texts)), schema)


def with_conflicting_columns(docs):
    return docs.selectExpr(
        "*", *(f"'clash' AS `{name}`" for name in CONFLICTING_COLUMNS)
    )


def write_corpus(folder):
    """Write a corpus of prose, low-quality text, insults, duplicates, PII and license notices.

    The data is skewed: about a third of the documents belong to one source.
    """
    rng, rows = random.Random(0), []
    for i in range(420):
        words = generate_words(rng, rng.randint(30, 200))
        is_high_quality, is_toxic = i % 5 > 0, i % 7 == 0
        for _ in range(3 * is_toxic):
            insult = rng.choice(INSULTS if i % 2 else FOREIGN_INSULTS)
            words.insert(rng.randrange(len(words)), insult)
        if i % 20 == 1:
            words += [
                "ann@example.com",
                "10.0.0.256",
                "+1 (555) 555-0100",
                "the MIT License.",
            ]
        text = " ".join(words) if is_high_quality else "### $$$ ".join(words)
        rows.append((text, int(is_high_quality), int(is_toxic)))
    rows += [rows[1]] * 40 + [(rows[2][0].replace(" ", " \n"), 1, 0)]
    rows += [
        (" ".join(apply_random_edits(rng, text.split(" "), 1)), *labels)
        for text, *labels in rows[:30]
    ]
    rows += [(text, None, None) for text in EDGE_CASE_TEXTS]
    rng.shuffle(rows)

    texts, quality, toxic = zip(*rows)
    ids = [3 * i - 50 for i in range(len(rows))]
    source_weights = {"hot": 40, "b": 20, "Z": 20, "é": 20, "": 10, None: 9, "tiny": 1}
    sources = rng.choices(list(source_weights), source_weights.values(), k=len(ids))
    documents = {
        "doc_id": ids,
        "text": texts,
        "lang": rng.choices(["en", None], k=len(ids)),
        "source": sources,
        "n_chars": [None if text is None else len(text) for text in texts],
    } | dict.fromkeys(CONFLICTING_COLUMNS, ["clash"] * len(ids))
    label_columns = {
        "quality": pa.array(quality, "int32"),
        "toxic": pa.array(toxic, "int32"),
    }

    vectors = np.random.default_rng(0).normal(size=(1500, 24)).tolist()
    vectors[1::3] = [vectors[1]] * 500
    vectors[200:205] = (
        None,
        [0.0] * 24,
        [None] + [1.0] * 23,
        [np.nan] * 24,
        [np.inf] + [1.0] * 23,
    )
    embeddings = {
        "vec_id": range(1500),
        "embedding": pa.array(vectors, pa.list_(pa.float32())),
    }
    tables = {
        "documents": documents,
        "labels": {"doc_id": ids} | label_columns,
        "embeddings": embeddings,
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")

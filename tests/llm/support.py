"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql.types import StructType

from tests.support import make_arrow_table, make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, toxic int"
SYLLABLES = {
    "aa": "ka lo mi nu pe ra so ti vu wa".split(),
    "bb": "sch ung ber keit ach ein tz ö ge lich".split(),
    "cc": "да не по ро ви ст ка ми ло ть".split(),
}


def documents(spark, rows, num_partitions=3):
    """Build a documents DataFrame from ``(doc_id, text, ...)`` tuples or a dict of texts by ID."""
    rows = list(rows.items()) if isinstance(rows, dict) else rows
    return make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def write_corpus(data_dir, docs, labels=()):
    for name, rows, schema in (
        ("documents", docs, DOCUMENTS_SCHEMA),
        ("labels", labels, LABELS_SCHEMA),
    ):
        pq.write_table(
            make_arrow_table(rows, StructType.fromDDL(schema)),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def generate_words(rng: random.Random, num_words, lang="aa"):
    lengths = (rng.randint(2, 4) for _ in range(num_words))
    return ["".join(rng.choices(SYLLABLES[lang], k=length)) for length in lengths]


def generate_text(rng: random.Random, num_words, lang="aa"):
    return " ".join(generate_words(rng, num_words, lang))


def apply_random_edits(rng: random.Random, items, num_edits, replacements):
    """Return a copy of ``items`` with random substitutions, insertions and deletions."""
    items = list(items)
    for _ in range(num_edits):
        pos = rng.randrange(len(items) + 1)
        num_removed, num_added = rng.choice([(1, 1), (0, 1), (1, 0)])
        items[pos : pos + num_removed] = rng.choices(replacements, k=num_added)
    return items


def collect_by_doc_id(df):
    return {row["doc_id"]: row for row in df.collect()}

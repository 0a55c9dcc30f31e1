"""Sample corpora and pure-Python reference helpers shared by the corpus operator tests."""

import random
import re
import struct

import pyarrow.parquet as pq
import xxhash
from pyspark.sql import functions as F

from tests.support import make_df, get_physical_plan, write_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"
EMBEDDINGS_SCHEMA = "vec_id long, embedding array<float>"
PAGES_SCHEMA = "page_id long, url string, html string"
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "labels": LABELS_SCHEMA,
    "embeddings": EMBEDDINGS_SCHEMA,
    "pages": PAGES_SCHEMA,
}

# Names of the operators' temporary columns, plus one name that needs quoting.
CLASHING_NAMES = (
    *(
        "row",
        "document",
        "site",
        "lines",
        "removed",
        "counts",
        "stratum",
        "serial",
        "tiebreak",
    ),
    *(
        "draw",
        "copies",
        "place",
        "root",
        "vector",
        "label",
        "given",
        "slice_no",
        "_spread",
        "a.b",
    ),
)

_SYLLABLES = (
    "an",
    "ber",
    "cho",
    "dé",
    "el",
    "fi",
    "gu",
    "ha",
    "in",
    "ko",
    "lu",
    "mö",
    "or",
    "ti",
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_hash(*parts):
    """Chain XXH64 over strings and packed numbers as Spark does, and return the hash as bytes."""
    state = 42
    for part in parts:
        state = xxhash.xxh64_intdigest(part, state)
    return struct.pack("<Q", state)


def reference_uniform(*parts):
    return ((int.from_bytes(reference_hash(*parts), "little") >> 12) + 0.5) / 2**52


def generate_text(rng, num_words):
    """Generate random sentences of up to twelve words, one per line."""
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "\n".join(
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, num_words, 12)
    )


def document(doc_id, text, lang="en", source="site"):
    return doc_id, text, lang, source, None if text is None else len(text)


def make_edge_case_documents():
    """Return rows with nulls in every column, blank and very long texts, and duplicate rows and ids."""
    rng = random.Random(5)
    duplicate_row = document(9001, generate_text(rng, 80))
    return [
        duplicate_row,
        duplicate_row,
        document(9001, generate_text(rng, 70)),
        document(None, generate_text(rng, 60)),
        document(None, generate_text(rng, 65)),
        document(None, None, None, None),
        document(9002, None),
        document(9003, ""),
        document(9004, " \t\r\n\v\f \n"),
        document(9005, generate_text(rng, 90), None, None),
        document(9006, generate_text(rng, 120_000)),
        document(9007, "x" * 30_000),
        document(9008, "İSTANBUL ΟΔΟΣ é ́a b c\x1cd\x00e 😀😀 <|endoftext|>"),
        document(-9009, "One"),
        document(9010, "One two\r\nthree\r\n"),
    ]


def documents(spark, rows, num_partitions=3):
    return make_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_clashing_columns(df):
    return df.withColumns({name: F.lit(name) for name in CLASHING_NAMES})


def assert_clashing_columns_preserved(result):
    distinct_rows = (
        result.select(*(f"`{name}`" for name in CLASHING_NAMES)).distinct().collect()
    )
    assert [tuple(row) for row in distinct_rows] == [CLASHING_NAMES]


def assert_no_python_udfs(result):
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(result))


def write_data_folder(path, **tables):
    for name, rows in tables.items():
        write_table(path / f"{name}.parquet", rows, TABLE_SCHEMAS[name])
    return str(path)


def read_input_rows(tables, name):
    return pq.read_table(f"{tables.folder}/{name}.parquet").to_pylist()
